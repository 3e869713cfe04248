"""A CSV export of practice rows reads back as the same rows."""

import datetime as dt
import os
import tempfile

from retention_analytics.sources.csv import read_trace_csv, write_trace_csv
from retention_analytics.sources.tables import PRACTICE_TRACES_SCHEMA


def test_round_trip_keeps_awkward_text(spark):
    # Made-up rows for the test: commas, quotes, line breaks, spaces, non-ASCII, NULLs and NaN.
    t = dt.datetime(2026, 2, 3, 10, 21, 20, 778136)
    rows = [
        (1, 0.5, 1770114080, 60, "u:a1", "fr", "en", "x1", "chat/chat<n>", 3, 2, 1, 1, t),
        (2, float("nan"), 1770114081, None, " u:b2 ", "de", "en", "x2", 'say "hi", then\nleave', 1, 1, 2, 0, t),
        (3, None, None, 5, "u:ç€", None, "", "x3", "  padded  ", None, 0, 0, 0, None),
        (3, None, None, 5, "u:ç€", None, "", "x3", "  padded  ", None, 0, 0, 0, None),
        (4, 1.0 / 3.0, 1770114082, 7, "u:d4", "es", "en", "x4", "", 5, 5, 1, 1, t),
    ]
    df = spark.createDataFrame(rows, PRACTICE_TRACES_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "traces_csv")
    write_trace_csv(df.repartition(2), path)
    got = sorted(read_trace_csv(spark, path).collect(), key=lambda r: (r.trace_id, r.user_id))
    want = [list(r) for r in rows]
    want[1][1] = None
    # The format writes a missing value as an empty field, so empty text reads back as missing.
    for r in want:
        for i, v in enumerate(r):
            if v == "":
                r[i] = None
    assert [list(r) for r in got] == want


def test_files_stay_small(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("retention_analytics.sources.csv.ROWS_PER_FILE", 10)
    rows = spark.range(95).selectExpr("id AS trace_id", *[
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in PRACTICE_TRACES_SCHEMA.fields[1:]
    ])
    write_trace_csv(rows.coalesce(1), str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 10
    assert sorted(r.trace_id for r in read_trace_csv(spark, str(tmp_path / "csv")).collect()) == list(range(95))
