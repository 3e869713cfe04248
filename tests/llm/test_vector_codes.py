"""Vector codes against the same rounds over all vectors and entries at once."""

import hashlib
import math
from itertools import product

import numpy as np
import pytest

from retention_analytics.llm import vector_codes as vc


def _brute_force(rows):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's integers."""
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in sorted(rows, key=lambda r: r[0])]
    width = len(rows[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v in rows] for p in range(4)]
    books = [part[:256] for part in parts]

    def assign():
        out = []
        for part, book in zip(parts, books):
            distances = [[(sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book)] for x in part]
            out.append([min(d) for d in distances])
        return out

    for _ in range(4):
        for p, nearest in enumerate(assign()):
            for k in range(len(books[p])):
                mine = [x for x, (_, code) in zip(parts[p], nearest) if code == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    final = assign()
    codes = {
        i: ("".join(f"{part[j][1]:02x}" for part in final), sum(part[j][0] for part in final))
        for j, (i, _) in enumerate(rows)
    }
    return codes, [c for book in books for entry in book for c in entry]


def _vectors(spark, rows):
    data = [(i, None if v is None else [None if x is None else float(x) for x in v], label, "x") for i, v, label in rows]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, row string")


@pytest.mark.parametrize("scale", [0.3, 3e4])
def test_equals_brute_force(spark, tmp_path, scale):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 8))
    rows = [(1000 - i, (centres[i % 9] + rng.normal(size=8) * 0.2) * scale, i % 3 or None) for i in range(330)]
    rows += [(2000 + i, rows[5][1], 1) for i in range(150)]  # a large group of equal vectors
    odd = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [1.0] * 7 + [math.nan], 1), (-4, [math.inf] * 8, 1)]
    table = _vectors(spark, rows + odd).repartition(6)
    want, books = _brute_force([(i, np.asarray(v, np.float32).tolist()) for i, v, _ in rows])
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vc.vector_code_report(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert len(got) == len(rows)
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}
    labels = {i: label for i, _, label in rows}
    for r in got:
        same = sum(e for i, (_, e) in want.items() if labels[i] == labels[r["vec_id"]])
        assert r["label_error"] == same


def test_short_list_holds_every_nearest_entry():
    rng = np.random.default_rng(0)
    for _ in range(50):
        points, entries = rng.integers(-50, 50, size=(20, 3)) // rng.integers(1, 9), rng.integers(-50, 50, size=(40, 3))
        listed = vc._short_list(points.min(axis=0), points.max(axis=0), entries)
        nearest = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(listed)


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    place = vc.hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_no_vectors_and_few_vectors(spark):
    table = _vectors(spark, [(1, [0.5, -0.5, 0.25, 0.0], None), (1, [0.5, -0.5, 0.25, 0.0], 2), (3, [0.5] * 8, 2)])
    assert vc.vector_codes(table.where("false"))[0].count() == 0
    codes, books = vc.vector_codes(table)
    assert [(r["codes"], r["error"]) for r in codes.collect()] == [([0] * 4, 0)] * 2
    assert books[:, 0, 0].tolist() == [512, -512, 256, 0]
    with pytest.raises(ValueError):
        vc.vector_codes(table, parts=3)
