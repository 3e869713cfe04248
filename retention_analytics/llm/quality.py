"""Quality rules with cross-document line frequency.

Lines are hashed after collapsing white space, and the documents that hold
each line are counted per host (``source``).  Lines above the limit are
boilerplate and are removed; a document that loses most of its words to them
is rejected.  A group of copies counts as one document, so that a text is no
boilerplate for having been copied; choosing among copies is left to
deduplication.

Copies are told from pages of one template by a sketch of their shingles.
Documents are compared within groups that share their rarest frequent line: for
copies that is a line of the copied text, not one of the site's template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.rolling import SPACE, Spans, byte_values, mix, rows_of, signed, text_blocks, words
from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = (
    "doc_id long, source string, "
    + ", ".join(f"{c} long" for c in _COUNTS)
    + ", least long, n_least long, sketch array<long>, lines array<struct<line:long,words:long>>"
)

# A sketch holds, in so many bits, whether each bit's number of least shingle fingerprints is odd.
# Two sketches differ in about as many bits as the sets of fingerprints do in elements.
_LEAST = 256
_BITS = 512
# Documents that share this much of their shingles are copies.  Two pages of which nine tenths are template share 0.82.
_COPY = 0.85


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(mask))
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen(row: np.ndarray, prints: np.ndarray):
    """For each (row, print): is it an earlier one again, and is there another one at all."""
    key = mix(prints + mix(row.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return again, twice


def _lines(data: np.ndarray, offsets: np.ndarray, prints: np.ndarray, at: np.ndarray):
    """Lines that hold a word: (row, print of the words, number of words, print of the bytes)."""
    breaks = np.flatnonzero(data == 10)
    row, number = rows_of(offsets, at), np.searchsorted(breaks, at)
    new = np.ones(len(at), bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at))
    row, number = row[begin], number[begin]
    first = np.maximum(offsets[row], np.append(0, breaks + 1)[number])
    last = np.minimum(offsets[row + 1], np.append(breaks, len(data))[number])
    return row, Spans(prints).of(begin, end), end - begin, Spans(byte_values(data), 1).of(first, last)


def _sketches(row: np.ndarray, prints: np.ndarray, n: int) -> list[pa.Array]:
    """For each of n rows, its least print, the number of its least prints (``_LEAST`` at most), and their parities."""
    low = np.uint64(32)
    key = np.unique((row.astype(np.uint64) << low) | (prints >> np.uint64(33)))
    row = (key >> low).astype(np.int64)
    kept = np.arange(len(key)) - np.searchsorted(row, row) < _LEAST
    row, number = row[kept], (key[kept] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    bounds = np.searchsorted(row, np.arange(n + 1))
    count = np.diff(bounds)
    least = pa.array(np.append(number, 0)[bounds[:-1]], mask=count == 0)
    odd = np.bincount(row * _BITS + number % _BITS, minlength=n * _BITS) & 1
    parities = np.packbits(odd.astype(bool)).view(np.int64)
    ends = np.arange(0, len(parities) + 1, _BITS // 64, dtype=np.int32)
    return [least, pa.array(count), pa.ListArray.from_arrays(ends, pa.array(parities))]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_type = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            n = rows.stop - rows.start
            prints, begins, at = words(data, offsets)
            counts = {"n_words": np.diff(begins)}
            counts["word_chars"] = _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
            counts["n_symbols"] = _per_text(_SYMBOL[data], offsets)

            row, line, size, raw = _lines(data, offsets, prints, at) if len(at) else [np.zeros(0, np.int64)] * 4
            again, _ = _seen(row, raw.view(np.uint64))
            counts["n_dup_lines"] = np.bincount(row[again], minlength=n)

            triples = Spans(prints).windows(3)
            word_row = rows_of(begins, np.arange(len(prints)))
            own = np.flatnonzero(word_row[: len(triples)] == word_row[2:]) if len(triples) else np.zeros(0, np.int64)
            triples = triples[own]
            _, twice = _seen(word_row[own], triples)
            repeated = np.zeros(len(prints), bool)
            for k in range(3):
                repeated[own[twice] + k] = True
            counts["n_repeat_words"] = _per_text(repeated, begins)

            # One entry for each different line of a text, with the words of all its occurrences.
            order = np.lexsort((line, row))
            row, line, size = row[order], line[order], size[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
            size = np.add.reduceat(size, np.flatnonzero(new)) if len(row) else size
            bounds = np.searchsorted(row[new], np.arange(n + 1)).astype(np.int32)
            entries = pa.StructArray.from_arrays(
                [pa.array(signed(line[new].view(np.uint64))), pa.array(size.astype(np.int64))], fields=list(line_type)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[rows],
                    batch.column("source")[rows],
                    *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS),
                    *_sketches(word_row[own], triples, n),
                    pa.ListArray.from_arrays(bounds, entries),
                ],
                ["doc_id", "source", *_COUNTS, "least", "n_least", "sketch", "lines"],
            )


def _alike() -> Column:
    """Whether a document's sketch and that of its group's model are those of copies."""
    differ = F.aggregate(
        F.zip_with("sketch", "model_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x
    )
    # Sets of a given similarity differ in this many elements; some of these share a bit and cancel out.
    elements = (F.col("n_least") + F.col("model_n_least")) * ((1 - _COPY) / (1 + _COPY))
    return differ <= _BITS / 2 * (1 - F.exp(-2 * elements / _BITS))


def _boilerplate(measured: DataFrame, max_docs: int) -> DataFrame:
    """Boilerplate lines of every row that has some: row, n_boilerplate, boilerplate."""
    lines = measured.select("row", "source", F.inline("lines"))
    frequent = lines.groupBy("source", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > max_docs)
    frequent = written(frequent, "frequent-lines")
    holders = (
        lines.join(frequent, ["source", "line"])
        .groupBy("row", "source")
        .agg(F.min(F.struct("docs", "line")).alias("rarest"), F.collect_list(F.struct("line", "words")).alias("lines"))
        .select("row", "source", F.col("rarest.line").alias("rarest"), "lines")
    )
    holders = written(holders, "frequent-line-holders")
    sketches = holders.select("row", "source", "rarest").join(measured.select("row", "least", "n_least", "sketch"), "row")

    # The model of a group is one of its largest set of documents with the same least shingle.
    sets = sketches.groupBy("source", "rarest", "least")
    sets = sets.agg(F.count("*").alias("docs"), F.min("row").alias("model"))
    models = sets.groupBy("source", "rarest").agg(F.max(F.struct("docs", "model")).alias("set"))
    models = models.select("source", "rarest", F.col("set.model").alias("model"))
    own = sketches.select(*[F.col(c).alias("model" if c == "row" else f"model_{c}") for c in ("row", "n_least", "sketch")])
    models = models.join(own, "model")
    models = written(models, "copied-documents")
    copies = sketches.join(models, ["source", "rarest"]).where(_alike()).select("row", "model")
    copies = written(copies, "copies")

    held = holders.join(copies, "row", "left").select(
        "row", "source", F.coalesce("model", "row").alias("document"), F.inline("lines")
    )
    found = held.groupBy("source", "line", "document").agg(F.lit(1).alias("one"))
    found = found.groupBy("source", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_docs)
    found = written(found.select("source", "line"), "boilerplate-lines")
    return (
        holders.select("row", "source", F.inline("lines"))
        .join(found, ["source", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("n_boilerplate"), F.collect_list("line").alias("boilerplate"))
    )


def quality_verdicts(
    docs: DataFrame,
    max_docs: int = 20,
    least_left: float = 0.3,
    most_symbols: float = 0.1,
) -> DataFrame:
    """Measures and a verdict for every row of ``docs`` (doc_id, text, source).

    ``base_failed``: fewer than 50 words, or more than half of the words in
    three-word windows that come twice.  ``kept`` is false for those, and for
    documents of which less than ``least_left`` of the words is left without
    boilerplate: lines in more than ``max_docs`` documents of one source, where
    copies count as one document.  ``too_many_symbols`` tells documents with more
    than ``most_symbols`` symbols a word, whatever the verdict.
    ``boilerplate`` lists the fingerprints of such lines.

    A null text has no words.  Rows without a source form a source of their
    own.  Repeated rows each count and each get a row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), "text")
    measured = texts.mapInArrow(_measure, _MEASURES).withColumn("row", F.monotonically_increasing_id())
    measured = written(measured, "quality-measures")
    lost = _boilerplate(measured, max_docs)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost_words = F.coalesce("n_boilerplate", F.lit(0).cast("long"))
    good = F.col("n_words") - lost_words >= least_left * F.col("n_words")
    return measured.join(lost, "row", "left").select(
        "doc_id",
        *_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & good).alias("kept"),
        (F.col("n_symbols") > most_symbols * F.col("n_words")).alias("too_many_symbols"),
        lost_words.alias("n_boilerplate"),
        "boilerplate",
    )


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        gone = batch.column("boilerplate").to_pylist()
        for rows, data, offsets in text_blocks(batch):
            prints, _, at = words(data, offsets)
            row, line, _, _ = _lines(data, offsets, prints, at)
            line = signed(line)
            bounds = np.searchsorted(row, np.arange(rows.stop - rows.start + 1))
            for k, i in enumerate(range(rows.start, rows.stop)):
                if not gone[i]:
                    continue
                own, bad = iter(line[bounds[k] : bounds[k + 1]].tolist()), set(gone[i])
                # Lines without a word have no fingerprint and stay.
                texts[i] = "\n".join(
                    x for x in texts[i].split("\n") if not x.strip(" \t\n\v\f\r") or next(own) not in bad
                )
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def without_boilerplate(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``verdicts`` keep, without their boilerplate lines.

    Documents with too many symbols go as well.
    Returns the columns of ``docs``.
    """
    kept = verdicts.where("kept and not too_many_symbols").groupBy("doc_id").agg(F.first("boilerplate").alias("boilerplate"))
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", rest.alias("row"))
    found = packed.join(kept, "doc_id").select("text", "boilerplate", "row")
    cleaned = found.mapInArrow(_drop_lines, found.schema)
    return cleaned.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept."""
    return quality_verdicts(documents(spark, tables_dir)).drop("boilerplate")
