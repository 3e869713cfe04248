"""Pack token sequences into as few rows of fixed length as possible.

Hierarchical residual packing: every partition packs its own pieces best-fit,
longest first.  Bins that are nearly full are done.  The others go up a tree as
items of their own: each node packs the underfull bins of its children,
best-fit again, and passes on what has found a partner but still has room, and
what is at most half full, which is one bin at most.  A node sees a bounded number
of pieces, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.chunks import default_tokenizer
from retention_analytics.llm.encoder import text_encoder
from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

PIECES_PER_NODE = 100_000
CHILDREN = 8


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: (bin of each item, its offset there, fill of each bin).

    Each item goes to the fullest bin that still takes it.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    free_sizes = 0  # bit f is set while a bin has f free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes ^= 1 << free
        else:
            free, b = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = b, fills[b]
        fills[b] += size
        if free > size:
            open_bins[free - size].append(b)
            free_sizes |= 1 << (free - size)
    return bins, offsets, np.array(fills, np.int64)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Cut every document's token ids, and a separator after them, into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit
    integers).  All pieces but the first are full.  A null text is empty and
    leaves the separator alone.
    """
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            docs, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for at in range(0, len(docs), 256):
                rows = []
                for doc, text in zip(docs[at : at + 256], texts[at : at + 256].to_pylist(), strict=True):
                    ids = encode(text).astype("<u4").tobytes() + end
                    first = (len(ids) // 4 - 1) % capacity + 1
                    bounds = [0, *range(first, len(ids) // 4 + 1, capacity)]
                    rows += [
                        (doc, k, a, b - a, ids[4 * a : 4 * b])
                        for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                    ]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], pa.int64()),
                        pa.array(columns[1], pa.int32()),
                        pa.array(columns[2], pa.int64()),
                        pa.array(columns[3], pa.int64()),
                        pa.array(columns[4], pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _pack_partition(capacity: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        items = pd.concat(parts, ignore_index=True)
        node = TaskContext.get().partitionId()
        bins, offsets, fills = best_fit(items["length"].to_numpy(), capacity)
        yield items.assign(node=node, bin=(node << 32) + bins, offset=offsets, fill=fills[bins])

    return pack


def _pack_bins(capacity: int):
    """Put one node's underfull bins into each other; ``parent`` is the bin that takes them in."""

    def pack(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("bin", ignore_index=True)
        into, shift, fills = best_fit(items["fill"].to_numpy(), capacity)
        heads = items["bin"].to_numpy()[np.unique(into, return_index=True)[1]]
        return pd.DataFrame(
            {
                "bin": items["bin"],
                "parent": heads[into],
                "shift": shift,
                "node": items["node"] // CHILDREN,
                "fill": fills[into],
                "members": np.bincount(into)[into],
            }
        )

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, slack: float = 0.02) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    ``pieces`` has a length of 1 to ``capacity`` in each row; its other columns
    stay, but for ``node``, ``bin`` and ``fill``, which are names used here.
    Offsets in a sequence have no gaps.  A bin with at most ``slack`` of its
    room free is done.
    """
    nodes = max(1, math.ceil(pieces.count() / PIECES_PER_NODE))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = written(
        pieces.repartition(nodes, *[c for c in pieces.columns if c != "length"]).mapInPandas(
            _pack_partition(capacity), f"{schema}, node long, bin long, offset long, fill long"
        ),
        "packed-pieces",
    )
    # For every bin that was taken in: the sequence it is in by now, and where.
    room = capacity * (1 - slack)
    underfull = packed.where((F.col("offset") == 0) & (F.col("fill") < room)).select("bin", "node", "fill")
    underfull = underfull.withColumn("node", F.floor(F.col("node") / CHILDREN))
    moves = None
    while nodes > 1:
        nodes = math.ceil(nodes / CHILDREN)
        merged = written(
            underfull.groupBy("node").applyInPandas(
                _pack_bins(capacity), "bin long, parent long, shift long, node long, fill long, members long"
            ),
            "merged-bins",
        )
        step = merged.where("members > 1").select("bin", "parent", "shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("bin").alias("parent"), F.col("parent").alias("top"), F.col("shift").alias("more"))
            earlier = moves.join(later, "parent", "left").select(
                "bin",
                F.coalesce("top", "parent").alias("parent"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"),
            )
            moves = written(earlier.unionByName(step.join(moves.select("bin"), "bin", "left_anti")), "moved-bins")
        hopeful = (F.col("members") > 1) | (2 * F.col("fill") <= capacity)
        underfull = merged.where((F.col("bin") == F.col("parent")) & hopeful & (F.col("fill") < room))
        underfull = underfull.select("bin", "node", "fill")
    if moves is None:
        return packed.withColumnRenamed("bin", "sequence_id").drop("node", "fill")
    return (
        packed.join(moves, "bin", "left")
        .withColumn("sequence_id", F.coalesce("parent", "bin"))
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .drop("node", "fill", "bin", "parent", "shift")
    )


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """The packed sequences: every document's pieces with their token ids, a checksum of them, and their places.

    A sequence is the ids of its pieces, joined in the order of their offsets.
    """
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer(), capacity)
    pieces = pieces.withColumns({"ids_crc32": F.crc32("ids"), "row": F.monotonically_increasing_id()})
    pieces = written(pieces, "token-pieces")
    places = pack_pieces(pieces.select("row", "length"), capacity).drop("length")
    return pieces.join(places, "row").drop("row")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packed_documents(documents(spark, tables_dir)).drop("ids")
