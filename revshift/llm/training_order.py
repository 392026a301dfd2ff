"""Packed training windows in a random but fixed global order, as shards of equal strides."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revshift.llm.packing import WINDOW, best_fit, cut_texts
from revshift.llm.text import mixed
from revshift.llm.tokens import tokenizer_spec
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: Windows of a shard: 8 MB at 2,048 tokens of four bytes.
SHARD_WINDOWS = 1024
#: Id that fills a window up.
PADDING_ID = 0
#: Pieces that a task gathers before it packs them. Each such group leaves one window or so partly empty.
GATHERED = 2048
#: Windows that a task hands to Spark at once.
HANDED = 256


def ordered_windows(documents: DataFrame, spec: str, key: int = 1, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """Tokenize documents, pack them into windows, and give every window its place in training.

    Each task cuts and packs the documents it reads, as ``packing`` does, so
    texts move only once, as finished windows. Returns for each window:
    ``slot`` (its place in the whole order, from 0 without gaps), ``shard`` and
    ``position`` (its place there), ``doc_ids``, ``starts`` and ``lengths`` (its
    pieces in their order: document, tokens of it before the piece, tokens of
    the piece), ``length`` (without padding) and ``tokens`` (``window`` unsigned
    little-endian 32-bit ids, padded). Each partition holds whole shards that
    follow one another; there are as many as ``spark.sql.shuffle.partitions``
    says, or fewer. ``write_shards`` makes files of them that can be read from any slot.

    A null or empty text is a piece of one token, its end. Repeated rows are
    packed as often as they occur. Without documents there are no windows.
    Documents without an id leave a null in ``doc_ids``.

    Windows are numbered through, task by task. A permutation under ``key``
    turns numbers into slots without a sort.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(spec)
    kind = documents.schema[id_column].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filled_windows(cut_texts(batches, shared.value, window), window)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    filled = texts.mapInArrow(fill, f"number long, doc_ids array<{kind}>, starts array<long>, lengths array<long>, length long, tokens binary")
    windows = saved(filled.withColumn("task", F.spark_partition_id()))
    before = F.sum("windows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = windows.groupBy("task").agg(F.count("*").alias("windows"))
    counts = saved(counts.select("task", "windows", F.coalesce(before, F.lit(0)).alias("before")))
    total = counts.agg(F.sum("windows")).first()[0] or 0

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), total, key))

    # One row for each task of the stage before, so it is always small enough to broadcast.
    placed = windows.join(F.broadcast(counts), "task").withColumn("slot", slot(F.col("before") + F.col("number")))
    # Slots are dense, so ranges of equal size need no sample of the data.
    shards = max(1, -(-total // shard_windows))
    file_shards = -(-shards // int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (placed.select("slot", F.expr(f"slot div {shard_windows}").alias("shard"), (F.col("slot") % shard_windows).alias("position"), "doc_ids", "starts", "lengths", "length", "tokens")
            .repartitionById(-(-shards // file_shards), F.expr(f"int(shard div {file_shards})")).sortWithinPartitions("slot"))


def write_shards(windows: DataFrame, folder: str) -> DataFrame:
    """Write the tokens of ``ordered_windows`` as one binary file for each shard, and return each ``shard`` with its ``path`` and ``windows``.

    Window p of a shard begins at byte p x 4 x the window's length, so a reader
    can go on from any slot. ``folder`` must be new, in a mounted folder that all
    executors share. Each task writes the shards it holds, one window after
    another. A file gets its name, ``<shard>.bin``, once it is whole, so a repeated
    task does no harm; a failed one may leave a ``.part`` file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("shard").to_pylist(), batch.column("tokens")))
        for shard, held in groupby(rows, lambda row: row[0]):
            path, part, count = f"{folder}/{shard:08d}.bin", f"{folder}/{shard:08d}.{uuid.uuid4().hex}.part", 0
            with open(part, "xb") as file:
                for _, tokens in held:
                    file.write(tokens.as_buffer())
                    count += 1
            os.replace(part, path)
            yield pa.record_batch({"shard": [shard], "path": [path], "windows": [count]})

    os.makedirs(folder)
    return saved(windows.select("shard", "tokens").mapInArrow(write, "shard long, path string, windows long"))


def filled_windows(pieces: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Pack pieces group by group, and put each window's ids together; windows are numbered from 0."""
    held, count, number = [], 0, 0
    for batch in pieces:
        held.append(batch)
        count += len(batch)
        if count >= GATHERED:
            for full in _packed(pa.Table.from_batches(held), window, number):
                number += len(full)
                yield full
            held, count = [], 0
    if count:
        yield from _packed(pa.Table.from_batches(held), window, number)


def _packed(rows: pa.Table, window: int, first: int) -> Iterator[pa.RecordBatch]:
    lengths = rows.column("length").to_numpy()
    order = np.argsort(-lengths, kind="stable")
    number, offset = map(np.array, best_fit(lengths[order].tolist(), window))
    # Pieces follow one another without gaps, so this order puts a window's ids in one run.
    within = np.lexsort((offset, number))
    order, number = order[within], number[within]
    ids, count = rows.column("ids"), int(number[-1]) + 1
    bounds = np.searchsorted(number, np.arange(count + 1))
    for low in range(0, count, HANDED):
        high = min(low + HANDED, count)
        some = order[bounds[low]:bounds[high]]
        cuts = pa.array(bounds[low:high + 1] - bounds[low], pa.int32())
        sizes = np.add.reduceat(lengths[some], cuts.to_numpy()[:-1])
        tokens = np.full((high - low, window), PADDING_ID, "<u4")
        tokens[np.arange(window) < sizes[:, None]] = np.frombuffer(b"".join(ids.take(pa.array(some)).to_pylist()), "<u4")
        lists = [pa.ListArray.from_arrays(cuts, rows.column(c).take(pa.array(some)).combine_chunks()) for c in ("id", "start", "length")]
        yield pa.record_batch({
            "number": np.arange(first + low, first + high), "doc_ids": lists[0], "starts": lists[1], "lengths": lists[2],
            "length": sizes, "tokens": pa.array([row.tobytes() for row in tokens], pa.binary())})


def permuted(numbers: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Map 0 to ``size`` - 1 onto themselves at random, each number by itself.

    A keyed Feistel network permutes the next power of four; a number that
    lands beyond ``size`` goes through it again until it is within.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(rounds):
            left, right = right, left ^ (mixed(right + np.uint64((key * rounds + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def documents_in_training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` as windows of token ids in their order of training."""
    return ordered_windows(read_table(spark, source_dir, "documents", ["doc_id", "text"]), tokenizer_spec("word_bpe_49k.json"))
