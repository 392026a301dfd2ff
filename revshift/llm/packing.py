"""Packing tokenized documents into training windows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from revshift.llm.tokens import token_parts, tokenizer_spec
from revshift.sources.tables import read_table

#: Tokens of a training window.
WINDOW = 2048
#: Id that ends every document.
END_ID = 1
#: Pieces that one task packs among themselves. Each such group leaves one window or so partly empty.
GROUP_ROWS = 4096


def cut_documents(documents: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Tokenize documents, end each with ``END_ID``, and cut it into full windows and a rest.

    Returns for each piece: the document's id, ``start`` (tokens before it),
    ``length``, ``ids`` (unsigned little-endian 32-bit numbers) and
    ``doc_tokens`` (the whole document's). A null or empty text is one piece
    that holds ``END_ID`` alone. Repeated rows give repeated pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)
    kind = documents.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, shared.value, window)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long").withColumnRenamed("id", id_column)


def cut_texts(batches: Iterator[pa.RecordBatch], spec: str, window: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the batches' ``text`` with their ``id``, as ``cut_documents`` returns them."""
    end = np.array([END_ID], "<u4").tobytes()
    for part, ids, bounds in token_parts(batches, spec):
        rows, starts, pieces, sizes = [], [], [], np.diff(bounds) + 1
        for row in range(len(part)):
            whole = ids[bounds[row]:bounds[row + 1]].astype("<u4").tobytes() + end
            for start in range(0, int(sizes[row]), window):
                rows.append(row)
                starts.append(start)
                pieces.append(whole[4 * start:4 * (start + window)])
        yield pa.record_batch({
            "id": part.column("id").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
            "length": pa.array([len(x) // 4 for x in pieces], pa.int64()), "ids": pa.array(pieces, pa.binary()), "doc_tokens": pa.array(sizes[rows], pa.int64())})


def pack_pieces(pieces: DataFrame, groups: int, id_column: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Put pieces into windows; adds ``sequence_id`` and ``offset`` to whatever columns they carry.

    Pieces are dealt in turn to ``groups`` groups, whatever they hold, and each
    group is packed by itself: the longest piece first, always into the fullest
    window that still has room. Windows are filled without gaps from offset 0.
    Columns of ``pieces`` named like the new ones are replaced.
    """
    dealt = pieces.drop("offset").withColumn("sequence_id", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))

    def pack(rows: pa.Table) -> pa.Table:
        # Equal pieces are interchangeable, so this order makes a rerun give the same windows.
        rows = rows.sort_by([("length", "descending"), (id_column, "ascending"), ("start", "ascending")])
        windows, offsets = best_fit(rows.column("length").to_pylist(), window)
        # The group fills the upper half of the number, the window's place there the lower.
        first = rows.column("sequence_id")[0].as_py() << 32
        at = rows.schema.get_field_index("sequence_id")
        return rows.set_column(at, "sequence_id", pa.array(np.array(windows) + first, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    return dealt.groupBy("sequence_id").applyInArrow(pack, StructType([*dealt.schema.fields]).add("offset", LongType()))


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window and offset of each piece, in the order given.

    A segment tree over the room left, 0 to ``window``, knows which amounts some
    open window has. It finds the least one that is enough in a few steps.
    """
    leaves = 1 << window.bit_length()
    tree, by_room = bytearray(2 * leaves), [[] for _ in range(window + 1)]
    windows, offsets, opened = [], [], 0

    def mark(room: int, there: bool) -> None:
        at = leaves + room
        tree[at] = there
        while at > 1:
            at //= 2
            if tree[at] == (now := tree[2 * at] | tree[2 * at + 1]):
                break
            tree[at] = now

    for length in lengths:
        room, number = window, opened
        found = _least_room(tree, leaves, length)
        if found is None:
            opened += 1
        else:
            room, number = found, by_room[found].pop()
            if not by_room[found]:
                mark(found, False)
        windows.append(number)
        offsets.append(window - room)
        if room > length:
            by_room[room - length].append(number)
            mark(room - length, True)
    return windows, offsets


def _least_room(tree: bytearray, leaves: int, length: int) -> int | None:
    """The smallest marked amount of at least ``length``: up to the first subtree on the right that has one, then down its left side."""
    at = leaves + length
    while not tree[at]:
        while at % 2:
            at //= 2
        if at == 0:
            return None
        at += 1
    while at < leaves:
        at = 2 * at if tree[2 * at] else 2 * at + 1
    return at - leaves


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every row of ``documents`` lies, with a checksum of its ids in their place."""
    documents = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    pieces = cut_documents(documents, tokenizer_spec("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), group_count(documents))


def group_count(documents: DataFrame, text_column: str = "text", window: int = WINDOW) -> int:
    """Groups of about ``GROUP_ROWS`` pieces: a text has one piece, and one more for each window that its bytes could fill."""
    pieces = documents.agg(F.sum(1 + F.coalesce(F.octet_length(text_column), F.lit(0)) / window)).first()[0] or 0
    return int(pieces // GROUP_ROWS) + 1
