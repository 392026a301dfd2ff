"""Near-duplicate texts by fast similarity sketches, banding and an exact check."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from revshift.llm.text import mixed, parts, text_bytes, word_hashes, word_spans
from revshift.operators.components import connected_components
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: 32 bands of 5 coordinates: a pair at similarity 0.8 misses every band three times in a million.
BANDS, WIDTH = 32, 5
#: Rows of one band that are compared in one task. Larger bands are compared in blocks of this size.
BLOCK_ROWS = 2000

_EMPTY = np.uint64(2**64 - 1)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` or more of their union.

    Words end at ASCII white space, and A-Z count as a-z. A text's set holds its
    distinct runs of ``words`` words; a shorter text counts as one run.

    Returns for each input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether the
    row is that one). Empty, blank and null texts link with nothing and are
    kept. Rows that share an id count as one document. A row without an id
    follows the texts it is linked to; it is kept, with a null component, only
    if none of those has an id.

    1. Each text gets a sketch of 160 coordinates. Texts with equal sets are one
       text from here on, whatever their number.
    2. Texts that agree in a band of coordinates are candidates. Each is compared
       with one text of its band on the full sets; agreeing pairs are links.
    3. Where a band still holds texts of several components, those outside the
       main one are compared with all others of the band, in blocks of bounded
       size, so no link is lost to the choice in step 2. Only links leave a block.
    """
    spark = documents.sparkSession
    id_field = documents.schema[id_column]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = id_field.dataType.simpleString()

    sketched = saved(texts.mapInArrow(_sketcher(words), f"id {id_type}, n long, set_id binary, bands array<long>"))
    alike = saved(sketched.where("set_id is not null and id is not null").groupBy("set_id")
                  .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.min_by("bands", "id").alias("bands")))
    in_bands = alike.select("id", "n", F.explode("bands").alias("band"))
    shared = (in_bands.groupBy("band").agg(F.min(F.struct("id", "n")).alias("head"), F.count("*").alias("rows"))
              .where("rows > 1").drop("rows"))
    members = saved(in_bands.join(shared, "band"))

    heads = members.where("id != head.id").select(F.col("head.id").alias("a"), F.col("head.n").alias("an"), F.col("id").alias("b"), F.col("n").alias("bn"))
    heads = saved(heads.where(F.least("an", "bn") * 100 >= F.greatest("an", "bn") * percent).select("a", "b").distinct())
    wanted = members.select("id").distinct()
    sets = saved(_only(texts, wanted).mapInArrow(_set_maker(words), f"id {id_type}, items binary, short binary").dropDuplicates(["id"]))
    links = saved(_confirmed(heads, sets, percent))

    component = connected_components(links, "a", "b")
    rest = saved(_left_over(members, component, sets, percent, id_type))
    links = links.union(_confirmed(rest, sets, percent))
    component = connected_components(links, "a", "b")

    rows = (sketched.drop("bands").join(alike.select("set_id", F.col("id").alias("first_id")), "set_id", "left")
            .join(component, F.col("first_id") == F.col("node"), "left")
            .select("id", "n", F.when(F.col("n") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("component")))
    return rows.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                       F.coalesce(F.col("id") == F.col("component"), F.col("component").isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` by pairs of words."""
    return near_duplicates(read_table(spark, source_dir, "documents", ["doc_id", "text"]), words=2)


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of ``ids``. The ids are stored, so Spark knows their size when it plans the join."""
    return texts.join(saved(ids), "id", "left_semi")


def _left_over(members: DataFrame, component: DataFrame, sets: DataFrame, percent: int, id_type: str) -> DataFrame:
    """Likely links between components that meet in a band, beyond those to the band's first text."""
    placed = (members.join(component, F.col("id") == F.col("node"), "left")
              .select("band", "id", "n", F.coalesce("component", "id").alias("component"), F.col("head.id").alias("head")))
    main = F.max(F.when(F.col("id") == F.col("head"), F.col("component")))
    split = (placed.groupBy("band").agg(main.alias("main"), F.count("*").alias("rows"), F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo != hi").drop("lo", "hi"))
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    spot = F.xxhash64("id")
    rows = (placed.drop("head").join(split, "band")
            .withColumn("across", F.pmod(spot, blocks).cast("int")).withColumn("outside", F.col("component") != F.col("main"))
            .withColumn("cells", F.array_union(
                F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(i.alias("i"), F.col("across").alias("j"))),
                F.when(F.col("outside"), F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.col("across").alias("i"), j.alias("j"))))
                .otherwise(F.array().cast("array<struct<i:int,j:int>>")))))
    rows = (rows.select("band", "id", "n", "component", "outside", "across", F.explode("cells").alias("cell"))
            .select("band", "cell", "id", "n", "component",
                    (F.col("outside") & (F.col("cell.i") == F.col("across"))).alias("asks"), (F.col("cell.j") == F.col("across")).alias("answers")))
    return (rows.join(sets.select("id", "short"), "id").groupBy("band", "cell")
            .applyInArrow(_comparer(percent), f"a {id_type}, b {id_type}").distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    with_sets = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b").select("a", "b", "x", "y"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_sets.mapInArrow(check, StructType([StructField(c, with_sets.schema[c].dataType) for c in ("a", "b")]))


def _comparer(percent: int):
    """Compare the rows that ask with those that answer; return pairs that link different components."""

    def compare(_, rows):
        ids, sizes = rows.column("id").to_pylist(), np.array(rows.column("n"), np.int64)
        group = dict(zip(ids, rows.column("component").to_pylist()))
        asks, answers = (np.flatnonzero(np.array(rows.column(c), bool)) for c in ("asks", "answers"))
        both = _overlaps([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("short").combine_chunks()], asks, answers)
        union = sizes[asks][:, None] + sizes[answers][None, :] - both
        # The short hashes may miscount by one: such pairs are passed on, and don't stand in for others.
        likely, sure = 100 * (both + 1) >= percent * (union - 1), 100 * (both - 1) >= percent * (union + 1)
        root: dict = {}

        def find(x):
            while x in root:
                x = root[x]
            return x

        found = []
        for i, j in zip(*np.nonzero(likely)):
            a, b = ids[asks[i]], ids[answers[j]]
            x, y = find(group[a]), find(group[b])
            if x != y:
                found.append((min(a, b), max(a, b)))
                if sure[i, j]:
                    root[x] = y
        kind = rows.schema.field("id").type
        return pa.table({"a": pa.array([x for x, _ in found], kind), "b": pa.array([y for _, y in found], kind)})

    return compare


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of the left sets with the right ones, counted by matrix products."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    again = times[item] > 1
    number = np.cumsum(times > 1) - 1
    owner, item = owner[again], number[item[again]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    out = np.zeros((len(left), len(right)), np.float64)
    for at in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        lo, hi = np.searchsorted(item, [at, at + width])
        grid = np.zeros((len(sets), width), np.float32)
        grid[owner[lo:hi], item[lo:hi] - at] = 1
        out += grid[left] @ grid[right].T
    return out.astype(np.int64)


def _shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each row's distinct runs of words as sorted 64-bit hashes."""
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds)
    hashes = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    last = np.repeat(first[1:], np.diff(first))
    total, at = np.zeros(len(hashes), np.uint64), np.arange(len(hashes))
    for j in range(words):
        there = at + j < last
        total[there] += mixed(hashes[at[there] + j] + np.uint64(j * 0x632BE59BD9B4E019 % 2**64))
    runs = mixed(total)
    return [np.unique(runs[lo:max(lo + 1, hi - words + 1)]) if hi > lo else runs[:0] for lo, hi in zip(first[:-1], first[1:])]


def _sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set, by fast similarity sketching.

    In each turn every item falls into a coordinate by its hash and leaves a
    value there; earlier turns win, then smaller values. After ``size`` turns
    the items visit the coordinates one by one, so each is filled by the end.
    Sets that are full take no part in later turns. An empty set stays empty.
    """
    out = np.full(len(sets) * size, _EMPTY)
    row, items = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * size):
        if not len(items):
            break
        x = mixed(items + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        spot = ((x >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(out, row * size + spot, np.uint64(turn << 40) | (x & np.uint64(2**40 - 1)))
        open_rows = (out.reshape(-1, size) == _EMPTY).any(axis=1)
        row, items = row[open_rows[row]], items[open_rows[row]]
    return out.reshape(-1, size)


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = _shingle_sets(part.column("text"), words)
                values = _sketches(sets, BANDS * WIDTH).reshape(-1, BANDS, WIDTH)
                keys = np.zeros(values.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for j in range(WIDTH):
                    keys = mixed(keys + values[:, :, j])
                yield pa.record_batch({
                    "id": part.column("id"), "n": pa.array([len(x) for x in sets], pa.int64()),
                    "set_id": pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
                })

    return sketch


def _set_maker(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = _shingle_sets(part.column("text"), words)
                yield pa.record_batch({
                    "id": part.column("id"), "items": pa.array([x.tobytes() for x in sets], pa.binary()),
                    "short": pa.array([np.unique((x >> np.uint64(32)).astype(np.uint32)).tobytes() for x in sets], pa.binary()),
                })

    return make
