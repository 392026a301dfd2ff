"""Phrases whose words occur together more often than by chance, found by dynamic itemset counting."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revshift.llm.corpus_values import with_values
from revshift.llm.text import LOWER, mixed, parts, text_bytes, word_hashes, word_spans
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: Shards of the texts, scanned in turn. New phrases start with the next shard, not the next pass.
SHARDS = 3
#: Phrases are hashed into so many spots to tell whether one has reached the threshold.
SPOTS = 1 << 24
#: Bytes of text whose phrases are counted at once.
PART = 8 << 20
#: Phrases listed for each group.
LISTED = 2000

_NEVER = 255
#: Stands between group and phrase where both are one key. No phrase holds it.
_GAP = "\t "
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~(_BREAK | np.isin(np.arange(256), [0x20, 0x09]))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def phrase_counts(texts: DataFrame, least: int = 10, longest: int = 3, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Count all phrases of up to ``longest`` words that occur ``least`` times or more in a group.

    ``texts`` has the columns ``group`` (a string, not null) and ``text``. A-Z
    count as a-z. Phrases don't cross marks or line ends. Null and blank texts
    have no words.

    Shards are scanned one after another, over and over. Words are counted from
    the first scan on. A longer phrase is counted as soon as both phrases that it
    has one word more than have reached the threshold, and then for one full
    cycle, so it meets every shard once. A phrase with ``least`` occurrences has
    its share of them in one shard at least; that is when it counts as having
    reached the threshold. Whether it has is kept by hash, so a few phrases are
    counted in vain, but none is missed.

    Returns the phrases (``group``, ``phrase``, ``size``, ``times``), and for each
    group ``n``, the occurrences of all its words.
    """
    spark, share = texts.sparkSession, -(-least // shards)
    rows = saved(texts.select("group", "text", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")), "shard")
    since, step, last, scans = np.full(SPOTS, _NEVER, np.uint8), 0, -1, []
    while step <= last + shards:
        known = spark.sparkContext.broadcast(since)
        scan = _scan(rows.where(F.col("shard") == step % shards), known, step, shards, longest)
        # The scan is stored, so nothing needs the old table again.
        known.destroy()
        scans.append(scan)
        for size, reached in _reached(scan, share):
            new = reached & (since == _NEVER)
            since[new] = step
            last = step if size < longest and new.any() else last
        step += 1
    counted = reduce(DataFrame.unionByName, scans)
    # 64 spots to a number, SPOTS / 64 numbers at most.
    bits = np.packbits(since != _NEVER, bitorder="little").view(np.int64)
    block = np.flatnonzero(bits)
    blocks = F.broadcast(spark.createDataFrame(pa.table({"block": block.astype(np.int32), "bits": bits[block]}), "block int, bits long"))
    reached = (counted.withColumn("block", F.shiftright("spot", 6)).join(blocks, "block")
               .where(F.expr("shiftrightunsigned(bits, spot & 63) & 1") == 1))
    phrase = F.substring_index("key", _GAP, -1)
    group = F.expr(f"left(key, length(key) - length(substring_index(key, '{_GAP}', -1)) - {len(_GAP)})")
    phrases = reached.groupBy("key", "size").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    words = counted.where("size = 1").select(group.alias("group"), "times")
    return saved(phrases.select(group.alias("group"), phrase.alias("phrase"), "size", "times")), saved(words.groupBy("group").agg(F.sum("times").alias("n")))


def _scan(rows: DataFrame, since, step: int, shards: int, longest: int) -> DataFrame:
    """Count the phrases of one shard that are being counted at this step."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART):
                yield from _counts(part, since.value, step, shards, longest)

    found = rows.select("group", "text").mapInArrow(count, "key string, size int, spot int, times long")
    return saved(found.groupBy("key", "size", "spot").agg(F.sum("times").alias("times")))


def _counts(part: pa.RecordBatch, since: np.ndarray, step: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    data, bounds = text_bytes(part.column("text"))
    data = LOWER[data]
    starts, ends = word_spans(data, bounds, _WORD)
    if not len(starts):
        return
    row = np.searchsorted(bounds, starts, "right") - 1
    groups = part.column("group").dictionary_encode()
    group, groups = groups.indices.to_numpy().astype(np.int64)[row], groups.dictionary
    heads = pc.binary_join_element_wise(groups.cast(pa.large_string()), pa.scalar(_GAP[:-1], pa.large_string()), pa.scalar("", pa.large_string()))
    piece = np.cumsum(_BREAK[data])[starts]
    joined = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])

    token = word_hashes(data, starts, ends)
    letters, letters_from = text_bytes(groups)
    runs = mixed(token + word_hashes(letters, letters_from[:-1], letters_from[1:])[group] * _FACTOR)
    # For the run of words from each place on: whether it lies in one piece, and at which step it may be counted from.
    whole, start, found = np.ones(len(starts), bool), np.full(len(starts), -1, np.int16), []
    for size in range(1, longest + 1):
        if size > 1:
            reached = np.where(whole, since[_spots(runs)], _NEVER).astype(np.int16)
            whole = np.append(joined & whole[1:], False)
            start = np.maximum(reached, np.append(reached[1:], _NEVER))
            runs = mixed(runs * _FACTOR + np.roll(token, 1 - size))
        found.append((size, np.flatnonzero(whole & (start < step) & (step <= start + shards)), _spots(runs).astype(np.int32)))

    code, words = _numbered(data, starts, ends, found)
    for size, counted, spots in found:
        ids = group[counted]
        for i in range(size):
            if len(ids) and ids.max() >= 2**62 // len(words):
                ids = np.unique(ids, return_inverse=True)[1]
            ids = ids * len(words) + code[counted + i]
        _, first, times = np.unique(ids, return_index=True, return_counts=True)
        first = counted[first]
        for lo in range(0, len(first), 1 << 16):
            few = first[lo:lo + (1 << 16)]
            key = pc.binary_join_element_wise(heads.take(pa.array(group[few])), *(words.take(pa.array(code[few + i])) for i in range(size)), pa.scalar(" ", words.type))
            yield pa.record_batch({"key": key.cast(pa.string()), "size": pa.array(np.full(len(few), size, np.int32)),
                                   "spot": pa.array(spots[few]), "times": pa.array(times[lo:lo + (1 << 16)])})


def _numbered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, found: list) -> tuple[np.ndarray, pa.Array]:
    """The words of the runs that are counted, and each one's number by place. Late scans count few."""
    used = np.zeros(len(starts), bool)
    for size, counted, _ in found:
        for i in range(size):
            used[counted + i] = True
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[used]] += 1
    edges[ends[used]] -= 1
    letters = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum((ends - starts)[used])])
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    code = np.zeros(len(starts), np.int64)
    code[used] = words.indices.to_numpy()
    return code, words.dictionary


def _spots(runs: np.ndarray) -> np.ndarray:
    return (runs % np.uint64(SPOTS)).astype(np.int64)


def _reached(scan: DataFrame, share: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the spots of the phrases that have ``share`` occurrences in this scan, as truth values."""
    place = F.col("spot") + 1
    found = (scan.where(F.col("times") >= share).groupBy("size", F.bitmap_bucket_number(place).alias("block"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).orderBy("size").collect())
    for size in sorted({r["size"] for r in found}):
        out = np.zeros(SPOTS, bool)
        for r in found:
            if r["size"] == size:
                bits = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little").astype(bool)
                at = (r["block"] - 1) * len(bits)
                out[at:at + len(bits)] |= bits[:SPOTS - at]
        yield size, out


def collocations(documents: DataFrame, group_column: str = "lang", text_column: str = "text", least: int = 10, listed: int = LISTED) -> DataFrame:
    """The phrases of two or three words that belong together most, for each group.

    Cut in two, a phrase has the score a² / (l·r) in millionths, rounded down: a
    counts the phrase, l and r its parts. The cut with the lowest score counts,
    and of equal ones the first. Phrases that mostly occur within one longer
    phrase (half of the time or more) are left out.

    Returns for each group its ``listed`` best phrases: the group, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (the group's words) and ``score``. Ties
    go to the more frequent phrase, then in byte order. A null group counts as
    ``und``. Repeated rows count each time.
    """
    texts = documents.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"), F.col(text_column).alias("text"))
    phrases, totals = phrase_counts(texts, least)
    keyed = phrases.select(F.concat("group", F.lit(_GAP), "phrase").alias("key"), F.col("times"))
    longer = phrases.where("size > 1")
    words = F.split("phrase", " ", -1)

    def piece(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    cuts = longer.select("group", "phrase", "size", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("group", "phrase", "a", "k", F.concat("group", F.lit(_GAP), piece(F.lit(1), F.col("k"))).alias("left"),
                       F.concat("group", F.lit(_GAP), piece(F.col("k") + 1, F.col("size") - F.col("k"))).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = saved(with_values(cuts, keyed.select(F.col("key").alias(side), F.col("times").alias(name)), side, name).drop(side))
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    # Products of counts may pass 64 bits; the quotient never does.
    cuts = cuts.withColumn("whole", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")).withColumn("parts", l * r)
    scored = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(F.expr("whole div parts").alias("score"), "k", "l", "r")).alias("cut"))

    inner = longer.where("size > 2").select("group", "times", F.explode(F.array(piece(F.lit(1), F.col("size") - 1), piece(F.lit(2), F.col("size") - 1))).alias("phrase"))
    inner = inner.groupBy("group", "phrase").agg(F.max("times").alias("longest"))
    kept = scored.join(inner, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < 50 * F.col("a"), F.lit(True)))
    kept = kept.select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A group may have most of the phrases: first the best of each part, then those of all.
    kept = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))).where(F.col("rank") <= listed)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long")).where(F.col("rank") <= listed)
    return (kept.join(totals, "group").select(F.col("group").alias(group_column), "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language of ``documents``."""
    return collocations(read_table(spark, source_dir, "documents", ["text", "lang"]))
