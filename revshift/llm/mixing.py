"""Mixing sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: A source's target weight is its size to this power: 1 leaves shares as they are, 0 makes them equal.
EVENNESS = 0.5


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", total: float = 1.0, seed: int = 1) -> DataFrame:
    """Repeat documents so that each source's share of the text meets its target weight, in random order.

    ``weights`` gives targets by source, in any unit; sources that it leaves out
    get none. By default a source weighs its characters to the power of
    ``EVENNESS``. The result holds about ``total`` times the input's characters.

    A source's target over its size is its mean repetition. Each document's own
    number of copies comes from inverting the Poisson distribution with that
    mean at a hash of seed, id and text, so a rerun gives the same rows. Returns
    the input's columns and ``copy`` (from 1; a column of that name is
    replaced). The rows of each file, and of all files, are in the order of a
    hash.

    Documents without a source form a source of their own. Null and empty texts
    have no size but are repeated like their source's others; a source of such
    texts alone stays as it is. Repeated rows get equal numbers of copies.
    """
    source, length = F.col(source_column), F.coalesce(F.length(text_column), F.lit(0))
    sizes = documents.groupBy(source.alias("mix_source")).agg(F.sum(length).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(EVENNESS)))
    else:
        given = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "given string, weight double")
        sizes = sizes.join(given, F.col("mix_source").cast("string").eqNullSafe(F.col("given")), "left").fillna(0.0, ["weight"]).drop("given")
    sizes = saved(sizes)
    size, weight = sizes.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    mean = F.when(F.col("size") > 0, F.col("weight") / (weight or 1) * (size or 0) * total / F.col("size")).otherwise(1.0)
    kind = documents.schema[source_column].dataType.simpleString()
    kind = documents.schema[source_column].dataType.simpleString()
    chances = saved(sizes.select("mix_source", mean.alias("mean")).mapInArrow(_chances, f"mix_source {kind}, copy int, chance double"))

    def number(*more: str) -> Column:
        return F.xxhash64(F.lit(seed), documents[id_column], documents[text_column], *more)

    # One row for each copy: the second if the draw is beyond the chance of at most one, and so on.
    draw = F.shiftrightunsigned(number(), 11) / F.lit(float(2**53))
    mixed = documents.join(chances, documents[source_column].eqNullSafe(chances.mix_source) & (draw >= chances.chance))
    mixed = mixed.select(*[documents[c] for c in documents.columns if c != "copy"], chances["copy"])
    order = F.xxhash64(F.lit(-seed), id_column, text_column, "copy")
    return mixed.repartition(order).sortWithinPartitions(order)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents`` with small sources repeated and large ones thinned out."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def poisson_chances(mean: float) -> np.ndarray:
    """Chances of at most 0, 1, 2 ... events, as far as a double tells them from 1."""
    if mean <= 0:
        return np.zeros(0)
    events = np.arange(int(mean + 12 * math.sqrt(mean)) + 30)
    logs = events * math.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(events[1:]))])
    sums = np.cumsum(np.exp(logs))
    return sums[sums < 1 - 2**-53]


def _chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source, and each number of copies with a chance above 0: the chance of fewer."""
    for batch in batches:
        for row, mean in enumerate(batch.column("mean").to_pylist()):
            chances = poisson_chances(mean)
            yield pa.record_batch({"mix_source": batch.column("mix_source").take(pa.array([row] * len(chances), pa.int64())),
                                   "copy": pa.array(np.arange(1, len(chances) + 1), pa.int32()), "chance": pa.array(chances)})
