"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.llm.text import BLOCK, mixed, parts, text_bytes
from revshift.sources.tables import read_table

#: N-grams of one to three characters are hashed into so many buckets.
BUCKETS = 1 << 14
ORDERS = 3
#: Prediction for texts without a letter.
UNKNOWN = "und"


class LanguageModel:
    """Log-probabilities of buckets by language, for scoring whole columns of text.

    Its size is languages x ``BUCKETS`` numbers, whatever the corpus holds.
    """

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        self.weights = np.log((counts + 1) / (counts + 1).sum(axis=1, keepdims=True)).astype(np.float32) if languages else counts
        self.prior = np.log(documents / documents.sum()) if languages else documents

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Most probable language of each text, and its probability. Without a letter: ``und`` and 0."""
        letters, grams, owner = np.zeros(len(texts), bool), np.zeros(len(texts)), np.zeros((len(self.languages), len(texts)))
        for rows, has_letter, buckets in _buckets(texts):
            np.logical_or.at(letters, rows[has_letter], True)
            grams += np.bincount(rows, minlength=len(texts))
            for scores, weights in zip(owner, self.weights):
                scores += np.bincount(rows, weights[buckets], minlength=len(texts))
        if not self.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        scores = owner + self.prior[:, None]
        best = scores.argmax(axis=0)
        chance = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(best, letters)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(letters, chance, 0.0))], ["lang", "score"])


def train(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled documents; rows without text or language are left out.

    Tasks count by themselves. What reaches the driver is one number for each
    language and bucket.
    """
    rows = documents.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).dropna()
    found = (rows.mapInArrow(_count, "lang string, bucket int, times long").groupBy("lang", "bucket").agg(F.sum("times").alias("times"))).toPandas()
    languages = sorted(found.lang.unique())
    counts, documents_of = np.zeros((len(languages), BUCKETS)), np.zeros(len(languages))
    at = np.searchsorted(languages, found.lang) if languages else np.zeros(0, int)
    whole = (found.bucket < 0).to_numpy()
    documents_of[at[whole]] = found.times[whole]
    counts[at[~whole], found.bucket[~whole]] = found.times[~whole]
    return LanguageModel(languages, counts, documents_of)


def with_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's probability) to every row.

    Columns of the same name are replaced. A text that is null or has no letter
    gets ``und`` and 0, as every text does if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        column = pa.record_batch({"text": texts})
        return pa.concat_arrays([shared.value.predict(part.column("text")) for part in parts(column, "text")]) if len(texts) else shared.value.predict(texts)

    # Not deterministic only in name, so that Spark doesn't run it again for a filter on its result.
    found = documents.withColumn("lang_pred", predict.asNondeterministic()(F.col(text_column)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id, and those without one."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the labelled rows not held out."""
    documents = read_table(spark, source_dir, "documents", ["doc_id", "text", "lang"])
    model = train(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams by language and bucket over all batches; bucket -1 counts the documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in parts(batch, "text"):
            names, codes = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
            for rows, _, buckets in _buckets(part.column("text")):
                found = np.bincount(codes[rows] * BUCKETS + buckets, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, more in zip(names, found):
                    counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))[:-1] += more
            for name, more in zip(names, np.bincount(codes)):
                counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))[-1] += more
    for name, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.record_batch({"lang": pa.array([name] * len(at), pa.string()), "bucket": pa.array(np.where(at == BUCKETS, -1, at), pa.int32()), "times": pa.array(found[at])})


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            out[i] = ord(low) if len(low := c.lower()) == 1 else i
    return out


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, whether it starts with a letter, and bucket of every n-gram that has a letter, block by block."""
    data, bounds = text_bytes(texts)
    begins = (data & 0xC0) != 0x80
    at = 0
    while at < len(data):
        stop = min(len(data), at + BLOCK)
        while stop < len(data) and not begins[stop]:
            stop += 1
        points = _folded()[np.frombuffer(data[at:stop].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        row = np.searchsorted(bounds, np.flatnonzero(begins[at:stop]) + at, "right") - 1
        mix = np.zeros(len(points), np.uint64)
        for order in range(ORDERS):
            size = len(points) - order
            if size <= 0:
                break
            mix = mixed(mix[:size] + points[order:].astype(np.uint64) + np.uint64(1))
            use = (row[:size] == row[order:]) & ((points[:size] != 32) | (points[order:] != 32))
            yield row[:size][use], points[:size][use] != 32, (mix[use] % np.uint64(BUCKETS)).astype(np.int64)
        at = stop
