"""Probability of texts under a unigram model over subword pieces, summed over all ways to cut them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revshift.llm.corpus_values import with_values
from revshift.llm.text import mixed, parts
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: Stands for the end of a text among its words. Words are never empty.
END = ""
#: Characters whose pieces are looked up at once.
CELLS = 1 << 16
#: Marks the start of a word in the vocabulary's pieces.
_START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model's file, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceLattice:
    """Log-probabilities of words whose pieces have given weights.

    ``pieces`` maps a piece to its log10 probability. A character may also be
    written by the pieces of its bytes (``byte_weights``), so that every word has
    at least one way.
    """

    def __init__(self, pieces: dict[str, float], byte_weights: np.ndarray):
        self.longest = max(map(len, pieces), default=1)
        keys, weights = [np.zeros(1, np.uint64)], [-np.inf]
        for length in {len(p) for p in pieces}:
            same = [p for p in pieces if len(p) == length]
            keys.append(_hashes(_characters(same, length), length)[-1][:, 0])
            weights += [pieces[p] for p in same]
        order = np.argsort(np.concatenate(keys))
        self.keys, self.weights = np.concatenate(keys)[order], np.array(weights)[order] * np.log(10)
        # Most runs of characters are no piece. A small table tells so at once.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True
        self.byte_weights = byte_weights * np.log(10)

    def log10(self, words: list[str]) -> np.ndarray:
        """For each word, the log10 of the summed probabilities of all its segmentations."""
        out, order = np.empty(len(words)), np.argsort([len(w) for w in words], kind="stable")
        at = 0
        while at < len(order):
            stop = at + 1
            while stop < len(order) and (stop + 1 - at) * (len(words[order[stop]]) + 1) <= CELLS and len(words[order[stop]]) <= 2 * len(words[order[at]]) + 4:
                stop += 1
            out[order[at:stop]] = self._forward([_START + words[i] for i in order[at:stop]])
            at = stop
        return out / np.log(10)

    def _forward(self, words: list[str]) -> np.ndarray:
        """Forward recursion over the characters of all words at once; reached[:, i] is the log-probability of the first i."""
        lengths = np.array([len(w) for w in words])
        size = int(lengths.max())
        points = _characters(words, size)
        longest = min(self.longest, size)
        # The first columns stand for places before the word, which no way leads from.
        reached = np.full((len(words), longest + size), -np.inf)
        reached[:, longest - 1] = 0
        width = max(1, CELLS // len(words))
        for left in range(0, size, width):
            before = max(0, left - longest + 1)
            for i, step in enumerate(self._steps(points[:, before:left + width], longest)[left - before:]):
                # Column j is left by a piece of longest - j characters.
                ways = reached[:, left + i:left + i + longest] + step
                best = ways.max(axis=1)
                reached[:, left + i + longest] = best + np.log(np.exp(ways - best[:, None]).sum(axis=1))
        return reached[np.arange(len(words)), longest - 1 + lengths]

    def _steps(self, points: np.ndarray, longest: int) -> np.ndarray:
        """Weights of the pieces that end at each character, by character, word and length; the longest come first."""
        out = np.full((points.shape[1], points.shape[0], longest), -np.inf)
        for length, hashes in enumerate(_hashes(points, longest), 1):
            row, column = np.nonzero(self.seen[hashes >> np.uint64(44)])
            found = hashes[row, column]
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            same = self.keys[at] == found
            out[column[same] + length - 1, row[same], longest - length] = self.weights[at[same]]
        out[:, :, -1] = np.logaddexp(out[:, :, -1], self._by_bytes(points).T)
        return out

    def _by_bytes(self, points: np.ndarray) -> np.ndarray:
        """Weight of each character written as its UTF-8 bytes."""
        c, w = points, self.byte_weights
        tail = w[0x80 | (c & 0x3F)]
        two = w[0xC0 | (c >> 6) & 0x1F] + tail
        three = w[0xE0 | (c >> 12) & 0x0F] + w[0x80 | (c >> 6) & 0x3F] + tail
        four = w[0xF0 | (c >> 18) & 0x07] + w[0x80 | (c >> 12) & 0x3F] + w[0x80 | (c >> 6) & 0x3F] + tail
        return np.select([c < 0x80, c < 0x800, c < 0x10000], [w[c & 0x7F], two, three], four)


def _characters(words: list[str], size: int) -> np.ndarray:
    """Code points of all words, one row for each, filled up with zeros."""
    return np.frombuffer("".join(w.ljust(size, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), size)


def _hashes(points: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all runs of 1 to ``longest`` characters, by the run's first character."""
    values = mixed(points.astype(np.uint64) + np.uint64(1))
    out = [mixed(values)]
    runs = values
    for length in range(2, min(longest, points.shape[1]) + 1):
        runs = runs[:, :-1] * _FACTOR + values[:, length - 1:]
        out.append(mixed(runs))
    return out


def words_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The distinct words of each row with A-Z as a-z, and ``END``: ``row``, the id, ``word`` and ``times``.

    Words end at ASCII white space. Null, empty and blank texts have ``END`` alone.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                lists = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text").fill_null("")))
                rows, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
                some = pc.not_equal(words, "")
                rows = np.concatenate([rows.filter(some).to_numpy(), np.arange(len(part))])
                words = pa.concat_arrays([words.filter(some), pa.array([END] * len(part), words.type)]).dictionary_encode()
                pairs, times = np.unique(rows * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
                rows, words = pairs // len(words.dictionary), words.dictionary.take(pa.array(pairs % len(words.dictionary)))
                for at in range(0, len(rows), CELLS):
                    few = pa.array(rows[at:at + CELLS])
                    yield pa.record_batch({"row": part.column("row").take(few), "id": part.column("id").take(few),
                                           "word": words.slice(at, CELLS), "times": pa.array(times[at:at + CELLS])})

    return texts.mapInArrow(count, f"row long, id {kind}, word string, times long").withColumnRenamed("id", id_column)


def learned_lattice(vocabulary: DataFrame, model: bytes) -> PieceLattice:
    """Weigh the pieces of an existing vocabulary by how often they occur in ``vocabulary`` (``word``, ``seen``).

    Tasks cut the words as the vocabulary's own tokenizer does. What reaches the
    driver is one number for each piece of the vocabulary. Each piece, and the
    end of a text, counts as seen half a time more.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        times = np.zeros(tokenizer.get_piece_size())
        for batch in batches:
            ids = tokenizer.encode(batch.column("word").to_pylist(), num_threads=1)
            weights = np.repeat(batch.column("seen").to_numpy(), [len(x) for x in ids])
            times += np.bincount(np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64), weights, len(times))
        at = np.flatnonzero(times)
        yield pa.record_batch({"piece": pa.array(at), "times": pa.array(times[at].astype(np.int64))})

    words = vocabulary.where((F.col("seen") > 0) & (F.col("word") != END)).select("word", "seen")
    found = words.mapInArrow(count, "piece long, times long").groupBy("piece").agg(F.sum("times").alias("times")).toPandas()
    ends = vocabulary.where(F.col("word") == END).agg(F.sum("seen")).first()[0] or 0
    tokenizer = _tokenizer(model)
    usable = [i for i in range(tokenizer.get_piece_size()) if not (tokenizer.is_control(i) or tokenizer.is_unknown(i))]
    times = np.zeros(tokenizer.get_piece_size())
    times[found.piece.to_numpy(np.int64)] = found.times
    total = times.sum() + ends + 0.5 * (len(usable) + 1)
    weights = np.log10((times + 0.5) / total)
    lattice = PieceLattice({tokenizer.id_to_piece(i): weights[i] for i in usable if not tokenizer.is_byte(i)},
                           weights[[tokenizer.piece_to_id(f"<0x{b:02X}>") for b in range(256)]])
    lattice.end = float(np.log10((ends + 0.5) / total))
    return lattice


@lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def text_probabilities(documents: DataFrame, held_out: Column, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text, by a model learned from the rows that are not ``held_out``.

    Every distinct word of the corpus is scored once, by all the ways to write it
    with the vocabulary's pieces. A text's ``score`` is the sum over its words
    and its end. ``base_score`` is the same with whole words in place of pieces.

    Returns one row for each input row: the id, ``held_out``, ``n_tokens`` (words
    and the end), ``n_known`` (those seen in learning), ``train_tokens`` (all that
    was learned from), ``base_score`` and ``score``. A null text counts as empty,
    which has its end alone. Repeated rows are counted and returned each time.
    """
    # Where a condition is null, the row is kept from learning.
    rows = documents.select(F.struct(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(True)).alias("out")).alias("key"), F.col(text_column).alias("text"))
    words = saved(words_of(rows, "key"))
    counted = words.groupBy("word").agg(F.sum(F.when(~F.col("key.out"), F.col("times")).otherwise(0)).alias("seen"), F.sum("times").alias("all"))
    counted = saved(counted)
    lattice = learned_lattice(counted, model)
    shared = documents.sparkSession.sparkContext.broadcast(lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.log10(batch.column("word").to_pylist())
            yield batch.append_column("score", pa.array(np.where(pc.equal(batch.column("word"), END).to_numpy(False), shared.value.end, found)))

    values = saved(counted.mapInArrow(score, "word string, seen long, all long, score double"))
    total, distinct = counted.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    base = F.log10((F.col("seen") + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    return (with_values(words, values, "word", "all").groupBy("row", "key")
            .agg(F.sum("times").alias("n_tokens"), F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("times") * base).alias("base_score"), F.sum(F.col("times") * F.col("score")).alias("score"))
            .select(F.col("key.id").alias(id_column), F.col("key.out").alias("held_out"), "n_tokens", "n_known",
                    F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def document_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every row of ``documents``; a fifth of them, by a checksum of the id, is kept from learning."""
    documents = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return text_probabilities(documents, held_out, vocabulary_file("piece_bpe_32k.model"))
