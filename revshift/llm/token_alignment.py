"""Which tokens of two tokenizers cover the same text, and how often they meet in the whole corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revshift.llm.corpus_values import with_values
from revshift.llm.text import WORD_BYTES, parts, text_bytes
from revshift.llm.text_probability import vocabulary_file
from revshift.llm.tokens import PieceEncoder, after_wide_blank, tokenizer_spec
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class TokenAligner:
    """Aligns the tokens of a byte-level tokenizer (A) with those of a sentencepiece model (B)."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = PieceEncoder(spec), SentencePieceProcessor(model_proto=model)
        self.a.tokenizer.encode_special_tokens = True
        letters = _byte_letters()
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=True)
        entries = {i: bytes(letters.get(c, 63) for c in token) for token, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.tokens = (pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary()),
                       pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary()))
        self.sizes = tuple(pc.binary_length(t).to_numpy() for t in self.tokens)
        # Ids as text with the sign that follows them: A before A, A before B, B before B, B at a group's end.
        self.names = pa.array([f"{i}{sign}" for tokens, signs in zip(self.tokens, (",|", ",;")) for sign in signs for i in range(len(tokens))], pa.large_string())
        #: Whether B has no token that goes on after a blank, so that words can be encoded one by one.
        self.by_words = not any("▁" in p.lstrip("▁") for p in pieces)

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """A blank and each text, cut before single blanks between words; and where each text's pieces begin."""
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        data, bounds = text_bytes(pc.binary_join_element_wise(blank, texts.cast(blank.type), nothing))
        cut = np.zeros(len(data) + 1, bool)
        if self.by_words:
            word = WORD_BYTES[data]
            at = np.flatnonzero(word[:-2] & (data[1:-1] == 0x20) & word[2:]) + 1
            cut[at[~after_wide_blank(data, at)]] = True
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(starts, bounds)

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text, and the row, pair and number of its distinct links. Texts are not null."""
        pieces, first = self.pieces(texts)
        pieces = pieces.dictionary_encode()
        piece, distinct = pieces.indices.to_numpy(), pieces.dictionary
        whole, counts, names, links, link_from = self._align_pieces(distinct)

        row = np.repeat(np.arange(len(texts)), np.diff(first))
        good = (pc.binary_length(texts).to_numpy() > 0) & (np.bincount(row, ~whole[piece], len(texts)) == 0)
        piece, row = piece[good[row]], row[good[row]]
        totals = {c: np.bincount(row, n[piece], len(texts)).astype(np.int64) for c, n in counts.items()}

        text = names.take(pa.array(piece))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy())])[np.searchsorted(row, np.arange(len(texts) + 1))]
        written = memoryview(text_bytes(text)[0])
        # The last group has no sign after it.
        digests = [hashlib.sha256(written[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(ends[:-1], ends[1:])]

        at = _ranges(link_from[piece], counts["n_links"][piece])
        space = len(self.tokens[0]) * len(self.tokens[1])
        found, times = np.unique(np.repeat(row, counts["n_links"][piece]) * space + links[at], return_counts=True)
        return totals, digests, found // space, found % space, times

    def _align_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray], pa.Array, np.ndarray, np.ndarray]:
        """For each piece: whether both tokenizers give its bytes back, counts, its groups as text, and its links."""
        data, bounds = text_bytes(pieces)
        ids_a, from_a = self.a.encode(pieces)
        # B puts a blank before every text by itself.
        encoded = self.b.encode([p[1:] for p in pieces.to_pylist()], num_threads=1)
        from_b = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64)
        ids_b = np.fromiter(chain.from_iterable(encoded), np.int64, from_b[-1])

        whole = np.ones(len(pieces), bool)
        for tokens, ids, begins in ((self.tokens[0], ids_a, from_a), (self.tokens[1], ids_b, from_b)):
            whole &= _same_bytes(data, bounds, tokens.take(pa.array(ids)), begins)
        piece_a, piece_b = (np.repeat(np.arange(len(pieces)), np.diff(begins)) for begins in (from_a, from_b))
        ids_a, piece_a, ids_b, piece_b = ids_a[whole[piece_a]].astype(np.int64), piece_a[whole[piece_a]], ids_b[whole[piece_b]], piece_b[whole[piece_b]]

        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        starts_a, starts_b = ends_a - self.sizes[0][ids_a], ends_b - self.sizes[1][ids_b]
        starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
        is_b = np.arange(len(starts)) >= len(ids_a)
        order = np.lexsort((is_b, starts))
        reach = np.maximum.accumulate(ends[order])
        group = np.empty(len(order), np.int64)
        # A group ends where the next token starts at or beyond all ends so far.
        group[order] = np.cumsum(np.append(True, starts[order][1:] >= reach[:-1])[:len(order)]) - 1

        order = np.lexsort((starts, is_b, group))
        group, kind, token = group[order], is_b[order], np.concatenate([ids_a, ids_b])[order]
        last = np.append((group[1:] != group[:-1]) | (kind[1:] != kind[:-1]), True)[:len(order)]
        sizes = len(self.tokens[0]), len(self.tokens[1])
        names = self.names.take(pa.array(token + np.where(kind, 2 * sizes[0] + last * sizes[1], last * sizes[0])))
        piece = np.concatenate([piece_a, piece_b])[order]
        letters = np.bincount(piece, pc.binary_length(names).to_numpy(), len(pieces)).astype(np.int64)
        names = pa.LargeStringArray.from_buffers(len(pieces), pa.py_buffer(np.concatenate([[0], np.cumsum(letters)])), pa.py_buffer(np.ascontiguousarray(text_bytes(names)[0])))

        meets, until = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a, "left")
        links = np.repeat(ids_a, until - meets) * sizes[1] + ids_b[_ranges(meets, until - meets)]
        n_links = np.bincount(piece_a, until - meets, len(pieces)).astype(np.int64)
        counts = {"n_a": np.bincount(piece_a, minlength=len(pieces)), "n_b": np.bincount(piece_b, minlength=len(pieces)),
                  "n_groups": np.bincount(piece[last & kind], minlength=len(pieces)), "n_links": n_links}
        return whole, counts, names, links, np.cumsum(n_links) - n_links


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 signs are themselves, the rest follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _same_bytes(data: np.ndarray, bounds: np.ndarray, tokens: pa.Array, begins: np.ndarray) -> np.ndarray:
    """For each piece, whether its tokens' bytes, one after another, are the piece's."""
    joined = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy())])
    joined, ends = joined[:ends[-1]], ends[begins]
    if np.array_equal(ends, bounds) and np.array_equal(joined, data):
        return np.ones(len(bounds) - 1, bool)
    return np.array([np.array_equal(joined[ends[i]:ends[i + 1]], data[bounds[i]:bounds[i + 1]]) for i in range(len(bounds) - 1)], bool)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> TokenAligner:
    return TokenAligner(spec, model)


def aligned_tokens(documents: DataFrame, spec: str, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align each text's tokens of a byte-level tokenizer (A, ``spec``) and of a sentencepiece model (B, ``model``).

    Both see a blank before the text. A group is the least run of bytes at whose
    ends tokens of both begin and end. An A and a B token are linked if they share
    a byte. A pair of ids counts as often as the whole corpus links it.

    Returns for each row: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair has the highest count of all pairs with its B
    id), ``count_sum`` (counts of its links' pairs) and ``groups_sha256`` (of the
    ids, as ``a1,a2|b1;a3|b2``). Texts that are null or empty, or that one of the
    tokenizers doesn't give back byte by byte, have no tokens: 0 and an empty
    string. Repeated rows count each time.
    """
    shared = documents.sparkSession.sparkContext.broadcast((spec, model))
    kind = documents.schema[id_column].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                totals, digests, rows, pairs, times = _aligner(*shared.value).align(part.column("text").fill_null(""))
                bounds = pa.array(np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.record_batch({"row": part.column("row"), "id": part.column("id"), **{c: pa.array(n) for c, n in totals.items()}, "groups_sha256": pa.array(digests, pa.string()),
                                       "pairs": pa.ListArray.from_arrays(bounds, pa.array(pairs)), "times": pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))})

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = saved(texts.mapInArrow(align, f"row long, id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, pairs array<long>, times array<int>"))
    links = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))

    counts = saved(links.groupBy("pair").agg(F.sum("times").alias("count")))
    b = F.pmod("pair", F.lit(_piece_count(model))).alias("b")
    # One row for each id of B's vocabulary at most.
    highest = counts.groupBy(b).agg(F.max("count").alias("highest"))
    counts = saved(counts.withColumn("b", b).join(F.broadcast(highest), "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    sums = (with_values(links, counts, "pair", "count").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (rows.join(sums, "row", "left").withColumnRenamed("id", id_column)
            .select(id_column, *_COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"))


def _piece_count(model: bytes) -> int:
    return SentencePieceProcessor(model_proto=model).get_piece_size()


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned tokens of every row of ``documents``."""
    documents = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    return aligned_tokens(documents, tokenizer_spec("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
