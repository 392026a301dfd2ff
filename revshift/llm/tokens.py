"""Token ids and counts of whole columns of text, as the tokenizers library gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revshift.llm.text import WORD_BYTES, parts, text_bytes, word_spans
from revshift.sources.tables import read_table

#: Bytes that a Python worker's known pieces may take before it starts anew, and what each takes besides its text.
REMEMBERED, PIECE_COST = 48 << 20, 150
#: Bytes of a part of a long text, and by how much parts overlap at first.
CHUNK, OVERLAP = 1 << 16, 256
#: Tokens that a document may have for training in one window.
TOKEN_LIMIT = 512

#: Letters whose way through a tokenizer is looked up once: ASCII and Latin-1.
_LETTERS = [c for c in map(chr, range(256)) if c.isalpha() and c not in "ªº"]
#: A blank and such letters.
_PLAIN = re.compile(f" [{''.join(_LETTERS)}]+").fullmatch
#: Marks that often follow a word. Apostrophes, and signs that occur in the names of special tokens, are left out.
_MARKS = ".,;:!?)*$%&"
_ASCII_LETTER = np.isin(np.arange(256), [ord(c) for c in _LETTERS if c.isascii()])
#: White space outside ASCII, in UTF-8.
_WIDE_BLANKS = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's .json file, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts by pieces, and remembers the ids of each piece.

    Pieces end where ASCII white space follows another character. A tokenizer
    that splits words at white space never joins characters across such a
    place, and decides nothing before it by what follows. So the ids of the
    pieces, one after another, are those of the text. After other kinds of
    white space that doesn't hold, and no piece ends there. Pieces also end
    between an ASCII letter and a mark, if the tokenizer splits there.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.prefix, self.letters = self._way_of_letters()
        self.marks = np.isin(np.arange(256), [ord(c) for c in _MARKS if self._words(f" ab{c}")[:-1] == self._words(" ab")])
        self._forget()

    def _words(self, text: str) -> list[str]:
        """What the model is given for a text."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if self.tokenizer.pre_tokenizer else [normal]

    def _way_of_letters(self) -> tuple[str, dict[int, str]]:
        """What the model is given for a blank before a word, and for each letter; no letters if it doesn't get such words whole."""
        prefix = self._words(" a")[0][:-1]
        found = {ord(c): self._words(f" a{c}a") for c in _LETTERS}
        if any(len(w) != 1 or not (w[0].startswith(f"{prefix}a") and w[0].endswith("a")) for w in found.values()):
            return "", {}
        return prefix, {c: w[0][len(prefix) + 1:-1] for c, w in found.items()}

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first, self.size = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def ends(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the pieces of all rows end."""
        ends = word_spans(data, bounds, WORD_BYTES)[1]
        ends = ends[~after_wide_blank(data, ends)]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _ASCII_LETTER[data[:-1]] & self.marks[data[1:]]
        cut[ends] = cut[bounds] = True
        cut[0] = False
        return np.flatnonzero(cut)

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends of the pieces of all rows, and each piece's number in this encoder."""
        ends = self.ends(data, bounds)
        column = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        column = column.dictionary_encode()
        words = column.dictionary.to_pylist()
        if self.size > REMEMBERED:
            self._forget()
        plain, missing = [], []
        for word in words:
            if word not in self.known:
                (plain if self.letters and _PLAIN(word) else missing).append(word)
        if plain:
            # The model alone encodes plain words several times faster than the whole tokenizer.
            tokenize, prefix, letters = self.tokenizer.model.tokenize, self.prefix, self.letters
            found = [[t.id for t in tokenize(prefix + w[1:].translate(letters))] for w in plain]
            self._remember(plain, np.fromiter(map(len, found), np.int64, len(found)), list(chain.from_iterable(found)))
        if missing:
            whole = self.tokenizer.encode(missing, is_pretokenized=True, add_special_tokens=False)
            self._remember(missing, np.bincount(np.array(whole.word_ids, np.int64), minlength=len(missing)), whole.ids)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return ends, numbers[column.indices.to_numpy()]

    def _remember(self, words: list[str], sizes: np.ndarray, ids: list[int]) -> None:
        self.known.update(zip(words, range(len(self.first) - 1, len(self.first) - 1 + len(words))))
        self.size += sum(map(len, words)) + PIECE_COST * len(words)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def sizes(self, numbers: np.ndarray) -> np.ndarray:
        return self.first[numbers + 1] - self.first[numbers]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and the last ones end."""
        data, bounds = text_bytes(texts)
        ends, numbers = self.pieces(data, bounds)
        sizes = self.sizes(numbers)
        sums = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.first[numbers] - sums[:-1], sizes) + np.arange(sums[-1])
        return self.ids[at], sums[np.searchsorted(ends, bounds, "right")]


@lru_cache(maxsize=2)
def piece_encoder(spec: str) -> PieceEncoder:
    """This Python worker's encoder, kept from task to task."""
    return PieceEncoder(spec)


def token_counts(texts: pa.Array, encoder: PieceEncoder) -> np.ndarray:
    """Tokens of each text. Texts over ``CHUNK`` bytes are counted by overlapping parts."""
    data, bounds = text_bytes(texts)
    out = np.zeros(len(texts), np.int64)
    long = np.diff(bounds) > CHUNK
    short = texts.filter(pa.array(~long))
    out[~long] = np.diff(encoder.encode(short)[1]) if len(short) else 0
    for row in np.flatnonzero(long):
        out[row] = _spliced_count(data[bounds[row]:bounds[row + 1]], encoder)
    return out


def with_token_count(documents: DataFrame, spec: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text (null and empty: 0); a column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder, batch = piece_encoder(shared.value), pa.record_batch({"text": texts})
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(token_counts(part.column("text"), encoder) for part in parts(batch, "text"))]))

    # Not deterministic only in name, so that Spark doesn't run it again for a filter on its result.
    return documents.withColumn("n_tokens", count.asNondeterministic()(F.col(text_column)))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether the tokens exceed ``TOKEN_LIMIT``."""
    documents = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (with_token_count(documents.withColumn("n_bytes", size), tokenizer_spec("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def _spliced_count(data: np.ndarray, encoder: PieceEncoder) -> int:
    """Count a long text by parts that overlap, each cut where both it and the next have a piece's end.

    A part's edges may lie within a piece or a character, so they don't count as
    ends. Where the overlap has no common end, the part grows until it has one
    or reaches the end of the text.
    """
    total, start, cut = 0, 0, 0
    while True:
        overlap, common = OVERLAP, ()
        while not len(common) and start + CHUNK + overlap < len(data):
            stop, following = start + CHUNK + overlap, start + CHUNK
            common = np.intersect1d(_ends(data, start, stop, encoder)[:-1], _ends(data, following, stop, encoder)[:-1])
            overlap *= 2
        if not len(common):
            ends, sums = _part(data, start, len(data), encoder)
            return total + int(sums[-1] - _upto(ends, sums, cut))
        ends, sums = _part(data, start, stop, encoder)
        total += int(_upto(ends, sums, common[0]) - _upto(ends, sums, cut))
        # The next part starts shortly before the cut, so that no long piece is met again.
        start, cut = max(following, int(common[0]) - OVERLAP), common[0]


def _whole(data: np.ndarray, start: int, stop: int) -> tuple[int, int]:
    """The positions without the bytes of characters that they cut."""
    while start < stop and data[start] & 0xC0 == 0x80:
        start += 1
    while stop < len(data) and stop > start and data[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop


def _ends(data: np.ndarray, start: int, stop: int, encoder: PieceEncoder) -> np.ndarray:
    start, stop = _whole(data, start, stop)
    return encoder.ends(data[start:stop], np.array([0, stop - start])) + start


def _part(data: np.ndarray, start: int, stop: int, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the pieces between two positions, and the tokens up to each."""
    start, stop = _whole(data, start, stop)
    ends, numbers = encoder.pieces(data[start:stop], np.array([0, stop - start]))
    return ends + start, np.cumsum(encoder.sizes(numbers))


def _upto(ends: np.ndarray, sums: np.ndarray, position: int) -> int:
    at = int(np.searchsorted(ends, position, "right"))
    return sums[at - 1] if at else 0


def after_wide_blank(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside ASCII."""
    out = np.zeros(len(ends), bool)
    last = np.flatnonzero(data[ends - 1] >= 0x80)
    for blank in _WIDE_BLANKS:
        at = last[ends[last] >= len(blank)]
        same = np.ones(len(at), bool)
        for i, byte in enumerate(reversed(blank)):
            same &= data[ends[at] - 1 - i] == byte
        out[at[same]] = True
    return out


def token_parts(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the ids of their ``text`` and where each row's begin."""
    for batch in batches:
        for part in parts(batch, "text"):
            yield part, *piece_encoder(spec).encode(part.column("text"))
