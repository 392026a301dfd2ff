"""Counts and windows against the library's own encoding of whole texts."""

import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revshift.llm import tokens
from revshift.llm.packing import best_fit, cut_documents, pack_pieces, packed_documents
from revshift.llm.tokens import PieceEncoder, token_counts, tokenizer_spec, with_token_count

ODD = [None, "", " ", "\n\n", "a", "It's  two  blanks\t\n and   wide\xa0 \xa0ones ", "\x85 x\x1c y", "end<|endoftext|>text <|endoftext|> x", "ÉCOLE é ́x ΑΣ Σ",
       "日本語の文章 です。", "x" * 5000, " \t " * 400, "　 " * 300, "123 4567,89", "\x00 a\x00"]


def made_up_texts():
    draw = random.Random(4)
    signs = list("abcdeXY0 '  \n\t.,é日\xa0 ") + ["the ", "'s", " don't"]
    return ODD + ["".join(draw.choices(signs, k=draw.choice([5, 60, 900]))) for _ in range(150)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(name):
    spec, texts = tokenizer_spec(name), made_up_texts()
    library = Tokenizer.from_str(spec)
    whole = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, bounds = PieceEncoder(spec).encode(pa.array(texts))
    for i, t in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == whole[i], repr(t)


@pytest.mark.parametrize("chunk", [7, 40, 300])
def test_overlapping_parts_count_like_whole_texts(monkeypatch, chunk):
    monkeypatch.setattr(tokens, "CHUNK", chunk)
    monkeypatch.setattr(tokens, "OVERLAP", 5)
    spec, texts = tokenizer_spec("byte_bpe_50k.json"), [t and t[:700] for t in made_up_texts()]
    library = Tokenizer.from_str(spec)
    whole = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert token_counts(pa.array(texts), PieceEncoder(spec)).tolist() == whole


def test_counts_in_spark(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens string")
    spec = tokenizer_spec("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    whole = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    assert {r.doc_id: r.n_tokens for r in with_token_count(frame, spec).where("n_tokens >= 0").collect()} == whole
    assert with_token_count(frame.limit(0), spec).count() == 0


def test_best_fit_takes_the_fullest_window_with_room():
    draw = random.Random(2)
    lengths = sorted((draw.randrange(1, 65) for _ in range(500)), reverse=True)
    windows, offsets = best_fit(lengths, 64)
    room: dict[int, int] = {}
    for length, window, offset in zip(lengths, windows, offsets):
        fits = [r for r in room.values() if r >= length]
        assert room.get(window, 64) == (min(fits) if fits else 64) and offset == 64 - room.get(window, 64)
        room[window] = room.get(window, 64) - length


def test_windows_hold_every_id_once(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts())] + [(None, "no id"), (3, "\n\n"), (3, "\n\n")]
    frame, spec = spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_spec("word_bpe_49k.json")
    got = pack_pieces(cut_documents(frame, spec, window=64), 3, window=64).collect()
    whole = Tokenizer.from_str(spec)
    documents, windows = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length
        documents.setdefault(r.doc_id, {})[r.start] = r
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        pieces = [documents[i][s] for s in sorted(documents[i])]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1] and pieces[0].doc_tokens == len(ids)
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(n for w in windows.values() for _, n in w) > 0.9 * 64 * len(windows)
    assert pack_pieces(cut_documents(frame.limit(0), spec), 1).count() == 0


def test_equal_texts_are_dealt_to_all_groups(spark):
    frame = spark.createDataFrame([(None, "the same text", "x")] * 4000, "doc_id long, text string, offset string").repartition(4)
    pieces = cut_documents(frame, tokenizer_spec("word_bpe_49k.json"))
    groups = pack_pieces(pieces.withColumn("offset", F.lit("x")), 8).groupBy(F.shiftright("sequence_id", 32).alias("group")).count().collect()
    assert len(groups) == 8 and all(450 < r["count"] < 550 for r in groups)


def test_checksums_are_those_of_the_ids_in_their_place(spark, data_root):
    library = Tokenizer.from_str(tokenizer_spec("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    got = packed_documents(spark, f"{data_root}/sf0.001").collect()
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) for r in got)


@pytest.mark.parametrize("text", ["x" * 1_000_000 + " end of it" * 20_000, "word " * 30_000 + "ab" * 300_000 + " word" * 30_000])
def test_long_runs_take_time_in_proportion(text):
    encoder = PieceEncoder(tokenizer_spec("byte_bpe_50k.json"))
    begun = time.process_time()
    found = token_counts(pa.array([text]), encoder).tolist()
    spent = time.process_time() - begun
    begun = time.process_time()
    assert found == [len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)]
    assert spent < 3 * (time.process_time() - begun) + 1
