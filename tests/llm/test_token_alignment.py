"""Aligned tokens against whole texts encoded by both libraries and compared byte by byte."""

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from revshift.llm.text_probability import vocabulary_file
from revshift.llm.token_alignment import aligned_tokens
from revshift.llm.tokens import tokenizer_spec


def spans(sizes):
    at, out = 0, []
    for n in sizes:
        out.append((at, at + n))
        at += n
    return out


def aligned(texts, spec, model):
    """For each text: counts and digest, and its links as pairs of ids."""
    a, b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    # Each letter of the vocabulary is one byte: found here by encoding all characters that hold it.
    byte = {}
    for c in map(chr, [*range(0x800), 0x20AC, 0x65E5, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000, *range(0x800, 0xD800, 0x40), *range(0xE000, 0x10000, 0x40)]):
        for letter, value in zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0], c.encode()):
            byte[letter] = value
    for text in texts:
        whole = f" {text}".encode()
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            yield (0, 0, 0, 0, ""), []
            continue
        spans_a, spans_b = spans(map(len, bytes_a)), spans(map(len, bytes_b))
        ends = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [";".join(f"{','.join(str(i) for i, (s, e) in zip(ids_a, spans_a) if lo <= s and e <= hi)}|{','.join(str(i) for i, (s, e) in zip(ids_b, spans_b) if lo <= s and e <= hi)}"
                           for lo, hi in [(lo, hi)]) for lo, hi in zip([0, *ends], ends)]
        links = [(i, j) for i, (s, e) in zip(ids_a, spans_a) for j, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
        yield (len(ids_a), len(ids_b), len(ends), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()), links


def test_alignments_match_whole_texts(spark, monkeypatch):
    monkeypatch.setattr("revshift.llm.corpus_values.FREQUENT", 100)
    draw = random.Random(6)
    signs = list("abcdeXY0 '  \n\t.,é日😀\xa0 　") + [" the", " of", "'s", " word", " word", " ▁"[:1], " tion"]
    texts = [None, "", " ", "  ", "a", " a ", "\n", "\x00", "a▁b", "x <|endoftext|> y</s> <0x41>", "one  two \xa0 three", "x" * 3000, " \t" * 40, "tail  "]
    texts += ["".join(draw.choices(signs, k=draw.choice([4, 30, 200]))) for _ in range(150)]
    texts += texts[-5:]
    spec, model = tokenizer_spec("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    frame = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)] + [(None, "no id", 1, "p")], "doc_id long, text string, times int, pairs string")
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(frame, spec, model).collect()}

    want = list(aligned([*texts, "no id"], spec, model))
    count = Counter(link for _, links in want for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, (numbers, links) in zip([*range(len(texts)), None], want):
        sums = sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links)
        assert got[i] == (*numbers[:4], *sums, numbers[4]), repr(texts[i] if i is not None else "no id")
    assert len(got) == len(want)
    assert aligned_tokens(frame.limit(0), spec, model).count() == 0
