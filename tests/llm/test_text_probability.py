"""Text probabilities against a sum over all segmentations, and base scores against plain counting."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revshift.llm.text_probability import PieceLattice, text_probabilities, vocabulary_file

PIECES = {"▁a": -1.0, "b": -1.5, "ab": -2.0, "▁": -2.2, "a": -1.7, "▁ab": -3.0, "abc": -2.5, "日": -3.0, "cab": -2.0}
BYTE = -4.0


def all_ways(word):
    """Sum of the probabilities of all segmentations, each written out."""
    def ways(rest):
        if not rest:
            return [0.0]
        steps = [(1, BYTE * len(rest[0].encode()))] + [(len(p), w) for p, w in PIECES.items() if rest.startswith(p)]
        return [w + more for n, w in steps for more in ways(rest[n:])]

    return math.log10(sum(10 ** x for x in ways("▁" + word)))


@pytest.mark.parametrize("cells", [3, 1 << 16])
def test_every_segmentation_counts(monkeypatch, cells):
    monkeypatch.setattr("revshift.llm.text_probability.CELLS", cells)
    draw = random.Random(3)
    words = ["".join(draw.choices("abc日é😀", k=draw.choice([1, 2, 5, 8]))) for _ in range(60)] + ["\0", "a\0"]
    got = PieceLattice(PIECES, np.full(256, BYTE)).log10(words)
    assert got == pytest.approx([all_ways(w) for w in words], abs=1e-9)


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr("revshift.llm.corpus_values.FREQUENT", 8)  # most words are rare then
    draw = random.Random(5)
    texts = [None, "", " \n\t ", "É \x1c x\x0by\xa0z", "THE the The", "x" * 70_000] + [" ".join(draw.choices(["the", "of", "Of", "cat", "dog", "é"], k=draw.choice([1, 9, 40]))) for _ in range(40)]
    rows = [(i, t, 0.0, "s") for i, t in enumerate(texts)] + [(7, texts[7], 0.0, "s"), (None, "the unknown", 0.0, "s")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double, word string")
    got = text_probabilities(frame, F.col("doc_id") % 4 == 1, vocabulary_file("piece_bpe_32k.model")).collect()
    seen = Counter(w for i, t, *_ in rows if i is not None and i % 4 != 1 for w in words(t))
    total = sum(seen.values())
    want = sorted((-1 if i is None else i, i is None or i % 4 == 1, len(words(t)), sum(seen[w] > 0 for w in words(t)), total,
                   round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words(t)), 6)) for i, t, *_ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    nothing = text_probabilities(frame.limit(0), F.lit(False), vocabulary_file("piece_bpe_32k.model"))
    assert nothing.count() == 0


def test_usual_words_are_likelier_than_the_same_letters_mixed(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("lang = 'en'").select("doc_id", "text")
    mixed = documents.select((-F.col("doc_id") - 1).alias("doc_id"), F.reverse("text").alias("text"))
    found = text_probabilities(documents.union(mixed), (F.col("doc_id") < 0) | (F.col("doc_id") % 5 == 1), vocabulary_file("piece_bpe_32k.model"))
    score = {r.doc_id: r.score for r in found.collect()}
    pairs = [(score[i], score[-i - 1]) for i in score if i >= 0 and i % 5 == 1]
    assert len(pairs) > 10 and sum(a > b for a, b in pairs) >= 0.9 * len(pairs)
