"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from revshift.llm.near_duplicates import near_duplicates


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(rows, k):
    sets = {i: shingles(t, k) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lo, hi = sorted((group[a], group[b]))
                group = {i: lo if g == hi else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_texts():
    """Random word strings with exact copies, near copies of copies and odd texts, made up for this test."""
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve", "日本語"]
    texts = ["", None, "  \n\t ", "one", "ONE", "one two", "one two three", "a b", "x" * 5000, "X" * 5000]
    for _ in range(12):
        text = draw.choices(vocabulary, k=draw.choice([8, 60, 300]))
        for _ in range(draw.choice([1, 3, 12])):
            texts.append(draw.choice([" ", "\n", "  "]).join(text))
            text = list(text)
            for _ in range(draw.choice([0, 1, len(text) // 25, len(text) // 12])):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
    draw.shuffle(texts)
    return [(5 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs(spark, words):
    rows = made_up_texts()
    frame = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], "doc_id long, text string, id string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame, words=words).collect()}
    assert got == expected(rows, words)


def test_large_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("revshift.llm.near_duplicates.BLOCK_ROWS", 3)
    rows = made_up_texts()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, 2)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "alone in here"), (None, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    want = [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, True), (None, None, True)]
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == want
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
