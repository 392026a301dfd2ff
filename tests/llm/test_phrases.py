"""Phrase counts and scores against plain counting in Python."""

import random
import re
from collections import Counter

import pytest

from revshift.llm.phrases import collocations, phrase_counts


def counted(rows):
    """Occurrences of all runs of one to three words, and all words, by group."""
    times, total = Counter(), Counter()
    for group, text in rows:
        group = group or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(words)
            for size in (1, 2, 3):
                times.update((group, " ".join(words[i:i + size])) for i in range(len(words) - size + 1))
    return times, total


def best(rows, least, listed):
    times, total = counted(rows)
    candidates = {k: a for k, a in times.items() if " " in k[1] and a >= least}
    out = []
    for group in sorted({g for g, _ in candidates}):
        found = []
        for (g, phrase), a in candidates.items():
            words = phrase.split(" ")
            inside = [n for (h, other), n in candidates.items() if h == g and other != phrase and f" {phrase} " in f" {other} "]
            if g != group or any(100 * n >= 50 * a for n in inside):
                continue
            cuts = [(1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                    for l, r in [(times[g, " ".join(words[:k])], times[g, " ".join(words[k:])])]]
            score, _, l, r = min(cuts)
            found.append((-score, -a, phrase.encode(), l, r))
        out += [(group, rank, p.decode(), -a, l, r, total[group], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:listed], 1)]
    return out


def made_up_rows():
    """Random words with set phrases among them, made up for this test."""
    draw = random.Random(8)
    words = ["a", "b", "The", "of", "é", "日本", "\x1c", "x\xa0y"] + [f"w{i}" for i in range(30)]
    rows = [(None, "a b a b a b"), ("en", None), ("en", ""), ("en", " \t "), ("de", ".,;"), ("en", "a a a a a a a a a a a a"), ("x\ty", "b a " * 12)]
    for _ in range(300):
        text = [draw.choice([draw.choice(words), "New York", "in order to", "of the"]) + draw.choice(["", "", "", ",", "\n", ". "]) for _ in range(draw.choice([1, 7, 40]))]
        rows.append((draw.choice(["en", "en", "en", "de", None]), draw.choice([" ", "  ", "\t"]).join(text)))
    return rows + rows[-40:]


@pytest.mark.parametrize("shards", [1, 4])
def test_every_frequent_phrase_is_counted_in_full(spark, shards):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "group string, text string").fillna({"group": "und"})
    phrases, totals = phrase_counts(frame, least=7, shards=shards)
    times, total = counted(rows)
    assert {(r.group, r.phrase): r.times for r in phrases.collect()} == {k: n for k, n in times.items() if n >= 7}
    assert {r.group: r.n for r in totals.collect()} == {g: n for g, n in total.items() if n}


def test_best_phrases(spark, monkeypatch):
    monkeypatch.setattr("revshift.llm.corpus_values.FREQUENT", 20)
    rows = made_up_rows()
    frame = spark.createDataFrame([(g, t, 1.0, 2) for g, t in rows], "lang string, text string, score double, phrase int")
    got = collocations(frame, listed=25).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == best(rows, 10, 25)
    assert collocations(frame.limit(0)).count() == 0
