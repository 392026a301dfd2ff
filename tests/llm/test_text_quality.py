"""Word statistics, boilerplate lines and verdicts against plain Python."""

import random
import re

from pyspark.sql import functions as F

from revshift.llm.text_quality import quality_rules, without_lines


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_match_plain_python(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t\n ", "a", "a b c d e", "a b c d e f a b c d e", "x " * 40, "é # ünï 日本 $%\x0b<|>", "same\nsame\n same\n\nother", "a\x1fb c\x85d e\xa0f"]
    texts += [" ".join(draw.choices("abcdef", k=draw.randrange(60))).replace(" f ", draw.choice(["\n", "  ", " f "])) for _ in range(60)]
    rows = [(i, t, draw.choice(["h", None]), "mine") for i, t in enumerate(texts)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed)


def unique_words(i, n):
    """Words of letters alone, since numbers don't tell lines apart."""
    return " ".join(f"{i}x{j}".translate(str.maketrans("-0123456789", "kabcdefghij")) for j in range(n))


def test_boilerplate_is_removed_and_depleted_documents_fail(spark):
    notice = "Please accept our cookies to read on 2024"
    rows = [(i, f"{unique_words(i, 12)}\n{notice}\n{unique_words(-i, 3)}", "shop") for i in range(1, 60)]
    rows += [(100, f"just two\n{notice}", "shop"), (101, f"just two\n{notice}", "blog")]
    rows += [(200 + i, f"first line of a copied text\nthe second line of it\nand the last of copy {unique_words(i, 1)}", "shop") for i in range(40)]
    rows += [rows[0], (None, rows[1][1], "shop")]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20).withColumn(
        "clean", without_lines(F.col("text"), F.col("boilerplate"))).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [r.kept for r in got if r.doc_id == 1] == [True, True]
    assert by_id[1].clean == rows[0][1].replace(notice + "\n", "") and by_id[1].words_left == 15
    assert not by_id[100].kept and by_id[100].words_left == 2 and not by_id[100].base_failed
    assert by_id[101].kept and by_id[101].clean == by_id[101].text
    assert all(by_id[200 + i].kept for i in range(40))


def test_notices_of_several_lines_are_removed_though_copies_hold_them_too(spark):
    notice = "We use cookies on this site\nRead our policy to learn more\nAll prices include taxes"
    rows = [(i, f"{unique_words(i, 20)}\n{unique_words(-i, 20)}\n{notice}", "shop") for i in range(1, 40)]
    rows += [(100 + i, f"{unique_words(999, 30)}\n{notice}", "shop") for i in range(40)]
    rows += [(200, f"just two\n{notice}", "shop")]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20).collect()}
    assert all(got[i].words_left == 40 and got[i].kept for i in range(1, 40))
    assert all(got[100 + i].words_left == 30 and got[100 + i].kept for i in range(40))
    assert got[200].words_left == 2 and not got[200].kept


def test_repeated_rows_count_once(spark):
    rows = [(i, f"{unique_words(i, 12)}\nRead our terms of use", "shop") for i in range(8)]
    for more, removed in ([], 0), ([(i, f"{unique_words(i, 12)}\nRead our terms of use", "shop") for i in range(8, 12)], 5):
        got = quality_rules(spark.createDataFrame((rows + more) * 2, "doc_id long, text string, source string")).collect()
        assert len(got) == 2 * len(rows + more) and {r.n_words - r.words_left for r in got} == {removed}


def test_lines_of_numbers_stay(spark):
    rows = [(i, f"{unique_words(i, 12)}\n{2000 + i % 3}\n{i} {i * 7}.50\n{unique_words(-i, 3)}\nSeen {i * i} times", "shop") for i in range(1, 60)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=15).withColumn(
        "clean", without_lines(F.col("text"), F.col("boilerplate"))).collect()
    assert len(got) == len(rows)
    assert all(r.clean == r.text.rsplit("\n", 1)[0] and r.words_left == 18 for r in got)


def test_limit_is_a_share_of_the_host(spark):
    def text(i):
        return "\n".join([unique_words(i, 12)] + ["Read our terms of use"] * (i % 50 == 0) + ["A short heading"] * (i % 125 == 1))

    rows = [(i, text(i), "large") for i in range(15000)] + [(20000 + i, f"{unique_words(i, 12)}\nRead our terms of use", None) for i in range(12)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("size(boilerplate) > 0").collect()
    assert {r.doc_id for r in got} == {*range(0, 15000, 50), *range(20000, 20012)}
    assert all(r.words_left == 12 for r in got)


def test_no_rows(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
