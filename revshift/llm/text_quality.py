"""Quality rules on texts: word and line statistics, and lines that many documents of one host repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: Documents of one host that may share a line before it counts as boilerplate: so many percent of them, and in small hosts so many.
MAX_PERCENT, MAX_DOCUMENTS = 1, 10
#: A line is rare in up to one RARE-th of that many documents, so one group of copies can't make a line boilerplate.
RARE = 5
#: Words that a document must have, before and after boilerplate is taken out.
MIN_WORDS = 10
#: Words of a window, and percent of a text's words that may lie in repeated windows.
WINDOW, MAX_REPEATED = 5, 20

_WHITE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def quality_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                  max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Judge every document by its own words and by the lines it shares with others of its host.

    Returns the input's rows and columns with these added (columns of the same
    name are replaced): ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``boilerplate`` (hashes of the lines
    to remove), ``words_left`` (without those lines), ``base_failed`` and
    ``kept``.

    A document fails at once if it has under 10 words, or if over 20 percent of
    its words lie in five-word windows that occur twice or more. It is depleted,
    and fails too, if boilerplate leaves it under 10 words.

    Boilerplate is a line in over 1 percent of a host's documents, and in over
    ``max_documents`` of them.

    A null text has no words and fails. Rows without a host share one. Repeated
    rows get the same verdict, and count once towards a line's limit.
    """
    text, key = F.coalesce(F.col(text_column), F.lit("")), F.xxhash64(text_column)
    inputs = {c: f"in_{i}" for i, c in enumerate(documents.columns)}
    rows = documents.select(*[F.col(c).alias(x) for c, x in inputs.items()], F.col(id_column).alias("id"), key.alias("text_id"),
                            F.col(host_column).alias("host"), text_statistics(text).alias("stats"))
    lines = (documents.select(F.col(id_column).alias("id"), key.alias("text_id"), F.col(host_column).alias("host"), F.explode(_lines(text)).alias("line"))
             .select("id", "text_id", "host", "line.*"))
    limits = documents.groupBy(F.col(host_column).alias("limit_host")).agg(F.greatest(F.lit(max_documents), F.expr(f"count(*) * {MAX_PERCENT} div 100")).alias("limit"))
    shared = saved(shared_lines(lines, saved(limits), max_documents))
    common = saved(common_lines(shared))
    found = shared.join(common, shared.host.eqNullSafe(common.common_host) & (shared.line == common.common_line), "left_semi")
    found = (found.groupBy(F.col("id").alias("found_id"), F.col("text_id").alias("found_text"), F.col("host").alias("found_host"))
             .agg(F.sum("words").alias("words"), F.collect_set("line").alias("lines")))
    judged = rows.join(found, rows.id.eqNullSafe(found.found_id) & (rows.text_id == found.found_text) & rows.host.eqNullSafe(found.found_host), "left")

    left = F.col("stats.n_words") - F.coalesce("words", F.lit(0))
    failed = (F.col("stats.n_words") < MIN_WORDS) | (100 * F.col("stats.n_repeat_words") > MAX_REPEATED * F.col("stats.n_words"))
    added = {name: F.col(f"stats.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    added |= {"boilerplate": F.coalesce("lines", F.array().cast("array<bigint>")), "words_left": left, "base_failed": failed, "kept": ~failed & (left >= MIN_WORDS)}
    return judged.select(*[F.col(x).alias(c) for c, x in inputs.items() if c not in added], *[c.alias(name) for name, c in added.items()])


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the quality rules on every row of ``documents``."""
    return quality_rules(read_table(spark, source_dir, "documents", ["doc_id", "text", "source"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")


def shared_lines(lines: DataFrame, limits: DataFrame, least: int) -> DataFrame:
    """Every document's lines that aren't rare in its host: one row for each, with its words, and ``own``, the words of the document's rare lines.

    ``limits`` has each host's ``limit`` of documents that may share a line, none
    under ``least``. Repeated rows of a document are one here; ``copies`` counts them.
    """
    often = (lines.groupBy(F.col("host").alias("often_host"), F.col("line").alias("often_line")).agg(F.sum("first").alias("rows"))
             .where(F.col("rows") * RARE > least))
    often = saved(often.join(limits, often.often_host.eqNullSafe(limits.limit_host)).where(F.col("rows") * RARE > F.col("limit")).drop("rows", "limit_host"))
    document = ["id", "text_id", "host"]
    found = (lines.join(often, lines.host.eqNullSafe(often.often_host) & (lines.line == often.often_line))
             .groupBy(*document, "line", "letter").agg(F.sum("words").alias("words"), F.sum("first").alias("copies"), F.first("n_words").alias("n_words"), F.first("limit").alias("limit"))
             .withColumn("words", F.expr("words div copies")))
    return found.withColumn("own", F.col("n_words") - F.sum("words").over(Window.partitionBy(*document)))


def common_lines(shared: DataFrame) -> DataFrame:
    """Lines in more documents than their host's limit that differ otherwise, as (common_host, common_line).

    Copies of one text, changed or not, share most of their lines. So a document
    only counts for a line if over two thirds of its other words are in rare lines.
    Lines without a letter, such as years or rows of a table, are data and never common.
    """
    return (shared.where("letter").where(3 * F.col("own") > 2 * (F.col("n_words") - F.col("words")))
            .groupBy(F.col("host").alias("common_host"), F.col("line").alias("common_line")).agg(F.count("*").alias("documents"), F.first("limit").alias("limit"))
            .where(F.col("documents") > F.col("limit")).drop("documents", "limit"))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text less the lines with these hashes; a text without any of them stays as it is."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, line_hash(line)))
    return F.when(F.size(hashes) > 0, F.array_join(kept, "\n")).otherwise(text)


def line_hash(line: Column) -> Column:
    """Hash of a line with A-Z as a-z, every number as 0, and without blanks. Lines without a letter count as they are."""
    alike = F.regexp_replace(F.translate(F.lower(line), _WHITE, ""), "[0-9]+", "0")
    return F.xxhash64(F.when(_has_letter(line), alike).otherwise(line))


def text_statistics(text: Column) -> Column:
    """Counts of words, symbols and repetitions of a text, as one struct."""
    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, _WHITE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(F.filter(F.split(text, "\n"), _has_word), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    return _let(_words(text), counts)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def _has_word(line: Column) -> Column:
    return F.translate(line, _WHITE, "") != ""


def _has_letter(line: Column) -> Column:
    return F.rlike(line, F.lit(r"\p{L}"))


def _lines(text: Column) -> Column:
    """The text's lines that have a word: hash, words, whether it has a letter, words of the whole text, and 1 for the first of equal lines."""
    def marked(ordered: Column) -> Column:
        return _let(F.aggregate(ordered, F.lit(0), lambda a, x: a + x.words), lambda n: F.transform(ordered, lambda x, i: F.struct(
            x.line.alias("line"), x.words.alias("words"), x.letter.alias("letter"), n.alias("n_words"),
            F.coalesce(F.get(ordered, i - 1).line != x.line, F.lit(True)).cast("int").alias("first"))))

    hashed = F.transform(F.filter(F.split(text, "\n"), _has_word), lambda x: F.struct(
        line_hash(x).alias("line"), F.size(_words(x)).alias("words"), _has_letter(x).alias("letter")))
    return _let(F.sort_array(hashed), marked)


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more; overlapping windows count their words once."""
    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.coalesce(x.h == F.get(ordered, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(ordered, i + 1).h, F.lit(False)))
        return _let(F.sort_array(F.transform(same, lambda x: x.i)), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, repeated))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows, count))
