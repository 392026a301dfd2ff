"""From raw documents to packed training windows, stage by stage.

Each stage works on all that the one before it kept, and is stored before the
next one starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.llm.language import UNKNOWN, held_out, train, with_language
from revshift.llm.mixing import mix_sources
from revshift.llm.near_duplicates import near_duplicates
from revshift.llm.packing import cut_documents, group_count, pack_pieces
from revshift.llm.text_quality import quality_rules, without_lines
from revshift.llm.tokens import tokenizer_spec
from revshift.sources.shared import saved
from revshift.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language to the one its text is most probably in.

    Rejects only null texts and texts without a letter, or all if no document has
    a language to learn from.
    """
    found = with_language(docs, train(docs.where(~held_out()))).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts, and drop documents that fail the rules."""
    judged = quality_rules(docs).where("kept").withColumn("text", without_lines(F.col("text"), F.col("boilerplate")))
    return judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, whether their ids are equal, different or missing."""
    # Stored, so that every row keeps its number.
    rows = saved(docs.withColumn("row_number", F.monotonically_increasing_id()))
    dropped = saved(near_duplicates(rows, "row_number").where("not kept").select("row_number"))
    return rows.join(dropped, "row_number", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources get more weight."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows."""
    return pack_pieces(cut_documents(docs, tokenizer_spec("word_bpe_49k.json")), group_count(docs))


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
