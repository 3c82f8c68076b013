"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before kept, written to the shared work folder and read
again: documents that pass the quality rules, without repeated lines, one for each group
of near-duplicates, without passages that recur, packed into token windows.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.llm import line_dedup, packing, quality, queries, simhash, substring_dedup, window_dedup
from payoutwatch.session import staged
from payoutwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass, without their menu, boilerplate and symbol lines."""
    return quality.clean_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that repeat or nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that recur; those with nothing else go.

    Strings of 400 bytes go wherever they recur.  Passages of 50 words can be shorter; these
    stay in the document with the least id and go from all others.
    """
    left = staged(substring_dedup.drop_repeated_passages(docs), "passages")
    return window_dedup.cut_repeated_windows(left).where(F.col("text").rlike(r"\S"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in windows of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", one_of_each_group),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
