"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one
before has kept; its result is written as Parquet and read again.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, jobs, line_duplicates, mixing, quality
from ledgerlens.llm.near_duplicates import near_duplicate_groups, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model calls bad."""
    scored = quality.with_score(docs, jobs.quality_model(spark, tables_dir), name="_good")
    return scored.where(F.col("_good") >= 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones; every document stays."""
    return line_duplicates.remove_repeated_lines(docs, count_col=None).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and all documents without an id.

    Of rows that share an id one stays, the greatest by text.
    """
    kept = near_duplicate_groups(docs).where("kept").groupBy("doc_id").count()
    single = docs.join(kept.where("count = 1"), "doc_id", "left_semi").select(*docs.columns)
    repeated = docs.join(kept.where("count > 1"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return single.union(repeated).union(docs.where("doc_id is null"))


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    # Columns that the mix does not read travel apart, as it adds some of its own.
    read = ["doc_id", "text", "lang", "source"]
    packed = docs.select(*read, F.struct(F.lit(True).alias("_"), *[c for c in docs.columns if c not in read]).alias("_others"))
    mixed = mixing.mix(mixing.with_topic(packed), jobs.BALANCE)
    return mixed.select(*[F.col(c) if c in read else F.col("_others")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, jobs.vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", balance_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
