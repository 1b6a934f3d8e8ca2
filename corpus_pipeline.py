"""From raw documents to packed training sequences, stage by stage.

Each stage gets all rows that its predecessor kept, written as Parquet and read again.  Any
table may be empty, have null texts and ids or repeated rows, and have more columns than
``doc_id`` and ``text``, whatever their names; all stages but the last return them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetlens.llm import jobs, quality_rules, simhash
from budgetlens.session import cut_lineage, ship_package


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null texts are judged as empty ones."""
    scored = jobs.quality_scored(spark, docs, jobs.table(spark, sf_dir, "labels"), "_quality")
    return scored.where(scored["_quality"] >= jobs.LEAST_SCORE).select(*docs.columns)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; those with null texts are among them."""
    return docs.where(quality_rules.judged(docs["text"])["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and every row without an id."""
    ship_package(spark)
    return simhash.one_per_group(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what is left into token pieces and give each its place in a training sequence."""
    return jobs.packed_documents(spark, docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
