"""Token counts per document through a lasting cache keyed by content and tokenizer digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm.encoder import encoder, tokenizer_version
from budgetlens.llm.texts import byte_texts, slices

CACHE = "content string, tokenizer string, n_tokens long"


def content_digest(text: Column, blanks_count: bool) -> Column:
    """SHA-256 of the text; null counts as empty.

    Leading and trailing blanks are left out unless they make a difference to the tokenizer.
    """
    text = F.coalesce(text, F.lit(""))
    return F.sha2(text if blanks_count else F.trim(text), 256)


def cached_counts(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts, one row per content and tokenizer; none if nothing is stored yet."""
    try:
        stored = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)
    return stored.dropDuplicates(["content", "tokenizer"])  # a repeated append does no harm


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs`` (a column of that name is replaced).

    Digests of the contents are joined to the counts stored in the folder ``cache`` for this
    tokenizer file; each distinct content that is missing is encoded once and appended.
    A null text is empty and has no tokens.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    docs = docs.drop("n_tokens", "_content").withColumn("_content", content_digest(F.col("text"), not encoder(tokenizer).wordwise))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = encoder(tokenizer).count
        for batch in batches:
            for first, texts in slices(byte_texts(batch.column("text"))):
                yield pa.RecordBatch.from_arrays([
                    batch.column("content").slice(first, len(texts)), pa.array([version] * len(texts)),
                    pa.array(counts(texts))], names=["content", "tokenizer", "n_tokens"])

    known = cached_counts(spark, cache).where(F.col("tokenizer") == version)
    # Copies are merged before the join, within each task first, so that many copies of a text don't meet in one task.
    misses = (docs.select(F.col("_content").alias("content"), "text").dropDuplicates(["content"])
              .join(known, "content", "left_anti"))
    misses.mapInArrow(count, CACHE).write.mode("append").parquet(cache)
    counts = cached_counts(spark, cache).where(F.col("tokenizer") == version)
    return (docs.join(counts.select(F.col("content").alias("_content"), "n_tokens"), "_content", "left")
            .drop("_content"))
