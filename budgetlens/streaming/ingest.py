"""Continuous ingestion of fetched ad rows into the Date-partitioned ad fact.

Each micro-batch is merged into the stored fact with the same latest-fetch-wins rule
as the batch loader (``upsert_into_stored_fact``): only the Date partitions the batch
touches are rewritten, and the stored ``FetchedAt`` per grain is the per-grain state.
There is no watermark, so rows arriving months after their day still count.  The
merge is idempotent, so a micro-batch replayed after a restart from the checkpoint
changes nothing: no row is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from budgetlens import schemas
from budgetlens.sources.ads_fact import DEFAULT_FACT_BUCKETS, upsert_into_stored_fact


def ad_rows_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of landed ad-row parquet files with the declared schema."""
    return (spark.readStream.schema(schemas.AD_ROWS).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def start_ingest(spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint_dir: str,
                 quarantine_dir: str | None = None, max_files_per_trigger: int = 1,
                 available_now: bool = True, buckets: int = DEFAULT_FACT_BUCKETS,
                 then: Callable[[DataFrame, int], None] | None = None):
    """Start the ingest query; returns the ``StreamingQuery``.

    ``then`` is called with each merged batch and its number, again if the batch is replayed.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_into_stored_fact(batch.sparkSession, fact_dir, batch, quarantine_dir, buckets, str(batch_id))
        if then:
            then(batch, batch_id)

    writer = (ad_rows_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
