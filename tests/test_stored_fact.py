"""Stored tables survive writers that break off; CSV keeps values."""

import pytest

from budgetlens import schemas
from budgetlens.session import new_work_dir
from budgetlens.sources import ads_fact
from budgetlens.sources.releases import Releases


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.schema(schemas.AD_ROWS).parquet(f"{sf001}/ad_rows.parquet").where("segment_date like '2026-05-0%'")


def crash(*_, **__):
    raise RuntimeError("executor lost")


@pytest.mark.parametrize("step", ["_leaves", "release"])
def test_upsert_after_a_crash_loses_nothing(spark, raw, monkeypatch, step):
    """The writer breaks off after some or all of its files; readers keep the old rows until a rerun."""
    early, late = raw.where("ad_group_id % 2 = 0"), raw.where("coalesce(ad_group_id, 1) % 2 <> 0")
    path = new_work_dir(spark, "fact")
    ads_fact.upsert_into_stored_fact(spark, path, early, f"{path}-bad", batch_id="1")
    before = ads_fact.read_stored_fact(spark, path).count()
    with monkeypatch.context() as broken:
        broken.setattr(Releases, step, crash)
        with pytest.raises(RuntimeError):
            ads_fact.upsert_into_stored_fact(spark, path, late, f"{path}-bad", batch_id="2")
    assert ads_fact.read_stored_fact(spark, path).count() == before
    ads_fact.upsert_into_stored_fact(spark, path, late, f"{path}-bad", batch_id="2")
    stored, whole = ads_fact.read_stored_fact(spark, path), ads_fact.ads_fact_load(raw)
    assert stored.count() == whole.count() > before
    assert stored.exceptAll(whole).isEmpty()


def test_only_calendar_days_of_ten_characters_are_dates(spark):
    """No regular expression runs over every landed row."""
    texts = ["2025-02-28", "2024-02-29", "2025-02-29", "2025-2-28", "2025-02-28 ", " 2025-02-2", "20250228", "+12025-1-1", "-999-01-01",
             "２０２５-02-28", "2025/02/28", "2025-02-3x", "", None]
    days = spark.createDataFrame([(text,) for text in texts], "segment_date string").select("segment_date", ads_fact.parse_segment_date().alias("day"))
    assert [row.segment_date for row in days.collect() if row.day] == ["2025-02-28", "2024-02-29"]
    assert "rlike" not in days._jdf.queryExecution().optimizedPlan().toString().lower()
