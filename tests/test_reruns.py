"""State-changing queries rerun into the same folder give the same result."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlytics.plans.crawl import record_resolutions
from chatlytics.tables import read_table
from tests.compare import _norm


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def stored_keys_once(spark, path, key):
    df = spark.read.parquet(path)
    return df.count() == df.select(*key).distinct().count()


def test_archive_rerun_and_batch_split(spark, sf001):
    from chatlytics.plans import archive
    recs = read_table(spark, sf001, "api_messages")
    catalog = read_table(spark, sf001, "channel_catalog")
    reg = read_table(spark, sf001, "crawl_checkpoints")
    whole = tempfile.mkdtemp(prefix="archive-")
    first = rows(archive.archive_ingest(recs, catalog, reg, whole))
    assert rows(archive.archive_ingest(recs, catalog, reg, whole)) == first
    assert stored_keys_once(spark, f"{whole}/crawl_checkpoints", ["channel_id", "max_offset"])
    assert stored_keys_once(spark, f"{whole}/registrations", ["channel_id"])
    # The same records in two batches, the later fetches first.
    cut = recs.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    late = recs.where(F.expr(f"unix_micros(fetched_at) >= {cut}"))
    early = recs.where(F.expr(f"unix_micros(fetched_at) < {cut}"))
    split = tempfile.mkdtemp(prefix="archive-")
    archive.archive_ingest(late, catalog, reg, split)
    assert rows(archive.archive_ingest(early, catalog, reg, split)) == first


def test_archive_after_a_batch_of_broken_records(spark, sf001):
    from chatlytics.plans import archive
    recs = read_table(spark, sf001, "api_messages").limit(500)
    others = [read_table(spark, sf001, t) for t in ("channel_catalog", "crawl_checkpoints")]
    store = tempfile.mkdtemp(prefix="archive-")
    broken = recs.limit(3).withColumn("id", F.lit(None).cast("bigint"))
    assert not rows(archive.archive_ingest(broken, *others, store))
    assert rows(archive.archive_ingest(recs, *others, store))


def test_crawl_rerun_into_same_store(spark, sf001):
    from chatlytics.plans import crawl
    store = tempfile.mkdtemp(prefix="crawl-")
    first = rows(crawl.forward_crawl_job(spark, sf001, store=store))
    assert first
    assert rows(crawl.forward_crawl_job(spark, sf001, store=store)) == first
    assert stored_keys_once(spark, f"{store}/forwards", ["channel_id", "id"])
    assert stored_keys_once(spark, f"{store}/crawl_visits", ["run_id", "channel_id"])
    runs = spark.read.parquet(f"{store}/crawl_visits").select("run_id").distinct().count()
    assert runs == 1


def test_a_changed_status_gives_one_resolution_per_channel(spark, tmp_path):
    schema = "channel_id bigint, status string, error string, username string, title string"
    denied = spark.createDataFrame([], "channel_id bigint")
    for status in ("failed", "ok", "failed"):
        resolved = spark.createDataFrame([(1, status, None, None, "a"), (2, "private", None, None, None)], schema)
        found = record_resolutions(spark, resolved, denied, str(tmp_path)).orderBy("channel_id").collect()
        assert [(r.channel_id, r.status) for r in found] == [(1, status), (2, "private")]
