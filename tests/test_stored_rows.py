"""What reruns and odd rows leave in the stored tables."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from jobsift.operators import digest as D
from jobsift.operators import scoring as S
from jobsift.session import new_run_folder, work_root, written_once
from jobsift.sources.store import TableStore

from conftest import data_dir


def test_an_empty_digest_replaces_the_old_one_of_its_date(spark):
    store = TableStore(spark, data_dir("sf0.001"), new_run_folder(spark, "test"))
    seed = store.seed("digest_entries")
    day = seed.agg(F.max("digest_date")).first()[0]
    others = seed.where(F.col("digest_date") != F.lit(day)).count()
    rows = seed.where(F.col("digest_date") == F.lit(day))
    store.replace_date("digest_entries", rows.limit(1), day, "first")
    assert store.read_by_date("digest_entries", "digest_date").count() == others + 1
    store.replace_date("digest_entries", rows.limit(0), day, "second")
    assert store.read_by_date("digest_entries", "digest_date").count() == others


def test_duplicates_of_a_common_key(spark):
    at = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame(
        [(i, p, at, "hot" if i < 80 else None if i < 90 else "stored") for i in range(100) for p in (1, 2)],
        "bronze_id long, profile_id long, ingested_at timestamp_ntz, dedup_hash string")
    stored = spark.createDataFrame([(1, "stored"), (1, "stored"), (1, None)], "profile_id long, dedup_hash string")
    rows = D.flag_duplicates(batch, stored).collect()
    assert len(rows) == 200
    kept = {(r.bronze_id, r.profile_id) for r in rows if not r.is_duplicate}
    assert kept == {(79, 1), (79, 2), (99, 2)} | {(i, p) for i in range(80, 90) for p in (1, 2)}


def test_large_profile_tables_are_paired_by_buckets(spark, monkeypatch):
    postings = spark.range(50).withColumnRenamed("id", "bronze_id")
    profiles = spark.range(7).withColumnRenamed("id", "profile_id")
    monkeypatch.setattr(S, "MAX_BROADCAST_ENTRIES", 5)
    pairs = S.pair_with_profiles(postings, profiles)
    assert pairs.count() == pairs.distinct().count() == 350


def test_stored_batches_are_packed_tightly(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id as page_id", "'day' as run")
    TableStore(spark, data_dir(), str(tmp_path)).append("finished_pages", rows, "batch")
    for file in tmp_path.rglob("*.parquet"):
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_rows_written_once_are_kept_compressed(spark):
    rows = spark.range(100).selectExpr("id", "if(id % 2 = 0, null, array('a', null)) as items", "timestamp_ntz '2024-01-01' as at")
    kept = written_once(rows, spark)
    assert kept.dtypes == rows.dtypes and kept.exceptAll(rows).count() == 0 and kept.count() == 100
    file = kept.inputFiles()[0].removeprefix("file://")
    assert file.startswith(work_root(spark)) and pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
