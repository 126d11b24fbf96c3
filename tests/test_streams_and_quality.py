"""Stream restarts and replays, quality checks on dirty rows, and distributed numbering."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from jobsift.functions.ordering import global_row_number
from jobsift.session import new_run_folder
from jobsift.sources.store import TableStore
from jobsift.sources.tables import read_table, schema_of
from jobsift.streaming import postings_stream as PS

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)


def table(spark, name, rows):
    cols = [f.name for f in schema_of(name).fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(name))


def land(df, landing, name):
    """Write ``df`` as one Parquet file placed directly in the watched folder."""
    staging = f"{landing}-staging/{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(landing, f"{name}-{f}"))


def kept_values(query) -> int:
    return max(state["numRowsTotal"] for progress in query.recentProgress for state in progress["stateOperators"])


def test_postings_stream_restart_and_replay_add_nothing(spark):
    root = new_run_folder(spark, "test-stream")
    store = TableStore(spark, data_dir("sf0.001"), f"{root}/store")
    pages = read_table(spark, data_dir("sf0.001"), "feed_pages").orderBy("fetched_at", "request_seq", "page_id")
    ids = [r.page_id for r in pages.select("page_id").collect()]
    half = ids[: len(ids) // 2]
    land(pages.where(F.col("page_id").isin(half)), f"{root}/landing", "a")
    stream = PS.start_postings_stream(spark, f"{root}/landing", store, f"{root}/ck")
    stream.awaitTermination()
    first = PS.streamed_bronze_rows(store).count()
    land(pages.where(~F.col("page_id").isin(half)), f"{root}/landing", "b")
    PS.start_postings_stream(spark, f"{root}/landing", store, f"{root}/ck").awaitTermination()
    both = PS.streamed_bronze_rows(store).count()
    land(pages, f"{root}/landing", "c")  # every page delivered again
    PS.start_postings_stream(spark, f"{root}/landing", store, f"{root}/ck").awaitTermination()
    assert PS.streamed_bronze_rows(store).count() == both > first > 0
    rows = PS.streamed_classified_rows(store)
    assert rows.select("bronze_id", "profile_id").distinct().count() == rows.count()
    assert kept_values(stream.ingest) <= first and kept_values(stream.classify) <= first, "stored keys and profiles have no state"
    bronze = store.read("bronze_postings")
    assert bronze.select("source", "source_job_id").distinct().count() == bronze.count()


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    numbered = global_row_number(df, [F.col("k").desc()], "seq").collect()
    got = sorted((r.seq, r.k) for r in numbered)
    assert [s for s, _ in got] == list(range(1, 5001))
    assert [k for _, k in got] == sorted(range(5000), reverse=True)
