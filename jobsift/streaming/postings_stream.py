"""Ingest and score feed pages as they land, each posting once, across stops and restarts.

Two chained streaming queries, each keeping the keys that it has seen in Spark's state store.
Keys that were stored before are left out or looked up by joins:

1. **Ingest.** Landed pages (a Parquet file stream with the declared schema) are split into
   items. Items whose source key bronze already stores are dropped; per other key, a stateful step
   emits the first item by fetch order once. New rows go to an exactly-once Parquet sink inside
   the store's bronze table.
2. **Classify.** The new bronze rows are read back as a stream (only committed files). A stateful
   step marks the first posting with each duplicate key; within a batch the newest copy is the
   original. Only then are the postings paired with the profiles and scored, so the state holds
   no profiles. Rows go to an exactly-once sink inside the classified table.

The backlog that was waiting before the stream started is classified once, as one batch,
before the classify query starts. Checkpoints record progress; a restart resumes without
loss or repeats. The state steps need the RocksDB state store, which is set on the session
when it names no provider.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift import DEFAULT_AS_OF
from jobsift.functions.text import ts_ntz
from jobsift.operators import digest as D
from jobsift.operators import postings as P
from jobsift.operators import scoring as S
from jobsift.plans.daily import CLASSIFIED_COLUMNS, TITLE_CHARS, DailyRun, pair_id, positive_id
from jobsift.sources import feeds
from jobsift.sources.store import SINK_PREFIX, TableStore
from jobsift.sources.tables import schema_of

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BACKLOG_BATCH = "stream-backlog"
SINK_NAME = "stream"
ITEM_SCHEMA = ("source string, source_job_id string, fetched_at timestamp_ntz, request_seq int, page_id bigint, "
               "pos int, raw_json string")
#: Columns reported for the rows the stream added (the stored rows keep all columns).
STREAMED_COLUMNS = [c for c in CLASSIFIED_COLUMNS if c != "classified_at"]


def _processing_time() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _batch_time() -> F.Column:
    """The micro-batch's processing time as a UTC wall-clock timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))


def _first_per_key_processor():
    """A stateful step emitting the first item (by fetch order) of every key not seen before.

    Built here so that it is shipped to the executors with the task.
    """
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor
    from pyspark.sql.types import BooleanType, StructField

    class FirstPerKey(StatefulProcessor):
        def init(self, handle):
            self.seen = handle.getValueState("seen", StructType([StructField("v", BooleanType())]))

        def handleInputRows(self, key, rows, timerValues):
            if self.seen.exists():
                return
            batch = pd.concat(list(rows))
            yield batch.sort_values(["fetched_at", "request_seq", "page_id", "pos"], kind="stable").head(1)
            self.seen.update((True,))

        def close(self):
            pass

    return FirstPerKey()


def _first_copy_processor():
    """A stateful step marking the first posting ever seen with each duplicate key; within one
    batch that is the newest (latest ingested, then highest bronze id)."""
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor
    from pyspark.sql.types import BooleanType, StructField

    class FirstCopy(StatefulProcessor):
        def init(self, handle):
            self.seen = handle.getValueState("seen", StructType([StructField("v", BooleanType())]))

        def handleInputRows(self, key, rows, timerValues):
            batch = pd.concat(list(rows))
            batch = batch.sort_values(["ingested_at", "id"], ascending=[False, False], na_position="last", kind="stable")
            first = [False] * len(batch)
            if not self.seen.exists():
                first[0] = True
                self.seen.update((True,))
            yield batch.assign(first=first)

        def close(self):
            pass

    return FirstCopy()


def _ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store, which keyed state needs, when the session names none."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    elif current != ROCKSDB_PROVIDER:
        raise ValueError(f"the streams keep keyed state and need {STATE_PROVIDER_CONF}={ROCKSDB_PROVIDER}")


def _writer(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def start_ingest(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """The ingest query: landed pages to new bronze rows, first write wins."""
    pages = (spark.readStream.schema(schema_of("feed_pages")).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_dir))
    items = feeds.page_items(pages).select(
        "page_id", "source", "request_seq", "fetched_at", F.posexplode("items").alias("pos", "raw_json"),
    ).where(F.col("raw_json").isNotNull())
    keyed = P.parse_items(items).select(
        "source", F.col("source_job_id_item").alias("source_job_id"), "fetched_at", "request_seq", "page_id",
        F.col("pos").cast("int").alias("pos"), "raw_json",
    ).where(F.col("source_job_id").isNotNull())
    stored_keys = store.read("bronze_postings").select("source", "source_job_id").distinct()
    new = keyed.join(stored_keys, ["source", "source_job_id"], "left_anti")
    firsts = new.groupBy("source", "source_job_id").transformWithStateInPandas(
        statefulProcessor=_first_per_key_processor(), outputStructType=StructType.fromDDL(ITEM_SCHEMA),
        outputMode="Append", timeMode="None",
    )
    spelled = firsts.withColumn("_s", feeds.stored_spelling("raw_json"))
    rows = spelled.select(
        positive_id(F.lit("bronze"), "source", "source_job_id").alias("id"), "source", "source_job_id",
        F.col("_s.content_hash").alias("content_hash"), F.col("_s.raw_json").alias("raw_json"),
        _batch_time().alias("ingested_at"),
    )
    return _writer(rows, store.sink_path("bronze_postings", SINK_NAME), f"{checkpoint}/ingest", available_now).start()


def classify_waiting_backlog(store: TableStore, as_of: datetime) -> None:
    """Classify, once, the bronze rows that were unclassified before the stream's own rows."""
    if store.has_batch("classified_jobs", BACKLOG_BATCH):
        return
    names = [n for n in store.committed("bronze_postings") if not n.startswith(SINK_PREFIX)]
    bronze = store.seed("bronze_postings")
    extra = store.read_dirs("bronze_postings", names)
    if extra is not None:
        bronze = bronze.unionByName(extra)
    backlog = P.without_stored_rows(bronze, store.read("classified_jobs"))
    rows = DailyRun(store.spark, store, as_of).scored_backlog(backlog).withColumns({
        "id": pair_id(),
        "classified_at": ts_ntz(_processing_time()),
    })
    store.append("classified_jobs", rows, BACKLOG_BATCH)


def start_classify(spark: SparkSession, store: TableStore, checkpoint: str, as_of: datetime = DEFAULT_AS_OF,
                   available_now: bool = True):
    """The classify query: new bronze rows scored for every profile and flagged for copies."""
    new_bronze = spark.readStream.schema(schema_of("bronze_postings")).parquet(
        store.sink_path("bronze_postings", SINK_NAME))
    rules = S.Rules.build(store.seed("lexicon"), store.read("profile_skills"))
    keys = P.with_dedup_keys(P.parse_items(new_bronze)).select(*new_bronze.columns, "dedup_hash")
    marked = keys.groupBy("dedup_hash").transformWithStateInPandas(
        statefulProcessor=_first_copy_processor(), outputMode="Append", timeMode="None",
        outputStructType=StructType(keys.schema.fields + StructType.fromDDL("first boolean").fields),
    )
    held = F.when(F.col("first"), F.coalesce("held_by", F.array().cast("array<bigint>")))
    marked = marked.join(D.key_holders(store.read("classified_jobs")), "dedup_hash", "left").withColumn("held_by", held)
    postings = P.parse_items(marked.withColumnRenamed("id", "bronze_id")).withColumns(P.whole_salaries())
    flagged = S.score_pairs(postings, store.read("profiles"), rules, as_of).withColumn("is_duplicate", D.is_copy())
    cut = {c: F.substring(F.col(c), 1, TITLE_CHARS) for c in ("title", "company", "location")}
    rows = flagged.withColumns(cut).select(
        pair_id().alias("id"),
        *[c for c in CLASSIFIED_COLUMNS if c != "classified_at"], _batch_time().alias("classified_at"),
    )
    return _writer(rows, store.sink_path("classified_jobs", SINK_NAME), f"{checkpoint}/classify",
                   available_now).start()


class PostingsStream:
    """Both queries of the postings stream; ``awaitTermination`` waits for both."""

    def __init__(self, spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True, as_of: datetime = DEFAULT_AS_OF):
        _ensure_state_store(spark)
        classify_waiting_backlog(store, as_of)
        self.ingest = start_ingest(spark, landing_dir, store, checkpoint, files_per_batch, available_now)
        if available_now:
            # Run to the end of the landed pages, then classify what they added.
            self.ingest.awaitTermination()
        self.classify = start_classify(spark, store, checkpoint, as_of, available_now)

    def awaitTermination(self) -> None:
        self.ingest.awaitTermination()
        self.classify.awaitTermination()

    def stop(self) -> None:
        self.ingest.stop()
        self.classify.stop()


def start_postings_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True,
                          as_of: datetime = DEFAULT_AS_OF) -> PostingsStream:
    """Start the postings stream over ``landing_dir`` (scores use ``as_of``)."""
    return PostingsStream(spark, landing_dir, store, checkpoint, files_per_batch, available_now, as_of)


def streamed_classified_rows(store: TableStore, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Classified rows written by the stream, reported without the processing-time column.

    The flags stored with a batch only know the batches before it. Here copies are judged over all
    added rows at once, those from the stream as ingested at ``as_of``, so the flags don't depend
    on how the stream was batched or restarted.
    """
    names = [n for n in store.committed("classified_jobs")
             if n.startswith(SINK_PREFIX) or n.split("~")[0] == BACKLOG_BATCH]
    if not names:
        return store.spark.createDataFrame([], schema_of("classified_jobs")).select(*STREAMED_COLUMNS)
    waiting = store.seed("bronze_postings").select(F.col("id").alias("bronze_id"), "ingested_at", F.lit(True).alias("waited"))
    added = store.read_dirs("classified_jobs", names).drop("is_duplicate").join(waiting, "bronze_id", "left").withColumn(
        "ingested_at", F.when(F.col("waited"), F.col("ingested_at")).otherwise(ts_ntz(as_of)))
    return D.flag_duplicates(added, store.seed("classified_jobs")).select(*STREAMED_COLUMNS)


def streamed_bronze_rows(store: TableStore) -> DataFrame:
    names = [n for n in store.committed("bronze_postings") if n.startswith(SINK_PREFIX)]
    if not names:
        return store.spark.createDataFrame([], schema_of("bronze_postings"))
    return store.read_dirs("bronze_postings", names)
