"""An append-only table store over Parquet folders, for the jobs that write.

Each logical table is its seed table (read-only input folder) plus batches written under
``<root>/<table>/``. A batch is committed when its ``_SUCCESS`` marker exists; batch names are
deterministic per job step, so a rerun after a stop finds the committed batch and adds
nothing, and an interrupted batch is retried under a new attempt name. Nothing is ever
deleted or overwritten:

* ``append`` tables (bronze, classified, run log, event logs) read as seed plus all batches;
* ``snapshot`` tables (the tracker) read as the newest committed snapshot, else the seed;
* ``by_date`` tables (digests) let a batch replace a whole date, which its name ends with: the
  newest batch of a date wins over older ones and over the seed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sources.tables import OUTPUT_TABLES, read_table, schema_of


SINK_PREFIX = "sink-"
#: A posting's texts stand in one row per profile. With room for them in a file's dictionaries they are written once.
DICTIONARY_BYTES = 16 << 20


class TableStore:
    def __init__(self, spark: SparkSession, seed_dir: str, root: str):
        self.spark = spark
        self.seed_dir = seed_dir
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    # -- file system helpers (Hadoop API, so any cluster file system works) --
    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())

    def committed(self, table: str) -> list[str]:
        """Committed batch folders, and stream sink folders (``sink-*``, read via their log)."""
        base = f"{self.root}/{table}"
        out = []
        for name in self._children(base):
            if self._exists(f"{base}/{name}/_SUCCESS"):
                out.append(name)
            elif name.startswith(SINK_PREFIX) and self._exists(f"{base}/{name}/_spark_metadata"):
                out.append(name)
        return out

    def sink_path(self, table: str, name: str) -> str:
        """Where a streaming query writes its part of ``table`` (Spark's exactly-once file sink)."""
        return f"{self.root}/{table}/{SINK_PREFIX}{name}"

    def _batch_name(self, table: str, batch_id: str) -> tuple[str | None, str]:
        """(committed folder for batch_id or None, folder name to write a new attempt to)."""
        names = self._children(f"{self.root}/{table}")
        mine = [n for n in names if n.split("~")[0] == batch_id]
        for n in mine:
            if self._exists(f"{self.root}/{table}/{n}/_SUCCESS"):
                return n, n
        return None, f"{batch_id}~{len(mine)}"

    def read_dirs(self, table: str, names: list[str]) -> DataFrame | None:
        if not names:
            return None
        reader = self.spark.read.schema(schema_of(table))
        batches = [f"{self.root}/{table}/{n}" for n in names if not n.startswith(SINK_PREFIX)]
        # A sink folder is read on its own, so Spark lists only the files its log committed.
        parts = [reader.parquet(*batches)] if batches else []
        parts += [reader.parquet(f"{self.root}/{table}/{n}") for n in names if n.startswith(SINK_PREFIX)]
        return reduce(DataFrame.unionByName, parts)

    # -- public API --
    def seed(self, table: str) -> DataFrame:
        if table in OUTPUT_TABLES:
            return self.spark.createDataFrame([], schema_of(table))
        return read_table(self.spark, self.seed_dir, table)

    def has_batch(self, table: str, batch_id: str) -> bool:
        return self._batch_name(table, batch_id)[0] is not None

    def read(self, table: str) -> DataFrame:
        """The current contents of an append table: seed plus committed batches."""
        extra = self.read_dirs(table, self.committed(table))
        base = self.seed(table)
        return base if extra is None else base.unionByName(extra)

    def read_batch(self, table: str, batch_id: str) -> DataFrame | None:
        done, _ = self._batch_name(table, batch_id)
        return None if done is None else self.read_dirs(table, [done])

    def append(self, table: str, df: DataFrame, batch_id: str) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed; return the batch."""
        done, target = self._batch_name(table, batch_id)
        if done is None:
            cols = [F.col(f.name).cast(f.dataType) for f in schema_of(table).fields]
            writer = df.select(*cols).write.mode("errorifexists").option("parquet.dictionary.page.size", DICTIONARY_BYTES)
            writer.option("compression", "zstd").parquet(f"{self.root}/{table}/{target}")
            done = target
        return self.read_dirs(table, [done])

    def read_snapshot(self, table: str) -> DataFrame:
        snaps = self.committed(table)
        if not snaps:
            return self.seed(table)
        return self.read_dirs(table, [snaps[-1]])

    def write_snapshot(self, table: str, df: DataFrame, snapshot_id: str) -> DataFrame:
        """Write a whole new snapshot (once per ``snapshot_id``); the newest one is current."""
        for name in self.committed(table):
            if name.split("~")[0].split("-", 1)[-1] == snapshot_id:
                return self.read_dirs(table, [name])
        seq = len(self.committed(table))
        return self.append(table, df, f"{seq:06d}-{snapshot_id}")

    def read_by_date(self, table: str, date_col: str) -> DataFrame:
        """Seed plus the newest batch of each date that ``replace_date`` wrote, even an empty one."""
        newest = {name.split("~")[0].rsplit("@", 1)[1]: name for name in self.committed(table)}
        if not newest:
            return self.seed(table)
        replaced = F.col(date_col).cast("string").isin([*newest])
        kept = self.seed(table).where(~F.coalesce(replaced, F.lit(False)))
        return kept.unionByName(self.read_dirs(table, [*newest.values()]))

    def replace_date(self, table: str, df: DataFrame, date, batch_id: str) -> DataFrame:
        """Write ``df`` as all rows of one date (once per ``batch_id``); batches count by their names."""
        return self.append(table, df, f"{batch_id}@{date}")
