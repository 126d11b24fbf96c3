"""Numbering rows in a global order without pulling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str, limit: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering ``df`` in ``order``.

    With a limit only the first ``limit`` rows are kept: Spark's top-k operator keeps at most
    ``limit`` rows per task before the single merge. Without one, the rows are range-sorted
    across tasks; each task numbers its own rows and adds the count of the tasks before it
    (one small row per task).
    """
    if limit is not None:
        top = df.orderBy(*order).limit(int(limit))
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))

    spark = df.sparkSession
    from jobsift.session import checkpointed

    mono = "__mono"
    sorted_df = checkpointed(df.orderBy(*order).withColumn(mono, F.monotonically_increasing_id()), spark)
    pid = F.shiftright(F.col(mono), 33)
    earlier = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sorted_df.groupBy(pid.alias("pid")).count().select(
        "pid", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    within = F.col(mono).bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_df.join(offsets, pid == F.col("pid")).withColumn(
        name, (F.col("__before") + within + 1).cast("bigint")).drop(mono, "pid", "__before")
