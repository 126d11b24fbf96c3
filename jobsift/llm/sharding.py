"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key that keeps equal texts together. A sample in which every record's
chance follows its size proposes the places to cut; the exact size below each place is then
summed over all records. Where a shard would still be off its target, the range that holds the
target is overfull and is sampled anew. Only a group of equal texts that is too large by itself
is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.chunks import read
from jobsift.session import checkpointed

#: Splitters measured in one pass over the records.
SPLITTERS = 255
#: Most passes; each narrows the ranges down to about a hundredth.
PASSES = 12
#: Keys drawn in one pass, on average.
SAMPLE = 8192
#: A boundary may be off its target by this share of a shard's size.
TOLERANCE = 0.005
#: The key's low bits tell apart records with equal texts.
COPY_BITS = 24
ENDS = (-(2**63), 2**63 - 1)


def boundary_keys(records: DataFrame, shards: int) -> list[int]:
    """``shards - 1`` keys that part ``records`` (``key, size``) into ranges of nearly equal size."""
    total = records.agg(F.sum("size")).first()[0] or 0
    below = {ENDS[0]: 0, ENDS[1]: total}  # exact size of all records with a smaller key
    targets = [total * n / shards for n in range(1, shards)]
    nearest = lambda target: min(below, key=lambda key: (abs(below[key] - target), key))
    step = 1 << COPY_BITS  # keys of one group of equal texts
    for _ in range(PASSES):
        open_ranges = {
            (max(k for k in below if below[k] <= target), min(k for k in below if below[k] > target))
            for target in targets if abs(below[nearest(target)] - target) > TOLERANCE * total / shards
        }
        if not open_ranges:
            break
        inside = F.lit(False)
        for low, high in open_ranges:
            inside |= (F.col("key") >= low) & (F.col("key") < high)
        weight = sum(below[high] - below[low] for low, high in open_ranges)
        drawn = records.where(inside).where(F.rand(len(below)) < F.col("size") * (SAMPLE / weight))
        keys = sorted(row.key for row in drawn.select("key").collect())
        if not keys:
            continue
        splitters = set(below)
        for key in {keys[len(keys) * n // (SPLITTERS + 1)] for n in range(1, SPLITTERS + 1)}:
            if any(low <= key < high <= low + step for low, high in open_ranges):
                splitters.add(key)  # the range is one group, too large to stay whole
            else:
                splitters |= {key & -step, min((key & -step) + step, ENDS[1])}
        splitters = sorted(splitters)
        place = F.size(F.filter(F.lit(splitters), lambda splitter: splitter <= F.col("key")))
        sizes = dict(records.groupBy(place.alias("place")).agg(F.sum("size")).collect())
        held = 0
        for n, splitter in enumerate(splitters):
            held += sizes.get(n, 0)
            below[splitter] = held if splitter < ENDS[1] else total
    return sorted(nearest(target) for target in targets)


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's length in UTF-8 and one more; a null text has none. Shards hold nearly
    the same number of bytes. Equal texts share a shard unless their group is too large for that.
    ``slot`` numbers a shard's records from 0. Repeated rows count as often as they occur; other
    columns aren't read.
    """
    text = F.coalesce("text", F.lit(""))
    low = (1 << COPY_BITS) - 1
    numbered = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.monotonically_increasing_id().alias("row"))
    key = F.col("group").bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64("row").bitwiseAND(F.lit(low)))
    records = checkpointed(numbered.withColumn("key", key).drop("group"), documents.sparkSession)
    boundaries = boundary_keys(records, shards)
    shard = F.size(F.filter(F.lit(boundaries), lambda boundary: boundary <= F.col("key"))) if boundaries else F.lit(0)
    placed = records.withColumn("shard", shard).withColumn("task", F.shiftright("row", 33))

    # A record's slot: those of its shard from earlier tasks, then those before it in its own task.
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("task", "shard").count().select(
        "task", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("task", "shard").orderBy("row")) - 1
    return placed.withColumn("own", own).join(offsets, ["task", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own")).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, as input files of a training run."""
    return shard_documents(read(spark, folder, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
