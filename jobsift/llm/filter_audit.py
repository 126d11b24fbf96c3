"""How filters interact: what each would remove in every order of applying them.

A document that fails a filter is removed by the first of its filters in the order, so what a
filter removes depends only on the set of filters before it. These sets form a lattice. Counting
the orders that reach a set and those that go on from it gives every edge its weight, and with it
a filter's removals over all orders (its Shapley value); each order's steps are read from the
same edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.chunks import read, text_rows
from jobsift.session import new_run_folder

#: Few words, few distinct words, many capitals, symbols, and copies of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3  # the last two in percent
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that start no character


def text_failures(text: bytes) -> int:
    """One bit for each of the first four filters that the text fails."""
    words = text.split()  # of bytes: at ASCII white space
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * capitals > MOST_CAPITALS * len(text.translate(None, CONTINUED)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failure << n for n, failure in enumerate(failed))


def document_failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, fails``: the failed filters of every row as bits, ``part`` its language.

    A null text counts as empty, a null language as an empty string. A row fails the last filter
    if a smaller id has the same text; rows that repeat an id don't fail it for each other, and a
    row without an id never does.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int64()),
                pa.array(map(xxhash.xxh128_digest, texts), pa.binary()),
            ], ["doc_id", "part", "fails", "content"])

    spark = documents.sparkSession
    path = f"{new_run_folder(spark, 'filter-audit')}/judged"
    documents.select(
        documents["doc_id"].cast("long"), F.coalesce(documents["lang"].cast("string"), F.lit("")), documents["text"].cast("binary"),
    ).mapInArrow(judge, "doc_id long, part string, fails long, content binary").write.parquet(path)
    judged = spark.read.parquet(path)
    repeated = judged.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("long")
    return judged.join(repeated, "content", "left").select(
        "doc_id", "part", (F.col("fails") + copied * (1 << FILTERS.index("E"))).alias("fails"))


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``before, own, ways``: the filters applied before, the next one, and how many orders do so."""
    sets = range(1 << filters)
    bits = [1 << n for n in range(filters)]
    reaching, leaving = [int(s == 0) for s in sets], [int(s == sets[-1]) for s in sets]
    for s in sets:
        for own in bits:
            if not s & own:
                reaching[s | own] += reaching[s]
    for s in reversed(sets):
        leaving[s] += sum(leaving[s | own] for own in bits if not s & own)
    return [(s, own, reaching[s] * leaving[s | own]) for s in sets for own in bits if not s & own]


def audit_orders(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every step of every order of ``filters`` does, for each part.

    ``failures`` has ``part``, ``fails`` (bits in the order of ``filters``) and the flags ``good``
    and ``toxic`` (null: unknown). Parts are those that occur; a part without removals has zeros.
    """
    spark = failures.sparkSession
    edges = lattice_edges(len(filters))
    number = {(before, own): n for n, (before, own, _) in enumerate(edges)}
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, n in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, number[before, 1 << n]))
            before |= 1 << n
    edge_rows = spark.createDataFrame([(n, *edge) for n, edge in enumerate(edges)], "edge int, before long, own long, ways long")
    step_rows = spark.createDataFrame(steps, "filter_order string, step int, edge int")

    cells = failures.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    fails, before, own = F.col("fails"), F.col("before"), F.col("own")
    fails_own, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0
    total = lambda which, count="n": F.sum(F.when(which, F.col(count)).otherwise(0))
    walked = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(edges) - 1))).alias("edge")).join(
        F.broadcast(edge_rows), "edge").groupBy("part", "edge", "own", "ways").agg(
        total(~gone & ~fails_own).alias("kept"), total(~gone & fails_own).alias("removed"),
        total(gone & fails_own).alias("redundant"), total(fails == own).alias("unique_fails"),
        total(~gone & fails_own, "good").alias("good_lost"), total(~gone & fails_own, "toxic").alias("toxic_lost"))
    over_orders = F.sum(F.col("ways") * F.col("removed")).over(Window.partitionBy("part", "own"))
    return walked.withColumn("shapley", over_orders).join(F.broadcast(step_rows), "edge").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of the five filters over all documents, with the labelled documents it costs."""
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(document_failures(read(spark, folder, "documents")).join(labels, "doc_id", "left"), FILTERS)
