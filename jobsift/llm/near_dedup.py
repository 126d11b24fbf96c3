"""Near-duplicate documents by b-bit MinHash.

A document is its set of five-word shingles. Bands of minima bring similar sets together; of the
other minima only two bits each are kept, and how many of these agree, less what agrees by chance,
estimates the similarity. Estimated pairs are confirmed on the full sets.

Documents with equal sets form a class that one document stands for. In each bucket of a band all
members are first compared with one of them, which joins large groups of copies without comparing
all pairs. Members that are still apart are then compared if they also share one of their rarest
shingles, as two similar sets must; a passage that many unlike texts hold makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.chunks import read, text_rows
from jobsift.session import new_run_folder

WORDS = 5
SIMILARITY = 75  # percent
#: A pair of sets at the threshold misses every band with a chance of 5 in a million.
BANDS, ROWS = 32, 4
#: Estimates spread by 0.046 around a similarity of 0.75; pairs this far below it are dropped.
LEAST_ESTIMATE = 0.5
MIX = np.random.default_rng(7).integers(1, 2**63, (4, BANDS * ROWS), np.uint64) << np.uint64(1) | np.uint64(1)


def shingles(text: bytes, size: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a shorter text is one shingle."""
    words = text.lower().split()  # of bytes: A-Z, and ASCII white space
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    mixed = sum(hashes[i : len(hashes) - size + 1 + i] * MIX[0, i] for i in range(size))
    return np.unique((mixed ^ (mixed >> np.uint64(29))) * MIX[1, size])


def minima(found: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least, rows = np.full(len(factors), 2**64 - 1, np.uint64), 2**18 // len(factors)
    for at in range(0, len(found), rows):
        least = np.minimum(least, (found[at : at + rows, None] * factors + terms).min(axis=0))
    return least


def signature(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each band, and two bits of every minimum, packed into 64-bit numbers."""
    keys = (least.reshape(BANDS, ROWS) * MIX[0, :ROWS]).sum(axis=1, dtype=np.uint64) * MIX[1, :BANDS]
    bits = (least * MIX[1] >> np.uint64(62)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return keys.view(np.int64), np.bitwise_or.reduce(bits, axis=1).view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, high, low, keys, bits``: the set's own hash and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            sizes, high, low, keys, bits = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text or b"")
                whole = xxhash.xxh128_intdigest(found.tobytes())
                key, bit = signature(minima(found, MIX[2], MIX[3])) if len(found) else ([], [])
                sizes.append(len(found))
                high.append((whole >> 64) - 2**63 if len(found) else None)
                low.append(whole % 2**64 - 2**63 if len(found) else None)
                keys.append(key)
                bits.append(bit)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "high", "low", "keys", "bits"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id long, n_shingles long, high long, low long, keys array<long>, bits array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity from two signatures, corrected for bits that agree by chance."""
    odd = F.lit(0x5555555555555555)

    def differing(i: int) -> Column:
        apart = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        return F.bit_count(apart.bitwiseOR(F.shiftrightunsigned(apart, 1)).bitwiseAND(odd))

    same = 1 - sum(differing(i) for i in range(BANDS * ROWS // 32)) / (BANDS * ROWS)
    return (same - 0.25) / 0.75


def sizes_allow(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


class Run:
    """One search, with the tables that it writes under the shared work folder."""

    def __init__(self, documents: DataFrame):
        self.documents = documents
        self.spark = documents.sparkSession
        self.folder = new_run_folder(self.spark, "near-duplicates")

    def written(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def shingle_sets(self, wanted: DataFrame) -> DataFrame:
        """``doc_id, shingles``: the full set of each wanted document.

        The texts are joined by a sort at every size, so that what is moved grows as they do.
        """

        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_rows(batches):
                found = [shingles(text or b"").view(np.int64) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

        texts = self.documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        return self.written(texts.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(
            compute, "doc_id long, shingles array<long>"), "sets")

    def confirmed(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """Those pairs ``a, b`` whose full sets are similar enough."""
        both = pairs.select("a", "b").distinct().join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return self.written(both.where(
            100 * shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"), name)

    def components(self, links: DataFrame, name: str) -> DataFrame:
        """``doc_id, component``: the smallest id that links lead to, for every linked id.

        Each round ties all larger neighbours, then all smaller ones, to the smallest neighbour,
        until every id is tied to one other that is tied to no smaller one.
        """
        edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        for n in count():
            ends = edges.select(F.explode(F.array(
                F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("end"))
            tied = ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.count("*").alias("all"))
            if tied.where("up > 1 or up = 1 and all > 1").isEmpty():
                break
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
            large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
            least = large.groupBy("a").agg(F.min("b").alias("least"))
            small = large.join(least, "a").select(F.explode(F.array(
                F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            edges = self.written(small.select("e.a", "e.b").where("a > b").distinct(), f"{name}-{n}")
        return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))

    def joined_further(self, joined: DataFrame, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """The components after confirming those pairs ``a, b`` that lie in different ones."""
        of = lambda end: F.coalesce(f"of_{end}", end)
        apart = pairs.join(joined.toDF("a", "of_a"), "a", "left").join(joined.toDF("b", "of_b"), "b", "left").where(of("a") != of("b"))
        more = self.confirmed(apart, sets, f"{name}-confirmed")
        return joined if more.isEmpty() else self.components(joined.toDF("a", "b").unionByName(more), name)

    def rare_pairs(self, members: DataFrame, joined: DataFrame, marks: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs ``a, b`` of different components that share a bucket's crowd and a rare shingle.

        Each set is ordered from its rarest shingle to its most frequent. Of two sets similar
        enough, the smaller one's first seventh and the larger one's first quarter (and one more
        each) have a shingle in common, and after the first such shingle both have enough left.
        """
        rest = members.where("members > 2").select("key", "doc_id").join(joined, "doc_id", "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        several = rest.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first != last")
        rest = self.written(rest.join(several, "key", "left_semi").select("doc_id", "component").distinct(), "rest")
        held = self.written(sets.join(rest, "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("shingle")), "held")
        often = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
        # A shingle that one set alone holds comes before all others, so only their number counts.
        ordered = held.join(often, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("own"))
        n, place = F.col("set.n"), F.col("set.n") - F.size("own") + F.col("at")
        first = ordered.join(rest, "doc_id").join(marks, "doc_id").select(
            "doc_id", "component", "set", "own", F.posexplode("own").alias("at", "shingle")
        ).select("doc_id", "component", "set", place.alias("place"), "shingle.shingle", (place <= n - F.ceil(6 * n / 7)).alias("early")
        ).where(place <= n - F.ceil(SIMILARITY * n / 100))
        first = self.written(first, "first")
        # The largest component that holds a shingle is compared with the others, not with itself.
        main = first.groupBy("shingle", "component").count().groupBy("shingle").agg(
            F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
        first = first.join(main.select("shingle", "main"), "shingle")
        x, y = first.where("component != main").alias("x"), first.alias("y")
        x_n, y_n = F.col("x.set.n"), F.col("y.set.n")
        x_smaller = F.struct(x_n, "x.doc_id") < F.struct(y_n, "y.doc_id")
        return x.join(y, (
            (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
            & F.when(x_smaller, F.col("x.early")).otherwise(F.col("y.early")) & sizes_allow(x_n, y_n)
            & ((100 + SIMILARITY) * F.least(x_n - F.col("x.place"), y_n - F.col("y.place")) >= SIMILARITY * (x_n + y_n))
            & (estimate(F.col("x.set.bits"), F.col("y.set.bits")) >= LEAST_ESTIMATE)
        )).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))

    def find(self) -> DataFrame:
        """``doc_id, n_shingles, component_id`` of every row."""
        drawn = self.written(sketches(self.documents), "sketches")
        named = drawn.where("n_shingles > 0 and doc_id is not null")
        classes = self.written(named.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id")), "classes")
        leaders = named.join(classes, ["high", "low", "doc_id"], "left_semi")
        leaders = self.written(leaders.select("doc_id", F.struct(F.col("n_shingles").alias("n"), "bits").alias("set"), "keys"), "leaders")

        places = leaders.select("doc_id", F.explode("keys").alias("key"))
        centre = F.min_by("doc_id", F.xxhash64("doc_id", "key"))
        shared = places.groupBy("key").agg(centre.alias("centre"), F.count("*").alias("members")).where("members > 1")
        members = self.written(places.join(shared, "key"), "members")
        marks = leaders.select("doc_id", "set")
        sets = self.shingle_sets(members.select("doc_id").distinct())

        stars = members.where("doc_id != centre").select("doc_id", "centre").distinct().join(marks, "doc_id").join(
            marks.toDF("centre", "other"), "centre").withColumn("estimate", estimate(F.col("set.bits"), F.col("other.bits")))
        stars = self.written(stars.where(
            sizes_allow(F.col("set.n"), F.col("other.n")) & (F.col("estimate") >= LEAST_ESTIMATE)
        ).select("doc_id", "centre", "estimate"), "stars")
        # Most groups are joined by each member's likeliest pair, which leaves few others to confirm.
        likeliest = stars.groupBy("doc_id").agg(F.max_by("centre", F.struct("estimate", "centre")).alias("centre"))
        joined = self.components(self.confirmed(likeliest.toDF("a", "b"), sets, "likeliest"), "joined")
        joined = self.joined_further(joined, stars.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")), sets, "stars")
        reached = self.joined_further(joined, self.rare_pairs(members, joined, marks, sets), sets, "others")

        leaders_of = classes.join(reached, "doc_id", "left").select(
            "high", "low", F.coalesce("component", "doc_id").alias("component"))
        return drawn.select("doc_id", "n_shingles", "high", "low").join(leaders_of, ["high", "low"], "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row.

    Documents are linked if their sets share 75 percent of what either holds; ``component_id`` is
    the smallest id that links lead to and ``kept`` marks it. Texts without words, null ones too,
    are linked with nothing. Rows with the same id count as one document with all their texts; a
    row without an id takes no part, has no component and is kept.
    """
    return Run(documents).find().withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one left of each group; copies of a row under the same id all stay."""
    gone = near_duplicates(documents).where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents, with the one to keep of each."""
    return near_duplicates(read(spark, folder, "documents"))
