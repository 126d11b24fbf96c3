"""Passages that stand earlier in the corpus too, found by merging Burrows-Wheeler transforms.

Every 100 bytes hold an anchor, the place whose next 32 bytes have the least hash, and equal
strings have equal anchors. So only strings around an anchor that occurs twice can repeat. The
stretches around such an anchor meet in one task. There they are dealt into shards, and each
shard's suffixes are sorted into a transform whose symbols are blocks of 25 bytes. Two transforms are merged by
refining how they interleave: each pass orders the suffixes by one more block, and after four
passes suffixes with equal first 100 bytes stand together, without sorting all of them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.chunks import read
from jobsift.session import new_run_folder

#: Repeated strings have so many bytes, which are so many blocks.
LENGTH, BLOCK = 100, 25
ANCHOR = 32
#: Bytes handled at once. A longer text is handled in pieces.
PIECE = 1 << 19
#: Bytes of stretches in a shard, and in all the shards that are merged together.
SHARD, MERGED = 1 << 18, 1 << 19
#: Around an anchor with more stretches than this, each string is compared on its own.
CROWD = 20_000
PLACE = np.uint64(2**23 - 1)  # low bits that hold a place within a piece


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place on."""
    factor, part, at, size, found = np.uint64(0x9E3779B97F4A7C15), data.astype(np.uint64) + np.uint64(1), 0, 1, None
    join = lambda a, b: a[: len(b)] * factor + (b ^ b >> np.uint64(29))
    while size <= width:
        if width & size:
            found, at = part if found is None else join(found, part[at:]), at + size
        part, size = (join(part, part[size:]) if 2 * size <= width else part), 2 * size
    return (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``start, windows, key, kind`` of each stretch of strings that have one anchor.

    ``ends`` has for each byte where its text ends. ``key`` is the anchor's hash and ``kind`` that of the whole stretch.
    """
    if len(data) < LENGTH:
        return (np.array([], np.int64),) * 4
    hashes = window_hashes(data, ANCHOR)
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(data) - LENGTH + 1], least[span - size :])
    whole = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends[: len(least)])
    if not len(whole):
        return (np.array([], np.int64),) * 4
    anchors = (least[whole] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(whole) != 1)))
    start, windows = whole[first], np.diff(np.append(first, len(whole)))
    kind, end = windows.astype(np.uint64), start + windows + LENGTH - 1
    for at in (0, 32, 64, LENGTH - ANCHOR):  # from both ends these cover a stretch
        kind = (kind * np.uint64(0xBF58476D1CE4E5B9) + hashes[start + at]) * np.uint64(0x94D049BB133111EB) + hashes[end - ANCHOR - at]
    return start, windows, hashes[anchors[first]].view(np.int64), kind.view(np.int64)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to a bounded size: ``ids``, ``offsets`` in their texts, ``sizes`` and the bytes."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def joined():
        ids, offsets, parts = zip(*held)
        return np.array(ids), np.array(offsets), np.array([*map(len, parts)]), np.frombuffer(b"".join(parts), np.uint8)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer()
            for at in range(0, len(text), PIECE):
                part = text[at : at + PIECE + LENGTH - 1].to_pybytes()
                if held and size + len(part) > PIECE:
                    yield joined()
                    held, size = [], 0
                held.append((doc_id, at, part))
                size += len(part)
    if held:
        yield joined()


def anchored_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, kind, doc_id, start, windows``; copies within a piece have no kind, and a key of their own."""
    for ids, offsets, sizes, data in pieces(batches):
        begins = np.cumsum(sizes) - sizes
        start, windows, key, kind = stretches(data, np.repeat(begins + sizes, sizes))
        text = np.searchsorted(begins, start, "right") - 1
        doc_id, start = ids[text], start - begins[text] + offsets[text]
        order = np.lexsort((start, doc_id, kind, key))
        key, kind, doc_id, start, windows = (column[order] for column in (key, kind, doc_id, start, windows))
        fresh = np.append(True, (key[1:] != key[:-1]) | (kind[1:] != kind[:-1]))[: len(key)]
        first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        copy = (doc_id != doc_id[first]) | (start != start[first])
        key = np.where(copy, doc_id * 31 + start, key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(kind, mask=copy), *map(pa.array, (doc_id, start, windows))], ["key", "kind", "doc_id", "start", "windows"])


def in_order(names: np.ndarray) -> np.ndarray:
    """Places by their names, numbers below 2^42, and then as they stand."""
    bits = len(names).bit_length()
    return np.sort(names << bits | np.arange(len(names))) & (1 << bits) - 1


@dataclass
class Transform:
    """Suffixes in the order of their first blocks: the block before each (0: none), which string
    starts there (-1: none), and the number of its group, whose first 100 bytes are equal."""

    before: np.ndarray
    strings: np.ndarray
    groups: np.ndarray
    ends: int

    @classmethod
    def of(cls, texts: list[bytes], numbers: np.ndarray) -> Transform:
        """Of one shard's texts. ``numbers`` has the number of each text's first string."""
        sizes = np.array([*map(len, texts)]) + 1  # a suffix for each byte and the end
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"\0".join(texts) + bytes(BLOCK), np.uint8)
        place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        left = np.repeat(sizes, sizes) - 1 - place
        blocks = np.where(left >= BLOCK, window_hashes(data, BLOCK)[: len(place)] | np.uint64(1), 0)
        before = np.where(place >= BLOCK, np.append(np.zeros(BLOCK, np.uint64), blocks)[: len(place)], 0)
        _, ranks = np.unique(np.append(blocks, np.zeros(LENGTH, np.uint64)), return_inverse=True)
        for size in (BLOCK, 2 * BLOCK):  # ranks by so many bytes make ranks by twice as many
            pairs = ranks[: len(place)] * len(ranks) + np.where(left >= size, ranks[size:][: len(place)], 0)
            order = np.argsort(pairs)
            new = np.append(False, np.diff(pairs[order]) != 0)
            ranks[order] = np.cumsum(new)
        strings = np.where(left >= LENGTH, np.repeat(numbers, sizes) + place, -1)
        return cls(before[order], strings[order], ranks[order], BLOCK * len(texts))

    def merge(self, other: Transform) -> Transform:
        """Both in one order. Each pass moves a suffix to the one that starts a block before it."""
        from_other = np.repeat([False, True], [len(self.before), len(other.before)])
        ends = np.repeat([False, True], [self.ends, other.ends])
        groups = np.zeros(len(from_other), np.int64)

        def woven(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            both = np.empty(len(from_other), a.dtype)
            both[~from_other], both[from_other] = a, b
            return both

        _, names = np.unique(np.append(self.before, other.before), return_inverse=True)
        of_self, of_other = np.split(names, [len(self.before)])
        for _ in range(LENGTH // BLOCK):
            before = woven(of_self, of_other)
            order = in_order(before)[len(ends) :]  # as many suffixes have no block before them as have none left
            before, groups = before[order], groups[order]
            new = np.append(True, (before[1:] != before[:-1]) | (groups[1:] != groups[:-1]))[: len(order)]
            groups = np.append(np.zeros(len(ends), np.int64), np.cumsum(new))
            from_other = np.append(ends, from_other[order])
        return Transform(woven(self.before, other.before), woven(self.strings, other.strings), groups, len(ends))


def repeated_strings(texts: list[bytes], places: np.ndarray) -> np.ndarray:
    """For every string of 100 bytes in the texts whether an equal one has a smaller place.

    ``places`` has the strings' places in the order of texts and of starts within them.
    """
    numbers = np.cumsum([0] + [len(text) - LENGTH + 1 for text in texts])[:-1]
    shards = -(-sum(map(len, texts)) // SHARD)
    merged = [Transform.of(texts[n::shards], numbers[n::shards]) for n in range(shards)]
    while len(merged) > 1:
        merged = [a.merge(b) for a, b in zip(merged[::2], merged[1::2])] + merged[len(merged) // 2 * 2 :]
    held = merged[0].strings >= 0
    strings, groups = merged[0].strings[held], merged[0].groups[held]
    first = np.append(True, groups[1:] != groups[:-1])
    earliest = np.minimum.reduceat(places[strings], np.flatnonzero(first))
    repeated = np.zeros(len(places), bool)
    repeated[strings] = places[strings] > earliest[np.cumsum(first) - 1]
    return repeated


def compared_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, start, windows`` of repeated strings among stretches ``key, doc_id, start, text`` in key order."""

    def result(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        _, doc_ids, starts, texts = zip(*rows)
        _, ranks = np.unique(doc_ids, return_inverse=True)
        windows = np.array([len(text) - LENGTH + 1 for text in texts])
        row = np.repeat(np.arange(len(rows)), windows)
        start = np.array(starts)[row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = np.flatnonzero(repeated_strings(texts, ranks[row] << 32 | start))
        first = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(row[found]) != 0))[: len(found)])
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(doc_ids)[row[found[first]]]), pa.array(start[found[first]]), pa.array(np.diff(np.append(first, len(found)))),
        ], ["doc_id", "start", "windows"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= MERGED and row[0] != rows[-1][0]:
                yield result(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield result(rows)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, start, windows``: strings of 100 bytes, in stretches by their first bytes, that start earlier too.

    Earlier means under a smaller id or further to the front of the same text.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "passages")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    around = Window.partitionBy("key").orderBy("kind", "doc_id", "start")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = lambda name: F.lag(name).over(around)
    found = texts.mapInArrow(anchored_stretches, "key long, kind long, doc_id long, start long, windows long").select(
        "*", (F.min("kind").over(whole) != F.max("kind").over(whole)).alias("differ"), (F.count("*").over(whole) > CROWD).alias("crowded"),
        F.coalesce(last("kind") == F.col("kind"), F.col("kind").isNull()).alias("copy"),
        F.coalesce((last("kind") == F.col("kind")) & (last("doc_id") == F.col("doc_id")) & (last("start") == F.col("start")), F.lit(False)).alias("again"),
    ).where("not again")  # rows that repeat an id
    found = written(found.where("copy or differ"), "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text, rows = text.as_buffer(), []
                for stretch in own:
                    start, windows = stretch["start"], stretch["windows"]
                    if stretch["crowded"]:
                        strings = (text[at : at + LENGTH].to_pybytes() for at in range(start, start + windows))
                        rows += [(None, xxhash.xxh3_128_digest(string), at, None) for at, string in enumerate(strings, start)]
                    else:
                        rows.append((stretch["key"], None, start, text[start : start + windows + LENGTH - 1].to_pybytes()))
                key, string, start, cuts = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key, pa.int64()), pa.array(string, pa.binary()), pa.array([doc_id] * len(rows), pa.int64()), pa.array(start, pa.int64()),
                    pa.array(cuts, pa.binary())], ["key", "string", "doc_id", "start", "text"])

    wanted = found.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "windows", "crowded")).alias("own"))
    cuts = written(texts.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "own").mapInArrow(
        cut, "key long, string binary, doc_id long, start long, text binary"), "cuts")
    compared = cuts.where("key is not null").select("key", "doc_id", "start", "text").repartition("key").sortWithinPartitions(
        "key").mapInArrow(compared_stretches, "doc_id long, start long, windows long")
    alone = cuts.where("string is not null").withColumn(
        "place", F.rank().over(Window.partitionBy("string").orderBy("doc_id", "start"))).where("place > 1")
    return found.where("copy").select("doc_id", "start", "windows").unionByName(compared).unionByName(
        alone.select("doc_id", "start", F.lit(1).cast("long").alias("windows")))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every row's text (UTF-8) without what stands earlier.

    Every byte is removed that lies in a string of 100 bytes which also starts earlier: under a
    smaller id, or further to the front of the same text. Strings are judged as given, not by what
    is left. A null text counts as empty. Rows that repeat an id count as one text; a row without
    an id keeps its text whole, and no other text is compared with it. Other columns aren't read.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, own in zip(batch.column(1), batch.column(2).to_pylist()):
                text, parts, at, n = text.as_buffer(), [], 0, 0
                for start, windows in sorted((stretch["start"], stretch["windows"]) for stretch in own or ()):
                    if start > at or not n:
                        parts.append(text[at:start])
                        n += 1
                    at = max(at, start + windows + LENGTH - 1)
                kept.append(b"".join([*parts, text[at:]]))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeated = repeated_passages(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("own"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.join(repeated.hint("merge"), "doc_id", "left").select("doc_id", "text", "own").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages that stand earlier, with a checksum of what it keeps."""
    return without_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
