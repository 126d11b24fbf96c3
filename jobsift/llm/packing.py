"""Hierarchical packing of documents into training sequences of several context sizes.

A document fills windows of the largest context first. What remains goes to the smallest tier
that holds it. The windows of long remainders are then filled with pieces of the shorter tiers,
and what is left of each tier fills windows of its own size. Pieces are cut where a gap would stay
open, so only the last window of a task is padded. Windows of one context are dealt to steps of
equal token count and nearly equal attention cost.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from jobsift.llm.chunks import ChunkMemo, read, text_rows, tokenizer_file

CONTEXTS = (256, 512, 1024)
#: Distinct words whose ids a task remembers, about 200 bytes each.
KNOWN_WORDS = 1_000_000
#: Pieces that a task holds before it packs them.
POOL = 4096
#: Tokens in one training step of one worker.
STEP_TOKENS = 8192
#: Windows that one document fills are dealt to steps once there are enough for so many.
WHOLE_STEPS = 8
COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "context": pa.int32(),
    "step_id": pa.int64(),
}
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, context int, step_id long")


@cache
def encoder(tokenizer_file: str) -> ChunkMemo:
    """Encodes texts to four bytes for each id by the byte-level tokenizer of a JSON file.

    A special token's name within a text is ordinary text: a document can't end itself. Chunks that
    begin with a separator are encoded joined, which is faster, and cut apart again by
    the number of bytes that each token stands for.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    widths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, rank in tokenizer.get_vocab().items():
        widths[rank] = len(token)  # one character for each byte

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        if not chunks:
            return []
        joined: list[list[str]] = []
        for chunk in chunks:
            if joined and chunk[0] in " \n":
                joined[-1].append(chunk)
            else:
                joined.append([chunk])
        encoded = tokenizer.encode_batch_fast([*map("".join, joined)], add_special_tokens=False)
        ids = np.concatenate([np.array(encoding.ids, "<u4") for encoding in encoded])
        ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(widths[ids]), ends, side="right")).tolist()]
        held = ids.tobytes()
        return [held[start:end] for start, end in zip(cuts, cuts[1:])]

    return ChunkMemo(encode_chunks, limit=KNOWN_WORDS)


class TierPacker:
    """Packs one task's documents. A piece is ``(length, doc_id, start, ids, doc_tokens)``."""

    def __init__(self, contexts: tuple[int, ...], first_id: int):
        self.contexts = sorted(contexts)
        self.pool: list[tuple] = []  # by length
        self.whole: list[list[tuple]] = []  # windows that one document fills
        self.next_sequence = self.next_step = first_id
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, full = len(ids) // 4, self.contexts[-1]
        whole = total - total % full
        for at in range(0, whole, full):
            self.whole.append([(full, doc_id, at, ids[4 * at : 4 * (at + full)], total)])
            if len(self.whole) * full >= WHOLE_STEPS * STEP_TOKENS:
                self.emit(full, self.whole)
                self.whole = []
        if whole < total:
            self.put((total - whole, doc_id, whole, ids[4 * whole :], total))

    def put(self, piece: tuple) -> None:
        insort(self.pool, piece, key=lambda p: p[0])

    def fill(self, context: int) -> list[tuple]:
        """A window opened by the longest piece and filled with the longest that fit, the last one cut."""
        window, room = [], context
        while room and self.pool:
            at = bisect_right(self.pool, room, key=lambda p: p[0]) - 1
            length, doc_id, start, ids, total = self.pool.pop(max(at, 0))
            if length > room:
                self.put((length - room, doc_id, start + room, ids[4 * room :], total))
                length, ids = room, ids[: 4 * room]
            window.append((length, doc_id, start, ids, total))
            room -= length
        return window

    def pack(self, last: bool = False) -> None:
        """Pack the pool from the longest tier down; an unfilled window waits for more pieces."""
        held = sum(piece[0] for piece in self.pool)
        for below, context in reversed([*zip([0, *self.contexts], self.contexts)]):
            windows = []
            if context == self.contexts[-1]:
                windows, self.whole = self.whole, []
            while held >= context and self.pool[-1][0] > below:
                windows.append(self.fill(context))
                held -= context
            self.emit(context, windows)
        if last and self.pool:
            self.emit(self.contexts[-1], [self.fill(self.contexts[-1])])

    def emit(self, context: int, windows: list[list[tuple]]) -> None:
        steps = -(-len(windows) * context // STEP_TOKENS)
        windows.sort(key=lambda window: -sum(piece[0] ** 2 for piece in window))
        for n, window in enumerate(windows):
            lap, place = divmod(n, steps)
            step = self.next_step + (steps - 1 - place if lap % 2 else place)  # there and back: even costs
            offset = 0
            for length, doc_id, start, ids, total in window:
                self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.next_sequence, offset, context, step))
                offset += length
            self.next_sequence += 1
        self.next_step += steps

    def taken(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[] for _ in COLUMNS]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COLUMNS.values())], [*COLUMNS])


def pack_documents(documents: DataFrame, tokenizer_file: str, separator: int = 0,
                   contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row for each piece of a document in a sequence.

    A document is its text's ids and the separator id; a null or empty text is the separator
    alone. ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence. A sequence is as long as its ``context``, but for the last of each task, which is
    padded. Repeated rows are packed as often as they occur. Ids of sequences and steps rest on
    the task and its order of rows, so a task that runs again gives the same.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([separator], "<u4").tobytes()
        packer = TierPacker(contexts, TaskContext.get().partitionId() << 33)
        for batch in text_rows(batches):
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for doc_id, ids in zip(doc_ids, encode([text or "" for text in texts])):
                packer.add(doc_id, b"".join([*ids, end]))
            if len(packer.pool) >= POOL:
                packer.pack()
            yield packer.taken()
        packer.pack(last=True)
        yield packer.taken()

    return documents.select(documents["doc_id"].cast("long"), documents["text"]).mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.json"))
