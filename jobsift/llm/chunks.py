"""Encoding long texts word by word with a bounded memo, inside one task."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class ChunkMemo:
    """Encodes texts word by word, each distinct word once.

    A text is cut before every space and line feed that stands between two visible characters.
    Tokenizers that never join such a separator to the word before it give the same result for
    the chunks as for the whole text. A text with any other run of white space is encoded at
    once. The memo is emptied before it would hold more than ``limit`` words, and words of over
    ``longest`` characters leave it with their batch, which bounds its memory. With ``leading_space`` every text is encoded as if a space came before it.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable], limit: int = 500_000, longest: int = 60, leading_space: bool = False):
        self.encode_many = encode_many
        self.limit = limit
        self.prefix, self.start = (" ", "") if leading_space else ("", "\0")
        self.longest = longest
        self.known: dict[str, object] = {}
        self.passing: list[str] = []

    @staticmethod
    def separable(chunk: str) -> bool:
        visible = chunk[1:] if chunk[:1] in ("\n", "\0") else chunk
        return bool(visible) and not (visible[0].isspace() or visible[-1].isspace())

    @staticmethod
    def source(chunk: str) -> str:
        return {"\0": chunk[1:], "\n": chunk}.get(chunk[0], " " + chunk)

    def encode(self, texts: list[str]) -> Iterator[list]:
        """For each text what its chunks are encoded to, in order; nothing for an empty text."""
        for word in self.passing:
            self.known.pop(word, None)
        cut = [[""] if "\0" in text else (self.start + text).replace("\n", " \n").split(" ") for text in texts]
        words = set().union(*cut)
        missing = words - self.known.keys()
        if len(self.known) + len(missing) > self.limit:
            self.known.clear()
            missing = words
        new = [*filter(self.separable, missing)]
        self.passing = [word for word in new if len(word) > self.longest]
        self.known.update(zip(new, self.encode_many([*map(self.source, new)])))
        for text, chunks in zip(texts, cut):
            try:
                yield [*map(self.known.__getitem__, chunks)]
            except KeyError:
                yield [*self.encode_many([self.prefix + text])] if text else []


def text_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that decoded texts take little memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
