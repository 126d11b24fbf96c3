"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters within words. A
document's own list is compared with each profile: every n-gram adds the number of ranks that it
is out of place, or the most possible if the profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.chunks import read, text_rows

#: N-grams in a profile.
PROFILE = 400
UNDETERMINED = "und"


@cache
def letters() -> np.ndarray:
    """For every code point itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint64)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams as numbers, and how often each occurs. A word's edges count as a blank."""
    points = letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
    points = points[(points > 0) | np.append(points[1:] > 0, False)]
    if not points.any():
        return np.array([], np.uint64), np.array([], np.int64)
    points = np.append(points, np.uint64(0))
    one, two, three = points, points[1:], points[2:]
    pairs = one[:-1] << np.uint64(21) | two
    triples = pairs[:-1] << np.uint64(21) | three
    return np.unique(np.concatenate([
        one[one > 0], pairs[(one[:-1] > 0) | (two > 0)], triples[two[:-1] > 0]
    ]), return_counts=True)


def ranked(found: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, ties by their number."""
    return found[np.lexsort((found, -counts))[:size]]


def language_profiles(documents: DataFrame, size: int = PROFILE) -> DataFrame:
    """``lang, gram, rank`` from all documents that have a language and a text."""
    labelled = documents.where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            by_language = {}
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                by_language.setdefault(lang, []).append(grams(text))
            for lang, counted in by_language.items():
                found, counts = (np.concatenate(part) for part in zip(*counted))
                found, places = np.unique(found, return_inverse=True)
                totals = np.bincount(places, counts, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(totals)], ["lang", "gram", "n"])

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= size)
        .select("lang", "gram", (F.col("place") - 1).alias("rank"))
    )


class Identifier:
    """Compares texts with the profiles; ``rows`` are (lang, gram, rank)."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in rows})
        self.known = np.unique(np.array([gram for _, gram, _ in rows], np.uint64))
        self.ranks = np.full((len(self.langs), len(self.known) + 1), -1, np.int64)  # the last: unknown
        for lang, gram, rank in rows:
            self.ranks[self.langs.index(lang), np.searchsorted(self.known, np.uint64(gram))] = rank

    def identify(self, text: str | None) -> tuple[str, float]:
        own = ranked(*grams(text or ""), self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.known, own)
        at[(at == len(self.known)) | (self.known[np.minimum(at, len(self.known) - 1)] != own)] = len(self.known)
        ranks = self.ranks[:, at]
        out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(out_of_place.argmin())
        return self.langs[best], 1.0 - float(out_of_place[best]) / (self.size * len(own))


def identifier(profiles: DataFrame, size: int = PROFILE) -> Identifier:
    """The profiles as one small object: ``size`` rows for each language."""
    return Identifier([(r.lang, r.gram, r.rank) for r in profiles.collect()], size)


def identify_languages(documents: DataFrame, learned: Identifier) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document's whole text.

    ``score`` is 1 less the share of the largest possible distance. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no profile was learned; equal
    distances go to the first language by name. Repeated rows stay, and other columns aren't read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            found = [learned.identify(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return documents.select(documents["doc_id"].cast("long"), documents["text"]).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def in_held_out_fold(doc_id: str = "doc_id"):
    """Every third document by its id's checksum; no profile is learned from these."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    documents = read(spark, folder, "documents")
    learned = identifier(language_profiles(documents.where(~in_held_out_fold())))
    return identify_languages(documents, learned).select(
        "doc_id", in_held_out_fold().alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame, least_score: float = 0.25) -> DataFrame:
    """The documents in one of the languages of their labels.

    A text without letters, or as far from every profile as other languages are, is rejected.
    Without labelled documents no language is known, and all texts with letters stay.
    """
    learned = identifier(language_profiles(documents))

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        if not learned.langs:
            return texts.map(lambda text: any(map(str.isalpha, text or ""))).astype(bool)
        return texts.map(lambda text: learned.identify(text)[1] >= least_score).astype(bool)

    return documents.where(identified("text"))
