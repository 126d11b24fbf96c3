"""Finding many terms in many texts through an index from character sequences to terms.

A term is filed under its first characters. Each text lists its distinct character sequences of
those lengths once, and only terms filed under one of them are then looked for in the text. The
work follows the texts' length and the terms that nearly match, not texts times terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import WORD_CHAR

#: A term is filed under as many of its first characters as the largest of these that it has.
KEY_LENGTHS = (8, 4, 2, 1)


def stands_in(text: Column, term: Column, whole_word_max_len: int) -> Column:
    """Whether the term occurs in the text, as a whole word if it has at most so many characters."""
    pattern = F.concat(F.lit(rf"(?<!{WORD_CHAR})\Q"), term, F.lit(rf"\E(?!{WORD_CHAR})"))
    return F.when(F.length(term) > whole_word_max_len, F.contains(text, term)).otherwise(F.regexp_like(text, pattern))


def sequences(text: Column) -> Column:
    """The text's distinct character sequences of the key lengths."""
    none = F.array().cast("array<string>")

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        return F.when(F.length(text) >= n, F.transform(starts, lambda at: F.substring(text, at, F.lit(n)))).otherwise(none)

    return F.array_distinct(F.concat(*map(of_length, KEY_LENGTHS)))


def with_indexed_terms(df: DataFrame, text: Column, terms: DataFrame, whole_word_max_len: int, name: str) -> DataFrame:
    """Add the array of the distinct ``terms`` (column ``term``) that occur in ``text``, sorted.

    Equal texts are looked up once. A null text has no terms; null and empty terms are never found.
    """
    key = F.lit(None).cast("string")
    for n in reversed(KEY_LENGTHS):
        key = F.when(F.length("term") >= n, F.substring("term", 1, n)).otherwise(key)
    filed = terms.select("term").where(F.length("term") > 0).distinct().select("term", key.alias("_key"))
    df = df.withColumn("_text_hash", F.xxhash64(text))
    texts = df.select("_text_hash", text.alias("_t")).where("_t is not null").dropDuplicates(["_text_hash", "_t"])
    likely = texts.select("_text_hash", F.explode(sequences(F.col("_t"))).alias("_key")).join(filed, "_key").groupBy(
        "_text_hash").agg(F.collect_set("term").alias("_likely"))
    found = F.filter("_likely", lambda term: stands_in(text, term, whole_word_max_len))
    return df.join(likely, "_text_hash", "left").withColumn(
        name, F.coalesce(F.array_sort(found), F.array().cast("array<string>"))).drop("_text_hash", "_likely")
