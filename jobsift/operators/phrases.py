"""Phrases that set genuine postings apart and that no term list has yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.lexicon import Lexicon
from jobsift.operators import postings, roles
from jobsift.session import checkpointed

#: The longest phrase, in words.
WORDS = 3


def words(text: str | Column) -> Column:
    """Runs of letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def neighbours(of: Column) -> Column:
    """All phrases of one to three neighbouring words, joined by spaces."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(of) - n + 1)
        none = F.array().cast("array<string>")
        return F.when(F.size(of) >= n, F.transform(starts, lambda at: F.array_join(F.slice(of, at, n), " "))).otherwise(none)

    return F.concat(*[of_length(n) for n in range(1, WORDS + 1)])


def judged_postings(bronze: DataFrame, lex: Lexicon) -> DataFrame:
    """``genuine, phrases`` of the first stored posting of each duplicate key.

    The words are written once: they are read for the totals and for the phrases, and a filter
    that Spark derives from the phrases would otherwise split the text again for each of them.
    """
    scored = roles.role_columns(postings.with_dedup_keys(postings.parsed_postings(bronze)), lex)
    first = F.min(F.struct(F.col("ingested_at").isNull().alias("undated"), "ingested_at", "bronze_id", "title", "description_clean",
                           F.col("is_genuine_de_role").alias("genuine"))).alias("first")
    texts = scored.groupBy("dedup_hash").agg(first).select(
        "first.genuine", words("first.title").alias("title"), words("first.description_clean").alias("description"))
    texts = checkpointed(texts, bronze.sparkSession)
    none = F.array().cast("array<string>")
    return texts.select("genuine", F.array_distinct(F.concat(
        F.coalesce(neighbours(F.col("title")), none), F.coalesce(neighbours(F.col("description")), none))).alias("phrases"))


def without_known(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The phrases that neither contain the words of a known term nor stand within them."""
    terms = lexicon.select(words("term").alias("words")).where(F.size("words") > 0)
    within = terms.select(F.explode(neighbours(F.col("words"))).alias("phrase")).distinct()
    whole = terms.where(F.size("words") <= WORDS).select(F.array_join("words", " ").alias("part")).distinct()
    parts = phrases.select("phrase", F.explode(F.array_distinct(neighbours(F.split("phrase", " ")))).alias("part"))
    containing = parts.join(whole, "part", "left_semi").select("phrase").distinct()
    return phrases.join(within, "phrase", "left_anti").join(containing, "phrase", "left_anti")


def find_new_role_terms(bronze: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` phrases that speak most clearly for a genuine posting, by the log-likelihood ratio.

    Only phrases that a larger share of the genuine postings has are kept. There are none unless
    some postings are genuine and some are not.
    """
    rows = judged_postings(bronze, Lexicon.from_table(lexicon))
    counts = [F.count_if("genuine").alias("genuine"), F.count_if(~F.col("genuine")).alias("other")]
    totals = rows.agg(*counts).first()
    found = rows.select("genuine", F.explode("phrases").alias("phrase")).groupBy("phrase").agg(*counts)
    more = F.col("genuine") * F.lit(totals.other) > F.col("other") * F.lit(totals.genuine)
    everything = totals.genuine + totals.other

    def part(count: Column, row: Column, column: int) -> Column:
        expected = row * F.lit(float(column)) / F.lit(float(max(everything, 1)))
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    having = F.col("genuine") + F.col("other")
    lacking = F.lit(everything) - having
    score = 2 * (
        part(F.col("genuine"), having, totals.genuine) + part(F.col("other"), having, totals.other)
        + part(F.lit(totals.genuine) - F.col("genuine"), lacking, totals.genuine)
        + part(F.lit(totals.other) - F.col("other"), lacking, totals.other)
    )
    order = [F.desc("score"), F.asc("phrase")]
    best = without_known(found.where(more).withColumn("score", score), lexicon).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "phrase", "genuine", "other", "score")
