"""Role scoring: is a posting a genuine data-engineering role?

Matching is plain substring on lower-cased text; each lexicon row counts once however often
its term occurs, and a term listed twice counts twice. A disqualifying phrase in the title
scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.lexicon import Lexicon, found_terms, weight_found
from jobsift.functions.text import clamp, nz

DEFAULT_THRESHOLD = 70


def with_lowered(df: DataFrame) -> DataFrame:
    """Add ``_title_lc`` and ``_desc_lc``: lower-cased title and description ('' for NULL)."""
    if "_title_lc" in df.columns:
        return df
    return df.withColumns({"_title_lc": F.lower(nz("title")), "_desc_lc": F.lower(nz("description_clean"))})


def exclusion_terms(lex: Lexicon, extra: list[str] | None = None) -> list[str]:
    terms = set(lex.get("title_exclusion")) | {t.lower() for t in (extra or [])}
    return sorted(terms)


def exclusion_expr(title_lower: Column, terms: list[str]) -> Column:
    """The excluded phrase found first in code-point order, else NULL."""
    return F.array_min(found_terms(title_lower, terms))


def role_columns(df: DataFrame, lex: Lexicon, threshold: int = DEFAULT_THRESHOLD,
                 extra_exclusions: list[str] | None = None) -> DataFrame:
    """Add ``exclusion``, ``title_points``, ``role_score`` and ``is_genuine_de_role``.

    Needs ``title`` and ``description_clean`` columns. The lower-cased texts are computed
    once as columns, so each term test reads them instead of lower-casing again.
    """
    df = with_lowered(df)
    t, d = F.col("_title_lc"), F.col("_desc_lc")
    out = df.withColumns({
        "exclusion": exclusion_expr(t, exclusion_terms(lex, extra_exclusions)),
        "title_points": weight_found(t, lex.rows("role_title")),
        "desc_points": weight_found(d, lex.rows("role_description")),
    })
    raw = clamp(F.lit(50) + F.col("title_points") + F.col("desc_points"))
    score = F.when(F.col("exclusion").isNotNull(), F.lit(0)).otherwise(raw).cast("double")
    return out.withColumn("role_score", score).withColumn(
        "is_genuine_de_role",
        F.col("exclusion").isNull() & (F.col("role_score") >= F.lit(threshold)),
    ).drop("desc_points")


def flag_excluded_titles(postings: DataFrame, lex: Lexicon, extra: list[str] | None = None) -> DataFrame:
    """Postings whose lower-cased title contains a disqualifying phrase, and which phrase."""
    t = F.lower(nz("title"))
    return postings.select(
        "bronze_id", exclusion_expr(t, exclusion_terms(lex, extra)).alias("exclusion")
    ).withColumn("excluded", F.col("exclusion").isNotNull())


def classify_roles(postings: DataFrame, lex: Lexicon, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Role score (0-100) and genuineness of every posting."""
    return role_columns(postings, lex, threshold).select("bronze_id", "role_score", "is_genuine_de_role")


def explain_role_scores(postings: DataFrame, lex: Lexicon) -> DataFrame:
    """The terms behind each role score, one row per lexicon row found.

    An excluded posting gives a single ``exclusion`` row with 0 points; any other posting
    lists its ``title`` and ``description`` hits and a ``title_net`` row with the sum of its
    title points.
    """
    postings = with_lowered(postings)
    t, d = F.col("_title_lc"), F.col("_desc_lc")

    def hit(field: str, text: Column, term: str, w: int) -> Column:
        return F.when(
            text.contains(term),
            F.struct(F.lit(field).alias("field"), F.lit(term).alias("term"), F.lit(w).alias("points")),
        )

    hits = [hit("title", t, term, w) for term, w in lex.rows("role_title")]
    hits += [hit("description", d, term, w) for term, w in lex.rows("role_description")]
    elem = "struct<field:string,term:string,points:int>"
    scored = role_columns(postings, lex).select(
        "bronze_id", "exclusion", "title_points",
        (F.array_compact(F.array(*hits)) if hits else F.array().cast(f"array<{elem}>")).alias("hits"),
    )
    rows = F.when(
        F.col("exclusion").isNotNull(),
        F.array(F.struct(F.lit("exclusion").alias("field"), F.col("exclusion").alias("term"),
                         F.lit(0).alias("points"))),
    ).otherwise(F.concat(
        F.col("hits"),
        F.array(F.struct(F.lit("title_net").alias("field"), F.lit(None).cast("string").alias("term"),
                         F.col("title_points").cast("int").alias("points"))),
    ))
    return scored.select("bronze_id", F.inline(rows))
