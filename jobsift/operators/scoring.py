"""Overall scoring of postings for profiles.

Profile-independent work (text flags, role score, found skill terms, quality, freshness,
scope, recency) is computed once per posting; only then are postings paired with profiles
for the profile-dependent dimensions. The overall score is computed in integer hundredths so
that rounding is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.lexicon import Lexicon, any_found, count_found
from jobsift.functions.text import clamp, nz
from jobsift.operators import roles, skills

#: Default wanted salary range when a profile gives none.
DEFAULT_MIN_SALARY = 35_000
DEFAULT_MAX_SALARY = 90_000
#: Seniority fit by target level, for detected junior / mid / senior / manager.
SENIORITY_FIT = {
    "junior": (100, 60, 20, 10),
    "mid": (70, 100, 50, 20),
    "senior": (30, 80, 100, 40),
}
OTHER_TARGET_FIT = 60
LEVELS = ["junior", "mid", "senior", "manager"]
GEO_KINDS = ["remote", "hybrid", "onsite"]
#: Profiles are broadcast to the postings when they and their skills are at most so many, about
#: 50 MB; larger tables are replicated over hash buckets of the postings and joined on the bucket.
MAX_BROADCAST_ENTRIES = 500_000


@dataclass
class Rules:
    """Compiled scoring inputs: lexicon lists, per-profile skill maps and the vocabulary."""

    lex: Lexicon
    index: DataFrame
    profile_maps: DataFrame
    scan_terms: list[str] | DataFrame
    general: list[str]
    threshold: int = roles.DEFAULT_THRESHOLD

    @classmethod
    def build(cls, lexicon: DataFrame, profile_skills: DataFrame, threshold: int = roles.DEFAULT_THRESHOLD) -> "Rules":
        lex = Lexicon.from_table(lexicon)
        index = skills.build_skill_index(profile_skills, lex)
        scan, general = skills.vocabulary(profile_skills, lex)
        return cls(lex, index, skills.index_maps(index), scan, general, threshold)

    @property
    def numbered_terms(self) -> list[str] | None:
        """The vocabulary, if it is short enough to keep sets of its terms as bits."""
        return self.scan_terms if isinstance(self.scan_terms, list) else None


def text_col() -> Column:
    return F.lower(F.concat(nz("title"), F.lit(" "), nz("description_clean")))


def posting_features(postings: DataFrame, rules: Rules, as_of: datetime | Column) -> DataFrame:
    """Profile-independent columns of every posting (needs parsed posting fields).

    ``as_of`` is one instant for all, or a column with an instant for each row.
    """
    lex = rules.lex
    text = F.col("_text")
    t = F.col("_title_lc")
    df = roles.with_lowered(postings.withColumn("_text", text_col()))
    df = roles.role_columns(df, lex, rules.threshold)
    df = skills.with_found_terms(df, rules.scan_terms, text)
    if rules.numbered_terms:
        df = skills.with_found_bits(df, rules.numbered_terms, rules.general)
    level = F.lit("mid")
    for name in reversed(LEVELS):
        level = F.when(any_found(t, lex.get(f"seniority_{name}")), F.lit(name)).otherwise(level)
    days_old = F.datediff(F.to_date(as_of) if isinstance(as_of, Column) else F.lit(as_of.date()), F.col("posted_date"))
    timeline = (
        F.when(F.col("days_old").isNull(), 50).when(F.col("days_old") <= 1, 100)
        .when(F.col("days_old") <= 3, 90).when(F.col("days_old") <= 7, 75)
        .when(F.col("days_old") <= 14, 55).when(F.col("days_old") <= 30, 35).otherwise(15)
    )
    geo = (
        F.when(any_found(text, lex.get("geo_remote")), F.lit("remote"))
        .when(any_found(text, lex.get("geo_hybrid")), F.lit("hybrid"))
        .when(any_found(text, lex.get("geo_onsite")), F.lit("onsite"))
    )
    return df.withColumns({
        "seniority_detected": level,
        "geo_kind": geo,
        "other_city": any_found(text, lex.get("geo_other_city")),
        "startup_hit": any_found(text, lex.get("stage_startup")),
        "enterprise_hit": any_found(text, lex.get("stage_enterprise")),
        "posting_quality": clamp(
            F.lit(20) + F.lit(8) * count_found(text, lex.get("quality_good"))
            - F.lit(5) * count_found(text, lex.get("quality_bad"))
            + F.least(F.lit(40), F.floor(F.length(nz("description_clean")) / 25).cast("int"))
        ).cast("int"),
        "stack_freshness": clamp(
            F.lit(50) + F.lit(8) * count_found(text, lex.get("stack_modern"))
            - F.lit(15) * count_found(text, lex.get("stack_legacy"))
        ).cast("int"),
        "scope_fit": F.when(any_found(text, lex.get("scope_management")), 40)
        .when(any_found(text, lex.get("scope_hands_on")), 90).otherwise(75),
        "days_old": days_old,
    }).withColumn("timeline", timeline).withColumns(places_in_fits()).withColumns(known_pay()).withColumn(
        "posting_hundredths", F.lit(20) * F.col("role_score").cast("bigint")
        + F.lit(5) * (F.col("posting_quality") + F.col("stack_freshness") + F.col("scope_fit") + F.col("timeline")))


def places_in_fits() -> dict[str, Column]:
    """Which entry of a profile's ``seniority_fits``, ``geo_fits`` and ``stage_fits`` a posting gets."""
    number = lambda name, kinds: F.array_position(F.lit(kinds), F.col(name)).cast("int") - 1
    return {
        "level_place": number("seniority_detected", LEVELS),
        "geo_place": F.coalesce(number("geo_kind", GEO_KINDS), F.when(F.col("other_city"), len(GEO_KINDS)).otherwise(len(GEO_KINDS) + 1)),
        "stage_place": F.col("startup_hit").cast("int") + F.lit(2) * F.col("enterprise_hit").cast("int"),
    }


def known_pay() -> dict[str, Column]:
    """``pay_low`` and ``pay_high`` of a posting; both are null if it names no salary."""
    smin = F.nullif(F.col("salary_min_num"), F.lit(0.0))
    smax = F.nullif(F.col("salary_max_num"), F.lit(0.0))
    low = F.coalesce(smin, F.when(smax.isNotNull(), F.lit(0.0)))
    return {"pay_low": low, "pay_high": F.coalesce(smax, F.lit(1.3) * low)}


def wanted_places(profiles: DataFrame) -> DataFrame | list[str]:
    """The places that any profile wants, in small letters; more than are compiled stay a table (``term``)."""
    wanted = profiles.select(F.explode("target_places").alias("place")).select(F.lower("place").alias("term"))
    wanted = wanted.where("term is not null").distinct()
    listed = [row.term for row in wanted.limit(skills.MAX_COMPILED_TERMS + 1).collect()]
    return wanted if len(listed) > skills.MAX_COMPILED_TERMS else sorted(listed)


def with_found_places(postings: DataFrame, places: DataFrame | list[str]) -> DataFrame:
    """Add ``found_places``: the wanted places that the posting's text names, by number if they are listed."""
    found = skills.with_found_terms(postings, places, F.col("_text"), "found_places", whole_word_max_len=0)
    return found if isinstance(places, DataFrame) else found.withColumn("found_places", skills.term_bits(F.col("found_places"), places or [""]))


def fits_by_place() -> dict[str, Column]:
    """A profile's seniority, place and company fits for each kind of posting, and the range of pay it wants."""
    target, ps = F.col("target_seniority"), F.col("prefer_startup")
    remote = F.coalesce(F.col("prefer_remote"), F.lit(False))
    fits = F.lit([OTHER_TARGET_FIT] * len(LEVELS))
    for name, values in SENIORITY_FIT.items():
        fits = F.when(target == name, F.lit([*values])).otherwise(fits)
    # By hits: none, startup, enterprise, both.
    stages = F.when(ps.isNull(), F.lit([70] * 4)).when(ps, F.lit([65, 90, 50, 90])).otherwise(F.lit([65, 50, 90, 90]))
    return {
        "seniority_fits": fits,
        "geo_fits": F.when(remote, F.lit([100, 85, 30, 50, 55])).otherwise(F.lit([60, 85, 70, 50, 55])),
        "stage_fits": stages,
        "wanted_low": F.coalesce(F.col("min_salary"), F.lit(DEFAULT_MIN_SALARY)).cast("double"),
        "wanted_high": F.coalesce(F.col("max_salary"), F.lit(DEFAULT_MAX_SALARY)).cast("double"),
    }


def prepared_profiles(profiles: DataFrame, rules: Rules, places: DataFrame | list[str]) -> DataFrame:
    """Profiles with what pairs need of them, worked out once per profile."""
    wanted = F.transform("target_places", lambda place: F.lower(place))
    prepared = profiles.select(
        "profile_id", *(value.alias(name) for name, value in fits_by_place().items()),
        F.coalesce(F.array_contains(wanted, ""), F.lit(False)).alias("any_place"),
        (wanted if isinstance(places, DataFrame) else skills.term_bits(F.coalesce(wanted, F.array().cast("array<string>")), places or [""])).alias("target_places"),
    ).join(rules.profile_maps, "profile_id", "left")
    return skills.with_skill_bits(prepared, rules.numbered_terms, rules.general) if rules.numbered_terms else prepared


def pair_with_profiles(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every posting paired with every profile.

    The postings are dealt anew before, so that each task gets an equal share of the pairs and the
    many tests of their texts are not compiled into the loop over the pairs. A profile table of checked size is broadcast. A larger one is replicated over as many hash
    buckets as the postings have partitions and joined on the bucket, so each task sees a slice
    of the postings and all profiles, and no single task holds the product.
    """
    skill_terms = F.coalesce(F.size("skill_index"), F.lit(0)) if "skill_index" in profiles.columns else F.lit(0)
    entries = profiles.agg(F.sum(1 + F.greatest(skill_terms, F.lit(0)))).first()[0] or 0
    if entries <= MAX_BROADCAST_ENTRIES:
        context = postings.sparkSession.sparkContext
        postings = postings.repartition(max(2 * context.defaultParallelism, int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        return postings.withColumn("_b", F.lit(0)).join(
            F.broadcast(profiles.withColumn("_b", F.lit(0))), "_b").drop("_b")
    buckets = max(postings.rdd.getNumPartitions(), int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left = postings.withColumn("_b", F.pmod(F.xxhash64("bronze_id"), F.lit(buckets)))
    right = profiles.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return left.join(right, "_b").drop("_b")


def fit_columns(pairs: DataFrame, places: DataFrame | list[str]) -> DataFrame:
    """Add seniority_fit, compensation, geographic and company_stage to pairs.

    What depends on the posting or the profile alone is looked up, as there are far more pairs.
    """
    low, high, wmin, wmax = (F.col(name) for name in ("pay_low", "pay_high", "wanted_low", "wanted_high"))
    top, bottom, span = F.least(high, wmax), F.greatest(low, wmin), wmax - wmin
    overlap_score = F.when(span == 0, F.lit(80)).otherwise(
        F.least(F.lit(100), F.floor((top - bottom) / span * F.lit(100.0)).cast("int"))
    )
    compensation = (
        F.when(low.isNull(), F.lit(50))
        .when(top >= bottom, overlap_score)
        .when(low > wmax, F.lit(90))
        .otherwise(F.lit(20))
    )
    if isinstance(places, DataFrame):
        named = F.coalesce(F.arrays_overlap("found_places", "target_places"), F.lit(False))
    else:
        named = skills.share_bits(F.col("found_places"), F.col("target_places"), places or [""])
    unsaid = F.col("geo_place") >= len(GEO_KINDS)
    return pairs.withColumns({
        "seniority_fit": F.get("seniority_fits", F.col("level_place")),
        "compensation": compensation.cast("int"),
        "geographic": F.when(unsaid & (F.col("any_place") | named), 80).otherwise(F.get("geo_fits", F.col("geo_place"))),
        "company_stage": F.get("stage_fits", F.col("stage_place")),
    })


def overall_columns(pairs: DataFrame) -> DataFrame:
    """Add ``gated`` and ``overall_score`` (needs role, skill and dimension columns)."""
    n = F.col("skill_terms")
    tenths = F.col("skill_tenths")
    gated = (F.col("role_score") < 35) | (tenths < F.lit(3) * n) | (n == 0)
    hundredths = (
        F.col("posting_hundredths")
        + F.lit(10) * (F.col("seniority_fit") + F.col("compensation") + F.col("geographic"))
        + F.lit(5) * F.col("company_stage")
        + F.floor((F.lit(500) * tenths + n) / (F.lit(2) * n)).cast("bigint")
    )
    overall = F.when(gated, F.lit(0.0)).otherwise(
        F.least(F.greatest(hundredths, F.lit(0)), F.lit(10000)) / F.lit(100.0)
    )
    return pairs.withColumns({"gated": gated, "overall_score": overall})


def score_pairs(postings: DataFrame, profiles: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Every posting scored for every profile, with all intermediate columns."""
    places = wanted_places(profiles)
    feats = with_found_places(posting_features(postings, rules, as_of), places)
    pairs = pair_with_profiles(feats, prepared_profiles(profiles, rules, places))
    pairs = skills.add_skill_scores(pairs, rules.general, vocabulary=rules.numbered_terms)
    pairs = fit_columns(pairs, places)
    return overall_columns(pairs)


def score_fit_dimensions(scored: DataFrame) -> DataFrame:
    return scored.select("bronze_id", "profile_id", "seniority_detected", "seniority_fit",
                         "compensation", "geographic", "company_stage")


def score_posting_dimensions(postings: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    return posting_features(postings, rules, as_of).select(
        "bronze_id", "posting_quality", "stack_freshness", "scope_fit", "days_old", "timeline"
    )


def score_overall(scored: DataFrame) -> DataFrame:
    return scored.select("bronze_id", "profile_id", "overall_score", "gated")


def score_from_role_and_skills(classified: DataFrame, profiles: DataFrame) -> DataFrame:
    """Overall score of stored rows that keep only the role and skills scores.

    Every other dimension takes its no-data value: empty text, no salary, no date.
    """
    p = profiles.select("profile_id", "target_seniority", "prefer_startup")
    target = F.col("target_seniority")
    sen = F.when(target == "junior", 60).when(target == "mid", 100).when(target == "senior", 80).otherwise(60)
    stage = F.when(F.col("prefer_startup").isNull(), 70).otherwise(65)
    r = F.coalesce(F.col("role_score"), F.lit(0.0)).cast("decimal(20,6)")
    sk = F.coalesce(F.col("skills_match_score"), F.lit(0.0)).cast("decimal(20,6)")
    raw = (
        F.lit(0.2).cast("decimal(3,2)") * r + F.lit(0.25).cast("decimal(3,2)") * sk
        + F.lit(0.1).cast("decimal(3,2)") * (sen + 50 + 55).cast("decimal(10,0)")
        + F.lit(0.05).cast("decimal(3,2)") * (stage + 20 + 50 + 75 + 50).cast("decimal(10,0)")
    )
    score = F.least(F.greatest(F.round(raw, 2), F.lit(0)), F.lit(100)).cast("double")
    gated = (F.coalesce(F.col("role_score"), F.lit(0.0)) < 35) | (F.coalesce(F.col("skills_match_score"), F.lit(0.0)) < 30)
    return classified.select("id", "profile_id", "role_score", "skills_match_score").join(
        p, "profile_id", "left"
    ).select("id", "profile_id", F.when(gated, F.lit(0.0)).otherwise(score).alias("overall_score"))


SCORE_FROM_ROLE_AND_SKILLS_SQL = """
WITH j AS (
  SELECT c.id, c.profile_id, coalesce(c.role_score, 0) AS r, coalesce(c.skills_match_score, 0) AS s,
    CASE p.target_seniority WHEN 'junior' THEN 60 WHEN 'mid' THEN 100 WHEN 'senior' THEN 80 ELSE 60 END AS sen,
    CASE WHEN p.prefer_startup IS NULL THEN 70 ELSE 65 END AS stage
  FROM classified_jobs c LEFT JOIN profiles p ON p.profile_id = c.profile_id)
SELECT id, profile_id,
  CASE WHEN r < 35 OR s < 30 THEN 0.0
       ELSE CAST(least(greatest(round(0.2 * CAST(r AS DECIMAL(20,6)) + 0.25 * CAST(s AS DECIMAL(20,6))
                                     + 0.1 * (sen + 50 + 55) + 0.05 * (stage + 20 + 50 + 75 + 50), 2), 0), 100) AS DOUBLE)
  END AS overall_score
FROM j
"""
