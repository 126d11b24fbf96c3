"""Application and posting analytics: funnels, conversion, marts and run reports.

Every report is one aggregation pass per table; the plain SQL beside each one states
the same result in plain SQL over tables of the same names (used as a test oracle). SQL
constants take ``{as_of}`` as a timestamp literal where the report depends on time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import ts_ntz

GHOSTED_AFTER_DAYS = 14


def ts_lit(as_of: datetime) -> Column:
    return ts_ntz(as_of)


def days_to_response(applied: str = "applied_at", response: str = "response_at") -> Column:
    """Whole elapsed days from applying to the response, truncated toward zero."""
    return F.expr(f"timestampdiff(SECOND, {applied}, {response}) div 86400").cast("int")


def response_times(applications: DataFrame) -> DataFrame:
    return applications.select("id", days_to_response().alias("days_to_response"))


RESPONSE_TIMES_SQL = """
SELECT id,
       CAST(trunc(date_diff('microsecond', applied_at, response_at) / 86400000000.0) AS INTEGER) AS days_to_response
FROM applications
"""


def application_funnel(applications: DataFrame, as_of: datetime) -> DataFrame:
    """Each profile's funnel: applied, responses, interviews, offers, ghosted, rejected."""
    ghost_cut = ts_lit(as_of) - F.expr(f"INTERVAL {GHOSTED_AFTER_DAYS} DAYS")
    a = applications.withColumn("_d", days_to_response())
    out = a.groupBy("profile_id").agg(
        F.count_if(F.col("status") != "new").alias("total_applied"),
        F.count_if(F.col("response_at").isNotNull()).alias("got_response"),
        F.count_if(F.col("interview_at").isNotNull()).alias("got_interview"),
        F.count_if(F.col("offer_at").isNotNull()).alias("got_offer"),
        F.count_if((F.col("status") == "applied") & F.col("response_at").isNull()
                   & (F.col("applied_at") < ghost_cut)).alias("ghosted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.round(F.avg("_d"), 1).alias("avg_days_to_response"),
    )

    def rate(c: str) -> Column:
        return F.when(F.col("total_applied") == 0, F.lit(None).cast("double")).otherwise(
            F.lit(100.0) * F.col(c) / F.col("total_applied"))

    return out.select(
        "profile_id", "total_applied", "got_response", "got_interview", "got_offer", "ghosted", "rejected",
        "avg_days_to_response",
        rate("got_response").alias("response_rate"),
        rate("got_interview").alias("interview_rate"),
        rate("got_offer").alias("offer_rate"),
    )


APPLICATION_FUNNEL_SQL = """
WITH a AS (
  SELECT *, CAST(trunc(date_diff('microsecond', applied_at, response_at) / 86400000000.0) AS INTEGER) AS d
  FROM applications)
SELECT profile_id,
  count(*) FILTER (WHERE status <> 'new') AS total_applied,
  count(*) FILTER (WHERE response_at IS NOT NULL) AS got_response,
  count(*) FILTER (WHERE interview_at IS NOT NULL) AS got_interview,
  count(*) FILTER (WHERE offer_at IS NOT NULL) AS got_offer,
  count(*) FILTER (WHERE status = 'applied' AND response_at IS NULL
                   AND applied_at < TIMESTAMP '{as_of}' - INTERVAL 14 DAY) AS ghosted,
  count(*) FILTER (WHERE status = 'rejected') AS rejected,
  round(avg(d), 1) AS avg_days_to_response,
  CASE WHEN count(*) FILTER (WHERE status <> 'new') = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE response_at IS NOT NULL) / count(*) FILTER (WHERE status <> 'new') END AS response_rate,
  CASE WHEN count(*) FILTER (WHERE status <> 'new') = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE interview_at IS NOT NULL) / count(*) FILTER (WHERE status <> 'new') END AS interview_rate,
  CASE WHEN count(*) FILTER (WHERE status <> 'new') = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE offer_at IS NOT NULL) / count(*) FILTER (WHERE status <> 'new') END AS offer_rate
FROM a GROUP BY profile_id
"""


def weekly_trend(applications: DataFrame, weeks: int = 6) -> DataFrame:
    """Applications and responses per Monday-based week, each profile's latest ``weeks`` weeks."""
    per_week = applications.where(F.col("applied_at").isNotNull()).groupBy(
        "profile_id", F.to_date(F.date_trunc("week", "applied_at")).alias("week")
    ).agg(F.count("*").alias("applied"), F.count_if(F.col("response_at").isNotNull()).alias("responses"))
    w = Window.partitionBy("profile_id").orderBy(F.col("week").desc())
    return per_week.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= weeks).drop("_r")


WEEKLY_TREND_SQL = """
WITH w AS (
  SELECT profile_id, CAST(date_trunc('week', applied_at) AS DATE) AS week,
         count(*) AS applied, count(response_at) AS responses
  FROM applications WHERE applied_at IS NOT NULL GROUP BY 1, 2)
SELECT profile_id, week, applied, responses FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY week DESC) AS r FROM w) WHERE r <= 6
"""


def _pct(num: str, den: str) -> Column:
    """100 * num / den rounded half away from zero to a whole number."""
    return F.round(F.lit(100.0) * F.col(num).cast("decimal(20,0)") / F.col(den).cast("decimal(20,0)"), 0).cast("int")


def _applied(applications: DataFrame) -> DataFrame:
    return applications.where(F.col("status") != "new")


def score_conversion(applications: DataFrame, classified: DataFrame) -> DataFrame:
    """Response and interview rates by the overall-score band of the posting."""
    j = _applied(applications).join(
        classified.select(F.col("id").alias("silver_id"), "overall_score"), "silver_id")
    s = F.col("overall_score")
    band = (F.when(s >= 80, "80-100 (excellent)").when(s >= 60, "60-79 (good)")
            .when(s >= 40, "40-59 (fair)").otherwise("0-39 (low)"))
    out = j.groupBy("profile_id", band.alias("score_range")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("response_at").isNotNull()).alias("responses"),
        F.count_if(F.col("interview_at").isNotNull()).alias("interviews"),
    )
    return out.withColumn("response_pct", _pct("responses", "total"))


SCORE_CONVERSION_SQL = """
SELECT a.profile_id,
  CASE WHEN c.overall_score >= 80 THEN '80-100 (excellent)' WHEN c.overall_score >= 60 THEN '60-79 (good)'
       WHEN c.overall_score >= 40 THEN '40-59 (fair)' ELSE '0-39 (low)' END AS score_range,
  count(*) AS total, count(a.response_at) AS responses, count(a.interview_at) AS interviews,
  CAST(round(100.0 * count(a.response_at) / count(*)) AS INTEGER) AS response_pct
FROM applications a JOIN classified_jobs c ON a.silver_id = c.id
WHERE a.status <> 'new' GROUP BY 1, 2
"""


def top_rejection_reasons(applications: DataFrame, k: int = 5) -> DataFrame:
    """Each profile's ``k`` most frequent rejection reasons, ranked from 1."""
    counts = applications.where(F.col("rejection_reason").isNotNull()).groupBy(
        "profile_id", "rejection_reason").agg(F.count("*").alias("cnt"))
    w = Window.partitionBy("profile_id").orderBy(F.col("cnt").desc(), F.col("rejection_reason"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "profile_id", F.col("rank").cast("int"), "rejection_reason", "cnt")


TOP_REJECTION_REASONS_SQL = """
SELECT profile_id, CAST(rank AS INTEGER) AS rank, rejection_reason, cnt FROM (
  SELECT profile_id, rejection_reason, count(*) AS cnt,
         row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, rejection_reason) AS rank
  FROM applications WHERE rejection_reason IS NOT NULL GROUP BY 1, 2) WHERE rank <= 5
"""


def source_effectiveness(applications: DataFrame, classified: DataFrame) -> DataFrame:
    """Applications and interview rate per posting source."""
    j = _applied(applications).join(classified.select(F.col("id").alias("silver_id"), "source"), "silver_id")
    out = j.groupBy("profile_id", "source").agg(
        F.count("*").alias("applied"), F.count_if(F.col("interview_at").isNotNull()).alias("interviews"))
    return out.withColumn("interview_pct", _pct("interviews", "applied"))


SOURCE_EFFECTIVENESS_SQL = """
SELECT a.profile_id, c.source, count(*) AS applied, count(a.interview_at) AS interviews,
  CAST(round(100.0 * count(a.interview_at) / count(*)) AS INTEGER) AS interview_pct
FROM applications a JOIN classified_jobs c ON a.silver_id = c.id
WHERE a.status <> 'new' GROUP BY 1, 2
"""


def referral_effectiveness(applications: DataFrame) -> DataFrame:
    """Applications and interview rate of referrals against cold applications."""
    method = F.when(F.col("referral"), "Referral").otherwise("Cold apply")
    out = _applied(applications).groupBy("profile_id", method.alias("method")).agg(
        F.count("*").alias("applied"), F.count_if(F.col("interview_at").isNotNull()).alias("interviews"))
    return out.withColumn("interview_pct", _pct("interviews", "applied"))


REFERRAL_EFFECTIVENESS_SQL = """
SELECT profile_id, CASE WHEN referral THEN 'Referral' ELSE 'Cold apply' END AS method,
  count(*) AS applied, count(interview_at) AS interviews,
  CAST(round(100.0 * count(interview_at) / count(*)) AS INTEGER) AS interview_pct
FROM applications WHERE status <> 'new' GROUP BY 1, 2
"""


def bronze_stats(bronze: DataFrame) -> DataFrame:
    return bronze.agg(F.count("*").alias("cnt"), F.count_distinct("source").alias("sources"))


BRONZE_STATS_SQL = "SELECT count(*) AS cnt, count(DISTINCT source) AS sources FROM bronze_postings"


def silver_stats(classified: DataFrame) -> DataFrame:
    return classified.groupBy("profile_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_genuine_de_role")).alias("genuine"),
        F.round(F.avg("overall_score"), 1).alias("avg_score"),
    )


SILVER_STATS_SQL = """
SELECT profile_id, count(*) AS total, count(*) FILTER (WHERE is_genuine_de_role) AS genuine,
  round(avg(overall_score), 1) AS avg_score
FROM classified_jobs GROUP BY profile_id
"""


def status_counts(applications: DataFrame) -> DataFrame:
    return applications.groupBy("profile_id", "status").agg(F.count("*").alias("cnt")).orderBy(
        F.col("cnt").desc(), F.col("status").asc_nulls_last(), "profile_id")


STATUS_COUNTS_SQL = "SELECT profile_id, status, count(*) AS cnt FROM applications GROUP BY 1, 2"


def recent_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The latest ``k`` run records by start time (top-k, no full sort)."""
    order = [F.col("started_at").desc_nulls_last(), F.col("id").desc()]
    top = runs.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "dag_id", "phase", "status", "records_in", "records_out", "started_at", "completed_at")


RECENT_RUNS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id, dag_id, phase, status, records_in, records_out, started_at, completed_at
FROM (SELECT *, row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC) AS rank FROM pipeline_runs)
WHERE rank <= 5
"""


def run_phase_health(runs: DataFrame) -> DataFrame:
    """Per phase of the run log: runs, successes, failures, unfinished, mean duration."""
    dur = F.when(F.col("started_at").isNotNull() & F.col("completed_at").isNotNull(),
                 F.expr("timestampdiff(MICROSECOND, started_at, completed_at)") / F.lit(1e6))
    return runs.groupBy("phase").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("completed_at").isNull()).alias("unfinished"),
        F.avg(dur).alias("avg_seconds"),
        F.max(F.when(F.col("status") == "success", F.col("started_at"))).alias("last_success_at"),
    )


RUN_PHASE_HEALTH_SQL = """
SELECT phase, count(*) AS runs, count(*) FILTER (WHERE status = 'success') AS succeeded,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE completed_at IS NULL) AS unfinished,
  avg(date_diff('microsecond', started_at, completed_at) / 1e6) AS avg_seconds,
  max(started_at) FILTER (WHERE status = 'success') AS last_success_at
FROM pipeline_runs GROUP BY phase
"""


def daily_classification_trend(classified: DataFrame) -> DataFrame:
    out = classified.where(F.col("classified_at").isNotNull()).groupBy(
        "profile_id", F.to_date("classified_at").alias("day")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_genuine_de_role")).alias("genuine"),
        F.avg("role_score").alias("_avg"),
    )
    return out.select(
        "profile_id", "day", "total", "genuine",
        F.round(F.lit(100.0) * F.col("genuine").cast("decimal(20,0)") / F.col("total"), 1).cast("double").alias("genuine_pct"),
        F.round(F.col("_avg"), 1).alias("avg_role_score"),
    )


DAILY_CLASSIFICATION_TREND_SQL = """
SELECT profile_id, CAST(classified_at AS DATE) AS day, count(*) AS total,
  count(*) FILTER (WHERE is_genuine_de_role) AS genuine,
  CAST(round(100.0 * CAST(count(*) FILTER (WHERE is_genuine_de_role) AS DECIMAL(20,0)) / count(*), 1) AS DOUBLE) AS genuine_pct,
  round(avg(role_score), 1) AS avg_role_score
FROM classified_jobs WHERE classified_at IS NOT NULL GROUP BY 1, 2
"""


def cross_source_duplicates(classified: DataFrame) -> DataFrame:
    g = classified.where(F.col("dedup_hash").isNotNull()).groupBy("profile_id", "dedup_hash").agg(
        F.count("*").alias("copies"),
        F.count_distinct("source").alias("sources"),
        F.count_if(F.col("is_duplicate") == F.lit(False)).alias("originals"),
        F.min("classified_at").alias("first_classified_at"),
        F.max("overall_score").alias("best_overall"),
    )
    return g.where(F.col("copies") >= 2)


CROSS_SOURCE_DUPLICATES_SQL = """
SELECT profile_id, dedup_hash, count(*) AS copies, count(DISTINCT source) AS sources,
  count(*) FILTER (WHERE is_duplicate = false) AS originals, min(classified_at) AS first_classified_at,
  max(overall_score) AS best_overall
FROM classified_jobs WHERE dedup_hash IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def digest_repeat_counts(digests: DataFrame) -> DataFrame:
    per_day = digests.where(F.col("silver_id").isNotNull()).groupBy("profile_id", "silver_id", "digest_date").agg(
        F.count("*").alias("n"))
    g = per_day.groupBy("profile_id", "silver_id").agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.count("digest_date").alias("dates"),
        F.max("n").alias("max_same_day"),
        F.min("digest_date").alias("first_date"),
        F.max("digest_date").alias("last_date"),
    )
    return g.where(F.col("entries") > 1)


DIGEST_REPEAT_COUNTS_SQL = """
WITH d AS (SELECT profile_id, silver_id, digest_date, count(*) AS n FROM digest_entries
           WHERE silver_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT profile_id, silver_id, CAST(sum(n) AS BIGINT) AS entries, count(digest_date) AS dates,
  max(n) AS max_same_day, min(digest_date) AS first_date, max(digest_date) AS last_date
FROM d GROUP BY 1, 2 HAVING sum(n) > 1
"""


def skill_demand(classified: DataFrame) -> DataFrame:
    rows = classified.where(F.col("is_genuine_de_role") & (F.col("is_duplicate") == F.lit(False)))
    kinds = F.array(
        F.struct(F.lit("missing").alias("kind"), F.array_distinct(F.array_compact("missing_skills")).alias("skills")),
        F.struct(F.lit("matched").alias("kind"), F.array_distinct(F.array_compact("matched_skills")).alias("skills")),
    )
    e = rows.select("profile_id", F.inline(kinds)).select("profile_id", "kind", F.explode("skills").alias("skill"))
    return e.groupBy("profile_id", "kind", "skill").agg(F.count("*").alias("postings"))


SKILL_DEMAND_SQL = """
WITH r AS (SELECT * FROM classified_jobs WHERE is_genuine_de_role AND is_duplicate = false),
e AS (
  SELECT profile_id, 'missing' AS kind, unnest(list_distinct(missing_skills)) AS skill FROM r
  UNION ALL
  SELECT profile_id, 'matched' AS kind, unnest(list_distinct(matched_skills)) AS skill FROM r)
SELECT profile_id, kind, skill, count(*) AS postings FROM e WHERE skill IS NOT NULL GROUP BY 1, 2, 3
"""


def best_unique_jobs(classified: DataFrame) -> DataFrame:
    """Among each profile's genuine rows keep the best-scored row per duplicate key.

    The pick is an aggregate (``min`` of an ordering struct carrying the output columns), so
    a key shared by very many rows is reduced map-side instead of sorted in one task.
    """
    s = F.col("overall_score")
    pick = F.min(F.struct(
        s.isNull().alias("k1"), (-s).alias("k2"),
        F.col("classified_at").isNull().alias("k3"), F.col("classified_at").alias("k4"),
        F.col("id").alias("id"), "title", "company", "overall_score", "skills_match_score",
        "salary_min", "salary_max",
    )).alias("b")
    g = classified.where(F.col("is_genuine_de_role")).groupBy("profile_id", "dedup_hash").agg(pick)
    lo, hi = F.col("b.salary_min"), F.col("b.salary_max")
    mid = F.when(lo.isNotNull() & hi.isNotNull(), F.expr("(cast(b.salary_min as bigint) + b.salary_max) div 2")).otherwise(
        F.coalesce(lo, hi)).cast("int")
    sk = F.col("b.skills_match_score")
    tier = F.when(sk >= 80, "excellent").when(sk >= 60, "good").when(sk >= 40, "fair").otherwise("low")
    return g.select(
        F.col("b.id").alias("id"), "profile_id", "dedup_hash", F.col("b.title").alias("title"),
        F.col("b.company").alias("company"), F.col("b.overall_score").alias("overall_score"),
        sk.alias("skills_match_score"), mid.alias("salary_midpoint"), tier.alias("match_tier"),
    )


BEST_UNIQUE_JOBS_SQL = """
SELECT id, profile_id, dedup_hash, title, company, overall_score, skills_match_score,
  CAST(CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL
            THEN (CAST(salary_min AS BIGINT) + salary_max) // 2 ELSE coalesce(salary_min, salary_max) END AS INTEGER) AS salary_midpoint,
  CASE WHEN skills_match_score >= 80 THEN 'excellent' WHEN skills_match_score >= 60 THEN 'good'
       WHEN skills_match_score >= 40 THEN 'fair' ELSE 'low' END AS match_tier
FROM (SELECT *, row_number() OVER (PARTITION BY profile_id, dedup_hash
        ORDER BY overall_score DESC NULLS LAST, classified_at ASC NULLS LAST, id) AS r
      FROM classified_jobs WHERE is_genuine_de_role) WHERE r = 1
"""


def outcome_mart(applications: DataFrame, classified: DataFrame, as_of: datetime) -> DataFrame:
    """Application outcomes with category, score bucket, week, funnel stage and 0/1 flags."""
    ghost_cut = ts_lit(as_of) - F.expr(f"INTERVAL {GHOSTED_AFTER_DAYS} DAYS")
    j = _applied(applications).join(
        classified.select(F.col("id").alias("silver_id"), F.col("source"), F.col("overall_score")), "silver_id")
    st = F.col("status")
    no_resp = F.col("response_at").isNull()
    cat = (F.when(st == "offer", "converted").when(st == "interviewing", "active")
           .when((st == "applied") & no_resp & (F.col("applied_at") < ghost_cut), "ghosted")
           .when((st == "applied") & no_resp, "waiting").otherwise(st))
    stage = (F.when(F.col("outcome_category") == "waiting", 1).when(F.col("outcome_category") == "ghosted", 2)
             .when(F.col("outcome_category") == "rejected", 3).when(F.col("outcome_category") == "active", 4)
             .when(F.col("outcome_category") == "converted", 5))
    s = F.col("overall_score")
    bucket = (F.when(s >= 80, "excellent (80-100)").when(s >= 60, "good (60-79)")
              .when(s >= 40, "fair (40-59)").otherwise("low (0-39)"))

    def flag(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), 1).otherwise(0)

    return j.withColumn("outcome_category", cat).select(
        F.col("id").alias("tracker_id"), "profile_id", "silver_id", "status", "source", "overall_score",
        "outcome_category", stage.cast("int").alias("funnel_stage"), bucket.alias("score_bucket"),
        F.to_date(F.date_trunc("week", "applied_at")).alias("applied_week"),
        flag("response_at").alias("got_response"), flag("interview_at").alias("got_interview"),
        flag("offer_at").alias("got_offer"), days_to_response().alias("days_to_response"),
        "applied_at",
    ).orderBy(F.col("applied_at").desc_nulls_first(), "tracker_id").drop("applied_at")


OUTCOME_MART_SQL = """
WITH j AS (
  SELECT a.*, c.source, c.overall_score,
    CASE WHEN a.status = 'offer' THEN 'converted' WHEN a.status = 'interviewing' THEN 'active'
         WHEN a.status = 'applied' AND a.response_at IS NULL AND a.applied_at < TIMESTAMP '{as_of}' - INTERVAL 14 DAY THEN 'ghosted'
         WHEN a.status = 'applied' AND a.response_at IS NULL THEN 'waiting' ELSE a.status END AS outcome_category
  FROM applications a JOIN classified_jobs c ON a.silver_id = c.id WHERE a.status <> 'new')
SELECT id AS tracker_id, profile_id, silver_id, status, source, overall_score, outcome_category,
  CAST(CASE outcome_category WHEN 'waiting' THEN 1 WHEN 'ghosted' THEN 2 WHEN 'rejected' THEN 3
       WHEN 'active' THEN 4 WHEN 'converted' THEN 5 END AS INTEGER) AS funnel_stage,
  CASE WHEN overall_score >= 80 THEN 'excellent (80-100)' WHEN overall_score >= 60 THEN 'good (60-79)'
       WHEN overall_score >= 40 THEN 'fair (40-59)' ELSE 'low (0-39)' END AS score_bucket,
  CAST(date_trunc('week', applied_at) AS DATE) AS applied_week,
  CAST(response_at IS NOT NULL AS INTEGER) AS got_response, CAST(interview_at IS NOT NULL AS INTEGER) AS got_interview,
  CAST(offer_at IS NOT NULL AS INTEGER) AS got_offer,
  CAST(trunc(date_diff('microsecond', applied_at, response_at) / 86400000000.0) AS INTEGER) AS days_to_response
FROM j
"""


def digest_mart(digests: DataFrame, classified: DataFrame, applications: DataFrame) -> DataFrame:
    """Digest entries with posting details, application status, midpoint and match label."""
    c = classified.select(
        F.col("id").alias("silver_id"), "title", "company", "location", "salary_min", "salary_max", "url",
        "source", "role_score", "skills_match_score", "overall_score", "posted_date")
    a = applications.select("profile_id", "silver_id", F.col("status").alias("application_status"),
                            "flagged_at", "applied_at")
    d = digests.select(F.col("id").alias("digest_id"), "profile_id", "digest_date", "rank_position",
                       "digest_sent", "silver_id")
    j = d.join(c, "silver_id").join(a, ["silver_id", "profile_id"], "left")
    s = F.col("overall_score")
    label = F.when(s >= 80, "Top Match").when(s >= 60, "Good Match").otherwise("Worth Reviewing")
    mid = F.when(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull(),
                 F.expr("(cast(salary_min as bigint) + salary_max) div 2")).cast("int")
    return j.select(
        "digest_id", "profile_id", "digest_date", "rank_position", "digest_sent", "title", "company",
        "location", "salary_min", "salary_max", "url", "source", "role_score", "skills_match_score",
        "overall_score", "posted_date", "application_status", "flagged_at", "applied_at",
        mid.alias("salary_midpoint"), label.alias("match_label"),
    ).orderBy(F.col("digest_date").desc(), "rank_position", "digest_id")


DIGEST_MART_SQL = """
SELECT d.id AS digest_id, d.profile_id, d.digest_date, d.rank_position, d.digest_sent, c.title, c.company,
  c.location, c.salary_min, c.salary_max, c.url, c.source, c.role_score, c.skills_match_score, c.overall_score,
  c.posted_date, a.status AS application_status, a.flagged_at, a.applied_at,
  CAST(CASE WHEN c.salary_min IS NOT NULL AND c.salary_max IS NOT NULL
            THEN (CAST(c.salary_min AS BIGINT) + c.salary_max) // 2 END AS INTEGER) AS salary_midpoint,
  CASE WHEN c.overall_score >= 80 THEN 'Top Match' WHEN c.overall_score >= 60 THEN 'Good Match'
       ELSE 'Worth Reviewing' END AS match_label
FROM digest_entries d JOIN classified_jobs c ON d.silver_id = c.id
LEFT JOIN applications a ON a.silver_id = d.silver_id AND a.profile_id = d.profile_id
"""


def digest_engagement(digests: DataFrame, applications: DataFrame) -> DataFrame:
    """Per profile and digest date: jobs sent, and how many were later flagged, applied to and
    answered, to see whether the ranking puts the right jobs on top.

    Jobs count once per digest date; a job's tracker row is its earliest-flagged row, and it
    counts as flagged or applied when that happened on or after the digest date.
    """
    from jobsift.operators.tracker import stored_tracker

    d = digests.where(F.col("silver_id").isNotNull()).select("profile_id", "digest_date", "silver_id").distinct()
    a = stored_tracker(applications).select("profile_id", "silver_id", "flagged_at", "applied_at", "response_at")
    j = d.join(a, ["profile_id", "silver_id"], "left")

    def on_or_after(c: str) -> Column:
        return F.to_date(F.col(c)) >= F.col("digest_date")

    out = j.groupBy("profile_id", "digest_date").agg(
        F.count("*").alias("jobs"),
        F.count_if(on_or_after("flagged_at")).alias("flagged"),
        F.count_if(on_or_after("applied_at")).alias("applied"),
        F.count_if(on_or_after("applied_at") & F.col("response_at").isNotNull()).alias("answered"),
    )
    return out.withColumn("flag_rate", F.col("flagged") / F.col("jobs"))


DIGEST_ENGAGEMENT_SQL = """
WITH d AS (SELECT DISTINCT profile_id, digest_date, silver_id FROM digest_entries WHERE silver_id IS NOT NULL),
a AS (
  SELECT profile_id, silver_id, flagged_at, applied_at, response_at FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id, silver_id
                                 ORDER BY flagged_at ASC NULLS LAST, id) AS r FROM applications) WHERE r = 1)
SELECT d.profile_id, d.digest_date, count(*) AS jobs,
  count(*) FILTER (WHERE CAST(a.flagged_at AS DATE) >= d.digest_date) AS flagged,
  count(*) FILTER (WHERE CAST(a.applied_at AS DATE) >= d.digest_date) AS applied,
  count(*) FILTER (WHERE CAST(a.applied_at AS DATE) >= d.digest_date AND a.response_at IS NOT NULL) AS answered,
  count(*) FILTER (WHERE CAST(a.flagged_at AS DATE) >= d.digest_date) / count(*) AS flag_rate
FROM d LEFT JOIN a ON a.profile_id = d.profile_id AND a.silver_id = d.silver_id
GROUP BY 1, 2
"""


def employer_volume(keyed: DataFrame, total: int) -> DataFrame:
    """Postings per normalised employer across sources.

    ``keyed`` holds one row per bronze row with ``company_key``, ``source`` and
    ``ingested_at`` (parsed postings with duplicate keys), so no join back to bronze is needed;
    ``total`` is the number of bronze rows.
    """
    j = keyed.select(F.col("company_key").alias("employer"), "source", "ingested_at")
    return j.groupBy("employer").agg(
        F.count("*").alias("postings"), F.count_distinct("source").alias("sources"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"),
    ).withColumn("share", F.col("postings") / F.lit(float(total) if total else None))


def approx_overall_quantiles(classified: DataFrame, probs=(0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each profile's passing overall scores (1/accuracy rank error)."""
    rows = classified.where(F.col("overall_score").isNotNull() & (F.col("overall_score") > 0))
    g = rows.groupBy("profile_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("overall_score", list(probs), accuracy).alias("qs"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return g.select("profile_id", "n", F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").alias("q")))).select(
        "profile_id", "p", "n", "q")


def approx_daily_employers(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact postings and approximate distinct employers per ingestion day (HyperLogLog++)."""
    j = keyed.select("ingested_at", "company_key").where(F.col("ingested_at").isNotNull())
    return j.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count("*").alias("postings"), F.approx_count_distinct("company_key", rsd).alias("employers"))


def ingest_lag_by_source(parsed: DataFrame) -> DataFrame:
    """How old postings are when they reach bronze, per source, in recency-score buckets.

    ``parsed`` is parsed postings, which keep each bronze row's source and ingested_at.
    """
    j = parsed.select("source", "ingested_at", "posted_date")
    lag = F.datediff(F.to_date("ingested_at"), F.col("posted_date"))
    b = (F.when(F.col("ingested_at").isNull() | F.col("posted_date").isNull(), "unknown")
         .when(lag <= 1, "0-1").when(lag <= 3, "2-3").when(lag <= 7, "4-7")
         .when(lag <= 14, "8-14").when(lag <= 30, "15-30").otherwise("31+"))
    return j.groupBy("source", b.alias("bucket")).agg(F.count("*").alias("postings"))
