"""How far postings get: the stage that each has reached, and what other role thresholds would let through."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.digest import unsent

#: Steps of an application, furthest first, with the column that is set once it is reached.
STEPS = {"offer": "offer_at", "interview": "interview_at", "response": "response_at", "applied": "applied_at"}
THRESHOLDS = range(50, 95, 5)


def queue_ranks(candidates: DataFrame) -> DataFrame:
    """``profile_id, silver_id, queue_rank``: each profile's candidates, best score first, ties by id.

    A rank is the place within a tenth of a score point plus the number of candidates above it, so
    a profile with very many candidates is sorted by many tasks.
    """
    band = F.floor(F.least(F.greatest(F.coalesce("overall_score", F.lit(-1.0)), F.lit(-1.0)), F.lit(101.0)) * 10)
    rows = candidates.select("profile_id", "id", "overall_score", band.alias("band"))
    above = Window.partitionBy("profile_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("profile_id", "band").agg(F.count("*").alias("n")).select(
        "profile_id", "band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("better"))
    within = Window.partitionBy("profile_id", "band").orderBy(F.desc_nulls_last("overall_score"), "id")
    return rows.withColumn("place", F.row_number().over(within)).join(bands, ["profile_id", "band"]).select(
        "profile_id", F.col("id").alias("silver_id"), (F.col("better") + F.col("place")).alias("queue_rank"))


def trace_postings(bronze: DataFrame, classified: DataFrame, digests: DataFrame, applications: DataFrame,
                   as_of: datetime) -> DataFrame:
    """One row per scored posting and per posting not scored yet, with the furthest stage reached.

    A duplicate names the posting that was kept instead; a candidate for the next digest its place
    in the queue.
    """
    raw = bronze.select(F.col("id").alias("bronze_id")).distinct()
    jobs = classified.select(F.col("id").alias("silver_id"), "profile_id", "bronze_id", "is_genuine_de_role", "is_duplicate", "dedup_hash")
    job = ["profile_id", "silver_id"]
    reached = applications.groupBy(*job).agg(*[F.count(column).alias(step) for step, column in STEPS.items()], F.lit(True).alias("flagged"))
    sent = digests.select(*job).distinct().withColumn("sent", F.lit(True))
    kept = jobs.where("not is_duplicate and dedup_hash is not null").groupBy("profile_id", "dedup_hash").agg(
        F.min("silver_id").alias("kept_id"))

    stage = F.lit(None).cast("string")
    for step in reversed(STEPS):
        stage = F.when(F.col(step) > 0, step).otherwise(stage)
    stage = (
        F.when(stage.isNotNull(), stage).when(F.col("flagged"), "flagged").when(F.col("sent"), "sent")
        .when(~F.coalesce("is_genuine_de_role", F.lit(False)), "not_genuine")
        .when(F.coalesce("is_duplicate", F.lit(True)), "duplicate").otherwise("waiting")
    )
    traced = (
        jobs.join(raw.withColumn("stored", F.lit(True)), "bronze_id", "left").join(reached, job, "left").join(sent, job, "left")
        .join(kept, ["profile_id", "dedup_hash"], "left").join(queue_ranks(unsent(classified, digests, as_of)).distinct(), job, "left")
        .withColumn("stage", stage)
        .select(F.when(F.col("stored"), F.col("bronze_id")).alias("bronze_id"), *reversed(job), "stage",
                F.when(F.col("stage") == "duplicate", F.col("kept_id")).alias("original_id"), "queue_rank")
    )
    waiting = raw.join(classified.select("bronze_id"), "bronze_id", "left_anti").withColumn("stage", F.lit("unclassified"))
    return traced.unionByName(waiting, allowMissingColumns=True)


TRACE_POSTINGS_SQL = """
WITH a AS (
  SELECT profile_id, silver_id, count(offer_at) AS offers, count(interview_at) AS interviews,
    count(response_at) AS responses, count(applied_at) AS applied
  FROM applications GROUP BY 1, 2),
q AS (
  SELECT profile_id, id, row_number() OVER (PARTITION BY profile_id ORDER BY overall_score DESC NULLS LAST, id) AS queue_rank
  FROM classified_jobs c
  WHERE is_genuine_de_role AND is_duplicate = false AND NOT EXISTS (
    SELECT 1 FROM digest_entries d WHERE d.profile_id = c.profile_id AND d.silver_id = c.id AND d.digest_date < DATE '{as_of_date}')),
k AS (
  SELECT profile_id, dedup_hash, min(id) AS kept_id FROM classified_jobs
  WHERE is_duplicate = false AND dedup_hash IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT (SELECT min(b.id) FROM bronze_postings b WHERE b.id = c.bronze_id) AS bronze_id, c.id AS silver_id, c.profile_id,
    CASE WHEN a.offers > 0 THEN 'offer' WHEN a.interviews > 0 THEN 'interview' WHEN a.responses > 0 THEN 'response'
      WHEN a.applied > 0 THEN 'applied' WHEN a.profile_id IS NOT NULL THEN 'flagged'
      WHEN EXISTS (SELECT 1 FROM digest_entries d WHERE d.profile_id = c.profile_id AND d.silver_id = c.id) THEN 'sent'
      WHEN c.is_genuine_de_role IS NOT TRUE THEN 'not_genuine' WHEN c.is_duplicate IS DISTINCT FROM false THEN 'duplicate'
      ELSE 'waiting' END AS stage, k.kept_id, q.queue_rank
  FROM classified_jobs c
  LEFT JOIN a ON a.profile_id = c.profile_id AND a.silver_id = c.id
  LEFT JOIN k ON k.profile_id = c.profile_id AND k.dedup_hash = c.dedup_hash
  LEFT JOIN q ON q.profile_id = c.profile_id AND q.id = c.id)
SELECT bronze_id, silver_id, profile_id, stage, CASE WHEN stage = 'duplicate' THEN kept_id END AS original_id, queue_rank FROM t
UNION ALL
SELECT id, NULL, NULL, 'unclassified', NULL, NULL FROM bronze_postings b
WHERE NOT EXISTS (SELECT 1 FROM classified_jobs c WHERE c.bronze_id = b.id)
"""


def compare_role_thresholds(classified: DataFrame, applications: DataFrame, thresholds: Sequence[int] = THRESHOLDS,
                            exclusions: Sequence[str] = (), k: int = 20) -> DataFrame:
    """What each role threshold lets through, per profile.

    ``passing`` counts original postings, ``full_days`` the days that bring enough of them for a
    digest of ``k``, ``applied`` and ``interviews`` the postings whose applications got that far.
    Postings are counted by the number of thresholds that they pass, and only those counts are
    added up for each threshold.
    """
    steps = sorted(set(thresholds))
    job = ["profile_id", "silver_id"]
    reached = applications.groupBy(*job).agg(F.count("applied_at").alias("applied"), F.count("interview_at").alias("interviews"))
    title = F.lower(F.coalesce("title", F.lit("")))
    level = sum((F.coalesce(F.col("role_score") >= step, F.lit(False)).cast("int") for step in steps), F.lit(0))
    rows = classified
    for phrase in exclusions:
        rows = rows.where(~F.contains(title, F.lit(phrase.lower())))
    counted = rows.select("profile_id", F.col("id").alias("silver_id"), "is_duplicate", F.to_date("classified_at").alias("day"),
                          level.alias("level")).where("level > 0").join(reached, job, "left").groupBy("profile_id", "day", "level").agg(
        F.count_if(~F.col("is_duplicate")).alias("passing"), F.count_if(F.col("applied") > 0).alias("applied"),
        F.count_if(F.col("interviews") > 0).alias("interviews"))
    each = F.explode(F.slice(F.lit(steps).cast("array<int>"), F.lit(1), F.col("level"))).alias("threshold")
    days = counted.select("*", each).groupBy("profile_id", "threshold", "day").agg(
        *[F.sum(name).alias(name) for name in ("passing", "applied", "interviews")])
    totals = days.groupBy("profile_id", "threshold").agg(
        F.sum("passing").alias("passing"), F.count_if(F.col("day").isNotNull() & (F.col("passing") >= k)).alias("full_days"),
        F.sum("applied").alias("applied"), F.sum("interviews").alias("interviews"))
    everyone = classified.select("profile_id").distinct().withColumn("threshold", F.explode(F.lit(steps).cast("array<int>")))
    return everyone.join(totals, ["profile_id", "threshold"], "left").na.fill(0, ["passing", "full_days", "applied", "interviews"])


COMPARE_ROLE_THRESHOLDS_SQL = """
WITH t AS (SELECT CAST(unnest(range(50, 95, 5)) AS INTEGER) AS threshold),
p AS (SELECT DISTINCT profile_id FROM classified_jobs),
c AS (
  SELECT c.profile_id, t.threshold, c.id, c.is_duplicate = false AS original, CAST(c.classified_at AS DATE) AS day,
    EXISTS (SELECT 1 FROM applications a WHERE a.profile_id = c.profile_id AND a.silver_id = c.id AND a.applied_at IS NOT NULL) AS applied,
    EXISTS (SELECT 1 FROM applications a WHERE a.profile_id = c.profile_id AND a.silver_id = c.id AND a.interview_at IS NOT NULL) AS interview
  FROM classified_jobs c JOIN t ON c.role_score >= t.threshold),
d AS (
  SELECT profile_id, threshold, count(*) AS full_days FROM (
    SELECT profile_id, threshold, day FROM c WHERE original AND day IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 20)
  GROUP BY 1, 2)
SELECT p.profile_id, t.threshold, count(*) FILTER (WHERE c.original) AS passing, coalesce(any_value(d.full_days), 0) AS full_days,
  count(*) FILTER (WHERE c.applied) AS applied, count(*) FILTER (WHERE c.interview) AS interviews
FROM p CROSS JOIN t LEFT JOIN c ON c.profile_id = p.profile_id AND c.threshold = t.threshold
LEFT JOIN d ON d.profile_id = p.profile_id AND d.threshold = t.threshold
GROUP BY 1, 2
"""
