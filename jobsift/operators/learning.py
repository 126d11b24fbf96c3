"""What past applications teach: score weights, jobs like those that led to interviews, and chances of an answer."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import ts_ntz
from jobsift.operators import digest, postings, scoring, skills
from jobsift.operators.analytics import days_to_response
from jobsift.session import checkpointed

#: The dimensions of the overall score with their columns and fixed weights.
DIMENSIONS = {
    "role": ("role_score", 0.2), "skills": ("skills_match_score", 0.25), "seniority_fit": ("seniority_fit", 0.1),
    "compensation": ("compensation", 0.1), "geographic": ("geographic", 0.1), "company_stage": ("company_stage", 0.05),
    "posting_quality": ("posting_quality", 0.05), "stack_freshness": ("stack_freshness", 0.05),
    "scope_fit": ("scope_fit", 0.05), "timeline": ("timeline", 0.05),
}
RIDGE = 0.01
#: The fit ends when a further step can lower its value by no more than this.
PRECISION = 1e-11


# ------------------------------------------------------------------ score weights

def application_scores(applications: DataFrame, classified: DataFrame, bronze: DataFrame, profiles: DataFrame,
                       rules: scoring.Rules) -> DataFrame:
    """``x`` (the ten scores from 0 to 1 at the time of applying) and ``y`` (1: interviewed, else -1).

    Only postings that were applied to are parsed, each for the person who applied.
    """
    applied = applications.where("applied_at is not null").select(
        "profile_id", "silver_id", "applied_at", F.when(F.col("interview_at").isNotNull(), 1.0).otherwise(-1.0).alias("y"))
    applied = applied.join(classified.select(F.col("id").alias("silver_id"), "bronze_id"), "silver_id")
    wanted = bronze.join(applied.select(F.col("bronze_id").alias("id")), "id", "left_semi")
    rows = scoring.posting_features(postings.parsed_postings(wanted).join(applied, "bronze_id"), rules, F.col("applied_at"))
    places = scoring.wanted_places(profiles)
    pairs = scoring.with_found_places(rows, places).join(scoring.prepared_profiles(profiles, rules, places), "profile_id")
    scored = scoring.fit_columns(skills.add_skill_scores(pairs, rules.general, vocabulary=rules.numbered_terms), places)
    return scored.select(F.array(*(F.col(column) / 100.0 for column, _ in DIMENSIONS.values())).alias("x"), "y")


def fit_logistic(rows: DataFrame, size: int, ridge: float = RIDGE) -> np.ndarray | None:
    """Weights and, last, the intercept that minimise the mean logistic loss of ``x, y`` with a ridge on the weights.

    Newton's method: each pass sums value, gradient and curvature within the tasks, so only these few sums
    leave them. None if ``y`` has fewer than two values.
    """
    rows = checkpointed(rows, rows.sparkSession)
    count, least, most = rows.agg(F.count("*"), F.min("y"), F.max("y")).first()
    if not count or least == most:
        return None
    penalty = ridge * np.append(np.ones(size), 0.0)

    def measured(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + (size + 1) * (size + 2))
            for batch in batches:
                if len(batch):
                    x, y = np.column_stack([np.stack(batch.x), np.ones(len(batch))]), batch.y.to_numpy()
                    margin = y * (x @ at)
                    wrong = np.exp(-np.logaddexp(0, margin))
                    curvature = (x * (wrong * (1 - wrong))[:, None]).T @ x
                    total += np.concatenate([[np.logaddexp(0, -margin).sum()], -(wrong * y) @ x, curvature.ravel()])
            yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

        found = rows.mapInPandas(sums, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).orderBy("place")
        total = np.array([row.part for row in found.collect()]) / count
        return (total[0] + penalty @ at**2, total[1 : size + 2] + 2 * penalty * at,
                total[size + 2 :].reshape(size + 1, -1) + 2 * np.diag(penalty))

    at = np.zeros(size + 1)
    value, gradient, curvature = measured(at)
    while True:
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step / 2 <= PRECISION:
            return at - step
        share = 1.0
        while (new := measured(at - share * step))[0] > value and share > 1e-9:
            share /= 2
        if share <= 1e-9:
            return at
        at, (value, gradient, curvature) = at - share * step, new


def learn_score_weights(applications: DataFrame, classified: DataFrame, bronze: DataFrame, profiles: DataFrame,
                        rules: scoring.Rules) -> DataFrame:
    """Each dimension's learned weight for getting an interview beside its fixed one, and the intercept."""
    learned = fit_logistic(application_scores(applications, classified, bronze, profiles, rules), len(DIMENSIONS))
    names = [*((name, weight) for name, (_, weight) in DIMENSIONS.items()), ("intercept", None)]
    rows = [] if learned is None else [(name, float(value), fixed) for (name, fixed), value in zip(names, learned)]
    return applications.sparkSession.createDataFrame(rows, "dimension string, learned_weight double, fixed_weight double")


# ------------------------------------------------------------------ similar jobs

def skill_set() -> Column:
    """A classified row's skills, matched and missing, in lower case and sorted."""
    none = F.array().cast("array<string>")
    both = F.concat(F.coalesce("matched_skills", none), F.coalesce("missing_skills", none))
    return F.array_sort(F.array_distinct(F.transform(F.filter(both, lambda skill: skill.isNotNull()), F.lower)))


def nearest_liked(wanted: DataFrame, liked: DataFrame) -> DataFrame:
    """``profile_id, skills, near``: for each wanted set its likeness to the nearest liked set, and that set's job.

    Sets meet through an index of skills. The rarer half of a wanted set is looked up first; a set
    that shares none of it can be only so similar, and if a better one is found the common half,
    which most sets share, needn't be looked up. Sets that share nothing with any have no row.
    """
    index = liked.select("profile_id", "like", F.col("skills").alias("others"), F.explode("skills").alias("skill"))
    holders = index.groupBy("profile_id", "skill").count()
    placed = wanted.select("profile_id", "skills", F.explode("skills").alias("skill")).join(holders, ["profile_id", "skill"], "left")
    placed = placed.groupBy("profile_id", "skills").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("holders"), "skill"))).alias("own"))

    def compared(sets: DataFrame, share: float) -> DataFrame:
        looked_up = F.slice("own", F.lit(1), F.ceil(F.size("own") * share).cast("int"))
        pairs = sets.select("profile_id", "skills", F.explode(looked_up["skill"]).alias("skill")).join(
            index, ["profile_id", "skill"]).select("profile_id", "skills", "others", "like").distinct()
        shared = F.size(F.array_intersect("skills", "others"))
        likeness = shared / (F.size("skills") + F.size("others") - shared)
        return pairs.groupBy("profile_id", "skills").agg(F.max(F.struct(likeness.alias("similarity"), (-F.col("like")).alias("like"))).alias("near"))

    size = F.size("skills")
    found = compared(placed, 0.5).where(F.col("near.similarity") > (size - F.ceil(size * 0.5)) / size)
    return found.unionByName(compared(placed.join(found, ["profile_id", "skills"], "left_anti"), 1.0))


def recommend_similar_jobs(classified: DataFrame, applications: DataFrame, digests: DataFrame, as_of: datetime,
                           k: int = digest.DIGEST_SIZE) -> DataFrame:
    """Each profile's unsent, untracked postings most like the jobs that led to its interviews."""
    job = ["profile_id", "id"]
    tracked = applications.where("silver_id is not null").select("profile_id", F.col("silver_id").alias("id"), "interview_at")
    liked = classified.join(tracked.where("interview_at is not null"), job, "left_semi").groupBy(
        "profile_id", skill_set().alias("skills")).agg(F.min("id").alias("like"))
    candidates = digest.unsent(classified, digests, as_of).join(tracked, job, "left_anti").select(
        *job, "overall_score", skill_set().alias("skills"))
    first = liked.groupBy("profile_id").agg(F.min("like").alias("first"))
    candidates = candidates.join(first, "profile_id")
    near = nearest_liked(candidates.select("profile_id", "skills").distinct(), liked)
    order = Window.partitionBy("profile_id").orderBy(F.desc("similarity"), F.desc_nulls_last("overall_score"), "id")
    return candidates.join(near, ["profile_id", "skills"], "left").select(
        *job, "overall_score", F.coalesce("near.similarity", F.lit(0.0)).alias("similarity"),
        F.coalesce(-F.col("near.like"), "first").alias("like_silver_id"),
    ).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "profile_id", "rank", F.col("id").alias("silver_id"), "similarity", "like_silver_id")


# ------------------------------------------------------------------ waiting for answers

def forecast_responses(applications: DataFrame, as_of: datetime, horizon: int = 14) -> DataFrame:
    """How likely each unanswered application is still answered within ``horizon`` days.

    A survival curve over all applications: of those that waited at least so many days, which share
    was answered on that day. The curve has a row for each day, so it stays small whatever the
    number of applications.
    """
    now = ts_ntz(as_of)
    rows = applications.withColumn("_now", now).where("applied_at <= _now and (response_at is null or response_at >= applied_at)")
    answered = F.coalesce(F.col("response_at") <= F.col("_now"), F.lit(False))
    waits = rows.select(
        "id", "profile_id", "status", answered.alias("answered"),
        F.when(answered, days_to_response()).otherwise(days_to_response("applied_at", "_now")).alias("day"))
    counts = waits.groupBy("day").agg(F.count("*").alias("n"), F.count_if("answered").alias("ended"))
    days = counts.agg(F.max("day").alias("last")).select(F.explode(F.sequence(F.lit(0), F.col("last") + horizon)).alias("day"))
    share = F.coalesce(F.col("ended") / F.sum("n").over(Window.orderBy(F.desc("day"))), F.lit(0.0))
    curve = days.join(counts, "day", "left").select("day", share.alias("share")).select(
        "day", F.product(1 - F.col("share")).over(Window.orderBy("day")).alias("waiting"))
    later = curve.select((F.col("day") - horizon).alias("day"), F.col("waiting").alias("later"))
    return waits.where("not answered and status = 'applied'").join(curve, "day").join(later, "day").select(
        "id", "profile_id", F.col("day").alias("days_waiting"), (1 - F.col("later") / F.col("waiting")).alias("chance"))
