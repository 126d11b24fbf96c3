"""Replayed digests, similar jobs, pay by skill and learned weights against plain loops over whole tables."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
import regex

from conftest import data_dir
from jobsift import DEFAULT_AS_OF
from jobsift.functions.lexicon import Lexicon
from jobsift.operators import learning, postings, scoring
from jobsift.operators.skills import SHORT_TERM_LEN
from jobsift.plans import entrypoints as jobs
from jobsift.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark):
    return lambda name: read_table(spark, data_dir(), name)


def by_score(row):
    return row.overall_score is None, -(row.overall_score or 0), row.id


@pytest.mark.parametrize("k", [20, 2])
def test_replayed_digests_equal_a_loop_over_days(spark, tables, k):
    rows = [r for r in tables("classified_jobs").collect() if r.is_genuine_de_role and r.is_duplicate is False and r.classified_at]
    sent = defaultdict(list)
    for r in tables("digest_entries").collect():
        sent[r.profile_id, r.silver_id].append(r.digest_date)
    want, last = set(), DEFAULT_AS_OF.date()
    for profile in {r.profile_id for r in rows}:
        left, day = [r for r in rows if r.profile_id == profile], min(r.classified_at.date() for r in rows)
        while day <= last:
            chosen = sorted((r for r in left if r.classified_at.date() <= day), key=by_score)[:k]
            want |= {(profile, day, r.id, n, min(sent[profile, r.id], default=None)) for n, r in enumerate(chosen, 1)}
            gone = {r.id for r in chosen}
            left, day = [r for r in left if r.id not in gone], day + timedelta(days=1)
    got = [*map(tuple, jobs.replay_digests(spark, data_dir(), k=k).collect())]
    assert want and set(got) == want and len(got) == len(want)


def test_similar_jobs_equal_all_pairs(spark, tables):
    classified, applications = tables("classified_jobs").collect(), tables("applications").collect()
    tracked = {(r.profile_id, r.silver_id) for r in applications}
    interviewed = {(r.profile_id, r.silver_id) for r in applications if r.interview_at}
    sent = {(r.profile_id, r.silver_id) for r in tables("digest_entries").collect() if r.digest_date < DEFAULT_AS_OF.date()}
    owned = lambda r: {s.lower() for s in [*(r.matched_skills or []), *(r.missing_skills or [])] if s is not None}
    liked, want = defaultdict(list), set()
    for r in classified:
        if (r.profile_id, r.id) in interviewed:
            liked[r.profile_id].append((r.id, owned(r)))
    found = defaultdict(list)
    for r in classified:
        if liked[r.profile_id] and r.is_genuine_de_role and r.is_duplicate is False and (r.profile_id, r.id) not in tracked | sent:
            own = owned(r)
            near = min((-Fraction(len(own & other), len(own | other) or 1), like) for like, other in liked[r.profile_id])
            found[r.profile_id].append((near[0], *by_score(r), near[1]))
    for profile, rows in found.items():
        want |= {(profile, n, row[3], float(-row[0]), row[4]) for n, row in enumerate(sorted(rows)[:20], 1)}
    got = [*map(tuple, jobs.recommend_similar_jobs(spark, data_dir()).collect())]
    assert want and set(got) == want and len(got) == len(want)


def test_pay_by_skill_equals_plain_medians(spark, tables):
    terms = {*Lexicon.from_table(tables("lexicon")).get("general_skill")}
    first = {}
    for r in postings.with_dedup_keys(postings.parsed_postings(tables("bronze_postings"))).collect():
        place = (r.ingested_at is None, r.ingested_at or 0, r.bronze_id)
        if r.dedup_hash not in first or place < first[r.dedup_hash][0]:
            first[r.dedup_hash] = (place, r)
    rows = []
    for _, r in first.values():
        text = f"{r.title or ''} {r.description_clean or ''}".lower()
        alone = lambda term: regex.search(rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(term)}(?![\p{{L}}\p{{N}}_])", text)
        ends = [s for s in (r.salary_min, r.salary_max) if s is not None]
        age = (DEFAULT_AS_OF.date() - r.posted_date).days if r.posted_date else -1
        rows.append(({t for t in terms if (t in text if len(t) > SHORT_TERM_LEN else alone(t))}, sum(ends) // len(ends) if ends else None, age))
    middle = lambda pay: float(median(pay)) if pay else None
    want = {term: (
        sum(term in own for own, _, _ in rows), sum(term in own and pay is not None for own, pay, _ in rows),
        middle([pay for own, pay, _ in rows if term in own and pay is not None]),
        middle([pay for own, pay, _ in rows if term not in own and pay is not None]),
        sum(term in own and 0 <= age <= 27 for own, _, age in rows), sum(term in own and 28 <= age <= 55 for own, _, age in rows),
    ) for term in terms}
    assert {r.term: tuple(r)[1:] for r in jobs.skill_salaries(spark, data_dir()).collect()} == want


def test_learned_weights_reach_the_minimum(spark, tables):
    rules = scoring.Rules.build(tables("lexicon"), tables("profile_skills"))
    rows = learning.application_scores(*map(tables, ("applications", "classified_jobs", "bronze_postings", "profiles")), rules).collect()
    x, y = np.array([[*r.x, 1.0] for r in rows]), np.array([r.y for r in rows])
    value = lambda at: np.logaddexp(0, -y * (x @ at)).mean() + 0.01 * (at[:-1] ** 2).sum()
    at = np.zeros(11)
    for _ in range(20_000):  # plain descent; the curvature is below 3
        slope = -(y / (1 + np.exp(y * (x @ at)))) @ x / len(y) + 0.02 * np.append(at[:-1], 0)
        at -= slope / 3
    learned = jobs.learn_score_weights(spark, data_dir()).collect()
    assert [r.dimension for r in learned] == [*learning.DIMENSIONS, "intercept"] and sum(r.fixed_weight or 0 for r in learned) == pytest.approx(1)
    assert value(np.array([r.learned_weight for r in learned])) <= value(at) + 1e-8
    assert jobs.LE.fit_logistic(spark.createDataFrame([([1.0], 1.0)], "x array<double>, y double"), 1) is None


def test_forecasts_equal_a_plain_survival_curve(spark, tables):
    waits = []
    for r in tables("applications").collect():
        if r.applied_at and r.applied_at <= DEFAULT_AS_OF and not (r.response_at and r.response_at < r.applied_at):
            answered = bool(r.response_at and r.response_at <= DEFAULT_AS_OF)
            waits.append((((r.response_at if answered else DEFAULT_AS_OF) - r.applied_at).days, answered, r))
    curve, left = [], 1.0
    for day in range(max(day for day, _, _ in waits) + 15):
        held = [answered and own == day for own, answered, _ in waits if own >= day]
        left *= 1 - (sum(held) / len(held) if held else 0)
        curve.append(left)
    want = {r.id: (r.profile_id, day, 1 - curve[day + 14] / curve[day]) for day, answered, r in waits if not answered and r.status == "applied"}
    got = {r.id: tuple(r)[1:] for r in jobs.forecast_responses(spark, data_dir()).collect()}
    assert want and got.keys() == want.keys() and all(got[i] == pytest.approx(want[i]) for i in want)
