"""Role, skill and overall scoring against hand-worked cases with the stored lexicon."""

import datetime as dt
import json

import pytest

from jobsift.operators import postings as P
from jobsift.operators import roles as R
from jobsift.operators import scoring as S
from jobsift.operators import skills as K
from jobsift.plans.entrypoints import digest_preview
from jobsift.sources.tables import read_table, schema_of

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)


def bronze_of(spark, items):
    rows = [(i + 1, "adzuna", str(i + 1), "h", json.dumps(it), AS_OF) for i, it in enumerate(items)]
    return spark.createDataFrame(rows, schema_of("bronze_postings"))


def posting(title, description="", **kw):
    item = {"id": "x", "title": title, "description": description}
    item.update(kw)
    return item


def profiles_of(spark, rows):
    base = dict(chat_id=1, name="Test Person", title=None, location=None, email=None, phone=None,
                target_seniority="mid", min_salary=None, max_salary=None, prefer_remote=True,
                prefer_startup=None, target_places=[], projects=[], summaries=[], sections=[])
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(d)
    cols = [f.name for f in schema_of("profiles").fields]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in full], schema_of("profiles"))


def skills_of(spark, rows):
    return spark.createDataFrame(rows, schema_of("profile_skills"))


@pytest.fixture(scope="module")
def expert_profile(spark):
    # Made-up profile: the skills of the worked skill examples.
    skills = skills_of(spark, [
        (1, "technical_skills", "lang", "expert", "Python", 1),
        (1, "technical_skills", "lang", "expert", "SQL", 2),
        (1, "technical_skills", "db", "expert", "PostgreSQL", 3),
        (1, "technical_skills", "orch", "expert", "Apache Airflow", 4),
        (1, "technical_skills", "lang", "familiar", "Scala", 5),
    ])
    return profiles_of(spark, [dict(profile_id=1)]), skills


def score(spark, items, profiles, skills):
    lex = read_table(spark, data_dir(), "lexicon")
    rules = S.Rules.build(lex, skills)
    return S.score_pairs(P.parsed_postings(bronze_of(spark, items)), profiles, rules, AS_OF)


def test_role_examples(spark, lexicon):
    items = [posting("Data Engineer"), posting("Data Engineering Lead"), posting("Data Engineer / Data Analyst")]
    rows = R.classify_roles(P.normalize_postings(bronze_of(spark, items)), lexicon).orderBy("bronze_id").collect()
    assert [r.role_score for r in rows] == [75.0, 100.0, 0.0]
    assert [r.is_genuine_de_role for r in rows] == [True, True, False]


def test_explain_law(spark, lexicon):
    items = [posting("Data Engineer", "python airflow dbt spark legacy"), posting("Sales Data Engineer")]
    postings = P.normalize_postings(bronze_of(spark, items))
    scores = {r.bronze_id: r.role_score for r in R.classify_roles(postings, lexicon).collect()}
    rows = R.explain_role_scores(postings, lexicon).collect()
    total = sum(r.points for r in rows if r.bronze_id == 1 and r.field in ("title", "description"))
    assert min(100, max(0, 50 + total)) == scores[1]
    excluded = [r for r in rows if r.bronze_id == 2]
    assert len(excluded) == 1 and excluded[0].field == "exclusion" and excluded[0].points == 0


def test_skill_index_precedence(spark, lexicon):
    rows = skills_of(spark, [
        (1, "technical_skills", None, "expert", "Spark", 1),
        (1, "tools", None, "familiar", "Spark", 2),
        (1, "technical_skills", None, "proficient", "PostgreSQL", 3),
        (1, "technical_skills", None, "expert", " postgres ", 4),
        (1, "technical_skills", None, "expert", "postgresql", 5),
    ])
    idx = {r.term: r for r in K.build_skill_index(rows, lexicon).collect()}
    assert idx["spark"].level == "familiar" and idx["pyspark"].weight == pytest.approx(0.4)
    assert idx["postgresql"].skill == "PostgreSQL" and idx["postgres"].skill == "PostgreSQL"
    assert idx["postgres"].weight == pytest.approx(0.7)


def test_skill_examples(spark, expert_profile):
    profiles, skills = expert_profile
    items = [posting("", "postgresql and tableau"), posting("", "scalable"), posting("", "nothing here")]
    rows = {r.bronze_id: r for r in score(spark, items, profiles, skills).collect()}
    assert rows[1].skills_match_score == pytest.approx(200 / 3)
    assert rows[1].matched_skills == ["PostgreSQL"] and rows[1].missing_skills == ["tableau"]
    assert rows[2].skills_match_score == pytest.approx(40.0) and rows[2].matched_skills == ["Scala"]
    assert rows[3].skills_match_score == 0.0 and rows[3].matched_skills == [] and rows[3].gated


def test_seniority_detection(spark, expert_profile):
    profiles, skills = expert_profile
    items = [posting("Senior Data Engineer"), posting("Senior Analytics Engineer")]
    rows = {r.bronze_id: r for r in score(spark, items, profiles, skills).collect()}
    assert (rows[1].seniority_detected, rows[1].seniority_fit) == ("mid", 100)
    assert (rows[2].seniority_detected, rows[2].seniority_fit) == ("senior", 50)


def test_compensation_cases(spark, expert_profile):
    profiles, skills = expert_profile
    cases = [(50000, 70000, 36), (60000, 60000, 0), (50000, None, 27), (95000, 120000, 90),
             (20000, 30000, 20), (None, None, 50), (0, 0, 50)]
    items = [posting("Engineer", salary_min=lo, salary_max=hi) for lo, hi, _ in cases]
    rows = {r.bronze_id: r.compensation for r in score(spark, items, profiles, skills).collect()}
    assert [rows[i + 1] for i in range(len(cases))] == [c[2] for c in cases]


def test_overall_hundredths_and_gate(spark, expert_profile):
    profiles, skills = expert_profile
    text = "python sql postgresql airflow remote"
    rows = score(spark, [posting("Data Engineer", text, created="2024-01-31T10:00:00Z")], profiles, skills).collect()
    r = rows[0]
    assert not r.gated
    h = (20 * int(r.role_score) + 10 * (r.seniority_fit + r.compensation + r.geographic)
         + 5 * (r.company_stage + r.posting_quality + r.stack_freshness + r.scope_fit + r.timeline)
         + (500 * r.skill_tenths + r.skill_terms) // (2 * r.skill_terms))
    assert r.overall_score == pytest.approx(max(0, min(10000, h)) / 100)


def test_score_from_role_and_skills(spark):
    profiles = profiles_of(spark, [dict(profile_id=1)])
    stored = spark.createDataFrame([(1, 1, 80.0, 60.0), (2, 1, 80.0, 29.0)],
                                   "id bigint, profile_id bigint, role_score double, skills_match_score double")
    rows = {r.id: r.overall_score for r in S.score_from_role_and_skills(stored, profiles).collect()}
    assert rows == {1: 64.75, 2: 0.0}


def test_bucketed_pairing_equals_broadcast(spark, monkeypatch, capsys):
    folder = data_dir()
    lex = read_table(spark, folder, "lexicon")
    skills = read_table(spark, folder, "profile_skills")
    rules = S.Rules.build(lex, skills)
    postings = P.parsed_postings(read_table(spark, folder, "bronze_postings"))
    profiles = read_table(spark, folder, "profiles")
    cols = ["bronze_id", "profile_id", "role_score", "skills_match_score", "overall_score", "gated"]
    broadcast = sorted(map(tuple, S.score_pairs(postings, profiles, rules, AS_OF).select(*cols).collect()))
    monkeypatch.setattr(S, "MAX_BROADCAST_ENTRIES", 0)
    bucketed = S.score_pairs(postings, profiles, rules, AS_OF).select(*cols)
    bucketed.explain()
    assert "BroadcastNestedLoopJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, bucketed.collect())) == broadcast


def test_pairs_compare_no_texts(spark, expert_profile):
    profiles, skills = expert_profile
    fits = score(spark, [posting("Data Engineer", "python in Oakhaven")], profiles, skills).select(
        "bronze_id", "profile_id", "seniority_fit", "compensation", "geographic", "company_stage")
    of_pairs = fits._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "seniority_fits" in of_pairs
    assert "arrays_overlap" not in of_pairs and "target_seniority" not in of_pairs and "geo_kind" not in of_pairs


def test_wanted_places_listed_or_in_a_table(spark, expert_profile, monkeypatch):
    _, skills = expert_profile
    profiles = profiles_of(spark, [
        dict(profile_id=1, target_places=["Oakhaven", None]), dict(profile_id=2, target_places=["Port Selby"]),
        dict(profile_id=3, target_places=[""]), dict(profile_id=4, target_places=None)])
    geographic = lambda: {r.profile_id: r.geographic for r in score(
        spark, [posting("Data Engineer", "python in oakhaven")], profiles, skills).collect()}
    assert geographic() == {1: 80, 2: 55, 3: 80, 4: 55}
    monkeypatch.setattr(K, "MAX_COMPILED_TERMS", 1)
    assert geographic() == {1: 80, 2: 55, 3: 80, 4: 55}


def test_preview_pairs_only_genuine_postings(spark):
    plan = digest_preview(spark, data_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert "is_genuine_de_role" not in plan.split("Join")[0]
