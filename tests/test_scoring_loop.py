"""Every stored payload, normalised and scored by a plain-Python loop that applies the rules
one posting at a time, against the Spark jobs."""

import datetime as dt
import json
import math
import os
import re

import pytest
import regex

from jobsift.operators import postings as P
from jobsift.operators import scoring as S
from jobsift.sources.tables import read_table

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)
WS = r"[\s\x1c-\x1f]+"


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) or math.isinf(f) else f


def _int(v, zero_is_null=True):
    f = _num(v)
    if f is None or abs(f) >= 2 ** 31:
        return None
    i = int(f)
    return None if (zero_is_null and i == 0) else i


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _date(v):
    if v is None:
        return None
    try:
        if "T" in v:
            if not re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$", v):
                return None
            return dt.date.fromisoformat(v.split("T")[0])
        if "/" in v:
            if not re.match(r"^\d{1,2}/\d{1,2}/\d{4}$", v):
                return None
            d, m, y = v.split("/")
            return dt.date(int(y), int(m), int(d))
        if not re.match(r"^\d{4}-\d{1,2}-\d{1,2}$", v):
            return None
        y, m, d = v.split("-")
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def loop_normalize(raw):
    try:
        item = json.loads(raw)
    except ValueError:
        item = None
    if not isinstance(item, dict):
        item = {}

    def sub(key, inner):
        v = item.get(key)
        return v.get(inner) if isinstance(v, dict) else None

    def first(*vals, default=None):
        for v in vals:
            if v is not None:
                return v
        return default

    desc = _text(first(item.get("description"), item.get("jobDescription"), default="")) or ""
    desc = re.sub(WS, " ", re.sub(r"<[^>]*>", " ", desc)).strip(" ")
    return dict(
        title=_text(first(item.get("title"), item.get("jobTitle"), default="")),
        company=_text(first(sub("company", "display_name"), item.get("employerName"), default="Unknown")),
        description_clean=desc,
        salary_min=_int(first(item.get("salary_min"), item.get("minimumSalary"))),
        salary_max=_int(first(item.get("salary_max"), item.get("maximumSalary"))),
        smin=_num(first(item.get("salary_min"), item.get("minimumSalary"))),
        smax=_num(first(item.get("salary_max"), item.get("maximumSalary"))),
        posted_date=_date(first(item.get("created"), item.get("date"))),
    )


def clamp(x, lo=0, hi=100):
    return max(lo, min(hi, x))


def loop_scores(p, lex, profile, idx, general):
    t, d = (p["title"] or "").lower(), (p["description_clean"] or "").lower()
    text = f"{t} {d}"
    excl = sorted(x for x in lex.get("title_exclusion") if x in t)
    if excl:
        role = 0
    else:
        role = clamp(50 + sum(w for x, w in lex.rows("role_title") if x in t)
                     + sum(w for x, w in lex.rows("role_description") if x in d))

    def found(term):
        if len(term) <= 3:
            return regex.search(rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(term)}(?![\p{{L}}\p{{N}}_])", text) is not None
        return term in text

    terms = {x for x in set(idx) | set(general) if found(x)}
    n = len(terms)
    tenths = sum(idx[x] for x in terms if x in idx)
    level = "mid"
    for name in ["junior", "mid", "senior", "manager"]:
        if any(x in t for x in lex.get(f"seniority_{name}")):
            level = name
            break
    fit = {"junior": (100, 60, 20, 10), "mid": (70, 100, 50, 20), "senior": (30, 80, 100, 40)}
    sen = fit[profile["target_seniority"]][["junior", "mid", "senior", "manager"].index(level)] \
        if profile["target_seniority"] in fit else 60
    smin = p["smin"] if p["smin"] else None
    smax = p["smax"] if p["smax"] else None
    wmin = profile["min_salary"] if profile["min_salary"] is not None else 35000
    wmax = profile["max_salary"] if profile["max_salary"] is not None else 90000
    if smin is None and smax is None:
        comp = 50
    else:
        lo = smin or 0.0
        hi = smax if smax is not None else 1.3 * lo
        if min(hi, wmax) >= max(lo, wmin):
            span = wmax - wmin
            comp = 80 if span == 0 else min(100, math.floor((min(hi, wmax) - max(lo, wmin)) / span * 100))
        elif lo > wmax:
            comp = 90
        else:
            comp = 20
    remote = bool(profile["prefer_remote"])
    if any(x in text for x in lex.get("geo_remote")):
        geo = 100 if remote else 60
    elif any(x in text for x in lex.get("geo_hybrid")):
        geo = 85
    elif any(x in text for x in lex.get("geo_onsite")):
        geo = 30 if remote else 70
    elif any(x.lower() in text for x in (profile["target_places"] or [])):
        geo = 80
    elif any(x in text for x in lex.get("geo_other_city")):
        geo = 50
    else:
        geo = 55
    st, en = any(x in text for x in lex.get("stage_startup")), any(x in text for x in lex.get("stage_enterprise"))
    ps = profile["prefer_startup"]
    if ps is None:
        stage = 70
    else:
        pref, other = (st, en) if ps else (en, st)
        stage = 90 if pref else 50 if other else 65
    good = sum(1 for x in lex.get("quality_good") if x in text)
    bad = sum(1 for x in lex.get("quality_bad") if x in text)
    quality = clamp(20 + 8 * good - 5 * bad + min(40, len(p["description_clean"]) // 25))
    fresh = clamp(50 + 8 * sum(1 for x in lex.get("stack_modern") if x in text)
                  - 15 * sum(1 for x in lex.get("stack_legacy") if x in text))
    scope = 40 if any(x in text for x in lex.get("scope_management")) else \
        90 if any(x in text for x in lex.get("scope_hands_on")) else 75
    if p["posted_date"] is None:
        timeline = 50
    else:
        age = (AS_OF.date() - p["posted_date"]).days
        timeline = 100 if age <= 1 else 90 if age <= 3 else 75 if age <= 7 else 55 if age <= 14 else 35 if age <= 30 else 15
    if role < 35 or n == 0 or tenths < 3 * n:
        overall = 0.0
    else:
        h = (20 * role + 10 * (sen + comp + geo) + 5 * (stage + quality + fresh + scope + timeline)
             + (500 * tenths + n) // (2 * n))
        overall = clamp(h, 0, 10000) / 100
    return dict(role_score=float(role), skills=(10.0 * tenths / n if n else 0.0), seniority_fit=sen,
                compensation=comp, geographic=geo, company_stage=stage, posting_quality=quality,
                stack_freshness=fresh, scope_fit=scope, timeline=timeline, overall_score=overall)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_all_payloads_equal_loop(spark, scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    bronze = read_table(spark, folder, "bronze_postings")
    norm = {r.bronze_id: r for r in P.normalize_postings(bronze).collect()}
    raws = {r.id: r.raw_json for r in bronze.collect()}
    looped = {i: loop_normalize(raw) for i, raw in raws.items()}
    for i, want in looped.items():
        got = norm[i]
        for c in ["title", "company", "description_clean", "salary_min", "salary_max", "posted_date"]:
            assert getattr(got, c) == want[c], (i, c)

    rules = S.Rules.build(read_table(spark, folder, "lexicon"), read_table(spark, folder, "profile_skills"))
    lexicon = rules.lex
    idx = {}
    for r in rules.index.collect():
        idx.setdefault(r.profile_id, {})[r.term] = round(r.weight * 10)
    profiles = {r.profile_id: r.asDict() for r in read_table(spark, folder, "profiles").collect()}
    scored = S.score_pairs(P.parsed_postings(bronze), read_table(spark, folder, "profiles"), rules, AS_OF).collect()
    assert len(scored) == len(raws) * len(profiles)
    for r in scored:
        want = loop_scores(looped[r.bronze_id], lexicon, profiles[r.profile_id], idx.get(r.profile_id, {}), rules.general)
        got = dict(role_score=r.role_score, skills=r.skills_match_score, seniority_fit=r.seniority_fit,
                   compensation=r.compensation, geographic=r.geographic, company_stage=r.company_stage,
                   posting_quality=r.posting_quality, stack_freshness=r.stack_freshness, scope_fit=r.scope_fit,
                   timeline=r.timeline, overall_score=r.overall_score)
        assert got == pytest.approx(want), (r.bronze_id, r.profile_id)


def py_key(s):
    x = re.sub(r"[^a-z0-9\s\x1c-\x1f]", "", (s or "").lower())
    x = re.sub(WS, " ", x).strip(" ")
    for suf in ["contract", "permanent", "perm", "ltd", "limited", "plc", "inc", "llc", "uk", "remote"]:
        x = x.replace(" " + suf, "")
    return x.strip(" ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_reports_equal_loop(spark, scale):
    from jobsift.operators import analytics as A

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    bronze = read_table(spark, folder, "bronze_postings")
    rows = bronze.collect()
    norm = {r.id: loop_normalize(r.raw_json) for r in rows}
    emp = {}
    for r in rows:
        e = emp.setdefault(py_key(norm[r.id]["company"]), dict(n=0, sources=set(), ts=[]))
        e["n"] += 1
        if r.source is not None:
            e["sources"].add(r.source)
        if r.ingested_at is not None:
            e["ts"].append(r.ingested_at)
    got = {g.employer: g for g in A.employer_volume(P.with_dedup_keys(P.parsed_postings(bronze)), len(rows)).collect()}
    assert set(got) == set(emp)
    for k, e in emp.items():
        g = got[k]
        assert (g.postings, g.sources, g.first_ingested, g.last_ingested) == (
            e["n"], len(e["sources"]), min(e["ts"], default=None), max(e["ts"], default=None))
        assert g.share == pytest.approx(e["n"] / len(rows))

    lag = {}
    for r in rows:
        d = norm[r.id]["posted_date"]
        if r.ingested_at is None or d is None:
            b = "unknown"
        else:
            days = (r.ingested_at.date() - d).days
            b = "0-1" if days <= 1 else "2-3" if days <= 3 else "4-7" if days <= 7 else \
                "8-14" if days <= 14 else "15-30" if days <= 30 else "31+"
        lag[(r.source, b)] = lag.get((r.source, b), 0) + 1
    got_lag = {(g.source, g.bucket): g.postings for g in A.ingest_lag_by_source(P.parsed_postings(bronze)).collect()}
    assert got_lag == lag


def test_rescore_flags_changed_stored_scores(spark):
    from jobsift.plans import entrypoints as J

    folder = data_dir("sf0.01")
    got = J.rescore_all_postings(spark, folder).collect()
    stored = {}
    for c in sorted(read_table(spark, folder, "classified_jobs").collect(), key=lambda c: c.id):
        stored.setdefault((c.bronze_id, c.profile_id), c.overall_score)
    assert len(got) == read_table(spark, folder, "bronze_postings").count() * read_table(spark, folder, "profiles").count()
    for r in got:
        s = stored.get((r.bronze_id, r.profile_id))
        assert r.stored_overall == s
        assert r.changed == (s is not None and abs(s - r.overall_score) > 0.005)


def test_digest_preview_equals_loop(spark):
    import hashlib
    from jobsift.plans import entrypoints as J

    folder = data_dir("sf0.01")
    bronze = read_table(spark, folder, "bronze_postings").collect()
    rules = S.Rules.build(read_table(spark, folder, "lexicon"), read_table(spark, folder, "profile_skills"))
    idx = {}
    for r in rules.index.collect():
        idx.setdefault(r.profile_id, {})[r.term] = round(r.weight * 10)
    profiles = {r.profile_id: r.asDict() for r in read_table(spark, folder, "profiles").collect()}
    want = {}
    for pid, prof in profiles.items():
        rows = []
        for b in bronze:
            n = loop_normalize(b.raw_json)
            sc = loop_scores(n, rules.lex, prof, idx.get(pid, {}), rules.general)
            excluded = any(x in (n["title"] or "").lower() for x in rules.lex.get("title_exclusion"))
            key = hashlib.sha256(f"{py_key(n['title'])}|{py_key(n['company'])}".encode()).hexdigest()
            rows.append((b, sc, not excluded and sc["role_score"] >= 70, key))
        first = {}
        for b, sc, genuine, key in sorted(rows, key=lambda x: (x[0].ingested_at is None,
                                                                -(x[0].ingested_at.timestamp() if x[0].ingested_at else 0),
                                                                -x[0].id)):
            first.setdefault(key, b.id)
        kept = [(sc["overall_score"], b.id) for b, sc, genuine, key in rows if genuine and first[key] == b.id]
        kept.sort(key=lambda x: (-x[0], x[1]))
        for rank, (score, bid) in enumerate(kept[:20], 1):
            want[(pid, rank)] = (bid, score)
    got = {(r.profile_id, r.rank): (r.bronze_id, r.overall_score) for r in J.digest_preview(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classify_backlog_equals_loop(spark, scale):
    import hashlib
    from jobsift.plans import entrypoints as J

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    bronze = read_table(spark, folder, "bronze_postings").collect()
    classified = read_table(spark, folder, "classified_jobs").collect()
    done = {c.bronze_id for c in classified if c.bronze_id is not None}
    stored_hashes = {(c.profile_id, c.dedup_hash) for c in classified if c.dedup_hash is not None}
    backlog = [b for b in bronze if b.id not in done]
    rules = S.Rules.build(read_table(spark, folder, "lexicon"), read_table(spark, folder, "profile_skills"))
    idx = {}
    for r in rules.index.collect():
        idx.setdefault(r.profile_id, {})[r.term] = round(r.weight * 10)
    profiles = {r.profile_id: r.asDict() for r in read_table(spark, folder, "profiles").collect()}
    order = sorted(backlog, key=lambda b: (b.ingested_at is None, -(b.ingested_at.timestamp() if b.ingested_at else 0), -b.id))
    want = {}
    for pid, prof in profiles.items():
        seen = set()
        for b in order:
            n = loop_normalize(b.raw_json)
            sc = loop_scores(n, rules.lex, prof, idx.get(pid, {}), rules.general)
            excluded = any(x in (n["title"] or "").lower() for x in rules.lex.get("title_exclusion"))
            key = hashlib.sha256(f"{py_key(n['title'])}|{py_key(n['company'])}".encode()).hexdigest()
            dup = (pid, key) in stored_hashes or key in seen
            seen.add(key)
            want[(b.id, pid)] = dict(
                title=n["title"][:500], company=n["company"][:500], description_clean=n["description_clean"],
                salary_min=n["salary_min"], salary_max=n["salary_max"], posted_date=n["posted_date"],
                role_score=sc["role_score"], skills_match_score=sc["skills"], overall_score=sc["overall_score"],
                is_genuine_de_role=(not excluded and sc["role_score"] >= 70), dedup_hash=key, is_duplicate=dup,
                source=b.source)
    got = {(r.bronze_id, r.profile_id): r for r in J.classify_backlog(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert {c: getattr(r, c) for c in w} == pytest.approx(w), k
