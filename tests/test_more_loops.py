"""More jobs against plain-Python loops over the stored tables, and the approximate
reports against exact answers within their stated error."""

import datetime as dt
import json
import os
import random

import pytest

from jobsift.operators import analytics as A
from jobsift.operators import postings as P
from jobsift.operators import tracker as TR
from jobsift.sources.tables import read_table, schema_of

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)
T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def folder_of(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def table(spark, name, rows):
    cols = [f.name for f in schema_of(name).fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(name))


@pytest.mark.parametrize("seed", range(3))
def test_patches_equal_loop(spark, seed):
    rnd = random.Random(seed)
    apps = [dict(id=i, profile_id=1, status=rnd.choice(["new", None, "applied"]), notes=rnd.choice([None, "n"]),
                 cover_letter=None, cv_notes="c", applied_at=rnd.choice([None, T0]), updated_at=T0) for i in range(6)]
    fields = ["status", "cover_letter", "cv_notes", "notes", "applied_at", "salary_offered", "Status"]
    values = [None, "", "x", "Offer", "2024-01-11 09:30:00", "2024-13-01 00:00:00", "soon"]
    patches = []
    for e in range(30):
        row = dict(event_id=e % 24, event_at=T0 + dt.timedelta(minutes=rnd.randrange(0, 50)),
                   tracker_id=rnd.randrange(0, 8), field=rnd.choice(fields), value=rnd.choice(values))
        patches.append(row)
    # A redelivered event id repeats the same row.
    seen, uniq = set(), []
    for p in patches:
        if p["event_id"] in seen:
            continue
        seen.add(p["event_id"])
        uniq.append(p)
    patches = uniq + uniq[:3]
    want = {a["id"]: dict(a) for a in apps}
    latest = {}
    for p in uniq:
        if p["field"] not in TR.PATCHABLE_FIELDS or p["tracker_id"] not in want:
            continue
        v = p["value"]
        if p["field"] == "applied_at" and v is not None:
            try:
                v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
        key = (p["tracker_id"], p["field"])
        if key not in latest or (p["event_at"], p["event_id"]) > latest[key][0]:
            latest[key] = ((p["event_at"], p["event_id"]), v)
    for (tid, field), ((at, _), v) in latest.items():
        want[tid][field] = v
        want[tid]["_at"] = max(want[tid].get("_at", at), at)
    got = {r.id: r for r in TR.patch_applications(table(spark, "applications", apps),
                                                  table(spark, "application_patches", patches)).collect()}
    for tid, w in want.items():
        r = got[tid]
        assert (r.status, r.cover_letter, r.cv_notes, r.notes, r.applied_at, r.updated_at) == (
            w["status"], w["cover_letter"], w["cv_notes"], w["notes"], w["applied_at"], w.get("_at", w["updated_at"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_requests_equal_loop(spark, scale):
    folder = folder_of(scale)
    updates = read_table(spark, folder, "chat_updates").collect()
    chats = {p.chat_id: p.profile_id for p in read_table(spark, folder, "profiles").collect()}
    jobs = {(c.profile_id, c.id): c for c in read_table(spark, folder, "classified_jobs").collect()}
    apps = read_table(spark, folder, "applications").collect()
    tracked = {}
    for a in sorted(apps, key=lambda a: (a.flagged_at is None, a.flagged_at, a.id)):
        tracked.setdefault((a.profile_id, a.silver_id), a.status)
    want, seen = {}, set()
    for u in updates:
        if u.update_id in seen:
            continue
        seen.add(u.update_id)
        try:
            body = json.loads(u.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        msg = body.get("message")
        cq = body.get("callback_query") if isinstance(body.get("callback_query"), dict) else {}
        m = msg if isinstance(msg, dict) else (cq.get("message") if isinstance(cq.get("message"), dict) else {})
        chat = (m.get("chat") or {}).get("id") if isinstance(m.get("chat"), dict) else None
        text = (msg or {}).get("text") if isinstance(msg, dict) and (msg or {}).get("text") is not None else cq.get("data")
        if not isinstance(text, str) or chat not in chats:
            continue
        text = text.strip()
        parts, p4 = text.split(), text.split(None, 3)
        if text.startswith("/flag") or (text.isascii() and text.isdigit()):
            sid, cmd = (text if text.isdigit() else (parts[1] if len(parts) > 1 else "")), "flag"
        elif text.startswith("/update"):
            if len(p4) < 3 or p4[2].lower() not in TR.EVENT_STATUSES:
                continue
            sid, cmd = p4[1], "update"
        elif text.startswith("/cover"):
            sid, cmd = (parts[1] if len(parts) > 1 else ""), "cover"
        else:
            continue
        if not (sid.isascii() and sid.isdigit()):
            continue
        key = (chats[chat], int(sid))
        job = jobs.get(key)
        want[u.update_id] = (chats[chat], cmd, int(sid), job is not None, key in tracked,
                             job.title if job else None, job.company if job else None, tracked.get(key))
    got = {r.update_id: (r.profile_id, r.command, r.requested_id, r.found, r.tracked, r.title, r.company, r.tracker_status)
           for r in TR.resolve_job_requests(read_table(spark, folder, "chat_updates"), read_table(spark, folder, "profiles"),
                                            read_table(spark, folder, "classified_jobs"),
                                            read_table(spark, folder, "applications")).collect()}
    assert got == want


def test_approx_quantiles_within_rank_bound(spark):
    classified = read_table(spark, data_dir("sf0.1"), "classified_jobs")
    rows = {}
    for r in classified.where("overall_score > 0").select("profile_id", "overall_score").collect():
        rows.setdefault(r.profile_id, []).append(r.overall_score)
    got = A.approx_overall_quantiles(classified).collect()
    assert len(got) == 5 * len(rows)
    for r in got:
        vals = sorted(rows[r.profile_id])
        n = len(vals)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.q]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_employers_within_error(spark):
    bronze = read_table(spark, data_dir("sf0.1"), "bronze_postings")
    keys = {r.bronze_id: r.company_key for r in P.dedup_keys(bronze).collect()}
    exact = {}
    for b in bronze.where("ingested_at is not null").collect():
        exact.setdefault(b.ingested_at.date(), set()).add(keys[b.id])
    for r in A.approx_daily_employers(P.with_dedup_keys(P.parsed_postings(bronze))).collect():
        true = len(exact[r.day])
        assert abs(r.employers - true) <= (2 if true < 40 else 0.05 * true)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_history_ends_in_folded_state(spark, scale):
    folder = folder_of(scale)
    t = {n: read_table(spark, folder, n) for n in ["chat_updates", "profiles", "classified_jobs", "applications"]}
    history = TR.tracker_history(t["chat_updates"], t["profiles"], t["classified_jobs"], t["applications"]).collect()
    last = {}
    for h in sorted(history, key=lambda h: (h.event_at, h.update_id)):
        last[(h.profile_id, h.silver_id)] = h
    folded = {(r.profile_id, r.silver_id): r for r in TR.apply_status_events(
        t["chat_updates"], t["profiles"], t["classified_jobs"], t["applications"]).collect()}
    assert set(last) == set(folded)
    for k, h in last.items():
        f = folded[k]
        assert h.status_after == f.status and h.applied_at == f.applied_at and h.interview_rounds == f.interview_rounds
        assert (h.response_at, h.rejected_at, h.offer_at, h.rejection_reason) == (
            f.response_at, f.rejected_at, f.offer_at, f.rejection_reason)
