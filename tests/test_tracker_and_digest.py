"""Digest selection modes, duplicate flags and the tracker fold on hand-made rows."""

import datetime as dt
import json

from jobsift.operators import digest as D
from jobsift.operators import tracker as TR
from jobsift.sources.tables import schema_of

AS_OF = dt.datetime(2024, 2, 1)
T0 = dt.datetime(2024, 1, 10, 9, 0, 0)


def table(spark, name, rows):
    cols = [f.name for f in schema_of(name).fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(name))


def classified(spark, rows):
    base = dict(is_genuine_de_role=True, is_duplicate=False, profile_id=1)
    return table(spark, "classified_jobs", [{**base, **r} for r in rows])


def test_digest_modes(spark):
    c = classified(spark, [dict(id=10, overall_score=90.0), dict(id=11, overall_score=80.0),
                           dict(id=12, overall_score=None), dict(id=13, overall_score=95.0, is_duplicate=None)])
    d = table(spark, "digest_entries", [
        dict(id=1, profile_id=1, digest_date=dt.date(2024, 1, 20), silver_id=10),
        dict(id=2, profile_id=1, digest_date=dt.date(2024, 1, 25), silver_id=10),
        dict(id=3, profile_id=1, digest_date=dt.date(2024, 2, 1), silver_id=11),
    ])
    never = D.digest_candidates(c, d, AS_OF).orderBy("rank").collect()
    assert [(r.silver_id, r.rank) for r in never] == [(11, 1), (12, 2)]
    coded = D.digest_candidates_as_coded(c, d, AS_OF).orderBy("rank").collect()
    assert [(r.silver_id, r.digest_id) for r in coded] == [(10, 1), (10, 2), (12, None)]


def test_flag_duplicates_newest_is_original(spark):
    batch = spark.createDataFrame(
        [(1, 1, "h", dt.datetime(2024, 1, 2)), (2, 1, "h", dt.datetime(2024, 1, 3)), (3, 1, "g", None),
         (4, 1, "k", dt.datetime(2024, 1, 1))],
        "bronze_id bigint, profile_id bigint, dedup_hash string, ingested_at timestamp_ntz")
    stored = classified(spark, [dict(id=9, dedup_hash="k")])
    rows = {r.bronze_id: r.is_duplicate for r in D.flag_duplicates(batch, stored).collect()}
    assert rows == {1: True, 2: False, 3: False, 4: True}


def chat(update_id, text, when, chat_id=100):
    # Made-up chat messages for the test.
    body = {"update_id": update_id, "message": {"chat": {"id": chat_id}, "text": text,
                                                 "date": int(when.replace(tzinfo=dt.timezone.utc).timestamp())}}
    return dict(update_id=update_id, received_at=when, body=json.dumps(body))


def test_fold_flag_interviewing_applied(spark):
    profiles = table(spark, "profiles", [dict(profile_id=1, chat_id=100)])
    jobs = classified(spark, [dict(id=55), dict(id=56)])
    apps = table(spark, "applications", [])
    ups = table(spark, "chat_updates", [
        chat(1, "/flag 55", T0), chat(2, "/update 55 interviewing", T0 + dt.timedelta(hours=1)),
        chat(3, "/update 55 APPLIED", T0 + dt.timedelta(hours=2)), chat(3, "/update 55 APPLIED", T0 + dt.timedelta(hours=2)),
        chat(4, "/update 56 applied", T0), chat(5, "  /update 55 rejected  not a fit  ", T0 + dt.timedelta(hours=3)),
        chat(6, "/update 55 bogus", T0), chat(7, "/flag 99", T0), chat(8, "/update 55", T0),
        chat(9, "hello", T0, chat_id=999), dict(update_id=10, received_at=T0, body="{oops"),
    ])
    folded = {r.silver_id: r for r in TR.apply_status_events(ups, profiles, jobs, apps).collect()}
    r = folded[55]
    assert r.status == "rejected" and r.applied_at is None and r.interview_rounds == 1
    assert r.response_at == T0 + dt.timedelta(hours=1) and r.rejection_reason == "not a fit"
    assert 56 not in folded
    refused = {r.update_id: r.reason for r in TR.refused_commands(ups, profiles, jobs, apps).collect()}
    assert refused == {4: "untracked", 6: "bad_status", 7: "unknown_job", 8: "usage", 10: "unparseable"}


def test_applied_from_reviewing_sets_follow_up(spark):
    profiles = table(spark, "profiles", [dict(profile_id=1, chat_id=100)])
    jobs = classified(spark, [dict(id=55)])
    apps = table(spark, "applications", [dict(id=1, profile_id=1, silver_id=55, status="reviewing", flagged_at=T0)])
    ups = table(spark, "chat_updates", [chat(1, "/update 55 applied", T0 + dt.timedelta(days=1))])
    r = TR.apply_status_events(ups, profiles, jobs, apps).first()
    assert r.applied_at == T0 + dt.timedelta(days=1)
    assert r.follow_up_date == dt.date(2024, 1, 18) and r.follow_up_sent is False


def test_patches_latest_wins_and_null_clears(spark):
    apps = table(spark, "applications", [dict(id=1, profile_id=1, status="new", notes="x", updated_at=T0),
                                          dict(id=2, profile_id=1, status="new", updated_at=T0)])
    patches = table(spark, "application_patches", [
        dict(event_id=1, event_at=T0, tracker_id=1, field="status", value="applied"),
        dict(event_id=2, event_at=T0 + dt.timedelta(hours=1), tracker_id=1, field="status", value="offer"),
        dict(event_id=2, event_at=T0 + dt.timedelta(hours=1), tracker_id=1, field="status", value="offer"),
        dict(event_id=3, event_at=T0, tracker_id=1, field="notes", value=None),
        dict(event_id=4, event_at=T0, tracker_id=1, field="salary_offered", value="9"),
        dict(event_id=5, event_at=T0, tracker_id=1, field="applied_at", value="yesterday"),
        dict(event_id=6, event_at=T0, tracker_id=77, field="status", value="offer"),
    ])
    rows = {r.id: r for r in TR.patch_applications(apps, patches).collect()}
    assert rows[1].status == "offer" and rows[1].notes is None and rows[1].applied_at is None
    assert rows[1].updated_at == T0 + dt.timedelta(hours=1)
    assert rows[2].status == "new" and rows[2].updated_at == T0


def test_outbox_chunks(spark):
    jobs = classified(spark, [dict(id=i, title="T_" + "x" * 400, company="C*", location=None, overall_score=72.5,
                                   matched_skills=["a", "b", "c", "d", "e"], url="u") for i in range(20)])
    d = table(spark, "digest_entries", [dict(id=100 + i, profile_id=1, digest_date=dt.date(2024, 1, 31), silver_id=i,
                                             rank_position=i + 1) for i in range(20)])
    chunks = D.digest_outbox(d, jobs, dt.date(2024, 1, 31)).orderBy("chunk_no").collect()
    assert len(chunks) > 1 and all(len(c.text) <= 3800 + 60 for c in chunks)
    text = "".join(c.text for c in chunks)
    assert text.startswith("📬 *Job Digest — 2024-01-31*\nFound *20* matching roles\n")
    assert "Match: *72%* · a, b, c, d" in text and "T\\_" in text and "C\\*" in text
    assert chunks[-1].text.endswith("Reply with a job number to flag it")
