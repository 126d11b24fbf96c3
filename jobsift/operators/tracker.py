"""Application tracker: chat commands, flags, status events, field patches and follow-ups.

Writes are events; the tracker is a fold of its events. The status fold needs no
sequential loop: commands only ever set one of the five event statuses, so the only event
that can see a ``new`` or ``reviewing`` status before it is a job's first one. Everything
else is a first/last/min/max/count per job, computed as one aggregation with map-side
partial results, so even a job with a huge event history never sorts in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import WS, strip_ws

EVENT_STATUSES = ["applied", "interviewing", "rejected", "ghosted", "offer"]
PATCHABLE_FIELDS = ["status", "cover_letter", "cv_notes", "notes", "applied_at"]
REASON_CHARS = 200
FOLLOW_UP_DAYS = 7
PATCH_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

_BODY_SCHEMA = (
    "message struct<chat:struct<id:bigint>, text:string, date:bigint>, "
    "callback_query struct<data:string, message:struct<chat:struct<id:bigint>, date:bigint>>"
)
TRACKER_COLUMNS = [
    "profile_id", "silver_id", "status", "flagged_at", "applied_at", "response_at", "interview_at",
    "rejected_at", "offer_at", "rejection_reason", "interview_rounds", "follow_up_date",
    "follow_up_sent", "updated_at",
]


def _epoch_ntz(name: str) -> Column:
    """Epoch seconds (column ``name``) as a UTC wall-clock timestamp, whatever the session zone."""
    return F.expr(f"timestampadd(SECOND, `{name}`, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def parsed_commands(updates: DataFrame) -> DataFrame:
    """Every update once, with its parsed command fields.

    Columns: update_id, parsed, chat_id, text, event_at, kind ('flag', 'update', 'cover' or
    NULL), id_text, status_text, reason, n_parts.
    """
    u = updates.dropDuplicates(["update_id"])
    j = F.from_json(F.col("body"), _BODY_SCHEMA)
    u = u.select("update_id", "body", F.try_parse_json("body").isNotNull().alias("parsed"), j.alias("j"))
    msg_chat = F.coalesce(F.col("j.message.chat.id"), F.col("j.callback_query.message.chat.id"))
    msg_date = F.when(F.col("j.message").isNotNull(), F.col("j.message.date")).otherwise(
        F.col("j.callback_query.message.date"))
    chat = F.when(F.col("j.message").isNotNull(), F.col("j.message.chat.id")).otherwise(msg_chat)
    text = strip_ws(F.coalesce(F.col("j.message.text"), F.col("j.callback_query.data")))
    u = u.select("update_id", "parsed", chat.alias("chat_id"), text.alias("text"), msg_date.alias("_date"))
    u = u.withColumn("event_at", _epoch_ntz("_date")).drop("_date")
    parts = F.split(F.col("text"), rf"(?U){WS}+", -1)
    parts4 = F.split(F.col("text"), rf"(?U){WS}+", 4)
    digits = F.col("text").rlike(r"^[0-9]+$")
    kind = (F.when(F.col("text").startswith("/flag"), "flag")
            .when(F.col("text").startswith("/update"), "update")
            .when(F.col("text").startswith("/cover"), "cover")
            .when(digits, "flag"))
    id_text = (F.when(digits & ~F.col("text").startswith("/"), F.col("text"))
               .when(F.col("text").startswith("/update"), F.get(parts4, 1))
               .otherwise(F.get(parts, 1)))
    return u.withColumns({
        "kind": kind,
        "n_parts": F.size(parts4),
        "id_text": id_text,
        "status_text": F.lower(F.get(parts4, 2)),
        "reason": F.get(parts4, 3),
    })


def _with_profiles(cmds: DataFrame, profiles: DataFrame) -> DataFrame:
    p = profiles.select("profile_id", "chat_id").where(F.col("chat_id").isNotNull())
    return cmds.join(p, "chat_id", "left")


def _valid_id(c: Column) -> Column:
    return c.isNotNull() & c.rlike(r"^[0-9]+$")


def extract_tracker_events(updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flag and status-update events from allowed chats: one row per accepted command."""
    c = _with_profiles(parsed_commands(updates), profiles).where(
        F.col("parsed") & F.col("text").isNotNull() & F.col("profile_id").isNotNull())
    is_flag = (F.col("kind") == "flag") & _valid_id(F.col("id_text"))
    is_update = ((F.col("kind") == "update") & (F.col("n_parts") >= 3) & _valid_id(F.col("id_text"))
                 & F.col("status_text").isin(EVENT_STATUSES))
    ev = c.where(is_flag | is_update)
    return ev.select(
        "update_id", "event_at", "profile_id",
        F.expr("try_cast(id_text as bigint)").alias("silver_id"),
        F.when(F.col("kind") == "flag", F.lit("flag")).otherwise(F.col("status_text")).alias("action"),
        F.when(F.col("kind") == "update", F.col("reason")).alias("reason"),
    )


def stored_tracker(applications: DataFrame) -> DataFrame:
    """One stored tracker row per (profile_id, silver_id): earliest flagged_at, then smallest id."""
    cols = [c for c in applications.columns if c not in ("profile_id", "silver_id")]
    pick = F.min(F.struct(F.col("flagged_at").isNull().alias("_n"), F.col("flagged_at").alias("_f"),
                          F.col("id").alias("_i"), *[F.col(c) for c in cols])).alias("r")
    g = applications.groupBy("profile_id", "silver_id").agg(pick)
    return g.select("profile_id", "silver_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def _order(ts: str = "event_at", uid: str = "update_id") -> Column:
    return F.struct(F.col(ts).isNull().alias("n"), F.col(ts).alias("t"), F.col(uid).alias("u"))


def first_flags(events: DataFrame, classified: DataFrame) -> DataFrame:
    """Per (profile, job) the earliest flag of a job that exists for that profile."""
    jobs = classified.select("profile_id", F.col("id").alias("silver_id")).distinct()
    flags = events.where(F.col("action") == "flag").join(jobs, ["profile_id", "silver_id"], "left_semi")
    first = flags.groupBy("profile_id", "silver_id").agg(
        F.min(F.struct(_order().alias("o"), F.col("event_at"), F.col("update_id"))).alias("f"))
    return first.select("profile_id", "silver_id", F.col("f.event_at").alias("flag_at"),
                        F.col("f.update_id").alias("flag_update_id"))


def flag_applications(events: DataFrame, classified: DataFrame, applications: DataFrame) -> DataFrame:
    """New tracker rows, one per newly flagged existing job, as ``reviewing``."""
    tracked = applications.select("profile_id", "silver_id").where(F.col("silver_id").isNotNull())
    new = first_flags(events, classified).join(tracked, ["profile_id", "silver_id"], "left_anti")
    return new.select(
        "profile_id", "silver_id", F.lit("reviewing").alias("status"),
        F.col("flag_at").alias("flagged_at"), F.col("flag_at").alias("updated_at"),
        F.lit(0).alias("interview_rounds"), F.lit(False).alias("referral"),
    )


def tracked_updates(events: DataFrame, classified: DataFrame, applications: DataFrame) -> DataFrame:
    """Status events of jobs the profile tracks: stored rows, or a flag earlier than the event."""
    updates = events.where(F.col("action") != "flag")
    stored = applications.select("profile_id", "silver_id").where(F.col("silver_id").isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    flags = first_flags(events, classified)
    j = updates.join(stored, ["profile_id", "silver_id"], "left").join(flags, ["profile_id", "silver_id"], "left")
    flagged_before = F.col("flag_at").isNotNull() & (
        (F.col("flag_at") < F.col("event_at"))
        | ((F.col("flag_at") == F.col("event_at")) & (F.col("flag_update_id") < F.col("update_id"))))
    return j.where(F.coalesce(F.col("_stored"), F.lit(False)) | flagged_before).drop(
        "_stored", "flag_at", "flag_update_id")


def base_tracker(applications: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Stored rows (one per job) plus newly flagged rows, in tracker columns."""
    stored = stored_tracker(applications).select(*TRACKER_COLUMNS)
    added = new_flags.select(
        "profile_id", "silver_id", "status", "flagged_at",
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in
          ["applied_at", "response_at", "interview_at", "rejected_at", "offer_at"]],
        F.lit(None).cast("string").alias("rejection_reason"), F.col("interview_rounds").cast("int"),
        F.lit(None).cast("date").alias("follow_up_date"), F.lit(None).cast("boolean").alias("follow_up_sent"),
        "updated_at",
    )
    return stored.unionByName(added)


def fold_status_events(updates: DataFrame) -> DataFrame:
    """Per job, the aggregates that decide the folded tracker state."""
    a = F.col("action")
    t = F.col("event_at")

    def last_of(cond: Column, value: Column) -> Column:
        return F.max(F.when(cond, F.struct(_order().alias("o"), value.alias("v")))).getField("v")

    return updates.groupBy("profile_id", "silver_id").agg(
        F.min(F.struct(_order().alias("o"), a.alias("action"), t.alias("t"))).alias("first"),
        F.max(F.struct(_order().alias("o"), a.alias("action"), t.alias("t"))).alias("last"),
        last_of(a == "interviewing", t).alias("ev_interview_at"),
        F.count_if(a == "interviewing").alias("ev_rounds"),
        last_of(a == "rejected", t).alias("ev_rejected_at"),
        last_of(a == "offer", t).alias("ev_offer_at"),
        F.min(F.when(a.isin("interviewing", "rejected", "offer"),
                     F.struct(_order().alias("o"), t.alias("v")))).getField("v").alias("ev_response_at"),
        last_of(a.isin("rejected", "ghosted") & F.col("reason").isNotNull(), F.col("reason")).alias("ev_reason"),
    )


def apply_folded(base: DataFrame, folded: DataFrame) -> DataFrame:
    """Tracker rows of ``base`` updated by the folded events (jobs without events unchanged)."""
    j = base.join(folded, ["profile_id", "silver_id"], "left")
    has = F.col("last").isNotNull()
    first_t = F.col("first.t")
    applied_now = has & (F.col("first.action") == "applied") & F.col("status").isin("new", "reviewing")

    def upd(new: Column, old: str) -> Column:
        return F.when(has, new).otherwise(F.col(old))

    return j.select(
        "profile_id", "silver_id",
        upd(F.col("last.action"), "status").alias("status"),
        "flagged_at",
        F.when(applied_now, first_t).otherwise(F.col("applied_at")).alias("applied_at"),
        upd(F.coalesce(F.col("response_at"), F.col("ev_response_at")), "response_at").alias("response_at"),
        upd(F.coalesce(F.col("ev_interview_at"), F.col("interview_at")), "interview_at").alias("interview_at"),
        upd(F.coalesce(F.col("ev_rejected_at"), F.col("rejected_at")), "rejected_at").alias("rejected_at"),
        upd(F.coalesce(F.col("ev_offer_at"), F.col("offer_at")), "offer_at").alias("offer_at"),
        upd(F.coalesce(F.substring(F.col("ev_reason"), 1, REASON_CHARS), F.col("rejection_reason")),
            "rejection_reason").alias("rejection_reason"),
        F.when(has & (F.col("ev_rounds") > 0),
               F.coalesce(F.col("interview_rounds"), F.lit(0)) + F.col("ev_rounds")).otherwise(
            F.col("interview_rounds")).cast("int").alias("interview_rounds"),
        F.when(applied_now, F.date_add(F.to_date(first_t), FOLLOW_UP_DAYS)).otherwise(
            F.col("follow_up_date")).alias("follow_up_date"),
        F.when(applied_now, F.lit(False)).otherwise(F.col("follow_up_sent")).alias("follow_up_sent"),
        upd(F.col("last.t"), "updated_at").alias("updated_at"),
        has.alias("_touched"),
    )


def tracker_from_events(events: DataFrame, classified: DataFrame, applications: DataFrame) -> DataFrame:
    """The tracker after folding accepted events (one row per update_id), with ``_touched``
    marking jobs that some status event changed."""
    events = events.dropDuplicates(["update_id"])
    new_flags = flag_applications(events, classified, applications)
    base = base_tracker(applications, new_flags)
    folded = fold_status_events(tracked_updates(events, classified, applications))
    return apply_folded(base, folded)


def refresh_tracker(updates: DataFrame, profiles: DataFrame, classified: DataFrame,
                    applications: DataFrame) -> DataFrame:
    """The whole tracker after folding all chat commands, one row per (profile, job), with
    ``_touched`` marking jobs that some status event changed."""
    return tracker_from_events(extract_tracker_events(updates, profiles), classified, applications)


def apply_status_events(updates: DataFrame, profiles: DataFrame, classified: DataFrame,
                        applications: DataFrame) -> DataFrame:
    """Tracker rows of jobs touched by a status event, after folding."""
    t = refresh_tracker(updates, profiles, classified, applications).where(F.col("_touched"))
    return t.select("profile_id", "silver_id", "status", "applied_at", "response_at", "interview_at",
                    "rejected_at", "offer_at", "rejection_reason", "interview_rounds", "follow_up_date",
                    "follow_up_sent", "updated_at")


def tracker_history(updates: DataFrame, profiles: DataFrame, classified: DataFrame,
                    applications: DataFrame) -> DataFrame:
    """The tracker state after each accepted status update, in message order, per job.

    The same closed form as :func:`fold_status_events`, as running aggregates over each job's
    updates (a job's command history is short, so the per-job window stays small). The last
    row of a job equals its folded tracker row.
    """
    from pyspark.sql import Window

    events = extract_tracker_events(updates, profiles)
    new_flags = flag_applications(events, classified, applications)
    base = base_tracker(applications, new_flags)
    ups = tracked_updates(events, classified, applications)
    w = Window.partitionBy("profile_id", "silver_id").orderBy("event_at", "update_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    a, t = F.col("action"), F.col("event_at")
    running = ups.select(
        "profile_id", "silver_id", "update_id", "event_at", "action",
        F.first(a).over(w).alias("_first_action"), F.first(t).over(w).alias("_first_t"),
        F.max(F.when(a == "interviewing", t)).over(w).alias("_interview_at"),
        F.count(F.when(a == "interviewing", 1)).over(w).alias("_rounds"),
        F.max(F.when(a == "rejected", t)).over(w).alias("_rejected_at"),
        F.max(F.when(a == "offer", t)).over(w).alias("_offer_at"),
        F.min(F.when(a.isin("interviewing", "rejected", "offer"), t)).over(w).alias("_response_at"),
        F.last(F.when(a.isin("rejected", "ghosted"), F.col("reason")), ignorenulls=True).over(w).alias("_reason"),
    )
    j = running.join(base, ["profile_id", "silver_id"])
    applied_now = (F.col("_first_action") == "applied") & F.col("status").isin("new", "reviewing")
    return j.select(
        "profile_id", "silver_id", "update_id", "event_at", "action",
        F.col("action").alias("status_after"),
        F.when(applied_now, F.col("_first_t")).otherwise(F.col("applied_at")).alias("applied_at"),
        F.coalesce(F.col("response_at"), F.col("_response_at")).alias("response_at"),
        F.coalesce(F.col("_interview_at"), F.col("interview_at")).alias("interview_at"),
        F.coalesce(F.col("_rejected_at"), F.col("rejected_at")).alias("rejected_at"),
        F.coalesce(F.col("_offer_at"), F.col("offer_at")).alias("offer_at"),
        F.coalesce(F.substring(F.col("_reason"), 1, REASON_CHARS), F.col("rejection_reason")).alias("rejection_reason"),
        F.when(F.col("_rounds") > 0, F.coalesce(F.col("interview_rounds"), F.lit(0)) + F.col("_rounds")).otherwise(
            F.col("interview_rounds")).cast("int").alias("interview_rounds"),
        F.when(applied_now, F.date_add(F.to_date(F.col("_first_t")), FOLLOW_UP_DAYS)).otherwise(
            F.col("follow_up_date")).alias("follow_up_date"),
        F.when(applied_now, F.lit(False)).otherwise(F.col("follow_up_sent")).alias("follow_up_sent"),
    )


def refused_commands(updates: DataFrame, profiles: DataFrame, classified: DataFrame,
                     applications: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Every tracker command that is refused, with the first failing reason.

    ``events`` may pass the accepted events already extracted from ``updates``.
    """
    c = _with_profiles(parsed_commands(updates), profiles)
    text = F.col("text")
    candidate = ~F.col("parsed") | (text.isNotNull() & (
        text.startswith("/flag") | text.startswith("/update") | text.rlike(r"^[0-9]+$")))
    c = c.where(candidate)
    if events is None:
        events = extract_tracker_events(updates, profiles)
    jobs = classified.select("profile_id", F.col("id").alias("silver_id")).distinct().withColumn("_job", F.lit(True))
    tracked = tracked_updates(events, classified, applications).select("update_id").withColumn("_tracked", F.lit(True))
    c = c.withColumn("silver_id", F.expr("try_cast(id_text as bigint)")).join(
        jobs, ["profile_id", "silver_id"], "left").join(tracked, "update_id", "left")
    is_update = F.col("kind") == "update"
    reason = (
        F.when(~F.col("parsed"), "unparseable")
        .when(F.col("profile_id").isNull(), "unknown_chat")
        .when(is_update & (F.col("n_parts") < 3), "usage")
        .when(~_valid_id(F.col("id_text")), "bad_id")
        .when(is_update & ~F.col("status_text").isin(EVENT_STATUSES), "bad_status")
        .when(~is_update & F.col("_job").isNull(), "unknown_job")
        .when(is_update & F.col("_tracked").isNull(), "untracked")
    )
    return c.select("update_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _patched_time(value: Column) -> Column:
    """The written wall-clock time, whatever the session's time zone; null if it can't be read."""
    return F.when(value.rlike(PATCH_TIME_PATTERN), value.try_cast("timestamp_ntz"))


def patch_applications(applications: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply field edits: latest edit per row and field wins; NULL clears; updated_at moves."""
    p = patches.dropDuplicates(["event_id"]).where(F.col("field").isin(PATCHABLE_FIELDS))
    ts = _patched_time(F.col("value"))
    unreadable = (F.col("field") == "applied_at") & F.col("value").isNotNull() & ts.isNull()
    p = p.where(~unreadable).join(applications.select(F.col("id").alias("tracker_id")), "tracker_id", "left_semi")
    latest = p.groupBy("tracker_id", "field").agg(
        F.max(F.struct(F.col("event_at"), F.col("event_id"), F.col("value"))).alias("l"))
    per_row = latest.groupBy("tracker_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.col("l.value")))).alias("m"),
        F.max("l.event_at").alias("patched_at"),
    )
    j = applications.join(per_row, applications.id == per_row.tracker_id, "left")

    def field(name: str) -> Column:
        has = F.coalesce(F.map_contains_key(F.col("m"), F.lit(name)), F.lit(False))
        return F.when(has, F.col("m")[name]).otherwise(F.col(name))

    applied = F.when(F.coalesce(F.map_contains_key(F.col("m"), F.lit("applied_at")), F.lit(False)),
                     _patched_time(F.col("m")["applied_at"])
                     ).otherwise(F.col("applied_at"))
    return j.select(
        "id", field("status").alias("status"), field("cover_letter").alias("cover_letter"),
        field("cv_notes").alias("cv_notes"), field("notes").alias("notes"), applied.alias("applied_at"),
        F.coalesce(F.col("patched_at"), F.col("updated_at")).alias("updated_at"),
    )


PATCH_APPLICATIONS_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_at) AS k FROM application_patches)
  WHERE k = 1 AND field IN ('status', 'cover_letter', 'cv_notes', 'notes', 'applied_at')
    AND tracker_id IN (SELECT id FROM applications)
    AND NOT (field = 'applied_at' AND value IS NOT NULL AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NULL)),
l AS (
  SELECT tracker_id, field, value, event_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tracker_id, field ORDER BY event_at DESC, event_id DESC) AS r FROM p)
  WHERE r = 1),
m AS (
  SELECT tracker_id, max(event_at) AS patched_at,
    bool_or(field = 'status') AS has_status, max(value) FILTER (WHERE field = 'status') AS status,
    bool_or(field = 'cover_letter') AS has_cover, max(value) FILTER (WHERE field = 'cover_letter') AS cover_letter,
    bool_or(field = 'cv_notes') AS has_cv, max(value) FILTER (WHERE field = 'cv_notes') AS cv_notes,
    bool_or(field = 'notes') AS has_notes, max(value) FILTER (WHERE field = 'notes') AS notes,
    bool_or(field = 'applied_at') AS has_applied, max(value) FILTER (WHERE field = 'applied_at') AS applied_at
  FROM l GROUP BY tracker_id)
SELECT a.id,
  CASE WHEN m.has_status THEN m.status ELSE a.status END AS status,
  CASE WHEN m.has_cover THEN m.cover_letter ELSE a.cover_letter END AS cover_letter,
  CASE WHEN m.has_cv THEN m.cv_notes ELSE a.cv_notes END AS cv_notes,
  CASE WHEN m.has_notes THEN m.notes ELSE a.notes END AS notes,
  CASE WHEN m.has_applied THEN CAST(strptime(m.applied_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) ELSE a.applied_at END AS applied_at,
  coalesce(m.patched_at, a.updated_at) AS updated_at
FROM applications a LEFT JOIN m ON m.tracker_id = a.id
"""


def resolve_job_requests(updates: DataFrame, profiles: DataFrame, classified: DataFrame,
                         applications: DataFrame) -> DataFrame:
    """Job ids typed in flag, update and cover commands, with posting and tracker details."""
    events = extract_tracker_events(updates, profiles).select(
        "update_id", "profile_id", "silver_id",
        F.when(F.col("action") == "flag", "flag").otherwise("update").alias("command"))
    cover = _with_profiles(parsed_commands(updates), profiles).where(
        F.col("parsed") & F.col("profile_id").isNotNull() & (F.col("kind") == "cover") & _valid_id(F.col("id_text")))
    cover = cover.select("update_id", "profile_id", F.expr("try_cast(id_text as bigint)").alias("silver_id"),
                         F.lit("cover").alias("command"))
    req = events.unionByName(cover)
    post = classified.select("profile_id", F.col("id").alias("silver_id"), "title", "company").dropDuplicates(
        ["profile_id", "silver_id"]).withColumn("found", F.lit(True))
    trk = stored_tracker(applications).select("profile_id", "silver_id", F.col("status").alias("tracker_status")) \
        .withColumn("tracked", F.lit(True))
    j = req.join(post, ["profile_id", "silver_id"], "left").join(trk, ["profile_id", "silver_id"], "left")
    return j.select(
        "update_id", "profile_id", "command", F.col("silver_id").alias("requested_id"),
        F.coalesce("found", F.lit(False)).alias("found"), F.coalesce("tracked", F.lit(False)).alias("tracked"),
        "title", "company", "tracker_status",
    )


def followups_due(applications: DataFrame, classified: DataFrame, as_of: datetime) -> DataFrame:
    """Applied applications whose follow-up date has come and whose reminder is unsent."""
    day = F.lit(as_of.date())
    due = applications.where((F.col("status") == "applied") & (F.col("follow_up_date") <= day)
                             & (F.col("follow_up_sent") == F.lit(False)))
    c = classified.select(F.col("id").alias("silver_id"), "title", "company")
    return due.join(c, "silver_id").select(
        F.col("id").alias("tracker_id"), "profile_id", "silver_id", "title", "company", "applied_at",
        F.datediff(day, F.to_date("applied_at")).alias("days_since_applied"),
    )


FOLLOWUPS_DUE_SQL = """
SELECT a.id AS tracker_id, a.profile_id, a.silver_id, c.title, c.company, a.applied_at,
  CAST(DATE '{as_of_date}' - CAST(a.applied_at AS DATE) AS INTEGER) AS days_since_applied
FROM applications a JOIN classified_jobs c ON a.silver_id = c.id
WHERE a.status = 'applied' AND a.follow_up_date <= DATE '{as_of_date}' AND a.follow_up_sent = false
"""


def mark_followups_sent(applications: DataFrame, reminders: DataFrame) -> DataFrame:
    """The tracker with ``follow_up_sent`` set on reminded rows."""
    sent = reminders.select(F.col("tracker_id").alias("id")).distinct().withColumn("_sent", F.lit(True))
    j = applications.join(sent, "id", "left")
    return j.withColumn("follow_up_sent", F.when(F.col("_sent"), F.lit(True)).otherwise(F.col("follow_up_sent"))).drop("_sent")
