"""Answers to chat messages: every message is routed to the report or record it asks for.

Each report is computed once for all profiles and rendered to one text per profile, so the number
of messages changes only the last join. Replies are plain text without markup.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators import analytics as A
from jobsift.operators import digest as D
from jobsift.operators import tracker as TR

#: Commands by the text after the slash; the first that a message begins with counts.
COMMANDS = ["digest", "flag", "cover", "update", "funnel", "analytics", "stats", "status", "help", "start"]
DIGEST_JOBS, RECENT_RUNS = 15, 3

HELP = """Commands
/digest: your best new jobs
/flag <id>: start tracking a job; the id alone does the same
/cover <id>: the cover letter of a job
/update <id> <status> [reason]: applied, interviewing, rejected, ghosted or offer
/funnel: your applications by stage and week
/analytics: what leads to interviews
/stats: stored jobs, your tracker and the latest runs
/status: the data checks
/help: this text"""
UNKNOWN = "This command is not known. Send /help for the list."
NOTHING = {
    "digest": "There are no new jobs for you.",
    "funnel": "You track no applications yet.",
    "analytics": "You track no applications yet.",
}
REFUSALS = {
    "usage": "Write /update <id> <status> [reason].",
    "bad_id": "The second word must be the number of a job. /digest shows the numbers.",
    "bad_status": "The status must be applied, interviewing, rejected, ghosted or offer.",
    "unknown_job": "There is no job with this number.",
    "untracked": "You don't track this job yet. Send /flag with its number first.",
}


def chat_messages(updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Messages with text from known chats: ``update_id, profile_id, chat_id, command, silver_id``.

    A chat that several profiles name belongs to the smallest profile id.
    """
    owners = profiles.groupBy("chat_id").agg(F.min("profile_id").alias("profile_id"))
    text = F.col("text")
    command = F.when(text.rlike(r"^[0-9]+$"), "flag").otherwise("unknown")
    for name in reversed(COMMANDS):
        command = F.when(text.startswith(f"/{name}"), "help" if name == "start" else name).otherwise(command)
    said = TR.parsed_commands(updates).where(text != "").join(owners, "chat_id")
    job = F.when(F.col("id_text").rlike("^[0-9]+$"), F.col("id_text").try_cast("long"))
    return said.select("update_id", "profile_id", "chat_id", command.alias("command"), job.alias("silver_id"))


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("none"))


def _line(pattern: str, *columns: str | Column) -> Column:
    """``pattern`` with each ``{}`` replaced by a column, null as 'none'."""
    values = [_text(F.col(c) if isinstance(c, str) else c) for c in columns]
    literals = [F.lit(part) for part in pattern.split("{}")]
    return F.concat(*[part for pair in zip(literals, [*values, F.lit("")]) for part in pair])


def _section(rows: DataFrame, command: str, place: int, title: str, line: Column, *order: Column) -> DataFrame:
    """A report as one text per profile: its title, then a line for each of its few rows."""
    lines = F.array_sort(F.collect_list(F.struct(*[o.alias(f"o{n}") for n, o in enumerate(order)], line.alias("line"))))
    text = F.concat_ws("\n", F.lit(title), F.transform("lines", lambda x: x["line"]))
    keys = [F.col("profile_id")] if "profile_id" in rows.columns else []
    return rows.groupBy(*keys).agg(lines.alias("lines")).where(F.size("lines") > 0).select(
        *keys, F.lit(command).alias("command"), F.lit(place).alias("place"), text.alias("text"))


def profile_reports(classified: DataFrame, digests: DataFrame, applications: DataFrame, as_of: datetime) -> DataFrame:
    """The reports about a profile's own jobs: ``profile_id, command, place, text``."""
    jobs = classified.select("profile_id", F.col("id").alias("silver_id"), "title", "company", "location", "url")
    best = D.digest_candidates(classified, digests, as_of, DIGEST_JOBS).join(jobs, ["profile_id", "silver_id"])
    interviews = "{}: {} applications, {} interviews ({}%)"
    sections = [
        _section(best, "digest", 0, f"Your best new jobs on {as_of:%Y-%m-%d}",
                 _line("{}. {} at {}, {}, score {}, number {}, {}", "rank", "title", "company", "location", "overall_score",
                       "silver_id", "url"), F.col("rank")),
        _section(A.application_funnel(applications, as_of), "funnel", 0, "Your applications",
                 _line("Applied: {}\nResponses: {} ({}%)\nInterviews: {} ({}%)\nOffers: {} ({}%)\nGhosted: {}\nRejected: {}\n"
                       "Mean days to a response: {}", "total_applied", "got_response", F.round("response_rate", 1),
                       "got_interview", F.round("interview_rate", 1), "got_offer", F.round("offer_rate", 1), "ghosted",
                       "rejected", "avg_days_to_response")),
        _section(A.weekly_trend(applications), "funnel", 1, "By week",
                 _line("{}: {} applications, {} responses", "week", "applied", "responses"), -F.unix_date("week")),
        _section(A.score_conversion(applications, classified), "analytics", 0, "By score",
                 _line("{}: {} applications, {} responses ({}%), {} interviews", "score_range", "total", "responses",
                       "response_pct", "interviews"), -F.split("score_range", "-")[0].cast("int")),
        _section(A.top_rejection_reasons(applications), "analytics", 1, "Reasons for rejection",
                 _line("{}. {}: {}", "rank", "rejection_reason", "cnt"), F.col("rank")),
        _section(A.source_effectiveness(applications, classified), "analytics", 2, "By source",
                 _line(interviews, "source", "applied", "interviews", "interview_pct"), -F.col("interview_pct"), F.col("source")),
        _section(A.referral_effectiveness(applications), "analytics", 3, "Referrals",
                 _line(interviews, "method", "applied", "interviews", "interview_pct"), F.col("method")),
        _section(A.silver_stats(classified), "stats", 1, "Jobs scored for you",
                 _line("{} jobs, {} genuine, mean score {}", "total", "genuine", "avg_score")),
        _section(A.status_counts(applications), "stats", 2, "Your tracker",
                 _line("{}: {}", "status", "cnt"), -F.col("cnt"), F.col("status")),
    ]
    return reduce(DataFrame.unionByName, sections)


def common_reports(bronze: DataFrame, runs: DataFrame, checks: DataFrame) -> DataFrame:
    """The reports that are the same for everyone: ``command, place, text``."""
    verdict = F.when(F.col("passed"), "passed").otherwise("failed")
    return reduce(DataFrame.unionByName, [
        _section(A.bronze_stats(bronze), "stats", 0, "Stored jobs", _line("{} jobs from {} sources", "cnt", "sources")),
        _section(A.recent_runs(runs, RECENT_RUNS), "stats", 3, "Latest runs",
                 _line("{}. {} {}: {}, {} in, {} out, started {}", "rank", "dag_id", "phase", "status", "records_in",
                       "records_out", "started_at"), F.col("rank")),
        _section(checks, "status", 0, "Data checks", _line("{} {}: {} ({})", "layer", "name", verdict, "observed"),
                 F.col("layer"), F.col("name")),
    ])


def answer_chat(messages: DataFrame, refused: DataFrame, classified: DataFrame, applications: DataFrame,
                own: DataFrame, common: DataFrame) -> DataFrame:
    """One reply for each message: ``update_id, profile_id, chat_id, command, ok, reply``.

    ``refused`` holds the refused tracker commands with their reasons, ``own`` and ``common`` the
    reports. A refused or unknown command is answered with what to write instead, and a request for
    a letter with the one that the tracker holds.
    """
    asking = messages.select("profile_id", "command").distinct()
    parts = own.join(asking, ["profile_id", "command"], "left_semi").unionByName(
        asking.join(common, "command").select(*own.columns))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda part: part["text"])
    reports = parts.groupBy("profile_id", "command").agg(F.array_join(texts, "\n\n").alias("report"))
    asked = messages.where(F.col("silver_id").isNotNull()).select("profile_id", "silver_id").distinct()
    jobs = classified.select("profile_id", F.col("id").alias("silver_id"), "title", "company").join(
        asked, ["profile_id", "silver_id"], "left_semi").groupBy("profile_id", "silver_id").agg(
        F.min(F.struct("title", "company")).alias("job"))
    letters = applications.where("cover_letter is not null").join(asked, ["profile_id", "silver_id"], "left_semi").groupBy(
        "profile_id", "silver_id").agg(F.max_by("cover_letter", F.struct("updated_at", "id")).alias("letter"))
    reasons = refused.groupBy("update_id").agg(F.min("reason").alias("reason"))

    command = F.col("command")
    reason = F.coalesce("reason", F.when((command == "cover") & F.col("job").isNull(),
                                         F.when(F.col("silver_id").isNull(), "bad_id").otherwise("unknown_job")))
    job = lambda pattern: _line(pattern, "job.title", "job.company")
    nothing = reduce(lambda rest, name: F.when(command == name, NOTHING[name]).otherwise(rest), NOTHING, F.lit("Nothing is stored yet."))
    refusal = reduce(lambda rest, name: F.when(F.col("reason") == name, REFUSALS[name]).otherwise(rest), REFUSALS, F.lit(UNKNOWN))
    reply = (
        F.when(~F.col("ok"), refusal)
        .when(command == "help", HELP)
        .when(command == "flag", job("You track this job: {} at {}"))
        .when(command == "update", job("The status is noted: {} at {}"))
        .when(command == "cover", F.concat(
            job("Letter for {} at {}\n\n"), F.coalesce("letter", F.lit("No letter is written yet."))))
        .otherwise(F.coalesce("report", nothing))
    )
    found = messages.join(reasons, "update_id", "left").join(jobs, ["profile_id", "silver_id"], "left").join(
        letters, ["profile_id", "silver_id"], "left").join(
        reports, ["profile_id", "command"], "left")
    return found.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull() & (command != "unknown")).select(
        "update_id", "profile_id", "chat_id", "command", "ok", reply.alias("reply"))
