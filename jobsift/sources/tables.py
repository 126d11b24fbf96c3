"""Declared schemas of the stored tables and a reader that never infers one.

Every table is a Parquet dataset named ``<folder>/<name>.parquet``. Reading with the declared
schema keeps column types stable whatever the files hold and lets the scan prune columns and
push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TS = "timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "feed_pages": (
        f"page_id bigint, source string, keyword string, location string, request_seq int, "
        f"fetched_at {_TS}, body string"
    ),
    "bronze_postings": (
        f"id bigint, source string, source_job_id string, content_hash string, raw_json string, "
        f"ingested_at {_TS}"
    ),
    "classified_jobs": (
        "id bigint, bronze_id bigint, profile_id bigint, title string, company string, "
        "location string, salary_min int, salary_max int, description_clean string, url string, "
        "posted_date date, source string, role_score double, skills_match_score double, "
        "overall_score double, is_genuine_de_role boolean, matched_skills array<string>, "
        f"missing_skills array<string>, dedup_hash string, is_duplicate boolean, classified_at {_TS}"
    ),
    "digest_entries": (
        "id bigint, profile_id bigint, digest_date date, silver_id bigint, rank_position int, "
        f"digest_sent boolean, created_at {_TS}"
    ),
    "applications": (
        f"id bigint, profile_id bigint, silver_id bigint, status string, flagged_at {_TS}, "
        f"applied_at {_TS}, cover_letter string, cv_notes string, notes string, response_at {_TS}, "
        f"interview_at {_TS}, rejected_at {_TS}, offer_at {_TS}, rejection_reason string, "
        "interview_rounds int, salary_offered int, application_method string, referral boolean, "
        f"updated_at {_TS}, follow_up_date date, follow_up_sent boolean"
    ),
    "application_patches": (
        f"event_id bigint, event_at {_TS}, tracker_id bigint, field string, value string"
    ),
    "chat_updates": f"update_id bigint, received_at {_TS}, body string",
    "pipeline_runs": (
        "id bigint, dag_id string, run_id string, phase string, status string, records_in int, "
        f"records_out int, started_at {_TS}, completed_at {_TS}, error_message string"
    ),
    "profiles": (
        "profile_id bigint, chat_id bigint, name string, title string, location string, "
        "email string, phone string, target_seniority string, min_salary int, max_salary int, "
        "prefer_remote boolean, prefer_startup boolean, target_places array<string>, "
        "projects array<struct<name:string,description:string,skills:array<string>>>, "
        "summaries array<struct<archetype:string,text:string,tags:array<string>>>, "
        "sections array<struct<seq:int,project_key:string,title:string,company:string,"
        "dates:string,fallbacks:array<string>>>"
    ),
    "profile_skills": (
        "profile_id bigint, section string, category string, level string, skill string, seq int"
    ),
    "lexicon": "list_name string, term string, weight int, canonical string",
    "story_bullets": (
        "id string, profile_id bigint, text string, tags array<string>, archetype array<string>, "
        "metric_type string, recency_weight double, conversion_score double, "
        "source_project string, verified boolean, seq int"
    ),
    # Tables written by the jobs only.
    "feed_quarantine": "page_id bigint, source string, keyword string, body string",
    "quality_report": "layer string, name string, passed boolean, observed bigint, detail string",
    "quality_alerts": "layer string, name string, alert string",
    "digest_outbox": "profile_id bigint, digest_date date, chunk_no int, text string",
    "followup_reminders": (
        f"tracker_id bigint, profile_id bigint, silver_id bigint, title string, company string, "
        f"applied_at {_TS}, days_since_applied int"
    ),
    "tracker_events": (
        f"update_id bigint, event_at {_TS}, profile_id bigint, silver_id bigint, action string, reason string"
    ),
    "refused_commands": "update_id bigint, reason string",
    "chat_messages": "update_id bigint, profile_id bigint, chat_id bigint, command string, silver_id bigint",
    "chat_replies": "update_id bigint, profile_id bigint, chat_id bigint, command string, ok boolean, reply string",
    "tracker_changes": (
        f"profile_id bigint, silver_id bigint, id bigint, status string, flagged_at {_TS}, "
        f"applied_at {_TS}, cover_letter string, cv_notes string, notes string, response_at {_TS}, "
        f"interview_at {_TS}, rejected_at {_TS}, offer_at {_TS}, rejection_reason string, "
        "interview_rounds int, salary_offered int, application_method string, referral boolean, "
        f"updated_at {_TS}, follow_up_date date, follow_up_sent boolean, version bigint"
    ),
    "finished_pages": "page_id bigint, run string",
    "replayed_digests": "profile_id bigint, digest_date date, silver_id bigint, rank_position int, first_sent date",
    "resume_lines": "tracker_id bigint, section_seq int, line_no int, bullet_id string, text string",
    "resume_archetypes": "tracker_id bigint, archetype string, summary string",
    "resume_gaps": "tracker_id bigint, gaps array<string>",
    "resume_keywords": "tracker_id bigint, ats_keywords string",
}
SCHEMAS["unreplaced_jobs"] = SCHEMAS["classified_jobs"]
SCHEMAS["rebuilt_jobs"] = SCHEMAS["classified_jobs"] + ", stored_id bigint"

#: Tables that only jobs write; a folder of input tables need not hold them.
OUTPUT_TABLES = {
    "feed_quarantine", "quality_report", "quality_alerts", "digest_outbox", "followup_reminders",
    "tracker_events", "refused_commands", "tracker_changes", "resume_lines", "resume_archetypes", "resume_gaps",
    "resume_keywords", "replayed_digests", "finished_pages", "rebuilt_jobs", "unreplaced_jobs",
    "chat_messages", "chat_replies",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).bronze_postings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
