"""Plan shapes: built-in expressions only, no product of two large sides, no global one-task steps."""

import contextlib
import io
import re

import pytest
from jobsift.plans import entrypoints as J

from conftest import data_dir

READ_ONLY = [
    "application_funnel", "weekly_trend", "score_conversion", "top_rejection_reasons", "source_effectiveness",
    "referral_effectiveness", "bronze_stats", "silver_stats", "status_counts", "recent_runs", "digest_candidates",
    "digest_candidates_as_coded", "best_unique_jobs", "digest_mart", "outcome_mart", "digest_outbox",
    "resolve_job_requests", "cross_source_duplicates", "digest_repeat_counts", "daily_classification_trend",
    "assign_archetypes", "select_bullets", "coverage_gaps", "extract_ats_keywords", "search_postings",
    "stage_raw_postings", "normalize_postings", "dedup_keys", "flag_duplicates", "check_source_contracts",
    "feed_keyword_yield", "changed_payloads", "skill_demand", "employer_volume", "approx_overall_quantiles",
    "approx_daily_employers", "run_phase_health", "ingest_lag_by_source", "flag_excluded_titles", "classify_roles",
    "explain_role_scores", "build_skill_index", "match_skills", "score_fit_dimensions", "score_posting_dimensions",
    "score_overall", "score_from_role_and_skills", "rescore_all_postings", "extract_tracker_events",
    "refused_commands", "flag_applications", "apply_status_events", "patch_applications", "response_times",
    "build_generation_inputs", "tracker_history", "digest_engagement",
]
#: Jobs whose plan pairs every posting with every (broadcast, size-checked) profile.
PAIRING = {"flag_duplicates", "match_skills", "score_fit_dimensions", "score_overall", "rescore_all_postings"}
#: Whole-table one-row reports: the final step merges per-task partial results.
ONE_ROW = {"bronze_stats", "check_source_contracts"}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(J, name)(spark, data_dir()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        assert name in PAIRING | ONE_ROW
    if "SinglePartition" in plan:
        assert name in ONE_ROW


@pytest.mark.parametrize("name", ["digest_candidates", "digest_candidates_as_coded", "search_postings",
                                  "top_rejection_reasons"])
def test_top_k_is_cut_per_task_before_the_shuffle(spark, name):
    plan = plan_of(getattr(J, name)(spark, data_dir()))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["best_unique_jobs", "flag_duplicates", "apply_status_events", "employer_volume",
                                  "feed_keyword_yield"])
def test_picks_combine_per_task_before_the_shuffle(spark, name):
    plan = plan_of(getattr(J, name)(spark, data_dir()))
    assert "partial_" in plan


@pytest.mark.parametrize("name", ["match_skills", "score_fit_dimensions", "score_overall"])
def test_texts_are_searched_before_postings_are_paired(spark, name):
    paired, _, _ = plan_of(getattr(J, name)(spark, data_dir())).partition("BroadcastNestedLoopJoin")
    assert "_text" not in paired


@pytest.mark.parametrize("name", ["flag_duplicates", "rescore_all_postings"])
def test_pairs_are_not_shuffled(spark, name):
    paired, join, _ = plan_of(getattr(J, name)(spark, data_dir())).partition("BroadcastNestedLoopJoin")
    assert join and "Exchange" not in paired


def test_payloads_are_not_moved_to_find_a_small_backlog(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the stored rows, more than the backlog's ids
    try:
        plan = plan_of(J.flag_duplicates(spark, data_dir()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "raw_json" in plan and not re.search(r"hashpartitioning\((coalesce\()?id#", plan)
