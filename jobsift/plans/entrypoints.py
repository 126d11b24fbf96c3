"""Ready-to-run jobs: each takes a Spark session and a folder of tables, returns a DataFrame.

Read-only reports build their plan over the folder's tables. Jobs that write (ingestion,
classification, digests, follow-ups, tracker refresh, letters, the daily run) work on a
fresh store under the session's shared work folder, seeded with the folder's tables, and
return the rows they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift import DEFAULT_AS_OF
from jobsift.functions.lexicon import Lexicon
from jobsift.operators import analytics as A
from jobsift.operators import digest as D
from jobsift.operators import evidence as E
from jobsift.operators import learning as LE
from jobsift.operators import letters as L
from jobsift.operators import market as MK
from jobsift.operators import paths as PA
from jobsift.operators import phrases as PH
from jobsift.operators import postings as P
from jobsift.operators import quality as Q
from jobsift.operators import roles as R
from jobsift.operators import scoring as S
from jobsift.operators import skills as K
from jobsift.operators import tracker as TR
from jobsift.plans.daily import DailyRun, _now
from jobsift.session import checkpointed, new_run_folder
from jobsift.sources import feeds
from jobsift.sources.store import TableStore
from jobsift.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _store(spark: SparkSession, folder: str, kind: str) -> TableStore:
    return TableStore(spark, folder, new_run_folder(spark, kind))


# ---------------------------------------------------------------- feeds and bronze

def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Both feed shapes as one postings table; pages whose body is not JSON are stored aside."""
    pages = _t(spark, folder).feed_pages
    _store(spark, folder, "pages").append("feed_quarantine", feeds.unparseable_pages(pages), "pages")
    return feeds.read_feed_pages(pages)


def search_postings(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.search_postings(_t(spark, folder).feed_pages, as_of)


def feed_keyword_yield(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feeds.feed_keyword_yield(t.feed_pages, t.bronze_postings)


def changed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feeds.changed_payloads(t.feed_pages, t.bronze_postings)


def ingest_feed_pages(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    run = DailyRun(spark, _store(spark, folder, "ingest"), as_of)
    started = _now()
    new, items, n = run.ingest()
    run.log("ingestion", "success", items, n, started)
    return new


def stage_raw_postings(spark: SparkSession, folder: str) -> DataFrame:
    return P.stage_raw_postings(_t(spark, folder).bronze_postings)


def normalize_postings(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalize_postings(_t(spark, folder).bronze_postings)


def dedup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedup_keys(_t(spark, folder).bronze_postings)


def unclassified_backlog(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    t = _t(spark, folder)
    return P.unclassified_backlog(t.bronze_postings, t.classified_jobs, limit)


def employer_volume(spark: SparkSession, folder: str) -> DataFrame:
    bronze = _t(spark, folder).bronze_postings
    return A.employer_volume(P.with_dedup_keys(P.parsed_postings(bronze)), bronze.count())


def approx_daily_employers(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_employers(P.with_dedup_keys(P.parsed_postings(_t(spark, folder).bronze_postings)))


def ingest_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return A.ingest_lag_by_source(P.parsed_postings(_t(spark, folder).bronze_postings))


def bronze_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.bronze_stats(_t(spark, folder).bronze_postings)


def extract_ats_keywords(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    lex = Lexicon.from_table(t.lexicon)
    return E.extract_ats_keywords(P.normalize_postings(t.bronze_postings), lex.get("ats_keyword"))


# ---------------------------------------------------------------- scoring

def flag_excluded_titles(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Excluded titles by the lexicon's phrases and the ``extra`` ones."""
    t = _t(spark, folder)
    return R.flag_excluded_titles(P.normalize_postings(t.bronze_postings), Lexicon.from_table(t.lexicon), extra)


def classify_roles(spark: SparkSession, folder: str, threshold: int = R.DEFAULT_THRESHOLD) -> DataFrame:
    t = _t(spark, folder)
    return R.classify_roles(P.normalize_postings(t.bronze_postings), Lexicon.from_table(t.lexicon), threshold)


def explain_role_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.explain_role_scores(P.normalize_postings(t.bronze_postings), Lexicon.from_table(t.lexicon))


def build_skill_index(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return K.build_skill_index(t.profile_skills, Lexicon.from_table(t.lexicon))


def _scored(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    t = _t(spark, folder)
    rules = S.Rules.build(t.lexicon, t.profile_skills)
    return S.score_pairs(P.parsed_postings(t.bronze_postings), t.profiles, rules, as_of)


def match_skills(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _scored(spark, folder, as_of).select(
        "bronze_id", "profile_id", "skills_match_score", "matched_skills", "missing_skills")


def score_fit_dimensions(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return S.score_fit_dimensions(_scored(spark, folder, as_of))


def score_posting_dimensions(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    rules = S.Rules.build(t.lexicon, t.profile_skills)
    return S.score_posting_dimensions(P.parsed_postings(t.bronze_postings), rules, as_of)


def score_overall(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return S.score_overall(_scored(spark, folder, as_of))


def score_from_role_and_skills(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return S.score_from_role_and_skills(t.classified_jobs, t.profiles)


def rescore_all_postings(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    # The stored scores are joined to the postings, not to the far more pairs.
    stored = t.classified_jobs.where("profile_id is not null").groupBy("bronze_id", "profile_id").agg(
        F.min(F.struct("id", "overall_score")).getField("overall_score").alias("score"))
    stored = stored.groupBy("bronze_id").agg(F.map_from_entries(F.collect_list(F.struct("profile_id", "score"))).alias("stored"))
    postings = P.parsed_postings(t.bronze_postings).join(stored, "bronze_id", "left")
    scored = S.score_pairs(postings, t.profiles, S.Rules.build(t.lexicon, t.profile_skills), as_of).withColumn(
        "stored_overall", F.try_element_at("stored", F.col("profile_id")))
    return scored.select(
        "bronze_id", "profile_id", "role_score", "skills_match_score", "overall_score", "is_genuine_de_role",
        "stored_overall",
        (F.col("stored_overall").isNotNull()
         & (F.abs(F.col("stored_overall") - F.col("overall_score")) > 0.005)).alias("changed"),
    )


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    backlog = P.without_stored_rows(t.bronze_postings, t.classified_jobs)
    keys = P.with_dedup_keys(P.parsed_postings(backlog)).select("bronze_id", "ingested_at", "dedup_hash")
    pairs = S.pair_with_profiles(D.with_first_copies(keys, t.classified_jobs), t.profiles.select("profile_id"))
    return pairs.select("bronze_id", "profile_id", "dedup_hash", D.is_copy().alias("is_duplicate"))


def classify_backlog(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    run = DailyRun(spark, _store(spark, folder, "classify"), as_of)
    started = _now()
    rows, n_in, n_out = run.classify()
    run.log("classification", "success", n_in, n_out, started)
    return rows


def rebuild_classified_store(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every posting scored anew for every profile after rules, skills or profiles change."""
    run = DailyRun(spark, _store(spark, folder, "rebuild"), as_of)
    started = _now()
    rows, n_in, n_out = run.rebuild()
    run.log("rebuild", "success", n_in, n_out, started)
    return rows.select("bronze_id", "profile_id", "stored_id", "role_score", "skills_match_score", "overall_score",
                       "is_genuine_de_role", "dedup_hash", "is_duplicate", "classified_at")


# ---------------------------------------------------------------- digests and marts

def digest_candidates(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                      k: int = D.DIGEST_SIZE) -> DataFrame:
    t = _t(spark, folder)
    return D.digest_candidates(t.classified_jobs, t.digest_entries, as_of, k)


def digest_candidates_as_coded(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return D.digest_candidates_as_coded(t.classified_jobs, t.digest_entries, as_of)


def digest_preview(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                   k: int = D.DIGEST_SIZE) -> DataFrame:
    """Each profile's best unique postings if every stored posting were scored now.

    The whole pipeline as one read-only plan: normalise every bronze payload, score it for
    every profile, flag duplicate keys (newest copy is the original), keep genuine originals
    and rank the top ``k`` per profile.
    """
    t = _t(spark, folder)
    rules = S.Rules.build(t.lexicon, t.profile_skills)
    nothing_stored = spark.createDataFrame([], "profile_id bigint, dedup_hash string")
    keys = P.with_dedup_keys(P.parsed_postings(t.bronze_postings)).select("bronze_id", "ingested_at", "dedup_hash")
    originals = D.with_first_copies(keys, nothing_stored).where("dedup_hash is null or held_by is not null").select("bronze_id")
    scored = S.score_pairs(P.parsed_postings(t.bronze_postings).join(originals, "bronze_id"), t.profiles, rules, as_of)
    # Known per posting, so others are dropped before they are paired with the profiles.
    scored = scored.where("is_genuine_de_role")
    w = Window.partitionBy("profile_id").orderBy(F.col("overall_score").desc(), F.col("bronze_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("profile_id", "rank", "bronze_id", "title", "company", "overall_score",
                         "role_score", "skills_match_score")


def build_daily_digest(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                       k: int = D.DIGEST_SIZE) -> DataFrame:
    run = DailyRun(spark, _store(spark, folder, "digest"), as_of)
    started = _now()
    rows, n_in, n_out = run.digest(k)
    run.log("digest", "success", n_in, n_out, started)
    return rows


def replay_digests(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, k: int = D.DIGEST_SIZE) -> DataFrame:
    """The digests of every past day, written apart from those that were sent."""
    store = _store(spark, folder, "replay")
    rows = D.replay_digests(store.seed("classified_jobs"), store.seed("digest_entries"), as_of, k)
    return store.append("replayed_digests", rows, f"replay-{as_of:%Y%m%d}")


def recommend_similar_jobs(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                           k: int = D.DIGEST_SIZE) -> DataFrame:
    t = _t(spark, folder)
    return LE.recommend_similar_jobs(t.classified_jobs, t.applications, t.digest_entries, as_of, k)


def forecast_responses(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return LE.forecast_responses(_t(spark, folder).applications, as_of)


def learn_score_weights(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return LE.learn_score_weights(t.applications, t.classified_jobs, t.bronze_postings, t.profiles,
                                  S.Rules.build(t.lexicon, t.profile_skills))


def skill_salaries(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return MK.skill_salaries(t.bronze_postings, Lexicon.from_table(t.lexicon).get("general_skill"), as_of)


def find_new_role_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    t = _t(spark, folder)
    return PH.find_new_role_terms(t.bronze_postings, t.lexicon, k)


def trace_postings(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return PA.trace_postings(t.bronze_postings, t.classified_jobs, t.digest_entries, t.applications, as_of)


def compare_role_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return PA.compare_role_thresholds(t.classified_jobs, t.applications)


def digest_outbox(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Render the digests of ``day``; by default the latest date that has digest entries."""
    t = _t(spark, folder)
    if day is None:
        day = t.digest_entries.agg(F.max("digest_date")).first()[0]
    return D.digest_outbox(t.digest_entries, t.classified_jobs, day)


def slack_digest_outbox(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The team-chat digest: the top 10 jobs with 5 skills each, in the same chunked form."""
    t = _t(spark, folder)
    if day is None:
        day = t.digest_entries.agg(F.max("digest_date")).first()[0]
    return D.digest_outbox(t.digest_entries, t.classified_jobs, day, max_jobs=D.SLACK_OUTBOX_JOBS,
                           max_skills=D.SLACK_OUTBOX_SKILLS)


def best_unique_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return A.best_unique_jobs(_t(spark, folder).classified_jobs)


def digest_mart(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.digest_mart(t.digest_entries, t.classified_jobs, t.applications)


def outcome_mart(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return A.outcome_mart(t.applications, t.classified_jobs, as_of)


def digest_engagement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.digest_engagement(t.digest_entries, t.applications)


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return A.cross_source_duplicates(_t(spark, folder).classified_jobs)


def digest_repeat_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.digest_repeat_counts(_t(spark, folder).digest_entries)


def daily_classification_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_classification_trend(_t(spark, folder).classified_jobs)


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    return A.skill_demand(_t(spark, folder).classified_jobs)


def approx_overall_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_overall_quantiles(_t(spark, folder).classified_jobs)


def silver_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.silver_stats(_t(spark, folder).classified_jobs)


# ---------------------------------------------------------------- tracker analytics

def application_funnel(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.application_funnel(_t(spark, folder).applications, as_of)


def weekly_trend(spark: SparkSession, folder: str, weeks: int = 6) -> DataFrame:
    return A.weekly_trend(_t(spark, folder).applications, weeks)


def score_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.score_conversion(t.applications, t.classified_jobs)


def top_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_rejection_reasons(_t(spark, folder).applications)


def source_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.source_effectiveness(t.applications, t.classified_jobs)


def referral_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return A.referral_effectiveness(_t(spark, folder).applications)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.status_counts(_t(spark, folder).applications)


def response_times(spark: SparkSession, folder: str) -> DataFrame:
    return A.response_times(_t(spark, folder).applications)


def recent_runs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return A.recent_runs(_t(spark, folder).pipeline_runs, k)


def run_phase_health(spark: SparkSession, folder: str) -> DataFrame:
    return A.run_phase_health(_t(spark, folder).pipeline_runs)


# ---------------------------------------------------------------- quality

def run_quality_suite(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    run = DailyRun(spark, _store(spark, folder, "quality"), as_of)
    report, _ = run.quality()
    return report


def quality_alerts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Failed checks of the quality suite as '[layer] name: detail' lines, in report order."""
    run = DailyRun(spark, _store(spark, folder, "quality"), as_of)
    _, alerts = run.quality()
    return alerts


def check_source_contracts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.check_source_contracts(t.bronze_postings, t.classified_jobs)


# ---------------------------------------------------------------- tracker

def extract_tracker_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return TR.extract_tracker_events(t.chat_updates, t.profiles)


def refused_commands(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return TR.refused_commands(t.chat_updates, t.profiles, t.classified_jobs, t.applications)


def flag_applications(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    events = TR.extract_tracker_events(t.chat_updates, t.profiles)
    return TR.flag_applications(events, t.classified_jobs, t.applications)


def apply_status_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return TR.apply_status_events(t.chat_updates, t.profiles, t.classified_jobs, t.applications)


def tracker_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return TR.tracker_history(t.chat_updates, t.profiles, t.classified_jobs, t.applications)


def refresh_tracker_from_chat(spark: SparkSession, folder: str) -> DataFrame:
    """Fold all chat commands into the tracker and store the event log, refusals and snapshot."""
    from jobsift.plans.tracker_jobs import refresh_tracker_job

    return refresh_tracker_job(_store(spark, folder, "tracker"))


def answer_chat_commands(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the tracker from the chat and answer every message."""
    from jobsift.plans.tracker_jobs import answer_chat_job

    return answer_chat_job(_store(spark, folder, "replies"), as_of)


def patch_applications(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return TR.patch_applications(t.applications, t.application_patches)


def resolve_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return TR.resolve_job_requests(t.chat_updates, t.profiles, t.classified_jobs, t.applications)


def send_followup_reminders(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    run = DailyRun(spark, _store(spark, folder, "followup"), as_of)
    started = _now()
    due, n = run.followups()
    run.log("followup", "success", n, n, started)
    return due


def daily_run(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return DailyRun(spark, _store(spark, folder, "daily"), as_of).run_all()


# ---------------------------------------------------------------- evidence and letters

def _apps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return E.applications_with_postings(t.applications, t.classified_jobs, t.profiles)


def assign_archetypes(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    """Archetypes by the ``labels`` (tracker_id, archetype) if given, else by tag hits."""
    return E.assign_archetypes(_apps(spark, folder), labels).select("tracker_id", "archetype", "summary")


def _selected(spark: SparkSession, folder: str, labels: DataFrame | None = None,
              scores: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    t = _t(spark, folder)
    apps = E.assign_archetypes(_apps(spark, folder), labels)
    return apps, E.select_bullets(E.ranked_bullets(apps, t.story_bullets, scores))


def select_bullets(spark: SparkSession, folder: str, labels: DataFrame | None = None,
                   scores: DataFrame | None = None) -> DataFrame:
    """Selected bullets, by supplied labels and relevance ``scores`` (tracker_id, bullet_id, relevance) if given."""
    _, sel = _selected(spark, folder, labels, scores)
    return sel.select("tracker_id", "bullet_id", "position", "rank", "composite")


def learn_bullet_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Each bullet's conversion score from past applications, written into a new bullet bank."""
    store = _store(spark, folder, "bullets")
    bank, (_, selected) = store.seed("story_bullets"), _selected(spark, folder)
    learned = checkpointed(E.bullet_conversion(selected, store.seed("applications"), bank), spark)
    new = bank.drop("conversion_score").join(learned.select(F.col("bullet_id").alias("id"), "conversion_score"), "id")
    store.write_snapshot("story_bullets", new, "learned-conversion")
    return learned


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    rules = S.Rules.build(t.lexicon, t.profile_skills)
    apps, sel = _selected(spark, folder)
    return E.coverage_gaps(apps, sel, rules.scan_terms, rules.general, rules.profile_maps)


def tailor_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Tailor a resume per tracked application and store its parts, keyed by tracker_id.

    Writes the placed lines, the archetype and summary, the coverage gaps and the screening
    keywords of each application; returns the placed lines.
    """
    t = _t(spark, folder)
    store = _store(spark, folder, "resume")
    rules = S.Rules.build(t.lexicon, t.profile_skills)
    apps, sel = _selected(spark, folder)
    # Four outputs read the same archetypes and selections: compute them once for this job.
    apps, sel = apps.persist(), sel.persist()
    try:
        store.append("resume_archetypes", apps.select("tracker_id", "archetype", "summary"), "resume")
        store.append("resume_gaps", E.coverage_gaps(apps, sel, rules.scan_terms, rules.general, rules.profile_maps),
                     "resume")
        store.append("resume_keywords", E.extract_ats_keywords(apps, rules.lex.get("ats_keyword"), key="tracker_id"),
                     "resume")
        return store.append("resume_lines", E.place_in_sections(apps, sel), "resume")
    finally:
        apps.unpersist()
        sel.unpersist()


def build_generation_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return L.build_generation_inputs(_apps(spark, folder))


def generate_cover_letters(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                           template: str = L.DEFAULT_TEMPLATE, supplied: DataFrame | None = None) -> DataFrame:
    """Letters for applications without one, saved onto the tracker as patches.

    They follow ``template``, but for the bodies (tracker_id, body) that are ``supplied``.
    """
    store = _store(spark, folder, "letters")
    apps = E.applications_with_postings(store.read_snapshot("applications"), store.read("classified_jobs"),
                                        store.read("profiles"), profile_join="left")
    letters = L.template_letters(apps, as_of, template, supplied)
    patches = store.append("application_patches", L.letters_as_patches(letters, as_of), f"{as_of:%Y%m%dT%H%M%S}-letters")
    tracker = store.read_snapshot("applications")
    patched = TR.patch_applications(tracker, patches)
    cols = [c for c in tracker.columns if c not in ("cover_letter", "updated_at")]
    new = tracker.select(*cols).join(patched.select("id", "cover_letter", "updated_at"), "id")
    store.write_snapshot("applications", new, f"{as_of:%Y%m%dT%H%M%S}-letters")
    return letters
