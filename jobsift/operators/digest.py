"""Daily digests: candidate selection, ranking and message rendering.

Top-k per profile is written as ``row_number() <= k``; Spark turns that into a group limit
that keeps at most k rows per profile in every task before the shuffle, so a profile with
very many postings never sends them all to one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST_SIZE = 20
CHAT_DIGEST_SIZE = 15
MAX_CHUNK_CHARS = 3800
OUTBOX_JOBS = 20
OUTBOX_SKILLS = 4
#: The team-chat variant of the outbox: fewer jobs, more skills per job.
SLACK_OUTBOX_JOBS = 10
SLACK_OUTBOX_SKILLS = 5
RULE = "─" * 28


def _eligible(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("is_genuine_de_role") & (F.col("is_duplicate") == F.lit(False)))


def _rank_per_profile(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    w = Window.partitionBy("profile_id").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def unsent(classified: DataFrame, digests: DataFrame, as_of: datetime) -> DataFrame:
    """The genuine, non-duplicate rows that no digest before ``as_of``'s date has sent."""
    sent = digests.where(F.col("digest_date") < F.lit(as_of.date())).select(
        "profile_id", F.col("silver_id").alias("id")).where(F.col("id").isNotNull())
    return _eligible(classified).join(sent, ["profile_id", "id"], "left_anti")


def digest_candidates(classified: DataFrame, digests: DataFrame, as_of: datetime, k: int = DIGEST_SIZE) -> DataFrame:
    """Each profile's best genuine, non-duplicate postings that no earlier digest has sent."""
    cand = unsent(classified.select("id", "profile_id", "overall_score", "is_genuine_de_role", "is_duplicate"), digests, as_of)
    ranked = _rank_per_profile(cand, k, [F.col("overall_score").desc_nulls_last(), F.col("id")])
    return ranked.select("profile_id", F.col("id").alias("silver_id"), "overall_score", "rank")


DIGEST_CANDIDATES_SQL = """
SELECT profile_id, silver_id, overall_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT c.profile_id, c.id AS silver_id, c.overall_score,
         row_number() OVER (PARTITION BY c.profile_id ORDER BY c.overall_score DESC NULLS LAST, c.id) AS rank
  FROM classified_jobs c
  WHERE c.is_genuine_de_role AND c.is_duplicate = false
    AND NOT EXISTS (SELECT 1 FROM digest_entries d WHERE d.profile_id = c.profile_id AND d.silver_id = c.id
                    AND d.digest_date < DATE '{as_of_date}'))
WHERE rank <= 20
"""


def digest_candidates_as_coded(classified: DataFrame, digests: DataFrame, as_of: datetime,
                               k: int = DIGEST_SIZE) -> DataFrame:
    """The literal left-join form: a job repeats once per earlier digest row."""
    today = F.lit(as_of.date())
    d = digests.select(F.col("id").alias("digest_id"), "profile_id", F.col("silver_id").alias("id"), "digest_date")
    j = _eligible(classified).select("id", "profile_id", "overall_score").join(d, ["profile_id", "id"], "left")
    kept = j.where(F.col("digest_id").isNull() | (F.col("digest_date") < today))
    ranked = _rank_per_profile(kept, k, [F.col("overall_score").desc_nulls_last(), F.col("id"),
                                         F.col("digest_id").asc_nulls_first()])
    return ranked.select("profile_id", F.col("id").alias("silver_id"), "digest_id", "overall_score", "rank")


DIGEST_CANDIDATES_AS_CODED_SQL = """
SELECT profile_id, silver_id, digest_id, overall_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT c.profile_id, c.id AS silver_id, d.id AS digest_id, c.overall_score,
         row_number() OVER (PARTITION BY c.profile_id
                            ORDER BY c.overall_score DESC NULLS LAST, c.id, d.id ASC NULLS FIRST) AS rank
  FROM classified_jobs c
  LEFT JOIN digest_entries d ON d.profile_id = c.profile_id AND d.silver_id = c.id
  WHERE c.is_genuine_de_role AND c.is_duplicate = false
    AND (d.id IS NULL OR d.digest_date < DATE '{as_of_date}'))
WHERE rank <= 20
"""


def replay_digests(classified: DataFrame, digests: DataFrame, as_of: datetime, k: int = DIGEST_SIZE) -> DataFrame:
    """Every past day's digest as it should have been, each job once, and when it was really sent.

    A job that is left over stays a candidate. The jobs that a profile got on one day can fill
    ``k`` places on that day and on each later one at most, so only that many of them are kept;
    what is left of a profile is small enough to be dealt to its days in one task.
    """
    last = as_of.date()
    best_first = [F.col("overall_score").desc_nulls_last(), F.col("id")]
    rows = _eligible(classified).select("profile_id", "id", "overall_score", F.to_date("classified_at").alias("day"))
    rows = rows.where(F.col("day") <= F.lit(last)).withColumn(
        "place", F.row_number().over(Window.partitionBy("profile_id", "day").orderBy(*best_first)))
    rows = rows.where(F.col("place") <= k * (F.datediff(F.lit(last), "day") + 1))

    def deal(jobs: pd.DataFrame) -> pd.DataFrame:
        new = jobs.sort_values("day")
        arriving = [*zip(new.day, new.overall_score.isna(), -new.overall_score.fillna(0), new.id)][::-1]
        waiting, chosen, day = [], [], arriving[-1][0]
        while day <= last and (waiting or arriving):
            while arriving and arriving[-1][0] <= day:
                heappush(waiting, arriving.pop()[1:])
            chosen += [(day, heappop(waiting)[-1], place) for place in range(1, min(k, len(waiting)) + 1)]
            day += timedelta(days=1)
        found = pd.DataFrame(chosen, columns=["digest_date", "silver_id", "rank_position"])
        return found.assign(profile_id=jobs.profile_id.iloc[0])[["profile_id", "digest_date", "silver_id", "rank_position"]]

    dealt = rows.groupBy("profile_id").applyInPandas(deal, "profile_id bigint, digest_date date, silver_id bigint, rank_position int")
    first = digests.groupBy("profile_id", "silver_id").agg(F.min("digest_date").alias("first_sent"))
    return dealt.join(first, ["profile_id", "silver_id"], "left").select(
        "profile_id", "digest_date", "silver_id", "rank_position", "first_sent")


def rank_digest(candidates: DataFrame, as_of: datetime) -> DataFrame:
    """Digest rows for ``as_of``'s date from ranked candidates."""
    return candidates.select(
        "profile_id", F.lit(as_of.date()).alias("digest_date"), "silver_id",
        F.col("rank").alias("rank_position"), F.lit(False).alias("digest_sent"),
    )


def _escape(col: Column) -> Column:
    """Backslash-escape the chat markup characters _ * ` [."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), r"([_*`\[])", r"\\$1")


def digest_outbox(digests: DataFrame, classified: DataFrame, day, max_jobs: int = OUTBOX_JOBS,
                  max_skills: int = OUTBOX_SKILLS, max_chars: int = MAX_CHUNK_CHARS) -> DataFrame:
    """Render each profile's digest for ``day`` as message chunks of at most ``max_chars``.

    A profile's digest holds at most ``max_jobs`` blocks, so its chunks are packed from one
    short ordered list per profile with an ``aggregate`` fold.
    """
    d = digests.where(F.col("digest_date") == F.lit(day)).select(
        F.col("id").alias("digest_id"), "profile_id", "digest_date", "silver_id", "rank_position")
    c = classified.select(F.col("id").alias("silver_id"), "title", "company", "location", "overall_score",
                          "matched_skills", "url")
    j = d.join(c, "silver_id")
    s = F.col("overall_score")
    icon = F.when(s >= 80, "🟢").when(s >= 60, "🟡").otherwise("🟠")
    pct = F.format_number(F.bround(s, 0), 0)
    skills = F.array_join(F.slice(F.coalesce(F.col("matched_skills"), F.array().cast("array<string>")), 1, max_skills), ", ")
    block = F.concat(
        F.lit("\n*#"), F.col("rank_position").cast("string"), F.lit("* "), icon, F.lit(" *"), _escape(F.col("title")),
        F.lit("*\n🏢 "), _escape(F.col("company")), F.lit(" · 📍 "), _escape(F.col("location")),
        F.lit("\nMatch: *"), F.regexp_replace(F.coalesce(pct, F.lit("")), ",", ""), F.lit("%* · "), skills,
        F.lit("\nID: `"), F.col("silver_id").cast("string"), F.lit("` · [View & Apply]("),
        F.coalesce(F.col("url"), F.lit("")), F.lit(")"),
    )
    # Only the first max_jobs blocks of a digest are rendered: cut them per profile and day with
    # a group limit before collecting, and count all jobs separately.
    order = Window.partitionBy("profile_id", "digest_date").orderBy(
        F.col("rank_position").asc_nulls_last(), "digest_id")
    top = j.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= max_jobs)
    counts = j.groupBy("profile_id", "digest_date").agg(F.count("*").alias("n"))
    per = top.groupBy("profile_id", "digest_date").agg(
        F.array_sort(F.collect_list(F.struct("_r", block.alias("b")))).alias("blocks")).join(
        counts, ["profile_id", "digest_date"])
    header = F.concat(F.lit("📬 *Job Digest — "), F.col("digest_date").cast("string"), F.lit("*\nFound *"),
                      F.col("n").cast("string"), F.lit("* matching roles\n"), F.lit(RULE), F.lit("\n"))
    footer = f"\n\n{RULE}\nReply with a job number to flag it"
    fold = f"""
      aggregate(blocks, array(header), (acc, x) ->
        CASE WHEN length(element_at(acc, -1)) + length(x.b) > {max_chars} AND size(acc) > 0
                  AND NOT (size(acc) = 1 AND element_at(acc, 1) = header)
             THEN concat(acc, array(x.b))
             ELSE concat(slice(acc, 1, size(acc) - 1), array(concat(element_at(acc, -1), x.b))) END)
    """
    chunks = per.withColumn("header", header).withColumn("chunks", F.expr(fold))
    chunks = chunks.withColumn("chunks", F.concat(
        F.slice("chunks", 1, F.size("chunks") - 1),
        F.array(F.concat(F.element_at("chunks", -1), F.lit(footer)))))
    return chunks.select("profile_id", "digest_date", F.posexplode("chunks").alias("i", "text")).select(
        "profile_id", "digest_date", (F.col("i") + 1).cast("int").alias("chunk_no"), "text")


def key_holders(stored: DataFrame) -> DataFrame:
    """Per duplicate key, the profiles that have a stored row with it (``held_by``)."""
    return stored.where("profile_id is not null and dedup_hash is not null").groupBy("dedup_hash").agg(
        F.collect_set("profile_id").alias("held_by"))


def with_first_copies(postings: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``held_by`` to postings: of the newest with each duplicate key, the profiles that have a stored row with
    the key; null for the others.

    The order is newest ingestion first (NULL last), then bronze id descending. All profiles get the
    same postings, so the newest copy is looked for once, not once per profile.
    """
    newest_first = F.struct(
        F.col("ingested_at").isNull().alias("a"),
        (-F.unix_micros(F.col("ingested_at").cast("timestamp"))).alias("b"),
        (-F.col("bronze_id")).alias("c"),
    )
    firsts = postings.where("dedup_hash is not null").groupBy("dedup_hash").agg(F.min_by("bronze_id", newest_first).alias("bronze_id"))
    firsts = firsts.join(key_holders(stored), "dedup_hash", "left").withColumn("held_by", F.coalesce("held_by", F.array().cast("array<bigint>")))
    return postings.join(firsts, ["dedup_hash", "bronze_id"], "left")


def is_copy() -> Column:
    """Whether a posting, marked by :func:`with_first_copies`, is a duplicate for the profile it is paired with."""
    return F.col("dedup_hash").isNotNull() & (F.col("held_by").isNull() | F.array_contains("held_by", F.col("profile_id")))


def flag_duplicates(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark batch rows whose profile already holds, or earlier in the batch gets, their key.

    For a batch that already has a row for each posting and profile. Before pairing,
    :func:`with_first_copies` and then :func:`is_copy` give the same without a join of all pairs.
    """
    postings = batch.groupBy("bronze_id", "dedup_hash").agg(F.max("ingested_at").alias("ingested_at"))
    marks = with_first_copies(postings, stored).where("held_by is not null").select("bronze_id", "dedup_hash", "held_by")
    return batch.join(marks, ["bronze_id", "dedup_hash"], "left").withColumn("is_duplicate", is_copy()).drop("held_by")


def with_stored_rows(postings: DataFrame, stored: DataFrame) -> DataFrame:
    """Add to postings what a rebuild keeps of their stored rows: ``old`` by profile, ``kept_for`` and ``held_by``.

    Of several stored rows of a posting and profile the smallest id counts. Of the rows with one duplicate
    key a stored original stays the original, else the oldest stored row becomes it (``kept_for`` lists its
    profiles), else the newest posting; so a second rebuild changes nothing.
    """
    old = stored.where("bronze_id is not null and profile_id is not null").groupBy("bronze_id", "profile_id").agg(
        F.min(F.struct("id", "is_duplicate", "classified_at")).alias("old"))
    place = F.struct(F.coalesce("old.is_duplicate", F.lit(True)).alias("copy"), F.col("old.id").alias("id"))
    kept = old.join(postings.where("dedup_hash is not null").select("bronze_id", "dedup_hash"), "bronze_id").groupBy(
        "profile_id", "dedup_hash").agg(F.min_by("bronze_id", place).alias("bronze_id"))
    by_posting = old.groupBy("bronze_id").agg(F.map_from_entries(F.collect_list(F.struct("profile_id", "old"))).alias("old"))
    kept_for = kept.groupBy("bronze_id").agg(F.collect_set("profile_id").alias("kept_for"))
    return with_first_copies(postings, kept).join(by_posting, "bronze_id", "left").join(kept_for, "bronze_id", "left")


def rebuilt_columns(pairs: DataFrame) -> DataFrame:
    """Add ``stored_id``, ``stored_at`` (its ``classified_at``) and ``is_duplicate`` to marked postings paired with profiles."""
    own = F.try_element_at("old", F.col("profile_id"))
    return pairs.withColumns({
        "stored_id": own["id"], "stored_at": own["classified_at"],
        "is_duplicate": is_copy() & ~F.coalesce(F.array_contains("kept_for", F.col("profile_id")), F.lit(False)),
    }).drop("old", "kept_for", "held_by")


def rebuilt_rows(scored: DataFrame, stored: DataFrame) -> DataFrame:
    """:func:`rebuilt_columns` for rows that are already paired with their profiles."""
    postings = scored.groupBy("bronze_id", "dedup_hash").agg(F.max("ingested_at").alias("ingested_at"))
    return rebuilt_columns(scored.join(with_stored_rows(postings, stored).drop("dedup_hash", "ingested_at"), "bronze_id"))
