"""Results do not depend on how the input is partitioned."""

import datetime as dt

from jobsift.operators import digest as D
from jobsift.operators import postings as P
from jobsift.operators import scoring as S
from jobsift.operators import tracker as TR
from jobsift.sources.tables import read_table

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_same_results_for_one_or_many_partitions(spark):
    folder = data_dir()
    tables = {n: read_table(spark, folder, n) for n in
              ["bronze_postings", "classified_jobs", "digest_entries", "profiles", "profile_skills", "lexicon",
               "chat_updates", "applications"]}
    rules = S.Rules.build(tables["lexicon"], tables["profile_skills"])
    outputs = []
    for parts in (1, 7):
        t = {n: df.repartition(parts) for n, df in tables.items()}
        scored = P.with_dedup_keys(S.score_pairs(P.parsed_postings(t["bronze_postings"]), t["profiles"], rules, AS_OF))
        flagged = D.flag_duplicates(scored, t["classified_jobs"])
        digest = D.digest_candidates(t["classified_jobs"], t["digest_entries"], AS_OF)
        tracker = TR.refresh_tracker(t["chat_updates"], t["profiles"], t["classified_jobs"], t["applications"])
        outputs.append((
            rows(flagged, ["bronze_id", "profile_id", "overall_score", "matched_skills", "is_duplicate"]),
            rows(digest, ["profile_id", "silver_id", "rank"]),
            rows(tracker, TR.TRACKER_COLUMNS),
        ))
    assert outputs[0] == outputs[1]
