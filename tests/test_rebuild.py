"""Rebuilt rows, new pages and learned bullets keep what earlier runs stored."""

from collections import defaultdict
from datetime import timedelta

from conftest import data_dir
from jobsift.operators import digest
from jobsift.plans import entrypoints as jobs
from jobsift.sources.store import TableStore

FOLDER = data_dir("sf0.001")


def test_learned_conversion_counts_every_use(spark):
    learned = {r.bullet_id: r for r in jobs.learn_bullet_conversion(spark, FOLDER).collect()}
    table = lambda name: TableStore(spark, FOLDER, FOLDER).seed(name)
    outcome = {r.id: r.interview_at is not None for r in table("applications").collect() if r.applied_at}
    uses = defaultdict(list)
    for r in jobs.select_bullets(spark, FOLDER).collect():
        if r.tracker_id in outcome:
            uses[r.bullet_id].append(outcome[r.tracker_id])
    bank = table("story_bullets").collect()
    assert len(learned) == len(bank) and uses
    for bullet in bank:
        own, row = uses[bullet.id], learned[bullet.id]
        assert tuple(row) == (bullet.id, bullet.profile_id, len(own), sum(own), (sum(own) + 1) / (len(own) + 2))
