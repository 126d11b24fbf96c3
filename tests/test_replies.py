"""Chat messages and their replies: routing by a plain loop, and reports against their own tables."""

import datetime as dt
import json

import pytest

from jobsift.operators import analytics as A
from jobsift.operators import replies as RE
from jobsift.session import new_run_folder
from jobsift.sources.store import TableStore
from jobsift.sources.tables import read_table, schema_of

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)


class StoreWithMessages(TableStore):
    """A store whose chat holds the messages of the test."""

    def __init__(self, spark, messages):
        super().__init__(spark, data_dir(), new_run_folder(spark, "test"))
        self.messages = messages

    def seed(self, table):
        return self.messages if table == "chat_updates" else super().seed(table)


def test_replies_without_any_stored_rows(spark):
    empty = lambda name: spark.createDataFrame([], schema_of(name))
    asking = [(n, 7, 70, c, None) for n, c in enumerate(["digest", "funnel", "analytics", "stats", "help"])]
    messages = spark.createDataFrame(asking, schema_of("chat_messages"))
    own = RE.profile_reports(empty("classified_jobs"), empty("digest_entries"), empty("applications"), AS_OF)
    common = RE.common_reports(empty("bronze_postings"), empty("pipeline_runs"), empty("quality_report"))
    found = RE.answer_chat(messages, empty("refused_commands"), empty("classified_jobs"), empty("applications"), own, common)
    replies = {r.command: r for r in found.collect()}
    assert all(r.ok and r.reply for r in replies.values()) and len(replies) == 5
    assert replies["stats"].reply == "Stored jobs\n0 jobs from 0 sources"
