"""Values at the edges of what the tables hold. All of them are made up for the tests."""

import json

import pytest

from jobsift import session
from jobsift.functions import text
from jobsift.operators import analytics


@pytest.mark.parametrize("written, salary", [
    ("45000.9", 45000), (" 3e4 ", 30000), ("30000d", None), ("0x1p3", None), ("NaN", None), ("Infinity", None), ("0", None), ("", None)])
def test_only_decimal_numbers_are_salaries(spark, written, salary):
    assert spark.createDataFrame([(written,)], "s string").select(text.salary_int("s", True)).first()[0] == salary


def test_status_counts_start_with_the_largest(spark):
    rows = [(1, "new"), (2, "new"), (2, "new"), (1, "applied"), (1, "applied"), (1, "applied")]
    counts = analytics.status_counts(spark.createDataFrame(rows, "profile_id long, status string")).collect()
    assert [r.cnt for r in counts] == [3, 2, 1]


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = {}, Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_root(Session())

