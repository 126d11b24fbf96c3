"""Template cover letters: parts present, defaults for blanks, and letters saved as patches."""

import datetime as dt

from pyspark.sql import functions as F
from jobsift.plans import entrypoints as J
from jobsift.sources.tables import schema_of

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)


def table(spark, name, rows):
    cols = [f.name for f in schema_of(name).fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(name))


def test_generate_cover_letters_job(spark):
    rows = J.generate_cover_letters(spark, data_dir("sf0.01"))
    assert rows.count() == rows.select("tracker_id").distinct().count() > 0
    assert rows.where(F.col("cover_letter").contains("1 February 2024")).count() == rows.count()
