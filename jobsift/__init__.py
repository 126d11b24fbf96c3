"""jobsift: job-posting ingestion, scoring, digests and application tracking on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions under :mod:`jobsift.operators`;
jobs that read tables from a folder and write results live under :mod:`jobsift.plans`
and :mod:`jobsift.streaming`.
"""

from datetime import datetime

#: Reference instant used when a caller gives no ``as_of``: the end of the sample period.
DEFAULT_AS_OF = datetime(2024, 2, 1, 0, 0, 0)
