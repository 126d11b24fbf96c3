"""The writing jobs: reruns add nothing, and each phase sees the writes before it."""

import datetime as dt

from conftest import data_dir

AS_OF = dt.datetime(2024, 2, 1)


def test_side_tables_are_written(spark, monkeypatch):
    from jobsift.plans import entrypoints as J

    stores = []
    real = J._store

    def remember(spark_, folder, kind):
        s = real(spark_, folder, kind)
        stores.append(s)
        return s

    monkeypatch.setattr(J, "_store", remember)
    lines = J.tailor_resume(spark, data_dir())
    store = stores[-1]
    keyed = {name: store.read(name) for name in ["resume_archetypes", "resume_gaps", "resume_keywords"]}
    apps = keyed["resume_archetypes"].count()
    assert apps > 0 and all(df.select("tracker_id").distinct().count() == df.count() == apps for df in keyed.values())
    assert lines.select("tracker_id").distinct().count() == apps
    J.read_feed_pages(spark, data_dir())
    quarantine = stores[-1].read("feed_quarantine")
    assert quarantine.count() == quarantine.select("page_id").distinct().count()
