"""The whole pipeline over small tables. All texts are made up."""

import random

import pytest

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_other_columns(spark, tmp_path):
    rnd = random.Random(12)
    words = ["the", "of", "and", "to", "a", *("".join(rnd.choice("aeioubcdfg") for _ in range(6)) for _ in range(400))]
    prose = lambda: " ".join(rnd.choice(words[:5]) if rnd.random() < 0.4 else rnd.choice(words) for _ in range(150))
    texts = [prose() for _ in range(30)]
    texts += [texts[0], None, "", "123 456", "too short", texts[1] + " password: hunter2hunter2"]
    rows = [(i, text, "en", i) for i, text in enumerate(texts)] + [(None, prose(), None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "n_tokens"]
        left.append(docs.count())
    assert left[1] < left[0] and left[2] < left[1] and left[3] == left[2] - 2 and left[4] == left[3]
    assert not docs.where("text like '%hunter2hunter2%'").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_odd_and_empty_tables_run_through(spark, request, tmp_path, table):
    request.getfixturevalue(table).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
