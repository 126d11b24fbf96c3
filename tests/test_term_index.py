"""Large vocabularies: the index, long rule lists and the compiled scan against a plain loop. Terms are made up."""

import random

import regex
from pyspark.sql import functions as F

from conftest import data_dir
from jobsift import DEFAULT_AS_OF
from jobsift.functions import lexicon as X
from jobsift.operators import postings as P
from jobsift.operators import scoring as S
from jobsift.operators import skills as K
from jobsift.sources.tables import read_table


def plain_terms(text, terms):
    alone = lambda term: regex.search(rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(term)}(?![\p{{L}}\p{{N}}_])", text)
    return sorted(t for t in terms if (t in text if len(t) > K.SHORT_TERM_LEN else alone(t)))


def test_fifty_thousand_terms_equal_a_plain_loop(spark):
    rnd = random.Random(3)
    word = lambda n: "".join(rnd.choice("abcdeé+#_ ") for _ in range(n)).strip() or "c#"
    terms = {word(rnd.randint(1, 11)) for _ in range(80_000)} | {"c++", "go", "a.b", "(x"}
    assert len(terms) > 50_000
    texts = [word(rnd.randint(1, 400)) for _ in range(40)] + ["", "c++", "go!", "go_", "(x a.b", "go!"]
    frame = spark.createDataFrame([*enumerate([*texts, None])], "id int, text string")
    table = spark.createDataFrame([(t,) for t in [*terms, None, "", "go"]], "term string")
    got = {r.id: r.found for r in K.with_found_terms(frame, table, F.col("text"), "found").collect()}
    assert got == {**{i: plain_terms(text, terms) for i, text in enumerate(texts)}, len(texts): []}


def test_scores_are_equal_however_terms_are_found(spark, monkeypatch):
    folder = data_dir("sf0.001")
    read = lambda name: read_table(spark, folder, name)
    cols = ["bronze_id", "profile_id", "role_score", "overall_score", "matched_skills", "missing_skills", "stack_freshness"]
    score = lambda: sorted(map(tuple, S.score_pairs(
        P.parsed_postings(read("bronze_postings")), read("profiles"), S.Rules.build(read("lexicon"), read("profile_skills")), DEFAULT_AS_OF
    ).select(*[F.col(c).cast("string") for c in cols]).collect()))
    compiled = score()
    monkeypatch.setattr(K, "MAX_COMPILED_TERMS", 3)
    monkeypatch.setattr(X, "LONG_LIST", 2)
    assert score() == compiled
