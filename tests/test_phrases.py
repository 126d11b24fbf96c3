"""New phrases of genuine postings, against a plain loop over the same postings."""

import math
import re
from collections import Counter

import pytest

from jobsift.operators import phrases as PH
from jobsift.operators import postings as P
from jobsift.operators import roles as R
from jobsift.functions.lexicon import Lexicon
from jobsift.sources.tables import read_table, schema_of

from conftest import data_dir


def spoken(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def runs(words):
    return {tuple(words[at : at + n]) for n in (1, 2, 3) for at in range(len(words) - n + 1)}


def test_phrases_equal_a_plain_loop(spark):
    bronze, lexicon = (read_table(spark, data_dir(), name) for name in ("bronze_postings", "lexicon"))
    genuine = {r.bronze_id: r.is_genuine_de_role for r in R.classify_roles(P.normalize_postings(bronze), Lexicon.from_table(lexicon)).collect()}
    keys = {r.bronze_id: r.dedup_hash for r in P.dedup_keys(bronze).collect()}
    texts = {r.bronze_id: r for r in P.normalize_postings(bronze).collect()}
    first = {}
    for r in sorted(bronze.select("id", "ingested_at").collect(), key=lambda r: (r.ingested_at is None, r.ingested_at or 0, r.id)):
        first.setdefault(keys[r.id], r.id)
    counts, totals = {True: Counter(), False: Counter()}, Counter(genuine[i] for i in first.values())
    for i in first.values():
        counts[genuine[i]].update(runs(spoken(texts[i].title)) | runs(spoken(texts[i].description_clean)))
    terms = [tuple(spoken(r.term)) for r in lexicon.collect() if spoken(r.term)]
    within, whole = set().union(*map(runs, terms)), set(terms)
    want = []
    for phrase in counts[True]:
        g, o, all_g, all_o = counts[True][phrase], counts[False][phrase], totals[True], totals[False]
        if g * all_o > o * all_g and phrase not in within and not runs(phrase) & whole:
            cells = [(g, g + o, all_g), (o, g + o, all_o), (all_g - g, all_g + all_o - g - o, all_g), (all_o - o, all_g + all_o - g - o, all_o)]
            want.append((-2 * sum(c * math.log(c * (all_g + all_o) / (row * col)) for c, row, col in cells if c), " ".join(phrase), g, o))
    want = sorted((round(score, 9), *rest) for score, *rest in want)[:100]
    got = PH.find_new_role_terms(bronze, lexicon).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [*range(1, len(want) + 1)]
    assert [(r.phrase, r.genuine, r.other) for r in got] == [tuple(w[1:]) for w in want]
    assert [r.score for r in got] == pytest.approx([-w[0] for w in want])


def test_no_phrases_without_both_kinds(spark):
    empty = spark.createDataFrame([], schema_of("bronze_postings"))
    assert PH.find_new_role_terms(empty, read_table(spark, data_dir(), "lexicon")).count() == 0
