"""Periodic runs against a loop over all periods. All texts are made up."""

import random

import numpy as np

from jobsift.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rnd):
    words = []
    for _ in range(rnd.randint(0, 6)):
        passage = [rnd.randrange(rnd.choice([1, 2, 3, 50])) for _ in range(rnd.randint(1, 30))]
        words += passage * rnd.choice([1, 1, 2, 3, 5, 9]) + passage[: rnd.randrange(len(passage))]
    return words


def test_runs_equal_a_plain_loop():
    rnd = random.Random(4)
    texts = [made_up_words(rnd) for _ in range(600)] + [[], [0] * 23, [0] * 24, [0] * 5000, [0, 1] * 12, [*range(100)] * 3]
    for at in range(0, len(texts), 50):
        some = texts[at : at + 50]
        assert periodic_runs.runs_of([np.array(text, np.int64) for text in some]) == [*map(plain_runs, some)]


def test_common_stretches_equal_a_plain_comparison():
    rnd = random.Random(5)
    words = [rnd.randrange(2) if rnd.random() < 0.8 else 0 for _ in range(500)] * 2
    sequence = np.array([9, *words, 10], np.int64)
    grammar = periodic_runs.Grammar(sequence, 9)
    a, b = (np.array([rnd.randint(1, 1000) for _ in range(3000)]) for _ in "ab")
    a, b = a[a != b], b[a != b]
    for step in (1, -1):
        for x, y, n in zip(a.tolist(), b.tolist(), grammar.common(a, b, step).tolist()):
            assert all(sequence[x + step * i] == sequence[y + step * i] for i in range(n)) and sequence[x + step * n] != sequence[y + step * n]


def test_texts_lose_all_but_the_first_period(spark, odd_documents, no_documents):
    poem = " ".join(["so", "it", "goes"] * 9)
    texts = [f"well \n {poem} then", "a b " * 11, "a b " * 12, "é\tß\n" * 30 + "end", "na " * 200_000, None]
    rows = periodic_runs.periodic_runs(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [row.collapsed.decode() for row in rows] == ["well so it goes then", "a b " * 10 + "a b", "a b", "é ß end", "na", ""]
    assert rows[0].runs == "1,27,3\n" and tuple(rows[0][1:6]) == (1, 1, 27, 3, 9000)
    assert tuple(rows[1][1:6]) == (0, None, None, None, None)
    odd = periodic_runs.periodic_runs(odd_documents).collect()
    assert len(odd) == odd_documents.count() and not any(row.n_runs for row in odd)
    assert periodic_runs.periodic_runs(no_documents).count() == 0
