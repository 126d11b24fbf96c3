"""Repeated passages against a plain search for every string. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from jobsift.llm import passage_dedup


def plain_removal(texts):
    """texts: by id, in order."""
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            string = text[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        found[doc_id] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return found


def made_up_texts(rnd):
    letters = lambda n: "".join(rnd.choice("abcé \n🙂") for _ in range(n))
    passages = [letters(rnd.choice([30, 70, 99, 100, 101, 300])) for _ in range(12)] + ["ab" * 90, "x" * 130]
    return ["".join(rnd.choice([letters(rnd.randrange(60)), rnd.choice(passages)]) for _ in range(rnd.randrange(9))) for _ in range(150)]


def test_removed_bytes_equal_a_plain_search(spark, monkeypatch):
    rnd = random.Random(9)
    texts = made_up_texts(rnd) + ["", "z" * 1000, None]
    ids = rnd.sample(range(10**6), len(texts))
    rows = [*zip(ids, texts)]
    frame = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(5)
    want = plain_removal({doc_id: (text or "").encode() for doc_id, text in rows})
    for crowd in (passage_dedup.CROWD, 3):
        monkeypatch.setattr(passage_dedup, "CROWD", crowd)
        got = passage_dedup.without_repeated_passages(frame).collect()
        assert len(got) == len(rows) + 3
        assert {row.doc_id: (*row[1:4], bytes(row.kept)) for row in got} == want


def test_merged_shards_equal_a_plain_search(monkeypatch):
    rnd = random.Random(10)
    texts = [text for text in (t.encode()[:400] for t in made_up_texts(rnd)) if len(text) >= 100]
    count = sum(len(text) - 99 for text in texts)
    places = np.array(rnd.sample(range(10 * count), count))
    strings = [text[at : at + 100] for text in texts for at in range(len(text) - 99)]
    least = {}
    for string, place in zip(strings, places.tolist()):
        least[string] = min(place, least.get(string, place))
    want = [place > least[string] for string, place in zip(strings, places.tolist())]
    for size in (1 << 18, 5000, 700):
        monkeypatch.setattr(passage_dedup, "SHARD", size)
        assert passage_dedup.repeated_strings(texts, places).tolist() == want


def test_long_texts_are_cut_into_pieces(monkeypatch):
    monkeypatch.setattr(passage_dedup, "PIECE", 500)
    text = bytes(random.Random(11).choices(b"abcdefgh", k=3210))
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([text], pa.binary())], ["doc_id", "text"])
    rows = [row for out in passage_dedup.anchored_stretches([batch]) for row in out.to_pylist()]
    assert sorted(at for row in rows for at in range(row["start"], row["start"] + row["windows"])) == [*range(3111)]


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    rows = passage_dedup.without_repeated_passages(odd_documents).collect()
    assert len(rows) == odd_documents.count() and {row.n_removed for row in rows if row.n_bytes == 5000} == {4999}
    assert passage_dedup.without_repeated_passages(no_documents).count() == 0
