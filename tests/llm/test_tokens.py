"""Tokenizing operators against the libraries whose results they have to give."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import byte_bpe, packing, token_counts
from jobsift.llm.chunks import tokenizer_file

RANKS, JSON, PIECES = (tokenizer_file(n) for n in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = st.lists(st.text(alphabet="ab eE\n\t\r 　é'stlv1٣½日本🙂́.!\x1c\x85\0▁<", max_size=15), max_size=8)


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_bpe_ids_equal_tiktoken_and_decode_to_the_text(reference, texts):
    bpe = byte_bpe.loaded(RANKS)
    encoded = bpe.encode(texts)
    assert encoded == [" ".join(map(str, reference.encode_ordinary(t))) for t in texts]
    assert [bpe.decode(ids) for ids in encoded] == [t.encode() for t in texts]


@pytest.fixture(scope="module")
def unigram():
    scores = token_counts.unigram_scores(PIECES)
    return sentencepiece.SentencePieceProcessor(model_proto=token_counts.unigram_model(scores))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_counts_equal_the_sentencepiece_unigram_model(unigram, texts):
    assert token_counts.loaded(PIECES).count(texts) == [len(unigram.encode(t)) for t in texts]


def test_a_full_memo_changes_nothing(reference):
    bpe = byte_bpe.ByteBpe(RANKS)
    bpe.memo.limit = 3
    texts = ["one two three four five", "five four one", "six seven"]
    for text in texts:
        assert bpe.encode([text]) == [" ".join(map(str, reference.encode_ordinary(text)))]
        assert len(bpe.memo.known) <= 5


def test_encoded_rows(odd_documents, no_documents, reference):
    rows = byte_bpe.encode_documents(odd_documents, RANKS).collect()
    digests = byte_bpe.encode_documents(odd_documents, RANKS, digests=True).collect()
    assert len(rows) == odd_documents.count()
    for row, digest, given in zip(rows, digests, odd_documents.collect()):
        assert (row.doc_id, row.ids, bytes(row.decoded)) == (
            given.doc_id, reference.encode_ordinary(given.text or ""), (given.text or "").encode())
        assert digest.n_tokens == row.n_tokens == len(row.ids)
        assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.decoded).hexdigest()
    assert byte_bpe.encode_documents(no_documents, RANKS).count() == 0


def test_counted_rows(odd_documents, no_documents):
    rows = token_counts.count_tokens(odd_documents, PIECES).collect()
    assert [r.n_chars for r in rows] == [len(r.text or "") for r in odd_documents.collect()]
    assert all((r.n_tokens == 0) == (r.n_chars == 0) for r in rows)
    assert token_counts.count_tokens(no_documents, PIECES).count() == 0


def assert_packed(rows, documents):
    """Each id of every document lies in one piece, and sequences are gapless and nearly full."""
    tokenizer = tokenizers.Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    wanted = sorted((d.doc_id or -1, tuple([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0])) for d in documents)
    sequences, parts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        parts[r.doc_id or -1, r.doc_tokens].append((r.start, r.length, r.ids_crc32))
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) <= pieces[0].context and len({p.context for p in pieces}) == 1
    copies = defaultdict(list)
    for doc_id, ids in wanted:
        copies[doc_id, len(ids)].append(ids)
    assert copies.keys() == parts.keys()
    for key, pieces in parts.items():
        ids = np.array(copies[key][0], "<u4")
        assert sum(length for _, length, _ in pieces) == len(ids) * len(copies[key])
        assert all(zlib.crc32(ids[start : start + length].tobytes()) == crc for start, length, crc in pieces)


def test_packing_odd_documents(odd_documents, no_documents):
    assert_packed(packing.pack_documents(odd_documents, JSON).collect(), odd_documents.select("doc_id", "text").collect())
    assert packing.pack_documents(no_documents, JSON).count() == 0


def test_packing_fills_every_window_but_one_of_each_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL", 50)
    lengths = [n * 37 % 2600 for n in range(400)]
    documents = spark.createDataFrame([(i, "a b c " * (n // 3)) for i, n in enumerate(lengths)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(documents, JSON).collect()
    assert_packed(rows, documents.collect())
    held = defaultdict(int)
    for r in rows:
        held[r.sequence_id, r.context] += r.length
    assert sum(context != n for (_, context), n in held.items()) <= 1
    steps = defaultdict(int)
    for r in rows:
        steps[r.step_id] += r.length
    assert max(steps.values()) <= packing.STEP_TOKENS


def packed_ids(texts):
    return [np.frombuffer(b"".join(ids), "<u4").tolist() for ids in packing.encoder(JSON).encode(texts)]


def test_special_tokens_in_a_text_are_text(reference):
    text = "end <|endoftext|> end"
    assert packed_ids([text]) == [reference.encode(text, disallowed_special=())]
    assert os.path.exists(JSON) and 50256 not in packed_ids([text])[0]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_packed_ids_equal_the_tokenizers_library(texts):
    tokenizer = tokenizers.Tokenizer.from_file(JSON)
    assert packed_ids(texts) == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_packing_long_runs_of_white_space(spark):
    texts = ["a" + c * 1_200_000 + "b" for c in " \n"]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert_packed(packing.pack_documents(documents, JSON).collect(), documents.collect())
