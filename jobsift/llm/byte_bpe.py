"""Byte-level BPE through sentencepiece: the model is written straight from the rank file.

Each byte of the vocabulary stands for one printable character, a token's score is its negative
rank and nothing is normalised. sentencepiece merges the pair with the best score first, which is
the order of the ranks. Decoding maps the pieces back to their bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as pb

from jobsift.llm.chunks import ChunkMemo, read, text_rows, tokenizer_file

#: How texts are cut into pre-tokens before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where Latin-1 prints it, else from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the unknown piece comes last."""
    characters = byte_characters()
    model = pb.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-rank)
    model.pieces.add(piece="<unk>", type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids written in decimal, joined by spaces, and decodes them again."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        if sorted(self.ranks.values()) != list(range(len(self.ranks))):
            raise ValueError("the ranks of a vocabulary file must run from 0 without gaps")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.table = dict(enumerate(byte_characters()))
        self.tokens = {str(rank): token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.memo = ChunkMemo(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> list[str]:
        """The decimal ids of each chunk: whole pre-tokens by their rank, the others by merging."""
        parts = [[chunk] if chunk[1:].isalpha() and chunk[0] == " " else self.split(chunk) for chunk in chunks]
        tokens = [part.encode() for chunk in parts for part in chunk]
        merged = [token for token in tokens if token not in self.ranks]
        ids = iter(self.pieces.encode([m.decode("latin-1").translate(self.table) for m in merged], num_threads=1))
        ids = iter([str(self.ranks[t]) if t in self.ranks else " ".join(map(str, next(ids))) for t in tokens])
        return [" ".join(islice(ids, len(chunk))) for chunk in parts]

    def encode(self, texts: list[str]) -> list[str]:
        return [*map(" ".join, self.memo.encode(texts))]

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.split(" "))) if ids else b""


@cache
def loaded(path: str) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(path)


def encode_documents(documents: DataFrame, ranks_file: str, digests: bool = False) -> DataFrame:
    """Each document's ids: ``doc_id, n_tokens, ids array<int>, decoded binary``.

    With ``digests`` the last two are ``ids_sha256`` of the decimal ids joined by one space and
    ``decoded_sha256`` of the decoded bytes. A null text counts as empty: no ids, no bytes. Rows
    stay as they are, repeated ones too, and other columns aren't read.
    """
    if digests:
        columns = "ids_sha256 string, decoded_sha256 string"
    else:
        columns = "ids array<int>, decoded binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(ranks_file)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in text_rows(batches):
            counts, ids, decoded = [], [], []
            for encoded in bpe.encode([text or "" for text in batch.column(1).to_pylist()]):
                data = bpe.decode(encoded)
                counts.append(encoded.count(" ") + 1 if encoded else 0)
                ids.append(sha(encoded.encode()) if digests else [int(i) for i in encoded.split()])
                decoded.append(sha(data) if digests else data)
            kinds = (pa.string(), pa.string()) if digests else (pa.list_(pa.int32()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, kinds[0]), pa.array(decoded, kinds[1])],
                ["doc_id", "n_tokens", *(c.split()[0] for c in columns.split(", "))],
            )

    return documents.select(documents["doc_id"].cast("long"), documents["text"]).mapInArrow(
        encode, f"doc_id long, n_tokens long, {columns}")


def byte_bpe_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode every document, with digests that tell whether two tokenizers agree."""
    ranks_file = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    return encode_documents(read(spark, folder, "documents"), ranks_file, digests=True)
