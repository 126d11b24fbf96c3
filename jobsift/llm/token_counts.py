"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character. Dynamic
programming over the characters carries the best score so far and the number of pieces that
reach it. On equal scores the piece that starts first wins, as in sentencepiece; a character
that no piece covers alone costs the lowest score less 10 and counts as its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as pb

from jobsift.llm.chunks import ChunkMemo, read, text_rows, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def unigram_scores(vocabulary_file: str) -> dict[str, float]:
    """A score for each written piece of a vocabulary that is listed by falling frequency.

    The score is the piece's log2 probability under Zipf's law, in steps of an eighth: sums of
    such numbers are exact in single precision, so ties are the same wherever they are added up.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    pieces = [
        model.id_to_piece(i) for i in range(model.vocab_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    return {piece: -round(8 * math.log2(rank + 2)) / 8 for rank, piece in enumerate(pieces)}


def unigram_model(scores: dict[str, float]) -> bytes:
    """The same vocabulary as a serialised sentencepiece unigram model with byte fallback."""
    kinds = pb.ModelProto.SentencePiece
    model = pb.ModelProto()
    model.pieces.add(piece="<unk>", type=kinds.UNKNOWN)
    for b in range(256):
        model.pieces.add(piece=f"<0x{b:02X}>", type=kinds.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    return model.SerializeToString()


class TokenCounter:
    def __init__(self, scores: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        # A piece that joins a separator to the word before it forbids counting word by word.
        self.by_word = not any(s in piece.lstrip(s) for piece in scores for s in (SPACE, "\n"))
        self.memo = ChunkMemo(self.count_chunks, leading_space=True)

    def count_chunks(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk on the best path over all of them.

        No piece reaches from one chunk into the next, so one pass serves them all.
        """
        text = "".join(chunks).replace(" ", SPACE)
        matches = self.matches.iter(text)
        last, match = next(matches, (-1, None))
        best, pieces = [0.0], [0]
        for end, character in enumerate(text):
            top, count, alone = -math.inf, 0, False
            while last == end:  # longest first: the automaton follows its suffix links
                length, score = match
                alone = length == 1
                if best[-length] + score > top:
                    top, count = best[-length] + score, pieces[-length] + 1
                last, match = next(matches, (-1, None))
            if not alone and best[-1] + self.unknown > top:
                top, count = best[-1] + self.unknown, pieces[-1] + len(character.encode())
            best.append(top)
            pieces.append(count)
        ends = [pieces[end] for end in accumulate(map(len, chunks))]
        return [end - start for start, end in zip([0, *ends], ends)]

    def count(self, texts: list[str]) -> list[int]:
        texts = [text.replace(SPACE, " ") for text in texts]  # the tokenizer doesn't tell them apart
        if self.by_word:
            return [*map(sum, self.memo.encode(texts))]
        return [self.count_chunks([" " + text])[0] if text else 0 for text in texts]


@cache
def loaded(vocabulary_file: str) -> TokenCounter:
    """One automaton per Python worker."""
    return TokenCounter(unigram_scores(vocabulary_file))


def count_tokens(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_chars, n_tokens`` of every document's whole text.

    A null or empty text has no characters and no tokens. Rows stay as they are, repeated ones
    too, and other columns aren't read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(vocabulary_file)
        for batch in text_rows(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([*map(len, texts)], pa.int64()), pa.array(counter.count(texts), pa.int64())],
                ["doc_id", "n_chars", "n_tokens"],
            )

    return documents.select(documents["doc_id"].cast("long"), documents["text"]).mapInArrow(
        count, "doc_id long, n_chars long, n_tokens long")


def unigram_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """How many unigram tokens each document takes, to plan token budgets before encoding."""
    return count_tokens(read(spark, folder, "documents"), vocabulary_file or tokenizer_file("piece_bpe_32k.model"))
