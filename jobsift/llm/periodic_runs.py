"""Periodic runs of words: stretches in which a passage repeats at least three times in a row.

Words become numbers, and the numbers a grammar: turns of block compression (equal neighbours
become one symbol) and pair compression (two neighbours become one symbol) shorten the sequence
until each text is one symbol. Equal passages get equal symbols but near their ends, so how far two
places agree is found by climbing from symbol to larger symbol and back, without a suffix array.

A run of period p spans a place of every grid of step p. Places of the grid that hold the word
found p words further on are candidates, and the grammar extends each exactly to both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm.chunks import text_rows

#: A run has so many words and periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Texts are compressed together up to about so many words; a longer text is compressed alone.
WORDS_AT_ONCE = 1 << 17
#: Candidates extended at a time.
CANDIDATES = 1 << 18


class Grammar:
    """A run-length grammar of a sequence, built upwards level by level.

    ``symbols[0]`` is the sequence, in which every separator is a number that occurs once and is
    at least ``separators``. ``parents[n]`` leads from the places of level n to those of level
    n + 1, and ``firsts[n]`` back to the first place below (with one more entry for the end).
    """

    def __init__(self, sequence: np.ndarray, separators: int):
        self.symbols, self.parents, self.firsts, self.by_pairs = [sequence], [], [], []
        self.fresh = int(sequence.max(initial=0)) + 1  # the next new symbol
        self.inner = sequence < separators  # places that aren't separators
        texts = np.count_nonzero(~self.inner)
        for turn in count():
            if np.count_nonzero(self.inner) <= texts:
                break
            self.compress_blocks()
            self.compress_pairs(turn)

    def add(self, starts: np.ndarray, joined: np.ndarray, names: np.ndarray, by_pairs: bool) -> None:
        """Adds a level with a symbol for each start; ``joined`` marks those that get a new
        symbol, the same for equal ``names``."""
        below, first = self.symbols[-1], np.flatnonzero(starts)
        above = below[first]
        _, name = np.unique(names, return_inverse=True)
        above[joined] = self.fresh + name
        self.fresh += len(names)
        self.parents.append(np.cumsum(starts) - 1)
        self.firsts.append(np.append(first, len(below)))
        self.symbols.append(above)
        self.by_pairs.append(by_pairs)
        self.inner = self.inner[first]

    def compress_blocks(self) -> None:
        below = self.symbols[-1]
        starts = np.append(True, below[1:] != below[:-1])
        if starts.all():
            return
        first = np.flatnonzero(starts)
        length = np.diff(np.append(first, len(below)))
        joined = length > 1
        self.add(starts, joined, (below[first] << 32 | length)[joined], False)

    def compress_pairs(self, turn: int) -> None:
        """Joins each symbol of one half of the alphabet with a following one of the other half.

        Every turn draws the halves anew, so that any two neighbours are joined sooner or later.
        """
        below = self.symbols[-1]
        mixed = (below.astype(np.uint64) + np.uint64(turn << 40)) * np.uint64(0x9E3779B97F4A7C15)
        left = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
        opens = np.append(left[:-1] & ~left[1:] & self.inner[:-1] & self.inner[1:], False)
        if not opens.any():
            return
        starts = np.append(True, ~opens[:-1])
        first = np.flatnonzero(opens)
        self.add(starts, opens[starts], below[first] << 32 | below[first + 1], True)

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on, to the right (1) or left (-1).

        Up: while a symbol agrees, the rest of its parent is passed and the parents are compared.
        Down: below the symbols that differ, children that agree are passed.
        """
        start, a, b = a, a.copy(), b.copy()
        level = np.zeros(len(a), np.int64)
        climbing = np.arange(len(a))
        side = 0 if step > 0 else 1  # of a parent, where it is entered

        def entered(n: int, places: np.ndarray) -> np.ndarray:
            return self.firsts[n][places + side] - side

        for n, symbols in enumerate(self.symbols):
            climbing = climbing[symbols[a[climbing]] == symbols[b[climbing]]]
            if n == len(self.parents):
                while len(climbing):
                    a[climbing], b[climbing] = a[climbing] + step, b[climbing] + step
                    climbing = climbing[symbols[a[climbing]] == symbols[b[climbing]]]
            if not len(climbing):
                break
            of_a, of_b = self.parents[n][a[climbing]], self.parents[n][b[climbing]]
            left_a, left_b = (abs(self.firsts[n][of + 1 - side] - (1 - side) - x[climbing]) + 1 for of, x in ((of_a, a), (of_b, b)))
            inside = (a[climbing] != entered(n, of_a)) | (b[climbing] != entered(n, of_b))
            passed = np.where(inside, np.minimum(left_a, left_b), 0)
            a[climbing] += step * passed
            b[climbing] += step * passed
            ends = inside & (left_a != left_b)  # within one block only: the next symbols differ
            level[climbing] = np.where(ends, n, n + 1)
            climbing = climbing[~ends]
            a[climbing], b[climbing] = self.parents[n][a[climbing]], self.parents[n][b[climbing]]
        for n in range(len(self.parents) - 1, -1, -1):
            falling = np.flatnonzero(level > n)
            if not len(falling):
                continue
            of_a, of_b = a[falling], b[falling]
            x, y = entered(n, of_a), entered(n, of_b)
            agree = self.symbols[n][x] == self.symbols[n][y]
            width = 1 if self.by_pairs[n] else np.minimum(*(self.firsts[n][of + 1] - self.firsts[n][of] for of in (of_a, of_b)))
            a[falling], b[falling] = x + step * agree * width, y + step * agree * width
        return abs(a - start)


def candidates(sequence: np.ndarray, ends: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places, and the period after which the same word stands there again, in bounded numbers.

    In a run, words agree with those a period on over ``longest run - period`` places in a row, so a grid of that step meets each run.
    """
    places, periods, held = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        step = max(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        at = np.arange(0, len(sequence) - period, step)
        at = at[(sequence[at] == sequence[at + period]) & (at + period < ends[at])]
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held >= CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of every run of each text, a sequence of numbers from 0 on."""
    sizes = np.array([len(text) for text in texts])
    separators = 1 + max((int(text.max()) for text in texts if len(text)), default=0)
    sequence = np.concatenate([part for n, text in enumerate(texts) for part in ([separators + n], text)] + [[separators + len(texts)]]).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    ends = np.append(np.repeat(starts + sizes, sizes + 1), 0)
    grammar = Grammar(sequence, separators)
    found: dict[tuple[int, int], int] = {}
    # The last run found at each place: its multiples needn't be extended again.
    run_period, run_end = np.full(len(sequence), 2**62), np.zeros(len(sequence), np.int64)
    for at, period in candidates(sequence, ends, int(sizes.max(initial=0))):
        new = (period % run_period[at] != 0) | (at + period >= run_end[at])
        at, period = at[new], period[new]
        right = grammar.common(at, at + period, 1)
        left = grammar.common(at, at + period, -1) - 1
        length = left + right + period
        for start, size, own in zip(*(x[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)].tolist() for x in (at - left, length, period))):
            if found.get((start, size), own) >= own:  # a smaller period of the same stretch comes first
                found[start, size] = own
                run_period[start : start + size], run_end[start : start + size] = own, start + size
    own_runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, size), period in found.items():
        n = int(np.searchsorted(starts, start, "right")) - 1
        own_runs[n].append((start - int(starts[n]), size, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in own_runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(word for word, stays in zip(words, kept.tolist()) if stays)


def grouped(rows: list[list[bytes]]) -> Iterator[list[int]]:
    """Row numbers in groups of bounded size, texts of like length together."""
    group, held = [], 0
    for n in sorted(range(len(rows)), key=lambda n: len(rows[n])):
        if group and held + len(rows[n]) > WORDS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(n)
        held += len(rows[n])
    if group:
        yield group


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every row's whole text, and the text with each run cut to one period.

    Returns ``doc_id, n_runs``, then ``start, length, period, exponent_milli`` of the run with most
    periods (ties: the first, then the shortest period), ``runs`` (all as
    ``start,length,period`` lines) and ``collapsed`` (UTF-8). Words are parted by ASCII white space. A text that
    is null or has no words has no runs and collapses to nothing. Repeated rows stay, and columns
    other than ``doc_id`` and ``text`` aren't read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            rows = [(text or b"").split() for text in batch.column(1).to_pylist()]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in rows]
            for group in grouped(rows):
                known: dict[bytes, int] = defaultdict(count().__next__)
                numbers = [np.fromiter(map(known.__getitem__, rows[n]), np.int64, len(rows[n])) for n in group]
                for n, own in zip(group, runs_of(numbers)):
                    runs[n] = own
            best = [min(own, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3) for own in runs]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, runs), pa.int64()), *(pa.array(column, pa.int64()) for column in zip(*best)),
                pa.array([1000 * length // period if period else None for _, length, period in best], pa.int64()),
                pa.array(["".join("%d,%d,%d\n" % run for run in own) for own in runs], pa.string()),
                pa.array(map(without_repeats, rows, runs), pa.binary()),
            ], ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"])

    return documents.select(documents["doc_id"].cast("long"), documents["text"].cast("binary")).mapInArrow(
        find, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs string, collapsed binary")
