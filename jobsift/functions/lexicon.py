"""Scoring rules held in the ``lexicon`` table, compiled to Spark expressions.

The lexicon is a small, fixed rules table (term lists with optional weights and alias
targets). It is read once per job and turned into literal expressions, so the postings are
scanned once with flat, code-generated tests instead of being joined to the terms. Long lists
become one test that runs over a literal array, so that the expression doesn't grow with them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.term_index import stands_in
from jobsift.functions.text import balanced_sum, whole_word_pattern


def _word_only(term: str) -> bool:
    """True for a term made only of letters, digits and underscores."""
    return term.replace("_", "a").isalnum()

#: Lists with more terms are tested in a loop over an array.
LONG_LIST = 1_000


@dataclass
class Lexicon:
    """Term lists by name. Weighted lists keep one ``(term, weight)`` per lexicon row."""

    terms: dict[str, list[str]] = field(default_factory=dict)
    weighted: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    aliases: list[tuple[str, str]] = field(default_factory=list)  # (canonical, alias term)

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        rows = lexicon.select("list_name", "term", "weight", "canonical").collect()
        def order(r):
            weight = r.weight if r.weight is not None else -(10**9)
            return (r.list_name or "", r.term or "", weight, r.canonical or "")

        rows = sorted(rows, key=order)
        lex = cls()
        for r in rows:
            if r.list_name is None or r.term is None:
                continue
            lex.terms.setdefault(r.list_name, [])
            if r.term not in lex.terms[r.list_name]:
                lex.terms[r.list_name].append(r.term)
            if r.weight is not None:
                lex.weighted.setdefault(r.list_name, []).append((r.term, int(r.weight)))
            if r.list_name == "skill_alias" and r.canonical is not None:
                lex.aliases.append((r.canonical, r.term.lower()))
        return lex

    def get(self, name: str) -> list[str]:
        return list(self.terms.get(name, []))

    def rows(self, name: str) -> list[tuple[str, int]]:
        return list(self.weighted.get(name, []))


def any_found(text: Column, terms: list[str]) -> Column:
    """True when any term is a substring of ``text``."""
    if not terms:
        return F.lit(False)
    if len(terms) > LONG_LIST:
        return F.exists(F.lit(terms), lambda term: F.contains(text, term))
    cond = None
    for t in terms:
        c = text.contains(t)
        cond = c if cond is None else (cond | c)
    return cond


def count_found(text: Column, terms: list[str]) -> Column:
    """Number of terms (one per entry) that occur in ``text``."""
    if len(terms) > LONG_LIST:
        return F.size(F.filter(F.lit(terms), lambda term: F.contains(text, term)))
    return balanced_sum([F.when(text.contains(t), F.lit(1)).otherwise(F.lit(0)) for t in terms])


def weight_found(text: Column, rows: list[tuple[str, int]]) -> Column:
    """Sum of the weights of the rows whose term occurs in ``text``."""
    if len(rows) > LONG_LIST:
        terms, weights = (F.lit([*column]) for column in zip(*rows))
        return F.aggregate(F.arrays_zip(terms.alias("term"), weights.alias("weight")), F.lit(0), lambda held, row: (
            held + F.when(F.contains(text, row["term"]), row["weight"]).otherwise(0)))
    return balanced_sum([F.when(text.contains(t), F.lit(w)).otherwise(F.lit(0)) for t, w in rows])


def found_terms(text: Column, terms: list[str], whole_word_max_len: int = 0) -> Column:
    """Array of the distinct terms found in ``text``.

    Terms up to ``whole_word_max_len`` characters must stand as whole words; longer ones
    match as substrings. Whole-word terms made only of word characters are looked up among
    the text's words (one split of the text, one set intersection) rather than with one
    regular-expression pass per term.
    """
    if not terms:
        return F.array().cast("array<string>")
    if len(terms) > LONG_LIST:
        return F.filter(F.lit(terms), lambda term: F.coalesce(stands_in(text, term, whole_word_max_len), F.lit(False)))
    short_words = [t for t in terms if len(t) <= whole_word_max_len and _word_only(t)]
    hits = []
    for t in terms:
        if t in short_words:
            continue
        if len(t) <= whole_word_max_len:
            cond = text.rlike(whole_word_pattern(t))
        else:
            cond = text.contains(t)
        hits.append(F.when(cond, F.lit(t)))
    parts = []
    if hits:
        parts.append(F.array_compact(F.array(*hits)))
    if short_words:
        words = F.split(text, r"[^\p{L}\p{N}_]+", -1)
        parts.append(F.array_intersect(words, F.array(*[F.lit(t) for t in short_words])))
    return parts[0] if len(parts) == 1 else F.array_distinct(F.concat(*parts))
