"""Secret scan through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query: the sets of trigrams of which a
matching text must hold one. The index lists the documents that hold each of these trigrams;
intersecting its postings leaves a few candidates, which alone are searched with the expression.
A rule without mandatory trigrams is searched for in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.chunks import read

#: A text must hold every trigram of one of these sets.
Query = frozenset[frozenset[str]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long its last group has to be."""

    kind: str
    pattern: str
    value_length: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url_login", r"[a-z]+://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + MORE_RULES
REDACTED = "[secret]"
SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:int>>"


def written_forms(pattern: str) -> list[list[str]]:
    """The literal pieces, in lower case, that a match holds: one list for each way to match.

    Groups with alternatives and optional characters give a form each; whatever else can vary
    (classes, repeats, dots) only parts two pieces.
    """
    tokens = re.findall(r"\(\?i:[^()]*\)|\([^()]*\)[*+?]?|\[[^\]]*\](?:[*+?]|\{[^}]*\})?|\\x..[*+?]?|\\?.[*+?]?", pattern)
    ways: list[list[str]] = []
    for token in tokens:
        if token[:2] == "(?":
            ways.append([form for word in token[4:-1].split("|") for form in spelled(word)])
        elif token[0] in "([" or token[-1] in "*+?" and len(token) > 1 or token == ".":
            ways.append(["\0"])
        elif token[:2] == "\\x":
            ways.append([chr(int(token[2:], 16))])
        else:
            ways.append([token[-1]])
    return ["".join(way).lower().split("\0") for way in product(*ways)]


def spelled(word: str) -> list[str]:
    """The spellings of a word in which ``x?`` marks a character that may be missing."""
    parts = re.findall(r".\??", word)
    return ["".join(way) for way in product(*([part[0], ""] if part[1:] else [part] for part in parts))]


def trigram_query(pattern: str) -> Query:
    """What a text must hold to match; empty if some match has no trigram."""
    ways = frozenset(
        frozenset(piece[i : i + 3] for piece in pieces for i in range(len(piece) - 2)) for pieces in written_forms(pattern))
    return ways if all(ways) else frozenset()


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the trigrams that queries ask for, case aside."""
    text = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]+", " "))  # trigrams are ASCII, where lower() is fast
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return documents.select("doc_id", text.alias("text")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` with the ``kinds`` whose query the document's postings fulfil."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # at most as many as are asked for
    kinds = []
    for rule in rules:
        ways = [F.size(F.array_except(F.lit(sorted(way)), "held")) == 0 for way in sorted(trigram_query(rule.pattern), key=sorted)]
        if ways:
            fulfilled = ways[0]
            for way in ways[1:]:
                fulfilled |= way
            kinds.append(F.when(fulfilled, F.lit(rule.kind)))
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that don't overlap, as ``start, order, end, kind`` in code points."""
    groups = re.compile(rule.pattern).groups
    whole = F.lit(f"(?s)\\G(.*?)({rule.pattern})")  # \\G: go on where the last match ended, or stop
    found = F.arrays_zip(
        F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(text, whole, F.lit(2)).alias("match"),
        F.regexp_extract_all(text, whole, F.lit(2 + groups)).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                        F.length(part["value"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate(found, start, add, lambda done: done["spans"])
    return F.filter(spans, lambda span: span["value"] >= rule.value_length)


def with_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` (the document as it came) and ``spans``, its secrets by start and then rule.

    A null text counts as empty. Documents that share an id share their candidates' kinds, which
    only means that more texts are searched; a document without an id is searched for every rule.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({trigram for query in queries.values() for way in query for trigram in way})
    found = candidates(trigram_index(documents.select("doc_id", "text").where("doc_id is not null"), trigrams), rules)
    joined = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(
        found, F.col("id") == F.col("doc_id"), "left").select("row", "kinds")
    text = F.coalesce("row.text", F.lit(""))
    no_spans = F.array().cast(SPANS)
    spans = []
    for order, rule in enumerate(rules):
        if queries[rule.kind]:
            look = F.coalesce(F.array_contains("kinds", rule.kind), F.col("row.doc_id").isNull())
        else:
            look = F.lit(True)
        spans.append(F.when(look & F.rlike(text, F.lit(rule.pattern)), rule_spans(text, rule, order)).otherwise(no_spans))
    return joined.select("row", F.sort_array(F.flatten(F.array(*spans))).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Each document's secrets: counts of the base kinds, a digest of their places, and all places."""
    found = with_spans(documents.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("row.doc_id").cast("long").alias("doc_id"), *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same documents with every secret replaced; overlapping ones by a single mark.

    ``n_chars``, if there is such a column, follows the new text.
    """
    text = F.col("row.text")

    def cut(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["text"], between, F.lit(REDACTED))).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    rows = with_spans(documents).select("row", F.when(F.size("spans") > 0, clean).alias("clean"))
    changed = {"text": F.coalesce("clean", text), "n_chars": F.coalesce(F.length("clean"), "row.n_chars")}
    return rows.select(*(changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in documents.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in the documents, with their places."""
    return scan_secrets(read(spark, folder, "documents"))
