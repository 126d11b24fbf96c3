"""Column expressions for cleaning and normalising posting text.

All are built-in Spark expressions, so they run inside whole-stage code generation.
Whitespace classes follow Python's notion of whitespace: Unicode white space (no-break space
included) plus the four ASCII information separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode whitespace, as Python's ``str.split()`` and ``\s`` understand it.
WS = r"[\s\x{1c}-\x{1f}]"
#: A character that makes a neighbouring match part of a longer word.
WORD_CHAR = r"[\p{L}\p{N}_]"

#: Company and title suffixes removed from duplicate keys, in the order they are removed.
DEDUP_SUFFIXES = ["contract", "permanent", "perm", "ltd", "limited", "plc", "inc", "llc", "uk", "remote"]


def ts_ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock datetime, whatever the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def s(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nz(col) -> Column:
    """NULL text as the empty string."""
    return F.coalesce(s(col), F.lit(""))


def strip_ws(col) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.regexp_replace(s(col), rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(col) -> Column:
    return F.regexp_replace(s(col), rf"(?U){WS}+", " ")


def clean_description(col) -> Column:
    """Tags become a space, whitespace runs one space, ends trimmed; NULL becomes ''.

    Entities and the text inside script tags are left as they are.
    """
    no_tags = F.regexp_replace(nz(col), r"<[^>]*>", " ")
    return F.trim(collapse_ws(no_tags))


def parse_posted_date(col) -> Column:
    """Posting date from feed text.

    Text containing ``T`` is an ISO timestamp and keeps the date as written (an offset does
    not move it); text containing ``/`` is day/month/year with one- or two-digit parts;
    anything else is year-month-day. Invalid or missing text gives NULL.
    """
    c = s(col)
    iso = F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"),
        F.try_to_date(F.substring_index(c, "T", 1), "yyyy-MM-dd"),
    )
    dmy = F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "d/M/yyyy"))
    ymd = F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(c, "yyyy-M-d"))
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(c.contains("T"), iso)
        .when(c.contains("/"), dmy)
        .otherwise(ymd)
    )


#: Decimal numbers; a cast alone would also take type suffixes and hexadecimal forms.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(col: str) -> Column:
    """The number that a text writes in decimal, or NULL."""
    return F.when(F.rlike(F.col(col).cast("string"), F.lit(NUMBER)), F.col(col).try_cast("double"))


def salary_int(col: str, zero_is_null: bool) -> Column:
    """A salary truncated toward zero; text that is not a number gives NULL."""
    v = number(col).try_cast("int")
    return F.nullif(v, F.lit(0)) if zero_is_null else v


def dedup_norm(col) -> Column:
    """Normalise a title or company for duplicate detection.

    Lower-case; keep only a-z, 0-9 and whitespace; collapse whitespace and trim; remove every
    ``' ' + suffix`` for the suffixes in :data:`DEDUP_SUFFIXES`, in that order and anywhere in
    the text; trim again.
    """
    x = F.lower(nz(col))
    x = F.regexp_replace(x, rf"(?U)[^a-z0-9\s\x{{1c}}-\x{{1f}}]", "")
    x = F.trim(collapse_ws(x))
    for suffix in DEDUP_SUFFIXES:
        x = F.replace(x, F.lit(" " + suffix), F.lit(""))
    return F.trim(x)


def dedup_hash(title_key: Column, company_key: Column) -> Column:
    """SHA-256 of ``title_key|company_key``.

    Declared non-nullable (the hash of a non-null text is never NULL), so joins on it infer
    no NULL filter that the optimizer could push down into the scan, ahead of the work
    that spreads rows over the cluster.
    """
    return F.coalesce(F.sha2(F.concat(title_key, F.lit("|"), company_key), 256), F.lit(""))


def whole_word_pattern(term: str, case_insensitive: bool = False) -> str:
    """A Java regex matching ``term`` not touching a letter, digit or underscore."""
    flags = "(?iu)" if case_insensitive else ""
    return rf"{flags}(?<!{WORD_CHAR})\Q{term}\E(?!{WORD_CHAR})"


def balanced_sum(cols: list[Column]) -> Column:
    """Sum many integer columns as a balanced tree, keeping the expression shallow."""
    if not cols:
        return F.lit(0)
    while len(cols) > 1:
        nxt = [cols[i] + cols[i + 1] for i in range(0, len(cols) - 1, 2)]
        if len(cols) % 2:
            nxt.append(cols[-1])
        cols = nxt
    return cols[0]


def clamp(col: Column, lo: int = 0, hi: int = 100) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def first_chars(col, n: int) -> Column:
    return F.substring(nz(col), 1, n)
