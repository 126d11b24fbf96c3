"""Skill index per profile and skill matching of postings against it.

The index resolves clashes in listed order: ``tools`` rows first and last write wins, then
``technical_skills`` rows, which only fill gaps. Whether a row's aliases count depends on the
rows before it, so each profile's (short) skill list is folded in order with ``aggregate``.

Matching scans each posting once for the union of all profiles' terms plus the general
vocabulary; the per-profile score is then computed from that short found-terms array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.lexicon import Lexicon, found_terms
from jobsift.functions.term_index import stands_in, with_indexed_terms
from jobsift.functions.text import balanced_sum, nz

#: Weight of a skill by level, in tenths; any other level (or none) weighs 3.
LEVEL_TENTHS = {"expert": 10, "proficient": 7, "familiar": 4}
OTHER_LEVEL_TENTHS = 3
#: Terms up to this many characters must match as whole words.
SHORT_TERM_LEN = 3
#: So many terms at most are compiled into one scan expression; more are found through an index.
MAX_COMPILED_TERMS = 1_000
#: Compiled terms are numbered, and sets of them are kept as bits of whole numbers, so many in each.
BITS = 62
#: The weights that a term can have, in tenths.
WEIGHTS = sorted({*LEVEL_TENTHS.values(), OTHER_LEVEL_TENTHS})

_ENTRY = "struct<term:string,skill:string,level:string>"


def _tenths(level: Column) -> Column:
    expr = F.lit(OTHER_LEVEL_TENTHS)
    for name, w in LEVEL_TENTHS.items():
        expr = F.when(level == F.lit(name), F.lit(w)).otherwise(expr)
    return expr


def build_skill_index(profile_skills: DataFrame, lex: Lexicon) -> DataFrame:
    """One row per profile and indexed term: profile_id, term, skill, level, weight."""
    spark = profile_skills.sparkSession
    skills = profile_skills.dropDuplicates(["profile_id", "seq"]).where(
        F.col("section").isin("tools", "technical_skills")
    )
    alias_rows = [(c, a) for c, a in lex.aliases]
    aliases = spark.createDataFrame(alias_rows, "canonical string, alias string") if alias_rows else \
        spark.createDataFrame([], "canonical string, alias string")
    alias_lists = aliases.groupBy("canonical").agg(F.array_sort(F.collect_set("alias")).alias("aliases"))
    rows = skills.join(F.broadcast(alias_lists), skills.skill == alias_lists.canonical, "left")
    own = F.lower(F.trim(F.col("skill")))

    def entry(term: Column) -> Column:
        return F.struct(term.alias("term"), F.col("skill").alias("skill"), F.col("level").alias("level"))

    rows = rows.select(
        "profile_id",
        F.struct(
            F.when(F.col("section") == "tools", 0).otherwise(1).alias("pass"),
            F.col("seq").alias("seq"),
            own.alias("own"),
            F.array_distinct(F.concat(
                F.array(entry(own)),
                F.transform(F.coalesce(F.col("aliases"), F.array().cast("array<string>")), lambda a: entry(a)),
            )).alias("entries"),
        ).alias("r"),
    )
    fold = f"""
      aggregate(array_sort(rows), cast(array() as array<{_ENTRY}>), (acc, r) ->
        case
          when r.pass = 0 then concat(
            filter(acc, e -> not exists(r.entries, n -> n.term = e.term)), r.entries)
          when exists(acc, e -> e.term = r.own) then acc
          else concat(acc, filter(r.entries, n -> not exists(acc, e -> e.term = n.term)))
        end)
    """
    folded = rows.groupBy("profile_id").agg(F.collect_list("r").alias("rows")).select(
        "profile_id", F.explode(F.expr(fold)).alias("e")
    )
    return folded.select(
        "profile_id",
        F.col("e.term").alias("term"),
        F.col("e.skill").alias("skill"),
        F.col("e.level").alias("level"),
        (_tenths(F.col("e.level")) / F.lit(10.0)).alias("weight"),
    )


def index_maps(index: DataFrame) -> DataFrame:
    """Per profile, the index as a map term -> (skill, tenths)."""
    return index.groupBy("profile_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "term", F.struct(F.col("skill"), (F.round(F.col("weight") * 10)).cast("int").alias("tenths"))
        ))).alias("skill_index")
    )


def vocabulary(profile_skills: DataFrame, lex: Lexicon) -> tuple[list[str] | DataFrame, list[str]]:
    """(terms to scan for, general terms). More terms than are compiled stay a table (``term``).

    The scan list is a superset of every profile's index: each listed skill's own term, every
    alias term and the general terms. Found terms are later kept per profile only if that
    profile's index or the general list holds them, so scanning for a few extra terms changes
    no score, and the list needs one distinct over the skills instead of the ordered fold.
    """
    own = profile_skills.select(F.lower(F.trim("skill")).alias("term")).where(F.col("term").isNotNull()).distinct()
    general = sorted(set(lex.get("general_skill")))
    listed = sorted({a for _, a in lex.aliases} | set(general))
    terms = [r.term for r in own.limit(MAX_COMPILED_TERMS + 1).collect()]
    if len(terms) + len(listed) > MAX_COMPILED_TERMS:
        return own.unionByName(own.sparkSession.createDataFrame([(t,) for t in listed], "term string")).distinct(), general
    return sorted({*terms, *listed}), general


def skill_text(title: str = "title", desc: str = "description_clean") -> Column:
    return F.lower(F.concat(nz(title), F.lit(" "), nz(desc)))


def with_found_terms(postings: DataFrame, scan_terms: list[str] | DataFrame, text: Column | None = None,
                     name: str = "found_terms", whole_word_max_len: int = SHORT_TERM_LEN) -> DataFrame:
    """Add the distinct vocabulary terms that occur in the posting text.

    A stream can't be grouped by text, so there a table of terms is tested term by term.
    """
    text = skill_text() if text is None else text
    if isinstance(scan_terms, DataFrame):
        if not postings.isStreaming:
            return with_indexed_terms(postings, text, scan_terms, whole_word_max_len, name)
        terms = F.lit([r.term for r in scan_terms.collect() if r.term])
        return postings.withColumn(name, F.filter(terms, lambda term: F.coalesce(stands_in(text, term, whole_word_max_len), F.lit(False))))
    return postings.withColumn(name, found_terms(text, scan_terms, whole_word_max_len))


def term_bits(terms: Column, vocabulary: list[str]) -> Column:
    """The set of ``terms`` as an array of numbers whose bits stand for the terms of the vocabulary."""
    places = F.transform(terms, lambda term: F.array_position(F.lit(vocabulary), term) - 1)

    def number(first: int) -> Column:
        own = F.filter(places, lambda at: (at >= first) & (at < first + BITS))
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda held, at: held.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), (at - first).cast("int"))))

    return F.array(*map(number, range(0, len(vocabulary), BITS)))


def share_bits(bits: Column, others: Column, vocabulary: list[str]) -> Column:
    """Whether two sets made by :func:`term_bits` have a term in common."""
    blocks = range(-(-len(vocabulary) // BITS))
    return reduce(Column.__or__, (F.get(bits, F.lit(i)).bitwiseAND(F.get(others, F.lit(i))) != 0 for i in blocks))


def with_skill_bits(profiles: DataFrame, vocabulary: list[str], general: list[str]) -> DataFrame:
    """Add to profiles ``skill_bits``, the terms that count for each and then its own terms of each weight,
    and ``skill_names``, its skills in order with the terms of each."""
    own = F.coalesce(F.col("skill_index"), F.create_map().cast("map<string,struct<skill:string,tenths:int>>"))
    counted = F.array_union(F.map_keys(own), F.lit(general).cast("array<string>"))
    weighted = [F.map_keys(F.map_filter(own, lambda _, entry: entry["tenths"] == weight)) for weight in WEIGHTS]
    names = F.sort_array(F.array_distinct(F.transform(F.map_values(own), lambda entry: entry["skill"])))
    return profiles.withColumns({
        "skill_bits": F.concat(*(term_bits(terms, vocabulary) for terms in (counted, *weighted))),
        "skill_names": F.transform(names, lambda name: F.struct(name.alias("name"), term_bits(
            F.map_keys(F.map_filter(own, lambda _, entry: entry["skill"] == name)), vocabulary).alias("bits"))),
    })


def with_found_bits(postings: DataFrame, vocabulary: list[str], general: list[str]) -> DataFrame:
    """Add ``found_bits``, the found terms by number, and ``found_general``, the general ones in order."""
    return postings.withColumns({
        "found_bits": term_bits(F.col("found_terms"), vocabulary),
        "found_general": F.sort_array(F.array_intersect("found_terms", F.lit(general).cast("array<string>"))),
    })


def _by_bits(vocabulary: list[str]) -> tuple[Column, Column, Column]:
    """T, n and the matched skills of a pair from the bits of its posting and profile."""
    size = -(-len(vocabulary) // BITS)

    def common(bits: Column, i: int, first: int = 0) -> Column:
        return F.get("found_bits", F.lit(i)).bitwiseAND(F.get(bits, F.lit(first + i)))

    def count(block: int) -> Column:
        return balanced_sum([F.bit_count(common(F.col("skill_bits"), i, block * size)) for i in range(size)])

    tenths = balanced_sum([F.lit(weight) * count(block) for block, weight in enumerate(WEIGHTS, 1)])
    matched = F.filter("skill_names", lambda skill: reduce(Column.__or__, (common(skill["bits"], i) != 0 for i in range(size))))
    return tenths, count(0), matched["name"]


def add_skill_scores(pairs: DataFrame, general: list[str], found: str = "found_terms",
                     vocabulary: list[str] | None = None) -> DataFrame:
    """Per-pair skill columns, given ``found_terms`` and the profile's ``skill_index`` map.

    ``skill_tenths`` is T (matched weight in tenths) and ``skill_terms`` is n (terms of the
    profile's vocabulary found); the score is 10*T/n, or 0 when nothing is found. Another
    profile's terms never count. With the ``vocabulary`` that ``found_bits`` and ``skill_bits``
    number, both are counted by bits, without a look at the terms of each pair.
    """
    idx = F.coalesce(F.col("skill_index"), F.create_map().cast("map<string,struct<skill:string,tenths:int>>"))
    if vocabulary:
        tenths, terms, matched = _by_bits(vocabulary)
        missing = F.array_except("found_general", F.map_keys(idx))
    else:
        own = F.array_intersect(F.map_keys(idx), F.col(found))
        missing = F.sort_array(F.array_except(F.array_intersect(F.col(found), F.lit(general).cast("array<string>")), F.map_keys(idx)))
        tenths = F.aggregate(own, F.lit(0), lambda acc, t: acc + idx[t]["tenths"])
        terms = F.size(own) + F.size(missing)
        matched = F.sort_array(F.array_distinct(F.transform(own, lambda t: idx[t]["skill"])))
    out = pairs.withColumns({
        "skill_terms": terms, "skill_tenths": tenths, "matched_skills": matched, "missing_skills": missing,
    })
    score = F.when(F.col("skill_terms") == 0, F.lit(0.0)).otherwise(
        F.lit(10.0) * F.col("skill_tenths") / F.col("skill_terms")
    )
    return out.withColumn("skills_match_score", score)


def match_skills(pairs: DataFrame, general: list[str]) -> DataFrame:
    """Skill score of each posting-profile pair (needs found_terms and skill_index)."""
    return add_skill_scores(pairs, general).select(
        "bronze_id", "profile_id", "skills_match_score", "matched_skills", "missing_skills"
    )
