"""Quality rules: how far a document's characters and common words are from those of its language.

A language's reference is the mean histogram of all its labelled documents, over character classes
and over common words, with all other words as one more bin. A document is compared with each
language by Jensen-Shannon distance and fails if even the nearest is too far. Short texts have no
steady histogram, so the distances count only from a least length on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.chunks import read

#: Character classes. White space is one more, and so is the rest, mostly small letters.
CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:'\"()-]", r"[!?]", r"[#*$%&|<>@^~_=+/\\{}\[\]]")

#: The most common words of some languages, most frequent first. Those of others are learned.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was with be as by this are from or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec pas",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}
WORDS = tuple(sorted({word for words in COMMON_WORDS.values() for word in words.split()}))
#: So many words are learned from all documents of each further language.
LEARNED_WORDS = 20
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
LARGEST_CLASS_DISTANCE, LARGEST_WORD_DISTANCE = 0.2, 0.27


@dataclass(frozen=True)
class Reference:
    lang: str
    classes: tuple[float, ...]
    words: tuple[float, ...]
    vocabulary: tuple[str, ...] = WORDS  # the words that ``words`` has shares of, the same for all references


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def class_counts(text: Column, word_chars: Column) -> Column:
    """How many characters fall in each class. Small letters and blanks, most of a text, are dropped first."""
    rare = lambda rest: F.array(*(F.length(rest) - F.length(F.regexp_replace(rest, f"(?:{c})+", "")) for c in CLASSES))
    counts = F.concat(once(F.regexp_replace(text, "[a-z ]+", ""), rare), F.array(F.length(text) - word_chars))
    return once(counts, lambda held: F.concat(held, F.array(
        F.length(text) - F.aggregate(held, F.lit(0), lambda total, n: total + n))))


def common_counts(words: Column, vocabulary: tuple[str, ...]) -> Column:
    """How often each word of the vocabulary occurs, and how many other words there are."""
    common = F.filter(words, lambda word: word.isin(*vocabulary))
    line = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
    counts = once(line, lambda line: F.transform(F.lit([*vocabulary]), lambda word: (
        (F.length(line) - F.length(F.replace(line, F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))) / (F.length(word) + 2))))
    return once(counts, lambda held: F.concat(held, F.array(F.size(words) - total(held))))


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda held, n: held + n)


def distance(counts: Column, reference: tuple[float, ...]) -> Column:
    """The Jensen-Shannon distance, 0 to 1, of counts from a reference histogram."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    apart = lambda of: F.zip_with(counts, F.lit([*reference]), lambda n, q: part(n / of, q) + part(q, n / of))
    return F.sqrt(F.greatest(F.lit(0.0), total(once(total(counts), apart)) / 2))


def common_vocabulary(documents: DataFrame) -> tuple[str, ...]:
    """The known common words and those of every other language that documents are labelled with."""
    others = documents.where(F.col("lang").isNotNull() & ~F.col("lang").isin(*COMMON_WORDS))
    words = others.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    learned = words.groupBy("lang", "word").count().withColumn("place", order).where(F.col("place") <= LEARNED_WORDS)
    return tuple(sorted({*WORDS, *(row.word for row in learned.select("word").distinct().collect())}))


def histograms(documents: DataFrame, vocabulary: tuple[str, ...], *columns: str) -> DataFrame:
    """The given columns with ``n_words``, ``classes`` and ``common`` of each text."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select(*columns, text.alias("text"), words_of(text).alias("words"))
    return words.select(
        *columns, class_counts(F.col("text"), word_characters(F.col("words"))).alias("classes"), F.size("words").alias("n_words"), common_counts(F.col("words"), vocabulary).alias("common"))


def language_references(documents: DataFrame) -> list[Reference]:
    """The mean histograms of each language over all its documents that are long enough."""
    vocabulary = common_vocabulary(documents)
    known = histograms(documents.where("lang is not null"), vocabulary, "lang").where(F.col("n_words") >= LEAST_WORDS)
    for name in ("classes", "common"):
        known = known.withColumn(f"n_{name}", total(F.col(name)))
    means = [
        F.avg(F.try_divide(F.get(name, F.lit(i)), f"n_{name}"))
        for name, size in (("classes", len(CLASSES) + 2), ("common", len(vocabulary) + 1)) for i in range(size)
    ]
    rows = known.groupBy("lang").agg(*(m.alias(f"m{i}") for i, m in enumerate(means)))
    found = []
    for row in rows.orderBy("lang").collect():
        shares = [share or 0.0 for share in row[1:]]
        found.append(Reference(row.lang, tuple(shares[: len(CLASSES) + 2]), tuple(shares[len(CLASSES) + 2 :]), vocabulary))
    return found


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more; ``windows`` are hashes by place.

    Sorted with their places, equal windows are neighbours. Each window found so covers its three
    words, less those that the next one covers.
    """
    placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    same = lambda window, other: F.coalesce(other["window"] == window["window"], F.lit(False))
    twice = lambda all_: F.transform(
        F.filter(all_, lambda w, i: same(w, F.get(all_, i - 1)) | same(w, F.get(all_, i + 1))), lambda w: w["at"])
    covered = lambda places: F.aggregate(
        F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))),
        F.lit(0), lambda held, n: held + n)
    return once(placed, lambda all_: once(F.sort_array(twice(all_)), covered))


def quality_columns(text: Column, references: list[Reference]) -> Column:
    """The rules' figures and verdicts of one text as a struct.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed`` are the base
    rules. ``lang`` is the nearest reference, ``class_distance`` and ``word_distance`` are those
    from it (null if the text is too short to tell) and ``kept`` the verdict. A null text counts
    as empty and fails for lack of words; without references the base rules decide alone.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))
    raw = F.struct(
        words_of(text).alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))

    def measured(r: Column) -> Column:
        words = r["words"]
        windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda word, at: F.xxhash64(
            word, F.get(words, at + 1), F.get(words, at + 2)))
        repeats = once(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeated_words(w)).otherwise(0))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), word_characters(words).cast("long").alias("word_chars"), r["n_symbols"].alias("n_symbols"),
            (F.size(r["lines"]) - F.size(F.array_distinct(r["lines"]))).cast("long").alias("n_dup_lines"),
            repeats.cast("long").alias("n_repeat_words"), class_counts(text, word_characters(words)).alias("classes"), common_counts(words, references[0].vocabulary if references else WORDS).alias("common"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        apart = [
            F.struct(distance(m["common"], r.words).alias("word_distance"),
                     distance(m["classes"], r.classes).alias("class_distance"), F.lit(r.lang).alias("lang"))
            for r in references
        ] or [F.lit(None).cast("struct<word_distance:double,class_distance:double,lang:string>")]
        nearest = F.when(m["n_words"] >= LEAST_WORDS, F.array_min(F.array(*apart)))
        base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return once(nearest, lambda near: F.struct(
            *(m[name].alias(name) for name in base), failed.alias("base_failed"),
            (~failed & ~F.coalesce(near["class_distance"] > LARGEST_CLASS_DISTANCE, F.lit(False))
             & ~F.coalesce(near["word_distance"] > LARGEST_WORD_DISTANCE, F.lit(False))).alias("kept"),
            near["lang"].alias("lang"), near["class_distance"].alias("class_distance"), near["word_distance"].alias("word_distance")))

    return once(once(raw, measured), verdict)


def judge_quality(documents: DataFrame, references: list[Reference]) -> DataFrame:
    """``doc_id`` and the figures of ``quality_columns`` for every row."""
    verdict = quality_columns(F.col("text"), references).alias("verdict")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), verdict).select("doc_id", "verdict.*")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, compared with the languages of the same documents."""
    return documents.where(quality_columns(F.col("text"), language_references(documents))["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality figures and whether it is worth training on."""
    documents = read(spark, folder, "documents")
    return judge_quality(documents, language_references(documents))
