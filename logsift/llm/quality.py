"""Quality rules for documents: plain limits, then divergence from the document's language.

A document is described by two histograms: its characters by class, and its words by the language's most
common ones.  Each is compared with the average of the language's documents by the Jensen-Shannon
distance (0: alike, 1: nothing in common).  The fewer words a document has, the further chance alone
takes its histograms, so short documents are allowed more.  Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.keyed import broadcast_if_small
from logsift.sources.sinks import publish

WHITE = " \t\n\x0b\f\r"
#: The most common words by language.
COMMON = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "was", "with"),
    "de": ("der", "die", "und", "in", "den", "von", "das", "mit", "ist", "nicht"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "que"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "un", "por"),
}
#: Character classes beside ASCII lower-case letters and white space, which are counted first.
CLASSES = {"upper": "[A-Z]+", "digit": "[0-9]+", "n_symbols": "[#*$%&|<>]+", "foreign": "[^\\x00-\\x7F]+"}
CHARACTERS = ("lower", "white", *CLASSES, "other")
#: Words of a window when looking for repeated passages.
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """``characters`` and ``words``: largest distance from the language's histograms, from ``judged_from`` words on.

    Below that, both widen by what chance does to a histogram of few words: for n words it adds up to
    ``characters_by_chance`` / n or ``words_by_chance`` / n to the squared distance.  The values are high
    quantiles (99% and 99.9%) of chi-squared / (8 ln 2) for 7 and 11 parts.
    """

    least_words: int = 10
    repeated_percent: int = 20
    judged_from: int = 100
    characters: float = 0.22
    words: float = 0.2
    characters_by_chance: float = 3.0
    words_by_chance: float = 5.3


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it as often as needed."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed != "", F.split(trimmed, "[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(windows: Column) -> Column:
    """Words inside windows (given by their hashes) that occur at least twice.

    Sorting the windows by hash brings equal ones together; the starts of those, in order, each cover the
    words up to the next start, a window's length at most.
    """

    def repeated(ordered: Column) -> Column:
        same = lambda w, other: F.coalesce(w["hash"] == other["hash"], F.lit(False))
        twice = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("bigint"), lambda a, n: a + n)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(windows) > F.size(F.array_distinct(windows)), bound(bound(ordered, repeated), covered)).otherwise(0)


def measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Word, character, line and repetition counts of every document, and the counts of its language's common words."""
    common = F.coalesce(*(F.when(F.col("lang") == lang, F.array(*map(F.lit, words))) for lang, words in COMMON.items()), F.array().cast("array<string>"))
    length = lambda c: F.length(c).cast("bigint")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = texts.select("*", words_of(F.col("text")).alias("words"), F.regexp_replace("text", "[a-z]+", "").alias("unlower"), common.alias("common"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    window = lambda w, i: F.xxhash64(w, *(F.get("words", i + n) for n in range(1, WINDOW)))
    n = F.size("words")
    counted = split.select(
        "doc_id", "lang", "common", n.cast("bigint").alias("n_words"), length("text").alias("length"), length("unlower").alias("unlower"),
        F.regexp_replace("unlower", "[ \t-\r]+", "").alias("rest"),
        bound(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
        F.when(n >= WINDOW, F.transform(F.slice("words", F.lit(1), n - WINDOW + 1), window)).otherwise(F.array().cast("array<bigint>")).alias("windows"),
        F.filter("words", lambda w: F.array_contains("common", w)).alias("hits"),
    )
    classes = {name: length("rest") - length(F.regexp_replace("rest", pattern, "")) for name, pattern in CLASSES.items()}
    counted = counted.select(
        "doc_id", "lang", "n_words", (F.col("length") - F.col("unlower") + length("rest")).alias("word_chars"), "n_dup_lines",
        repeated_words(F.col("windows")).alias("n_repeat_words"), (F.col("length") - F.col("unlower")).alias("lower"),
        (F.col("unlower") - length("rest")).alias("white"), length("rest").alias("rest"), *(c.alias(name) for name, c in classes.items()),
        F.transform("common", lambda c: F.size(F.filter("hits", lambda h: h == c))).alias("found"), F.size("hits").alias("n_hits"),
    )
    other = F.col("rest") - sum(F.col(name) for name in CLASSES)
    return counted.withColumn("other", other).drop("rest")


def shares(row_total: Column, counts: list[Column]) -> Column:
    return F.array(*(F.coalesce(F.try_divide(c, row_total), F.lit(0.0)) for c in counts))


def distance(a: Column, b: Column, size: int) -> Column:
    """Jensen-Shannon distance of two arrays of ``size`` shares, to base 2."""
    total = F.lit(0.0)
    for i in range(size):
        p, q = a[i], b[i]
        mean = (p + q) / 2
        for x in (p, q):
            total = total + F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def quality_verdicts(
    spark: SparkSession, docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Counts, distances and verdict of every document.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    character_distance, word_distance).  A null text counts as empty and fails for want of words.  Unknown
    and null languages are compared with each other's characters only; repeated rows get equal verdicts.
    A language's histograms are the average of all its documents of ``least_words`` words or more.
    """
    found = F.transform(F.sequence(F.lit(0), F.lit(len(COMMON["en"]) - 1)), lambda i: F.coalesce(F.get("found", i), F.lit(0)))
    rows = measured(docs, id_col, text_col, lang_col).withColumn("found", found)
    size = len(COMMON["en"]) + 1
    rows = rows.withColumns({
        "characters": shares(F.col("word_chars") + F.col("white"), [F.col(c) for c in CHARACTERS]),
        "words": shares(F.col("n_words"), [*(F.col("found")[i] for i in range(size - 1)), F.col("n_words") - F.col("n_hits")]),
    }).drop("found", "n_hits", "lower", "white", "upper", "digit", "foreign", "other")
    rows = publish(spark, rows, "quality-counts")
    mean = lambda name, n: F.array(*(F.avg(F.col(name)[i]) for i in range(n)))
    references = rows.where(F.col("n_words") >= limits.least_words).groupBy(F.col("lang").alias("known")).agg(mean("characters", len(CHARACTERS)).alias("usual_characters"), mean("words", size).alias("usual_words"))
    references = broadcast_if_small(publish(spark, references, "quality-references"))
    failed = (F.col("n_words") < limits.least_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    fewer = F.greatest(1 / F.greatest("n_words", F.lit(1)) - 1 / limits.judged_from, F.lit(0.0))
    beyond = lambda name, limit, by_chance: F.col(name) > F.sqrt(limit**2 + by_chance * fewer)
    far = beyond("character_distance", limits.characters, limits.characters_by_chance) | beyond("word_distance", limits.words, limits.words_by_chance)
    return (
        rows.join(references, F.col("lang").eqNullSafe(F.col("known")), "left")
        .withColumn("character_distance", distance(F.col("characters"), F.col("usual_characters"), len(CHARACTERS)))
        .withColumn("word_distance", distance(F.col("words"), F.col("usual_words"), size))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
            (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"), "character_distance", "word_distance",
        )
    )
