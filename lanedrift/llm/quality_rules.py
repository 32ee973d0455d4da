"""Quality rules: counts per document, and the distance of its histograms from its language's usual ones.

A document fails the count rules when it has too few words or when too many of
them lie in five-word windows that repeat. Of the rest, those are rejected whose
histogram of character classes or of common words is far from the reference
histogram of their language, measured as Jensen-Shannon distance (0: equal,
1: nothing in common). A reference is the median share of each histogram cell
over all documents of the language that pass the count rules, so neither long
documents nor one large source can pull it towards themselves.

Everything is a column expression; the only shuffle is the aggregation into one
reference row per language.

Defined cases: a null or blank text has no words and fails; a document in a
language without a word list is compared by character classes alone; one without a
language, or in a language with too few documents for a reference, is not compared;
short documents skip the comparisons their length cannot support; repeated rows
are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import SPACE_PATTERN, words, written

# The most frequent function words of each language.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los"),
}
# Character classes in the order in which they are taken out of the text; what is left is the last class, symbols.
CHARACTER_CLASSES: tuple[str, ...] = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\s\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:?!'"()\p{Pd}\p{Pi}\p{Pf}¿¡]+""",
)
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


@dataclass(frozen=True)
class RuleLimits:
    """Limits of the rules. Distances are Jensen-Shannon distances with base 2."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    min_characters_to_compare: int = 200
    min_words_to_compare: int = 100
    min_documents_for_reference: int = 20


def _covered(starts: Column) -> Column:
    """Number of words covered by windows with these ascending start positions."""
    step = lambda state, start: F.struct(
        start.alias("last"), (state["words"] + F.least(F.lit(WINDOW), start - state["last"])).alias("words")
    )
    return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")), step, lambda state: state["words"])


def count_measures(docs: DataFrame) -> DataFrame:
    """``row`` (the input row) with word, symbol, repeated-line and repeated-window counts of its whole text."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    split = packed.withColumn("words", words(text)).withColumn(
        "lines", F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    windows = split.withColumn("n_words", F.size("words")).withColumn(
        "windows",
        F.when(F.col("n_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.col("n_words") - WINDOW),
                lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW)]),
            )
        ),
    )
    # Only documents in which some window repeats pay for sorting their windows.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda value, i: F.struct(value.alias("value"), i.alias("start")))),
        ),
    )
    same = lambda one, i: F.get(F.col("ordered"), i)["value"] == one["value"]
    repeated = F.filter(
        "ordered", lambda one, i: F.coalesce(same(one, i + 1), F.lit(False)) | ((i > 0) & same(one, F.greatest(i - 1, F.lit(0))))
    )
    starts = F.sort_array(F.transform(repeated, lambda one: one["start"]))
    return ordered.select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE_PATTERN, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ordered").isNull(), 0).otherwise(_covered(starts)).cast("long").alias("n_repeat_words"),
    )


def _histograms(measured: DataFrame) -> DataFrame:
    """Adds ``language``, ``characters`` (shares of character classes) and ``common`` (shares of common words)."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    df = measured.withColumn("language", F.col("row.lang"))
    df = df.withColumn("rest0", text)
    for i, pattern in enumerate(CHARACTER_CLASSES):
        df = df.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", pattern, ""))
    lengths = [F.length(f"rest{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    counts = [a - b for a, b in zip(lengths, lengths[1:])] + [lengths[-1]]
    total = F.greatest(lengths[0], F.lit(1))
    df = df.withColumn("characters", F.array(*[(n / total).cast("double") for n in counts]))
    # Two spaces between words, so that neighbours are counted each.
    df = df.withColumn("spaced", F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", "  "), F.lit(" ")))
    found = []
    for i in range(len(next(iter(COMMON_WORDS.values())))):
        word = F.coalesce(*[F.when(F.col("language") == name, F.lit(f" {list_[i]} ")) for name, list_ in COMMON_WORDS.items()], F.lit("\n"))
        removed = F.octet_length("spaced") - F.octet_length(F.replace(F.col("spaced"), word, F.lit("")))
        found.append(removed / F.octet_length(word))
    n = F.greatest(F.col("n_words").cast("double"), F.lit(1.0))
    shares = [F.least(one / n, F.lit(1.0)) for one in found]
    return df.withColumn("common", F.array(*shares)).select("row", *measured.columns[1:], "language", "characters", "common")


def _distance(cells: list[tuple[Column, Column]]) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms given cell by cell."""
    half = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    total = sum((half(p, q) + half(q, p) for p, q in cells), F.lit(0.0))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _with_rest(cells: list[Column]) -> list[Column]:
    return [*cells, F.greatest(1 - sum(cells, F.lit(0.0)), F.lit(0.0))]


def judge(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """``row`` with its counts, both distances (null: not compared), ``base_failed`` and ``kept``."""
    measured = count_measures(docs).withColumn(
        "base_failed",
        (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")),
    )
    n_classes, n_common = len(CHARACTER_CLASSES) + 1, len(next(iter(COMMON_WORDS.values())))
    sample = _histograms(
        docs.select(F.struct("text", "lang").alias("row")).withColumn("n_words", F.size(words(F.col("row.text"))))
    ).where(F.col("n_words") >= limits.min_words_to_compare)
    median = lambda column, i: F.percentile_approx(F.get(F.col(column), F.lit(i)), 0.5, 1000)
    # One row per language. As a table of its own its size is known, and the join fits it.
    reference = written(
        sample.groupBy("language").agg(
            F.array(*[median("characters", i) for i in range(n_classes)]).alias("usual_characters"),
            F.array(*[median("common", i) for i in range(n_common)]).alias("usual_common"),
            F.count(F.lit(1)).alias("n_documents"),
        ).where(F.col("n_documents") >= limits.min_documents_for_reference),
        "usual-shares",
    )
    both = _histograms(measured).join(reference, "language", "left")
    cell = lambda column, i: F.get(F.col(column), F.lit(i))
    usual_total = sum((cell("usual_characters", i) for i in range(n_classes)), F.lit(0.0))
    characters = _distance([(cell("characters", i), cell("usual_characters", i) / usual_total) for i in range(n_classes)])
    common = _distance(
        list(
            zip(
                _with_rest([cell("common", i) for i in range(n_common)]),
                _with_rest([cell("usual_common", i) for i in range(n_common)]),
            )
        )
    )
    has_reference = F.col("n_documents").isNotNull()
    long_enough = has_reference & (F.length("row.text") >= limits.min_characters_to_compare)
    judged = both.withColumn("character_distance", F.when(long_enough, characters)).withColumn(
        "word_distance",
        F.when(has_reference & F.col("language").isin(*COMMON_WORDS) & (F.col("n_words") >= limits.min_words_to_compare), common),
    )
    far = (F.coalesce("character_distance", F.lit(0.0)) > limits.max_character_distance) | (
        F.coalesce("word_distance", F.lit(0.0)) > limits.max_word_distance
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).select(
        *measured.columns, "character_distance", "word_distance", "kept"
    )


def keep_good(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    # A filter on plain columns would be pushed below the measures and repeat them; one on a row number stays where it is.
    judged = judge(docs, limits).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.where(F.col("kept") & (F.col("number") >= 0)).select("row.*")
