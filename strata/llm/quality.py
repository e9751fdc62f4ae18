"""Quality rules for web text, compiled from a table of thresholds into one Spark projection.

Measures are column expressions over the whole text; a rule bounds one measure from below,
above or both. Everything runs as built-in functions: no Python sees the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.fence import fence

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from has have he in is it not of on or that the this to was were which with",
    "au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui sur un une",
    "als auf aus bei das dem den der die ein eine einer es für im ist mit nicht sich sie und von wie zu zum zur",
    "al como con del el ella entre era es esta este las los lo más no para pero por se sin su sus una uno y",
)

#: A letter that none of these languages uses.
OTHER_LETTER = r"[^\P{L}A-Za-zßàâäæáçéèêëíîïñóôöùúûüÿœÀÂÄÆÁÇÉÈÊËÍÎÏÑÓÔÖÙÚÛÜŸŒ]"
#: A text with such a share of these letters is in another language, which the words say nothing about.
OTHER_SHARE = 0.01


@dataclass(frozen=True)
class Rule:
    """Keeps a text whose ``measure`` lies between ``low`` and ``high``; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Applied to texts that passed the base limits.
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside functions over array elements."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, size: int = WINDOW) -> Column:
    """A 64-bit hash of every run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a run of ``size`` words that occurs more than once in ``words``.

    Texts without a repeated run, nearly all, are told by a distinct count; for the others the
    hashes are sorted with their places, and neighbours with equal hashes mark their words.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            placed,
            lambda s: F.transform(
                F.filter(s, lambda x, j: (F.get(s, j - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, j + 1)["h"].eqNullSafe(x["h"]))),
                lambda x: x["i"],
            ),
        )
        steps = let(
            F.sort_array(again),
            lambda p: F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(size)), F.lit(size))),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(
        window_hashes(words, size),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
    )


def measures(documents: DataFrame) -> DataFrame:
    """``document``, the row as a struct, and the counts of its whole text: words, their characters,
    symbols, lines, repeated lines, words in repeated runs, and stop words."""
    text = F.coalesce("text", F.lit(""))
    stop_words = [word for line in STOP_WORDS for word in line.split()]
    split = documents.select(
        F.struct("*").alias("document"),
        text.alias("text"),
        F.array_remove(F.split(text, WORD_BREAK), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    plain = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    return split.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter(plain, lambda word: word.isin(stop_words))).cast("long").alias("n_stop_words"),
    )


def other_language() -> Column:
    """Whether a row of :func:`measures` is written with letters that no language of ``STOP_WORDS`` has."""
    return F.regexp_count("document.text", F.lit(OTHER_LETTER)) > F.col("word_chars") * OTHER_SHARE


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one condition over the columns of :func:`measures`."""
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    passed = F.lit(True)
    for rule in rules:
        value = ratios[rule.measure]
        if rule.low is not None:
            enough = value >= rule.low
            passed = passed & (enough | other_language() if rule.measure == "stop_word_share" else enough)
        if rule.high is not None:
            passed = passed & (value <= rule.high)
    return passed


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``documents`` (text) as a struct, its measures, ``base_failed`` and ``kept``.

    The base limits ask for 20 words, of which at most 30 % lie in repeated runs of eight; a text
    that fails them is not kept, any other follows ``rules``. The share of stop words counts only for texts
    in the letters of the languages that have a list. A null or empty text has no words and fails. Equal rows are all judged, and other columns can have any name.
    """
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    judged = fence(measures(documents)).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))
