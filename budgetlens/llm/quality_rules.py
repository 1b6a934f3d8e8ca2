"""Rule-based text quality: one table of thresholds, compiled into one native projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Very common function words of the languages in the corpus.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "that", "with",
    "der", "die", "und", "den", "von", "mit",
    "de", "la", "que", "el", "los", "para",
    "le", "les", "des", "et", "est", "dans",
]
# measure: (least, most); a text is kept if every measure lies within its bounds.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.0, 15.0),
    "symbols_per_word": (None, 0.2),
    "stop_word_share": (0.01, None),
    "duplicate_line_share": (None, 0.3),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    A plain column would be put in place of each of its uses when filters are pushed down.
    """
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur more than once, the first time included."""
    hashes = F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    # Each repeated window adds the words that the one before it did not cover.
    covered = lambda windows: F.aggregate(windows, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda done, i: F.struct(
        (done["n"] + F.least(F.lit(3), i - done["last"])).alias("n"), i.alias("last")))["n"]
    # Sorted with their positions, equal windows are neighbours.
    again = lambda windows, h: F.sort_array(F.transform(F.filter(
        windows, lambda w, j: (w["h"] == F.get(h, j - 1)) | (w["h"] == F.get(h, j + 1))), lambda w: w["i"]))
    count = lambda h: let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), lambda windows: let(
        F.transform(windows, lambda w: w["h"]), lambda ordered: covered(again(windows, ordered))))
    # Most texts repeat no window and need no sort.
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(0))


def text_measures(text: Column) -> Column:
    """A struct of counts: words, symbols, lines, repeated lines and words, and stop words."""
    def of_words(text: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))

    spaces = " " * len(BLANKS)
    return let(F.coalesce(text.cast("string"), F.lit("")), lambda text: let(
        F.array_remove(F.split(F.translate(text, BLANKS, spaces), " "), ""), lambda words: let(
            F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, BLANKS, spaces)) != ""),
            lambda lines: of_words(text, words, lines))))


def verdict(counts: Column, thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """One boolean expression: every measure within its bounds."""
    share = lambda part, whole: counts[part] / F.greatest(counts[whole], F.lit(1))
    measures = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
    }
    kept = F.lit(True)
    for name, (least, most) in thresholds.items():
        if least is not None:
            kept = kept & (measures[name] >= least)
        if most is not None:
            kept = kept & (measures[name] <= most)
    return kept


def judged(text: Column, thresholds: dict[str, tuple[float | None, float | None]] | None = None,
           least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """A struct ``counts, base_failed, kept`` for a text.

    ``base_failed`` holds for texts under ``least_words`` words or with more than
    ``most_repeated`` of their words in repeated 3-word windows; those are never kept.  A null
    text has no words and fails.
    """
    def judge(counts: Column) -> Column:
        failed = (counts["n_words"] < least_words) | (counts["n_repeat_words"] > most_repeated * counts["n_words"])
        kept = ~failed & verdict(counts, THRESHOLDS if thresholds is None else thresholds)
        return F.struct(counts.alias("counts"), failed.alias("base_failed"), kept.alias("kept"))

    return let(text_measures(text), judge)


def judge(docs: DataFrame, **settings) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every row of ``docs``; see ``judged``.

    Columns of ``docs`` with the added names are replaced.
    """
    found = docs.withColumn("_judged", judged(F.col("text"), **settings))
    added = ["_judged.counts.*", "_judged.base_failed", "_judged.kept"]
    names = {*found.select(*added).columns, "_judged"}
    return found.select(*[c for c in docs.columns if c not in names], *added)
