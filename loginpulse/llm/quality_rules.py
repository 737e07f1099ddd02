"""Quality rules for documents, compiled into one projection.

``RULES`` is a table of thresholds.  :func:`judge` turns it into Boolean
columns over a few counts per text; no row leaves its task, and every
expression runs inside Spark's own engine.

Words are runs of characters other than ASCII white space.  A null text has
none, and so has an empty one; both fail the base rules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish, counted in lower case.
STOP_WORDS = (
    "the of and to in a is that for it with was on are as be this at by from or not have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les en un du une que est pour qui dans par pas au sur avec plus ce "
    "el y los se del las por con no su para lo al como "
).split()


class Rule(NamedTuple):
    """A ratio of two counts and the range in which a good text's ratio lies."""

    name: str
    count: str
    per: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 16),
    Rule("symbols", "n_symbols", "n_words", 0, 0.4),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.5),
)


def _within(rule: Rule) -> Column:
    """Whether a text keeps to ``rule``; multiplied out, so zero counts are safe."""
    count, per = F.col(rule.count), F.col(rule.per)
    return (count >= rule.low * per) & (count <= rule.high * per)


def text_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the counts that rules refer to:

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``SYMBOLS``), ``n_stop_words``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one) and ``n_repeat_words`` (words inside an
    eight-word sequence that the text has twice or more, the first included).
    Sequences are compared by 64-bit hash within one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)]
    same = [f"_keep_{i}" for i in range(len(keep))]
    words = docs.select(
        *kept,
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
    )
    n = F.size("_words")
    hashed = words.select(
        *same,
        "n_symbols",
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_word_hashes"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines"]
    # Hashes of one word are joined to those of two, four and eight words.
    joined = hashed.withColumnRenamed("_word_hashes", "_hashes")
    for step in (1, 2, 4):
        joined = joined.select(
            *same,
            *counts,
            F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + step))).alias("_hashes"),
        )
    whole = F.slice("_hashes", 1, F.size("_hashes") - (WINDOW - 1))
    windows = joined.select(*same, *counts, F.when(F.col("n_words") >= WINDOW, whole).alias("_hashes"))
    ordered = windows.select(
        *same,
        *counts,
        F.when(
            F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
            F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ).alias("_sorted"),
    )

    def repeated(x: Column, i: Column) -> Column:
        near = [F.get("_sorted", i - 1)["h"], F.get("_sorted", i + 1)["h"]]
        return F.coalesce(near[0] == x["h"], F.lit(False)) | F.coalesce(near[1] == x["h"], F.lit(False))

    starts = ordered.select(
        *same,
        *counts,
        F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x["at"])).alias("_starts"),
    )
    # A start adds the words up to the next start, at most a whole sequence.
    following = F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1)))
    steps = F.zip_with("_starts", following, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + F.coalesce(step, F.lit(WINDOW)))
    counted = F.struct(
        *[F.col(s).alias(c) for s, c in zip(same, keep)],
        *counts,
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )
    # A filter on a count doesn't move below a generator; without one it would
    # count every text anew for each time that it names a count.
    return starts.select(F.inline(F.array(counted)))


def judge(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), rules=RULES) -> DataFrame:
    """:func:`text_counts` with ``base_failed`` (under 20 words, or over 30 % of
    them repeated), one column ``ok_<rule>`` for each rule, and ``kept`` (no
    base failure, and every rule holds)."""
    counted = text_counts(docs, text_col, keep)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = ~base
    for rule in rules:
        verdict = verdict & _within(rule)
    return counted.select(
        "*",
        base.alias("base_failed"),
        verdict.alias("kept"),
        *[_within(rule).alias(f"ok_{rule.name}") for rule in rules],
    )


def keep_good(docs: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("body"))
    good = judge(row, "body", ("row",), rules).where("kept")
    return good.select(*[F.col("row")[c].alias(c) for c in docs.columns])
