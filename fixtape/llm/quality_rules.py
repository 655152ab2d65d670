"""Quality rules: a threshold table compiled into one projection.

Every metric is a Spark expression over the whole text, every rule a row of
:data:`RULES`, and the verdict one column computed in the same pass over the
documents: no shuffle, no user function.

Defined results for odd rows: a null text counts as an empty one; an empty text has
zero words and fails the base rule; rows with repeated or null ids are each judged
on their own; other columns of the input are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.llm.text import SPACE, let, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "auf das dem den der des die ein eine er es für ist im mit nicht sich sie und von zu "
    "al con del el en es la las lo los no para por que se su un una y").split()


class Rule(NamedTuple):
    """A text is kept only if ``low <= metric <= high`` (a bound of None is open)."""

    metric: str
    low: float | None
    high: float | None


#: Ratios are per word or per non-blank line.
RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("upper_ratio", None, 0.6),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the list.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal
    windows together; the union of the repeated windows is then measured by the gaps
    between their sorted positions.
    """
    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def repeated(s: Column) -> Column:
        # Each pair of equal neighbours names both positions; distinct drops the middle ones of a run.
        pairs = F.transform(s, lambda x, k: F.when(
            F.get(s, k - 1)["h"] == x["h"], F.array(F.get(s, k - 1)["i"], x["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

    return let(let(word_list, windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(let(F.sort_array(
            F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), repeated), covered)))


def measure(text: Column) -> dict[str, Column]:
    """Counts of one text as expressions over ``text``."""
    text = F.coalesce(text, F.lit(""))
    only = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "from_words": let(words(text), lambda w: F.struct(
            F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"))),
        "from_lines": let(lines, lambda a: F.struct(
            F.size(a).alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines"),
            F.size(F.filter(a, lambda x: x.rlike(r"^\s*[-*•]"))).alias("n_bullets"),
            F.size(F.filter(a, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipses"))),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": only(SYMBOLS.replace("&", r"\&")),
        "n_upper": only("A-Z"),
    }


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                        max_repeat_percent: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, its counts, ``base_failed``, ``kept`` and the
    names of the rules it broke (``failed``)."""
    found = measure(F.col(text_col))
    counts = docs.select(F.col(id_col).alias(id_col), *(c.alias(name) for name, c in found.items())).select(
        id_col, "from_words.*", "from_lines.*", "word_chars", "n_symbols", "n_upper")
    per = lambda name, of: F.col(name) / F.greatest(F.col(of), F.lit(1))
    metrics = {
        "mean_word_chars": per("word_chars", "n_words"), "symbol_ratio": per("n_symbols", "n_words"),
        "upper_ratio": per("n_upper", "word_chars"), "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"), "bullet_line_ratio": per("n_bullets", "n_lines"),
        "ellipsis_line_ratio": per("n_ellipses", "n_lines"),
    }
    broken = [F.when(~metrics[r.metric].between(
        F.lit(float("-inf") if r.low is None else r.low), F.lit(float("inf") if r.high is None else r.high)),
        F.lit(r.metric)) for r in rules]
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    as_long = lambda *names: [F.col(n).cast("long").alias(n) for n in names]
    return counts.select(
        id_col, *as_long("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed"))
