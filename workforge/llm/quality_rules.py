"""Rule-based quality filter: a threshold table compiled into one projection.

``measures`` turns a text into counts, ``RULES`` bounds ratios of those
counts, and ``judge`` compiles both into columns that Spark evaluates without
user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import WORD, read_table, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "was", "on", "are", "with", "as", "be", "it", "by", "this",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "au", "sur",
    "el", "y", "los", "del", "se", "las", "por", "con", "no", "una", "su", "para", "es", "al", "lo", "como", "o",
)
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A document passes when low <= value <= high; ``value`` is SQL over the measures."""

    name: str
    value: str
    low: float
    high: float


#: The document is rejected for good when one of these fails.
BASE_RULES = (
    Rule("enough_words", "n_words", 50, float("inf")),
    Rule("few_repeated_words", "n_repeat_words / greatest(n_words, 1)", 0, 0.5),
)
RULES = (
    Rule("mean_word_length", "word_chars / greatest(n_words, 1)", 2, 15),
    Rule("symbol_ratio", "n_symbols / greatest(n_words, 1)", 0, 0.3),
    Rule("stop_word_ratio", "n_stop_words / greatest(n_words, 1)", 0.03, 1),
    Rule("duplicate_line_ratio", "n_dup_lines / greatest(n_lines, 1)", 0, 0.5),
)


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column, n: Column) -> Column:
    """How many words lie in 3-word windows that the text holds at least twice.

    Windows are compared by 64-bit hash. Sorting (hash, position) puts equal
    windows side by side, so the cost is that of a sort, not of all pairs.
    """
    pairs = F.zip_with(tokens, F.slice(tokens, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(F.zip_with(pairs, F.slice(tokens, F.lit(3), n), lambda p, c: F.xxhash64(p, c)), F.lit(1), F.greatest(n - 2, F.lit(0)))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(
            placed,
            lambda s: F.flatten(
                F.zip_with(
                    s,
                    F.slice(s, F.lit(2), F.size(s)),
                    lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(F.array_distinct(twice), lambda i: F.array(i, i + 1, i + 2)))))

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _passes(rules: Sequence[Rule]) -> Column:
    out = F.lit(True)
    for r in rules:
        value = F.expr(r.value)
        if r.low > float("-inf"):
            out = out & (value >= F.lit(r.low))
        if r.high < float("inf"):
            out = out & (value <= F.lit(r.high))
    return out


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``; one row in, one row out.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged alike. Input columns named like an output column are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    with_words = docs.withColumns({"_tokens": words(text), "_lines": plain_lines})
    tokens, lines = F.col("_tokens"), F.col("_lines")
    measured = with_words.withColumns(
        {
            "n_words": F.size(tokens).cast("long"),
            "word_chars": F.char_length(F.array_join(tokens, "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(tokens, F.size(tokens)).cast("long"),
            "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        }
    ).drop("_tokens", "_lines")
    failed = ~_passes(base_rules)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & _passes(rules)})


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns only."""
    judged = judge(docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])), text_col=text_col)
    # An explode instead of a filter: Spark would push a filter below the measures and evaluate them once per rule.
    passed = judged.select("_row", F.explode(F.filter(F.array("kept"), lambda k: k)))
    return passed.select("_row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
