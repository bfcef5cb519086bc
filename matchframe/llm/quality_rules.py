"""Document quality from rules that vote, weighed by estimated accuracy.

Each rule looks at one measure of a text and votes good, votes bad or
abstains.  Nobody labels documents: expectation-maximisation over the counts
of vote patterns estimates how often each rule is right, and the posterior
probability of "good" decides.  Everything runs as DataFrame expressions; the
loop reads one row of sums per iteration from a table of at most three to the
power of the number of rules rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.columns import words
from matchframe.session import cut_lineage

# measure: (good up to, bad above).  Between the two the rule abstains; rules
# that only look for a fault never vote good.
NEVER = -1.0
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "repeated_line_share": (NEVER, 0.3),
    "repeated_word_share": (NEVER, 0.3),
    "upper_case_share": (NEVER, 0.4),
    "word_length_error": (2.0, 4.0),
    "shouts_per_word": (NEVER, 0.3),
}
USUAL_WORD_LENGTH = 5.5
ITERATIONS = 12


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, one row per document.

    A word is in ``n_repeat_words`` if any window of three words that covers
    it occurs twice or more in the text.  NULL texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    windows = F.when(F.size("words") > 2, F.slice(F.transform(
        "words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
                                       i.alias("i"))), F.lit(1), F.size("words") - 2))
    base = base.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_shouts"),
        lines.alias("lines"), F.array_sort(windows).alias("windows"))
    # Equal windows are neighbours after sorting.
    again = F.filter("windows", lambda x, k: F.coalesce(x.h == F.get("windows", k - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get("windows", k + 1).h, F.lit(False)))
    base = base.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_upper", "n_shouts",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array_sort(F.transform(again, lambda x: x.i)).alias("at"))
    covered = F.aggregate(
        F.transform("at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return base.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def rule_measures() -> dict[str, Column]:
    """The measure behind each rule; NULL (the rule abstains) without words."""
    per_word = lambda name: F.col(name) / F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "repeated_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeated_word_share": per_word("n_repeat_words"),
        "upper_case_share": F.col("n_upper") / F.nullif(F.col("word_chars"), F.lit(0)),
        "word_length_error": F.abs(per_word("word_chars") - USUAL_WORD_LENGTH),
        "shouts_per_word": per_word("n_shouts"),
    }


Chances = dict[tuple[str, int], tuple[float, float]]


def _log_odds(prior: float, chances: Chances) -> Column:
    """Log odds of "good" given the votes (1 good, 0 bad, NULL abstains).

    ``chances`` holds for each rule and vote how often good and bad documents
    get that vote.  A rule that abstains says nothing.
    """
    total = F.lit(math.log(prior / (1 - prior)))
    for (rule, vote), (on_good, on_bad) in chances.items():
        total = total + F.when(F.col(rule) == vote, math.log(on_good / on_bad)).otherwise(0.0)
    return total


def estimate_rules(patterns: DataFrame, iterations: int = ITERATIONS) -> tuple[float, Chances]:
    """Share of good documents and the rules' vote chances, from vote counts.

    ``patterns`` has a column per rule and ``n``.  Starts from the belief that
    a fault is twenty times likelier on bad documents.  That belief also
    counts as much as a twentieth of the documents, which keeps "good" and
    "bad" from changing places; an empty table returns it.
    """
    start = {1: (0.6, 0.3), 0: (0.02, 0.4)}
    prior, chances = 0.8, {(rule, vote): start[vote] for rule in RULES for vote in (1, 0)}
    for _ in range(iterations):
        good = F.lit(1.0) / (1 + F.exp(-_log_odds(prior, chances)))
        sums = [F.sum("n").alias("n"), F.sum(F.col("n") * good).alias("good")]
        for rule, vote in chances:
            voted = F.when(F.col(rule) == vote, F.col("n")).otherwise(0)
            sums += [F.sum(voted * good).alias(f"{rule}_{vote}_good"),
                     F.sum(voted * (1 - good)).alias(f"{rule}_{vote}_bad")]
        row = {k: v or 0 for k, v in patterns.agg(*sums).first().asDict().items()}
        belief = row["n"] / 20 + 1
        bad = row["n"] - row["good"]
        prior = (row["good"] + 0.8 * belief) / (row["n"] + belief)
        chances = {(r, v): ((row[f"{r}_{v}_good"] + start[v][0] * belief) / (row["good"] + belief),
                            (row[f"{r}_{v}_bad"] + start[v][1] * belief) / (bad + belief)) for r, v in chances}
    return prior, chances


def score_quality(docs: DataFrame, min_words: int = 50, keep_from: float = 0.5) -> DataFrame:
    """Decide for every document whether its text is worth keeping.

    Adds to the measures of :func:`text_measures`: ``base_failed`` (fewer than
    ``min_words`` words, or over half of them in repeated windows), ``quality``
    (posterior probability of "good") and ``kept`` (not base_failed and
    quality at least ``keep_from``).  One row per input row; NULL or empty
    texts fail.
    """
    votes = [F.when(m <= RULES[r][0], 1).when(m > RULES[r][1], 0).alias(r) for r, m in rule_measures().items()]
    measured = cut_lineage(text_measures(docs)).select("*", *votes)
    patterns = measured.groupBy(*RULES).agg(F.count("*").alias("n")).cache()
    prior, chances = estimate_rules(patterns)
    patterns.unpersist()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-_log_odds(prior, chances)))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= keep_from)).alias("kept"), quality.alias("quality"))
