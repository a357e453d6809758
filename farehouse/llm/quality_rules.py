"""Heuristic quality rules, recorded as per-document metrics and a failure bitmask. Uses only Spark expressions.

Scanning the text is the expensive part, so `evaluate_rules` evaluates all rules in one pass. A policy is a mask over
the failure bits, so applying another policy version or running rule ablations reads only the small results table.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.words import WORD, select_texts
from farehouse.operators.frames import explode_records

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate on the metrics. Its `bit` (0 to 62) must never change once results are persisted."""

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (rule.mask for rule in self.rules), 0)

    def violations(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = Rule(
    3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"
)
ABNORMAL_WORD_LENGTH = Rule(
    4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
EXCESSIVE_UPPERCASE = Rule(5, "shouting", "100 * n_capitals > 50 * word_chars")
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    SYMBOLS,
    REPEATED_LINES,
    ABNORMAL_WORD_LENGTH,
    EXCESSIVE_UPPERCASE,
)

BASE_POLICY = QualityPolicy(1, (TOO_SHORT, REPEATED_PHRASES))
PROSE_POLICY = QualityPolicy(2, RULES)


def measure(documents: DataFrame) -> DataFrame:
    """Compute text metrics for each row of `documents` without a shuffle. All are zero for null or empty text.

    `n_words` counts words; `word_chars`, `n_symbols` and `n_capitals` count characters; `n_lines` counts non-blank
    lines and `n_dup_lines` those that duplicate an earlier one; `n_repeat_words` counts words in repeated trigrams.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = select_texts(documents).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(words))
    return with_trigrams.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = (F.slice(words, start, n_trigrams) for start in (1, 2, 3))
    return F.when(
        n_trigrams > 1,
        F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams))),
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        return reduce(
            operator.and_,
            (trigrams[i][field] == trigrams[i - 1][field] for field in "210"),
        )

    def get_word_positions(i: Column) -> Column:
        return F.array(
            *(trigrams[i - lag]["3"] + offset for lag in (0, 1) for offset in (0, 1, 2))
        )

    repeats = F.filter(
        F.sequence(F.lit(1), F.array_size(trigrams) - 1), equals_previous
    )
    return F.coalesce(
        F.array_size(
            F.array_distinct(F.flatten(F.transform(repeats, get_word_positions)))
        ),
        F.lit(0),
    )


def evaluate_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the metrics and `failure_bits` bitmask for every row, including duplicates and rows with a null id.

    Materialize the result before applying policies to it.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Every rule needs a bit of its own between 0 and 62")
    failures = (F.when(F.expr(rule.fails), rule.mask).otherwise(0) for rule in rules)
    return measure(documents).withColumn(
        "failure_bits", sum(failures, F.lit(0).cast("long"))
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add a `kept` flag for each document and the `policy_version` that produced it."""
    return rule_results.withColumns(
        {"kept": policy.violations() == 0, "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Report what each `rule` in a policy rejects and what removing it would recover.

    `failed_docs` counts documents that fail the rule. `recovered_docs` and `recovered_words` cover those that fail
    only that rule. `overlap_bits` is a bitmask of the other rules that fail on any of the same documents.
    """
    violation_counts = rule_results.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    bits = F.col("bits")

    def build_ablation_record(rule: Rule) -> dict[str, object]:
        fails = bits.bitwiseAND(rule.mask) != 0
        is_only_failure = bits == rule.mask
        totals = {
            "failed_docs": F.sum(F.when(fails, F.col("docs"))),
            "recovered_docs": F.sum(F.when(is_only_failure, F.col("docs"))),
            "recovered_words": F.sum(F.when(is_only_failure, F.col("words"))),
            "overlap_bits": F.bit_or(F.when(fails, bits.bitwiseXOR(rule.mask))),
        }
        return {
            "rule": rule.name,
            **{name: F.coalesce(total, F.lit(0)) for name, total in totals.items()},
        }

    return violation_counts.agg(
        explode_records(build_ablation_record(rule) for rule in policy.rules)
    )
