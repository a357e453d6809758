from collections import Counter

import pytest

from farehouse.llm import queries
from farehouse.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Rule,
    compute_rule_ablations,
    apply_policy,
    measure,
    evaluate_rules,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    uses_python_udf,
    words,
)

CLEAN_TEXT = generate_text(0, 200)
# Synthetic low-quality texts, each mapped to the rules it fails.
LOW_QUALITY_CASES = {
    "too short": {"too_short"},
    "buy this now " * 30: {"repeated_phrases"},
    CLEAN_TEXT.replace(" ", "### "): {"symbols"},
    CLEAN_TEXT + "\nmenu" * 5: {"repeated_lines"},
    CLEAN_TEXT.replace("x", "x" * 20): {"odd_word_length"},
    CLEAN_TEXT.replace("w", "WORD"): {"shouting"},
    "HELLO THERE": {"too_short", "shouting"},
}


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_CASES,
        "a a a",
        "a a a a",
        "a b c x a b c",
        *(generate_text(n, n, 4) for n in range(40)),
    ]
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert rows(measure(documents(spark, texts)).drop("n_capitals")) == expected


def test_query_matches_reference_sql_and_rejects_base_rule_failures(spark, typical):
    results_df = queries.quality_rule_results(spark, typical)
    expected = run_sql(typical, queries.RULE_MEASUREMENTS_SQL)
    assert_same_rows(results_df.select(expected.column_names).toArrow(), expected)
    assert results_df.where("kept AND base_failed").isEmpty()


def test_rules_set_distinct_bits_and_policies_check_only_their_mask(spark):
    results_df = evaluate_rules(documents(spark, [*LOW_QUALITY_CASES, CLEAN_TEXT]))
    failed_rules = [
        {rule.name for rule in RULES if bits & rule.mask}
        for _, bits in rows(results_df, "doc_id", "failure_bits")
    ]
    assert failed_rules == [*LOW_QUALITY_CASES.values(), set()] and not uses_python_udf(
        results_df
    )
    assert rows(apply_policy(results_df).where("kept"), "doc_id", "policy_version") == [
        (7, 2)
    ]
    assert apply_policy(results_df, BASE_POLICY).where("kept").count() == 5


def test_ablations_report_data_recovered_by_disabling_each_rule(spark):
    report = {
        rule: metrics
        for rule, *metrics in rows(
            compute_rule_ablations(
                evaluate_rules(documents(spark, [*LOW_QUALITY_CASES, CLEAN_TEXT]))
            )
        )
    }
    assert report["too_short"] == [2, 1, 2, 32] and report["shouting"] == [2, 1, 200, 1]
    assert report["symbols"] == [1, 1, 200, 0]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    edge_cases_df = documents(
        spark, more=[(1, CLEAN_TEXT, None, None)] * 2 + [(None, None, None, None)]
    )
    assert rows(apply_policy(evaluate_rules(edge_cases_df)), "doc_id", "kept") == [
        (None, False),
        (1, True),
        (1, True),
    ]
    assert {
        tuple(metrics)
        for _, *metrics in rows(
            compute_rule_ablations(evaluate_rules(documents(spark)))
        )
    } == {(0, 0, 0, 0)}


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(documents(spark), [*RULES, Rule(0, "again", "false")])
