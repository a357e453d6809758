"""Tests for secret scanning. All credentials here are fake and grant no access."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import queries
from farehouse.llm.secret_scan import RULES, SecretRule, find_secrets, find_secret_spans
from farehouse.llm.trigram_index import build_index, search_index, build_trigram_query
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql, uses_python_udf

FRAGMENTS = [
    *(
        "Password",
        "passwd",
        "API_key",
        "apikey",
        "token",
        "secret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "\U0001f600",
        "İ",
    ),
    *("AKIA", "AKIAMADEUPMADEUP0", "MADEUP123", "0123abcd", "not-a-real-one"),
    *("ghp_" + "x" * 36, "xoxb-0000000000", "Bearer " + "z" * 32),
    *(
        "-----BEGIN TEST PRIVATE KEY-----",
        "db://me:madeup@host",
        " eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
    ),
]


def reference_spans(text, rules=RULES):
    matches = [
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    ]
    return [
        (rule.kind, *match.span())
        for rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]


def test_spans_match_full_scan_with_and_without_prebuilt_index(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "0123456789abcdef " * 3_000,
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(600)),
    ]
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    )
    assert {kind for _, kind, _, _ in expected} == {rule.kind for rule in RULES}
    corpus = documents(spark, texts)
    secrets_df = find_secrets(corpus)
    assert (
        rows(secrets_df) == expected
        and not uses_python_udf(secrets_df)
        and not uses_python_udf(build_index(corpus))
    )
    assert rows(find_secrets(corpus, index=build_index(corpus))) == expected


def test_match_below_min_length_still_consumes_input(spark):
    assert find_secrets(
        documents(spark, ["token=secret: ZZZZZZZZZZZZZZ", "AKIA" + "Z" * 13])
    ).isEmpty()


def test_handles_duplicate_rows_edge_case_ids_and_empty_input(spark):
    text = "a token=ZZZZZZZZZZZZ"
    edge_cases_df = documents(
        spark, more=[(doc_id, text, None, None) for doc_id in (None, -1, 63, 63, 2**62)]
    )
    assert rows(find_secrets(edge_cases_df)) == [
        (doc_id, "assign", 2, 20) for doc_id in (None, -1, 63, 2**62)
    ]
    assert find_secrets(documents(spark)).isEmpty()
    assert rows(
        find_secrets(documents(spark, ["pin 1234"]), [SecretRule("pin", r"\d{4}")])
    ) == [(0, "pin", 4, 8)]


def test_report_keeps_spans_per_row_for_duplicate_or_null_ids(spark, tmp_path):
    secret = "token=ZZZZZZZZZZZZ"
    records = [
        (None, secret),
        (None, None),
        (5, secret),
        (5, secret),
        (5, f"a {secret}"),
        (5, "clean"),
    ]
    documents(spark, more=[(*row, None, None) for row in records]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(
        queries.secret_report(spark, str(tmp_path)), "doc_id", "n_assign", "spans"
    ) == [
        (None, 0, ""),
        (None, 1, "assign:0:18"),
        (5, 0, ""),
        *[(5, 1, "assign:0:18")] * 2,
        (5, 1, "assign:2:20"),
    ]


def test_finds_spans_in_document_with_many_secrets_without_shuffle(spark):
    spans_df = find_secret_spans(documents(spark, ["é 0123456789abcdef" * 100_000]))
    assert (
        "Exchange hashpartitioning"
        not in spans_df._jdf.queryExecution().executedPlan().toString()
    )
    assert spans_df.first().spans == [
        ("hex", 18 * n + 2, 18 * n + 18) for n in range(100_000)
    ]


def test_index_returns_only_documents_with_required_trigrams(spark):
    index_df = build_index(documents(spark, ["colour", "COLOR me", "col lor", "grey"]))
    assert rows(
        search_index(index_df, {"spelled": build_trigram_query("colou?r|gr[ae]y")})
    ) == [(0, 0b1011)]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "ab|cde", "(abc)*", r"\p{L}abc", "[a[b]]cd", "(?iu)secret"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == []


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.data(),
    st.sampled_from(
        [
            "ab(cd|e[fg])+hi?jk",
            "(foo|ba+rx|qux.*zap)e",
            "[ab][cd][ef][gh][ij]",
            "A?bCd{2,}",
        ]
    ),
)
def test_every_match_satisfies_the_trigram_query(data, pattern):
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet=st.characters(codec="ascii"))
    ).lower()
    for clause in build_trigram_query(pattern):
        assert any(
            all(trigram in text for trigram in alternative) for alternative in clause
        )


def test_report_lists_every_document_with_spans_sorted_by_start(spark, typical):
    def format_spans(text):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(reference_spans(text), key=lambda s: s[1])
        )

    records = run_sql(
        typical, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    expected = [
        (row["doc_id"], (spans := format_spans(row["text"])), spans.count("hex:"))
        for row in records
    ]
    assert (
        rows(queries.secret_report(spark, typical), "doc_id", "spans", "n_hex")
        == expected
    )
