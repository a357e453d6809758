"""Scan text for credentials. Uses only Spark expressions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with no required
trigrams, such as a plain sequence of hexadecimal digits, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import stored
from farehouse.llm.trigram_index import (
    build_index,
    id_bit,
    id_block,
    search_index,
    build_trigram_query,
    get_query_trigrams,
)
from farehouse.llm.words import select_texts
from farehouse.operators.joins import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must not match the empty string. Matches need at least `min_length` characters in `group`."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{30,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)(?<!\w)bearer [A-Za-z0-9+/_.=-]{32,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{6,}@"),
)


def find_secret_spans(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` (`kind`, `start`, `end`), sorted by start and then rule order.

    Spans cover the full match, as zero-based code point offsets with an exclusive end. Each rule finds leftmost
    non-overlapping matches, and a match that is too short still consumes its text. Null and empty texts have no spans.
    Rows with the same id each get their own spans, and rows with a null id are scanned by every rule. `index` is the
    materialized `build_index` output for the same documents; if omitted, the postings the rules need are built here.
    """
    candidates, may_match = _prefilter_with_index(select_texts(documents), rules, index)
    matches = (
        F.when(may_match[rule], _find_matches(F.col("text"), rule, rank))
        for rank, rule in enumerate(rules)
    )
    ordered = F.sort_array(F.flatten(F.array_compact(F.array(*matches))))
    spans = F.transform(
        ordered,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return candidates.select("doc_id", spans.alias("spans"))


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Explode the output of `find_secret_spans` into distinct rows of `doc_id`, `kind`, `start` and `end`."""
    # An outer generator stops Spark from inferring a filter that would evaluate the regexes a second time.
    exploded = find_secret_spans(documents, rules, index).select(
        "doc_id", F.inline_outer("spans")
    )
    return exploded.where(F.col("kind").isNotNull()).distinct()


def _prefilter_with_index(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, dict[SecretRule, Column]]:
    """Return the texts joined with the index search results, and a predicate per rule selecting the rows to scan."""
    rule_cols = {rule: f"rule_{i}" for i, rule in enumerate(rules)}
    queries = {
        rule_cols[rule]: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    if queries:
        if index is None:
            index = build_index(
                texts, set().union(*map(get_query_trigrams, queries.values()))
            )
        texts = lookup_join(
            texts.withColumn("block", id_block()),
            stored(search_index(index, queries)),
            ["block"],
        )

    def is_candidate(name: str) -> Column:
        return F.col("doc_id").isNull() | (F.col(name).bitwiseAND(id_bit()) != 0)

    return texts, {
        rule: is_candidate(name) if name in queries else F.lit(True)
        for rule, name in rule_cols.items()
    }


def _find_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return `start`, `rank`, `kind` and `end` for each match meeting `min_length`; null if the regex never matches."""

    def measure_match(segment: Column) -> Column:
        gap, length, secret_length = (F.length(segment[name]) for name in "012")
        meets_min_length = secret_length >= rule.min_length
        return F.struct(
            (gap + length).alias("end"),
            length.alias("length"),
            meets_min_length.alias("counts"),
        )

    def to_span(match: Column) -> Column:
        end = match["end"].cast("long")
        fields = {
            "start": end - match["length"],
            "rank": F.lit(rank),
            "kind": F.lit(rule.kind),
            "end": end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    full_matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    segments = F.filter(
        F.arrays_zip(F.split(text, rule.pattern), full_matches, secrets),
        lambda s: s["1"].isNotNull(),
    )
    matches = _accumulate_end_offsets(F.transform(segments, measure_match))
    return F.when(
        text.rlike(rule.pattern),
        F.transform(F.filter(matches, lambda match: match["counts"]), to_span),
    )


def _accumulate_end_offsets(matches: Column) -> Column:
    """Convert each `end` from an offset relative to the previous match into an absolute offset in the text.

    Uses the Hillis-Steele (1986) prefix sum, which takes O(n log n) work for n matches and avoids exploding the array.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def add_offset(match: Column, i: Column) -> Column:
            return match.withField(
                "end",
                match["end"] + F.coalesce(F.get(acc, i - stride)["end"], F.lit(0)),
            )

        return F.when(stride < F.size(acc), F.transform(acc, add_offset)).otherwise(acc)

    return F.aggregate(F.lit([2**level for level in range(31)]), matches, scan_step)
