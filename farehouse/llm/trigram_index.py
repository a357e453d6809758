"""An inverted index of character trigrams for finding the candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Posting lists are split into bitmaps, each
covering a block of 64 document ids. No task needs a full list, and intersection is a bitwise AND within each block.
"""

import re
import warnings
from collections.abc import Collection, Mapping
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.words import select_texts

MAX_EXACT_STRINGS = 16

# A query is an AND of clauses; a clause is an OR of alternatives; an alternative is an AND of trigrams.
TrigramQuery = list[list[frozenset[str]]]

# Nested character classes and Unicode case folding, which Java interprets differently from Python.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|\(\?[a-z]*u")


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a lower-case trigram query that every match of `pattern` satisfies. An empty query matches any text."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return []
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return []
    return _add_required_trigrams(*_analyse_sequence(parsed))


def get_query_trigrams(query: TrigramQuery) -> set[str]:
    return {
        trigram for clause in query for alternative in clause for trigram in alternative
    }


def _add_required_trigrams(
    exact_strings: set[str] | None, query: TrigramQuery
) -> TrigramQuery:
    """Add a clause requiring one of `exact_strings`, provided each is long enough to contain a trigram."""
    if not exact_strings or min(map(len, exact_strings)) < 3:
        return query
    return [
        *query,
        [
            frozenset(text[pos : pos + 3] for pos in range(len(text) - 2))
            for text in sorted(exact_strings)
        ],
    ]


def _analyse_sequence(nodes: syntax.SubPattern) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings that `nodes` can match if there are few enough, otherwise a trigram query."""
    prefixes, query, is_exact = {""}, [], True
    for node in nodes:
        exact_strings, clauses = _analyse_node(*node)
        if exact_strings and len(prefixes) * len(exact_strings) <= MAX_EXACT_STRINGS:
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
        else:
            prefixes, query, is_exact = (
                exact_strings or {""},
                _add_required_trigrams(prefixes, query) + clauses,
                False,
            )
    return (
        (prefixes, []) if is_exact else (None, _add_required_trigrams(prefixes, query))
    )


def _analyse_node(opcode: object, argument) -> tuple[set[str] | None, TrigramQuery]:
    if opcode is syntax.LITERAL and " " <= chr(argument) <= "~":
        return {chr(argument).lower()}, []
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, []
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is syntax.IN:
        return _merge_alternatives([_analyse_node(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if min_repeats > 0:
            return None, _add_required_trigrams(*_analyse_sequence(body))
        if max_repeats == 1:
            return _merge_alternatives([({""}, []), _analyse_sequence(body)])
    return None, []


def _merge_alternatives(
    branches: list[tuple[set[str] | None, TrigramQuery]],
) -> tuple[set[str] | None, TrigramQuery]:
    if all(exact_strings for exact_strings, _ in branches):
        return set().union(*(exact_strings for exact_strings, _ in branches)), []
    queries = [_add_required_trigrams(*branch) for branch in branches]
    return None, (
        [[alternative for query in queries for alternative in query[0]]]
        if all(queries)
        else []
    )


def id_block() -> Column:
    return F.shiftright("doc_id", 6)


def id_bit() -> Column:
    return F.expr("shiftleft(1L, int(doc_id & 63))")


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings with a `docs` bitmap per `trigram` and `block`, restricted to `trigrams` if given.

    Trigrams are three bytes of the lower-cased text. An unrestricted index can be persisted and reused for new rules.
    """
    lowercased = select_texts(documents).select(
        id_block().alias("block"),
        id_bit().alias("docs"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    postings = lowercased.withColumn("at", F.explode(starts)).withColumn(
        "trigram", F.expr("string(substring(bytes, at, 3))")
    )
    if trigrams is None:
        postings = postings.where(
            F.is_valid_utf8("trigram") & (F.length("trigram") == 3)
        )
    else:
        postings = postings.where(F.col("trigram").isin(sorted(trigrams)))
    return postings.groupBy("trigram", "block").agg(F.bit_or("docs").alias("docs"))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `block` that has candidates, with a bitmap column of matching documents named after each query."""
    query_trigrams = set().union(*map(get_query_trigrams, queries.values()))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "docs")))
    by_block = (
        index.where(F.col("trigram").isin(sorted(query_trigrams)))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )

    def get_bitmap(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.lit(0))

    def evaluate_query(query: TrigramQuery) -> Column:
        return _intersect_bitmaps(
            _union_bitmaps(
                _intersect_bitmaps(map(get_bitmap, sorted(alternative)))
                for alternative in clause
            )
            for clause in query
        )

    candidates = by_block.select(
        "block", *(evaluate_query(query).alias(name) for name, query in queries.items())
    )
    return candidates.where(_union_bitmaps(map(F.col, queries)) != 0)


def _intersect_bitmaps(bitmaps) -> Column:
    return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)


def _union_bitmaps(bitmaps) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)
