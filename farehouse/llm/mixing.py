"""Mix sources to target weights when a document may belong to several sources.

Documents with the same set of sources, their *pattern*, are interchangeable. Word counts are aggregated by pattern, a
minimum-cost flow allocates each pattern's words to the source quotas, and documents are sampled in a seeded order
until each allocation is filled. Only the per-pattern aggregates are collected to the driver.
"""

from collections import Counter, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import join_by_id, stored
from farehouse.llm.words import select_texts, word_count
from farehouse.operators.frames import collect_bounded, create_local_df
from farehouse.operators.running import running_total

MAX_PATTERNS = 100_000
COST_STEPS_PER_EPOCH = 4
DOCS_PER_BAND = 100_000

Source = str | None
Pattern = tuple[Source, ...]


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `sources` and `size` in words. Input `source` is a nullable name or an array."""
    is_array = documents.select("source").dtypes[0][1].startswith("array")
    sources = (F.col("source") if is_array else F.array("source")).cast("array<string>")
    pattern = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None)))))
    with_sizes = select_texts(documents, pattern.alias("sources")).withColumn(
        "size", word_count(F.col("text"))
    )
    return with_sizes.drop("text")


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split `budget` by weight, capping targets at `max_epochs` times the source size and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget_left * active_weights[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        budget_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def solve_min_cost_flow(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[Pattern]]:
    """Allocate words from patterns to sources, filling as much of the quotas as possible with minimal repetition.

    Each pattern's capacity is split into fractional-epoch steps of increasing cost, which makes the cost convex. All
    other edges have zero cost, so any path from the cheapest step with residual capacity is a shortest augmenting
    path, and the successive shortest path algorithm reduces to filling the steps in order.
    """
    flow = {source: Counter() for source in quotas}
    unmet_demand, used = dict(quotas), Counter()
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for pattern, size in supplies.items():
            capacity = size * step // COST_STEPS_PER_EPOCH
            while used[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flow, unmet_demand)
            ):
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                end_source = path[-1][1]
                residuals = [
                    capacity - used[pattern],
                    unmet_demand[end_source],
                    *(flow[source][supplier] for supplier, source in reverse_edges),
                ]
                bottleneck = min(residuals)
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= bottleneck
                used[pattern] += bottleneck
                unmet_demand[end_source] -= bottleneck
    return flow


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter[Pattern]],
    unmet_demand: Mapping[Source, int],
) -> list[tuple[Pattern, Source]]:
    """Find a path from `start` to a source with unmet demand. Each edge but the last frees another pattern's words."""
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if unmet_demand[source] > 0:
                return [*path, (pattern, source)]
        for source in pattern:
            if source not in visited:
                visited.add(source)
                queue.extend(
                    (supplier, [*path, (pattern, source)])
                    for supplier, n_words in flow[source].items()
                    if n_words
                )
    return []


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. `weights` is a mapping by source, or a list cycled over sources by name, nulls last.

    The word budget is `share` times the corpus size, and no document is sampled more than `max_epochs` times.
    """

    weights: Mapping[Source, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def weights_of(self, sources: Sequence[Source]) -> Mapping[Source, float]:
        if isinstance(self.weights, Mapping):
            return self.weights
        return dict(zip(sorted(sources, key=_source_sort_key), cycle(self.weights)))


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def mix_sources(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how often each source samples each document. `sizes` is materialized `compute_document_sizes` output.

    Returns one row per document and source: `doc_id`, `size`, the `source` with its `source_size` and `target`, the
    number of whole `copies`, and the words `taken`. A source misses its target by at most one document per pattern it
    samples from, unless overlapping sources together need more than `max_epochs` epochs of their shared words.

    Documents with no words and sources with no weight are not sampled. Duplicate rows and rows with a null id are
    treated as separate documents. Raises an error if there are more than `MAX_PATTERNS` distinct patterns.
    """
    totals = collect_bounded(
        sizes.groupBy("sources").agg(F.sum("size"), F.count("*")), MAX_PATTERNS
    )
    supplies = {
        tuple(row[0]): row[1]
        for row in sorted(totals, key=lambda row: list(map(_source_sort_key, row[0])))
    }
    allocations = create_local_df(
        sizes.sparkSession,
        _allocate_word_ranges(supplies, config),
        "sources array<string>, source string, source_size long, target double, first long, last long",
    )

    hashed = sizes.select(
        "doc_id",
        "sources",
        "size",
        F.xxhash64("doc_id", F.lit(config.seed)).alias("draw"),
    )
    band_bits = max(
        8, (max((row[2] for row in totals), default=0) // DOCS_PER_BAND).bit_length()
    )
    cumulative = running_total(
        hashed,
        ["sources"],
        ["draw", "size"],
        F.shiftright("draw", 64 - band_bits),
        "size",
    )

    def count_copies_before(offset_col: str) -> Column:
        """Count how often a document's midpoint occurs before a word offset, cycling over the pattern's documents."""
        return F.expr(
            f"({offset_col} + group_total - 1 - (running_total - size + size div 2)) div group_total"
        )

    copies = F.when(
        F.col("size") > 0, count_copies_before("last") - count_copies_before("first")
    ).otherwise(0)
    sampled = cumulative.join(F.broadcast(allocations), "sources").withColumn(
        "copies", copies
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def resample_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy of a document and all original columns.

    Rows with the same id split its copies evenly, rounded to the nearest integer. Rows with a null id are dropped.
    """
    docs_with_id = documents.where(F.col("doc_id").isNotNull())
    sizes = stored(compute_document_sizes(docs_with_id))
    per_id = (
        mix_sources(sizes, config)
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copies"))
    )
    per_row = per_id.join(sizes.groupBy("doc_id").count(), "doc_id").selectExpr(
        "doc_id", "round(copies / count) AS n"
    )
    sampled = join_by_id(docs_with_id, stored(per_row.where("n > 0")), "inner")
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))
    ).select("document.*")


def _allocate_word_ranges(
    supplies: Mapping[Pattern, int], config: MixConfig
) -> list[tuple]:
    """Assign each pattern's sources consecutive word ranges, `first` to `last`, that wrap around its documents."""
    sizes = Counter()
    for pattern, size in supplies.items():
        sizes.update(dict.fromkeys(pattern, size))
    budget = Fraction(config.share) * sum(supplies.values())
    targets = compute_capped_targets(
        sizes, config.weights_of(list(sizes)), budget, config.max_epochs
    )
    flow = solve_min_cost_flow(
        supplies,
        {source: round(target) for source, target in targets.items()},
        config.max_epochs,
    )
    allocations = []
    for pattern in supplies:
        offset = 0
        for source in pattern:
            start = offset
            offset = offset + flow[source][pattern]
            allocations.append(
                (
                    list(pattern),
                    source,
                    sizes[source],
                    float(targets[source]),
                    start,
                    offset,
                )
            )
    return allocations
