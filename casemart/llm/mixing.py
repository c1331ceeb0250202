"""Mix sources to target weights by sampling whole documents, matching each word budget as closely as possible.

Each source is first repeated for as many full epochs as fit in its target. The remainder is a subset-sum problem
over the source's length histogram. Its solution is a document count per length, which is filled by seeded sampling.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.ordering import number_rows, running_sums
from casemart.operators.relational import join_null_safe
from casemart.workspace import broadcast_if_small, lookup_table, materialize

# The portion of a budget that is solved by dynamic programming, in words.
_KNAPSACK_WORDS = 2**15


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``draw`` for each row.

    Sizes are in words, split on ASCII whitespace; ``source_size`` and ``target`` are per source. The budget is
    ``budget_share`` of all words, allocated by ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_epochs`` times the source size, with the excess redistributed, and no row has more than ``max_epochs``
    copies. Each source's sampled word count is the reachable sum closest to its target.

    A null source is treated as its own source, and a source without a weight gets no budget. Null or empty texts have
    size 0 and no copies; long texts are never truncated. Rows of equal length are sampled by a hash of seed, id,
    source and text, so results are deterministic under any partitioning. Null ids and duplicate rows get no special
    handling, other columns are ignored, and empty input gives empty output.
    """
    doc_sizes = materialize(docs.select(*_size_and_sample_key(seed)))
    length_counts = materialize(doc_sizes.groupBy("source", "size").count())
    sources = length_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = lookup_table(_allocate_budget(sources, weights, budget_share, max_epochs))

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        epochs, remainder = divmod(round(target), max(source_size, 1))
        counts = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, seed
        )
        quotas = histogram.select(
            ["source", "size", "source_size", "target"]
        ).append_column("drawn", pa.array(counts))
        return quotas.append_column(
            "epochs", pa.array(np.where(histogram["size"].to_numpy() > 0, epochs, 0))
        )

    # A source's histogram is bounded by the word count of its longest document, regardless of its document count.
    histograms = join_null_safe(length_counts, targets, ["source"]).groupBy("source")
    schema = "source string, size bigint, source_size bigint, target double, drawn bigint, epochs bigint"
    quotas = lookup_table(histograms.applyInArrow(compute_quotas, schema))
    ranked = number_rows(
        doc_sizes, ["draw", "doc_id"], "turn", within=["source", "size"]
    )
    copies = F.col("epochs") + (F.col("turn") <= F.col("drawn")).cast("int")
    plan = join_null_safe(ranked, quotas, ["source", "size"])
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "draw",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus planned by ``plan_mix``: one row per copy, with all columns and a 1-based ``copy`` number.

    Rows with the same id, source and text are numbered consecutively as one document. An existing ``copy`` column is
    replaced. All other rows get their copy count from the sampling cutoff for their source and length. The cutoff
    table grows with the number of lengths rather than documents, so texts are not shuffled as long as it and the
    table of duplicates are small enough to broadcast.
    """
    plan = materialize(plan_mix(docs, weights, budget_share, max_epochs, seed))
    key = F.struct("draw", "size", F.zeroifnull("doc_id").alias("id")).alias("key")
    totals = plan.groupBy(key).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    duplicates = materialize(totals.filter(F.col("rows") > 1))
    rows = (
        docs.drop("copy")
        .select(F.struct("*").alias("row"), *_size_and_sample_key(seed))
        .select("*", key)
    )
    if duplicates.isEmpty():
        with_copies = _assign_copies(rows, plan)
    else:
        unique_rows = rows.join(broadcast_if_small(duplicates), "key", "left_anti")
        deduplicated = rows.join(broadcast_if_small(duplicates), "key").dropDuplicates(
            ["key"]
        )
        with_copies = _assign_copies(unique_rows, plan).union(
            deduplicated.select("row", "copies")
        )
    copies = F.col("copies").cast("int")
    return with_copies.select(
        "row.*",
        F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))).alias("copy"),
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select from ``counts`` to get closest to ``budget``.

    All but the last ``_KNAPSACK_WORDS`` are allocated in proportion to the counts, preserving the length distribution.
    A bounded knapsack fits the remainder, and if the fit is not exact, selected documents are exchanged for others.
    The total is the closest reachable sum, with ties going to the lower one.
    """
    selected = np.zeros(len(lengths), np.int64)
    fraction = max(budget - _KNAPSACK_WORDS, 0) / max(int(lengths @ counts), 1)
    carry = 0.0
    for i in sorted(np.flatnonzero(lengths), key=lambda i: -lengths[i]):
        carry += fraction * counts[i] * lengths[i]
        selected[i] = min(counts[i], carry // lengths[i])
        carry -= selected[i] * lengths[i]
    gap = budget - int(lengths @ selected)
    sums, backtrack = _subset_sums(
        lengths, counts - selected, 2 * gap, seed, enough=gap
    )
    return _refine_by_exchange(
        lengths,
        counts,
        selected + backtrack(sums[np.abs(sums - gap).argmin()]),
        budget,
        seed,
    )


def _refine_by_exchange(
    lengths: np.ndarray,
    counts: np.ndarray,
    selected: np.ndarray,
    budget: int,
    seed: int,
) -> np.ndarray:
    """Return ``selected`` after the exchange that brings it closest to ``budget``. Small exchanges are tried first."""
    total = int(lengths @ selected)
    gap = budget - total
    unit = max(int(np.gcd.reduce(lengths)), 1)
    ideal_gain = (gap + (unit - 1) // 2) // unit * unit
    if ideal_gain == 0:
        return selected
    smaller_side_bound = min(
        _exchange_bound(lengths, counts), total, int(lengths @ counts) - total
    )
    limit = _KNAPSACK_WORDS
    max_limit = smaller_side_bound + 2 * abs(gap)
    while True:
        limit = min(2 * limit, max_limit)
        removed, backtrack_removed = _subset_sums(lengths, selected, limit, seed)
        added, backtrack_added = _subset_sums(lengths, counts - selected, limit, seed)
        upper_idx = np.searchsorted(added, removed + gap)
        gains = (
            added.take(np.column_stack([upper_idx - 1, upper_idx]), mode="clip")
            - removed[:, None]
        )
        row, side = divmod((2 * np.abs(gains - gap) + (gains > gap)).argmin(), 2)
        if gains[row, side] == ideal_gain or limit == max_limit:
            return (
                selected
                - backtrack_removed(removed[row])
                + backtrack_added(removed[row] + gains[row, side])
            )


def _exchange_bound(lengths: np.ndarray, counts: np.ndarray) -> int:
    """Return an upper bound on the number of words needed on the smaller side of an exchange.

    Two lists of n lengths, each of at most n units, contain subsets with equal sums, which cancel out. So for any n,
    one side has fewer than n documents of up to n units, plus at most all the longer ones.
    """
    order = np.argsort(lengths)
    sizes = lengths[order]
    words = (lengths * counts)[order]
    units = np.maximum(np.gcd.accumulate(sizes), 1)
    return int(
        (sizes // units * sizes + words.sum() - words.cumsum()).min(initial=words.sum())
    )


def _subset_sums(
    lengths: np.ndarray,
    counts: np.ndarray,
    limit: int,
    seed: int,
    enough: int | None = None,
) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
    """Return the reachable sums up to ``limit`` and a function that recovers the per-length counts for a sum.

    Counts are split into bundles of 1, 2, 4, ... documents, and the bundle that first reaches each sum is recorded
    for backtracking. The search stops early once the sum ``enough`` is reachable.
    """
    bundles = []
    for i in np.flatnonzero(lengths):
        remaining, size = min(counts[i], limit // lengths[i]), 1
        while remaining:
            bundles.append((i, min(size, remaining)))
            remaining, size = remaining - min(size, remaining), 2 * size
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_idx in np.random.default_rng(seed).permutation(len(bundles)):
        i, size = bundles[bundle_idx]
        words = size * lengths[i]
        new_sums = words + np.flatnonzero(reachable[:-words] & ~reachable[words:])
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx
        if enough is not None and reachable[enough]:
            break

    def backtrack(total: int) -> np.ndarray:
        selected = np.zeros(len(lengths), np.int64)
        while total:
            i, size = bundles[backpointers[total]]
            selected[i] += size
            total -= size * lengths[i]
        return selected

    return np.flatnonzero(reachable), backtrack


def _size_and_sample_key(seed: int) -> list[Column]:
    """Return ``doc_id``, ``source``, ``size`` in words, and ``draw``, the hash that orders rows of equal size."""
    size = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    return [
        F.col("doc_id"),
        F.col("source"),
        size.alias("size"),
        sample_key.alias("draw"),
    ]


def _assign_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each ``row`` and its ``copies``. Per source and size, rows up to the sampling cutoff get an extra copy."""
    sort_key = F.struct("draw", "doc_id")
    last_sampled = F.max(F.struct("copies", sort_key.alias("turn"))).alias("last")
    cutoffs = lookup_table(
        plan.groupBy("source", "size").agg(
            last_sampled, F.min("copies").alias("fewest")
        )
    )
    copies = F.when(sort_key <= F.col("last.turn"), F.col("last.copies")).otherwise(
        F.col("fewest")
    )
    return join_null_safe(rows, cutoffs, ["source", "size"]).select(
        "row", copies.alias("copies")
    )


def _allocate_budget(
    sources: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each target is its weight times a common level, limited to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that exactly the preceding sources are capped
    gives each source a lower bound on the level. That bound is exact for one source, so the level is their maximum.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(sources, weights, ["source"], "left")
    weighted = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_words, total_weight = weighted.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    cumulative = running_sums(
        weighted.filter(weight > 0),
        [cap / weight, "source"],
        {"caps": cap, "weights": weight},
    )
    levels = (budget_share * total_words - (F.col("caps") - cap)) / (
        total_weight - (F.col("weights") - weight)
    )
    level = cumulative.agg(F.zeroifnull(F.max(levels))).first()[0]
    return weighted.select(
        "source",
        "source_size",
        F.least(cap.cast("double"), level * weight).alias("target"),
    )
