"""Mix sources to target weights by allocating a token budget down a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to its siblings,
and only propagates to a higher level once they are all at capacity. Each leaf then samples its documents in
epochs, each a seeded shuffle, until it reaches its budget.

The hierarchy is stored as one DataFrame per level, and each leaf's cutoff is computed from histograms. Neither the
number of sources nor their size is limited by a single machine, and the documents are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.llm.documents import join_stored
from hireloom.operators.joins import lookup_join
from hireloom.session import materialize


@dataclass(frozen=True)
class MixtureConfig:
    weights: Mapping[str, Mapping[str | tuple[str, ...], float]]
    """For each hierarchy column, from the top down, the weights of its values relative to their siblings.

    A key is either a column value or the full path to a node, which takes precedence. Unlisted values
    and nulls default to 1. A weight of 0 excludes the branch.
    """
    tokens: int | None = None
    """The total token budget. Defaults to ``share`` of all available tokens."""
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        all_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            not self.weights
            or self.max_epochs < 1
            or min(*all_weights, self.share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level and an epoch, and no negative weight or size."
            )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return each sampled row of ``docs`` once per zero-based ``epoch`` that includes it.

    ``tokens`` is a row's token count, with null treated as 0. Each leaf takes the shortest prefix of
    its epochs that reaches its budget, so it overshoots by less than one document. Each epoch is
    ordered by a seeded hash of the ``identity`` columns, and rows that match on them are included or
    excluded together. Null is a valid hierarchy value. An existing ``epoch`` column is overwritten.
    """
    key_cols = [_path(config).alias("path"), F.xxhash64(*identity).alias("identity")]
    doc_sizes = materialize(
        docs.select(
            *key_cols, F.greatest(tokens, F.lit(0)).cast("bigint").alias("tokens")
        )
    )
    cutoffs = _find_epoch_cutoffs(
        doc_sizes, _leaf_budgets(doc_sizes, config), config.seed
    )

    rows = docs.drop("epoch").select(*key_cols, F.struct("*").alias("row"))
    joined = join_stored(rows, cutoffs, ["path"], "inner", "identity")
    in_last_epoch = F.coalesce(
        _shuffle_key(config.seed) <= F.col("last_turn"), F.lit(False)
    )
    epochs = F.col("full_epochs") + in_last_epoch.cast("int")
    return joined.select(
        "row.*",
        F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1))).alias("epoch"),
    )


def plan_budgets(docs: DataFrame, config: MixtureConfig, tokens: Column) -> DataFrame:
    """Return each leaf's hierarchy columns, ``documents`` count, ``available`` tokens and token ``budget``."""
    doc_sizes = docs.select(
        _path(config).alias("path"),
        F.greatest(tokens, F.lit(0)).cast("bigint").alias("tokens"),
    )
    level_cols = [
        F.col("path")[depth].alias(name) for depth, name in enumerate(config.weights)
    ]
    return _leaf_budgets(doc_sizes, config).select(
        *level_cols, "documents", "available", "budget"
    )


def _path(config: MixtureConfig) -> Column:
    return F.array(*[F.col(name).cast("string") for name in config.weights])


def _weight(weights: Mapping[str | tuple[str, ...], float]) -> Column:
    path = F.col("path")
    by_path = [
        F.when(path == F.lit(list(key)), weight)
        for key, weight in weights.items()
        if isinstance(key, tuple)
    ]
    by_value = {
        key: float(weight)
        for key, weight in weights.items()
        if not isinstance(key, tuple)
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_value)), F.lit(list(by_value.values()))
    ).cast("map<string, double>")
    return F.coalesce(
        *by_path, F.try_element_at(weight_map, F.element_at(path, -1)), F.lit(1.0)
    )


def _leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate token capacity bottom-up, then allocate the budget top-down."""
    leaves = doc_sizes.groupBy("path").agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("available")
    )
    nodes = materialize(leaves).withColumn(
        "capacity", F.col("available") * config.max_epochs
    )
    levels = []
    for weights in reversed(list(config.weights.values())):
        nodes = nodes.withColumns(
            {
                "weight": _weight(weights),
                "parent": F.slice("path", 1, F.size("path") - 1),
            }
        )
        levels.append(
            nodes.withColumn(
                "capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0)
            )
        )
        totals = [
            F.sum(name).alias(name) for name in ("documents", "available", "capacity")
        ]
        nodes = levels[-1].groupBy(F.col("parent").alias("path")).agg(*totals)

    target_tokens = (
        F.floor(F.col("available") * config.share)
        if config.tokens is None
        else F.lit(config.tokens)
    )
    nodes = nodes.withColumn("budget", F.least(target_tokens, "capacity"))
    for children in reversed(levels):
        parents = materialize(
            nodes.select("path", "budget").toDF("parent", "parent_budget")
        )
        nodes = _allocate_child_budgets(
            lookup_join(
                children.where("capacity > 0"), parents, "parent", spread_by="path"
            )
        )
    return nodes.select("path", "documents", "available", "budget")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Add ``budget`` by water-filling: min(capacity, weight * level), at the level that exhausts the parent's budget.

    Children saturate in order of capacity / weight. Each child gives a candidate level by assuming
    that only the children before it are saturated. The true level is the maximum candidate.
    """
    siblings = Window.partitionBy("parent")
    capacity = F.col("capacity")
    weight = F.col("weight")
    parent_budget = F.col("parent_budget")
    fill_order = [capacity / weight, F.col("path")]
    remaining_budget = (
        parent_budget - F.sum(capacity).over(siblings.orderBy(fill_order)) + capacity
    )
    remaining_weight = F.sum(weight).over(
        siblings.orderBy([key.desc() for key in fill_order])
    )
    with_level = children.withColumn("level", remaining_budget / remaining_weight)
    allocations = with_level.withColumn(
        "exact", F.least(capacity, F.max("level").over(siblings) * weight)
    )

    # Round to whole tokens using the largest remainder method.
    floored = F.floor("exact")
    remainder_rank = F.row_number().over(
        siblings.orderBy(floored - F.col("exact"), "path")
    )
    round_up = remainder_rank <= parent_budget - F.sum(floored).over(siblings)
    return allocations.withColumn(
        "budget", F.least(capacity, floored + round_up.cast("int"))
    )


def _shuffle_key(seed: int) -> Column:
    """Return the seeded hash that orders a row within its leaf's final, partial epoch."""
    return F.xxhash64("identity", F.lit(seed), "full_epochs")


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and ``last_turn``, the last shuffle key of its partial epoch (null if none).

    The shuffle keys of a leaf with n documents are split into about sqrt(n) range buckets. One running
    sum finds the bucket in which the budget is reached, and a second finds the key within it.
    """
    leaves = materialize(
        budgets.selectExpr(
            "path",
            "int(budget div available) AS full_epochs",
            "budget % available AS needed",
            "63 - int(log2(documents) / 2) AS stretch_bits",
        )
    )
    keyed = lookup_join(
        doc_sizes, leaves.where("needed > 0"), "path", spread_by="identity"
    ).withColumn("turn", _shuffle_key(seed))
    keyed = keyed.withColumn("stretch", F.expr("shiftright(turn, stretch_bits)"))
    cutoff_buckets = materialize(_find_cutoff_step(keyed, "stretch"))
    bucket_rows = lookup_join(
        keyed.drop("needed"), cutoff_buckets, ["path", "stretch"], spread_by="identity"
    )
    cutoff_keys = _find_cutoff_step(bucket_rows, "turn").select(
        "path", F.col("turn").alias("last_turn")
    )
    return materialize(
        leaves.select("path", "full_epochs").join(cutoff_keys, "path", "left")
    )


def _find_cutoff_step(rows: DataFrame, step_col: str) -> DataFrame:
    """Return the ``step_col`` value where each leaf reaches ``needed`` tokens, and the number still needed before it."""
    histogram = rows.groupBy("path", "needed", step_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - F.col("tokens")
    remaining = histogram.withColumn("needed", F.col("needed") - preceding_tokens)
    return remaining.where(F.col("needed").between(1, F.col("tokens"))).select(
        "path", step_col, "needed"
    )
