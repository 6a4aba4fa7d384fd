"""Corpus sampling to target mixture weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down, with siblings splitting their parent's budget by weight. If a
node cannot supply its share, the shortfall is redistributed to its siblings by weight; it propagates to
an ancestor's siblings only once that ancestor's subtree is exhausted. Each leaf then reads its documents
in a seeded order for each epoch and takes the prefix that fills its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tiffin.llm.wide_rows import WideRows
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import with_running_aggregates
from tiffin.sources.scratch import materialize

# Decimal sums are order-independent, so results do not depend on how siblings are partitioned.
_WEIGHT_TYPE = "decimal(24, 12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a data mixture.

    ``weights`` maps paths such as ``("web",)`` or ``("web", "en")`` to a weight relative to the node's
    siblings. Unlisted nodes use ``default_weight``, and nodes with weight 0 are excluded.
    Weights are rounded to 12 decimal places and must be below 10^12. The budget is ``tokens`` if set,
    otherwise ``share`` times the corpus token count.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    levels: Sequence[str] = ("domain", "lang", "source")
    default_weight: float = 1.0

    def __post_init__(self):
        if (
            min(
                self.tokens or 0,
                self.share,
                self.default_weight,
                self.max_epochs - 1,
                *self.weights.values()
            )
            < 0
        ):
            raise ValueError(
                "weights and the budget must not be negative, and there must be at least one epoch"
            )


def sample_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the sampled rows, once per epoch in which they are selected. Requires ``doc_id`` and ``n_tokens``.

    Adds or replaces three columns: ``epoch`` (zero-based), ``start`` (tokens already sampled from the
    leaf) and ``tokens_taken``, which is less than ``n_tokens`` only for a leaf's last document.
    ``tokens_taken`` sums to exactly the budget, capped at what ``max_epochs`` allows.

    Null is a valid domain, language or source. Duplicate rows are treated as separate documents, rows
    without a positive ``n_tokens`` are never selected, and empty input produces empty output.
    """
    wide_rows = WideRows(docs, "counted")
    narrow_df = wide_rows.narrow(
        path=_hierarchy_path(config),
        doc_id=col("doc_id"),
        n_tokens=col("n_tokens").cast("bigint"),
    )
    narrow_df = narrow_df.filter(col("n_tokens") > 0)
    leaves = _allocate_budgets(narrow_df, config).filter(col("budget") > 0)
    leaves = materialize(
        leaves.select(
            "path", "supply", "budget", monotonically_increasing_id().alias("leaf")
        ),
        "leaves",
    )

    epochs = explode(sequence(lit(0), expr("int((budget - 1) div supply)")))
    doc_epochs = (
        lookup_join(narrow_df, leaves, ["path"], ["row"], "inner")
        .withColumn("epoch", epochs)
        .withColumn("draw", xxhash64(lit(config.seed), "epoch", "doc_id"))
        .drop("path", "supply", "doc_id")
    )
    cumulative = with_running_aggregates(
        doc_epochs,
        ["leaf"],
        ["epoch", "draw", "n_tokens", "row"],
        sums={"end": col("n_tokens")},
    )
    start = col("end") - col("n_tokens")
    tokens_taken = least("n_tokens", col("budget") - start)
    sampled = cumulative.filter(tokens_taken > 0).select(
        "row", "epoch", start.alias("start"), tokens_taken.alias("tokens_taken")
    )
    return wide_rows.attach(sampled, "inner")


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the per-leaf allocation used by ``sample_mixture``: level columns, ``supply`` (token count) and ``budget``."""
    token_counts = docs.select(
        _hierarchy_path(config).alias("path"), "n_tokens"
    ).filter(col("n_tokens") > 0)
    level_columns = (
        col("path")[depth].alias(name) for depth, name in enumerate(config.levels)
    )
    return _allocate_budgets(token_counts, config).select(
        *level_columns, "supply", "budget"
    )


def _hierarchy_path(config: MixtureConfig) -> Column:
    return array(*(col(name).cast("string") for name in config.levels))


def _weight(config: MixtureConfig, depth: int) -> Column:
    """Return the weight of the node at ``depth`` in each row's ``path``."""
    overrides = (
        when(
            F.slice("path", 1, depth) == lit(list(path)).cast("array<string>"),
            float(weight),
        )
        for path, weight in config.weights.items()
        if len(path) == depth
    )
    return coalesce(*overrides, lit(float(config.default_weight))).cast(_WEIGHT_TYPE)


def _allocate_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    depths = range(1, len(config.levels) + 1)
    leaves = materialize(
        token_counts.groupBy("path").agg(F.sum("n_tokens").alias("supply")), "supply"
    )
    is_included = array_min(array(*(_weight(config, depth) for depth in depths))) > 0
    leaves = leaves.withColumn(
        "capacity", when(is_included, col("supply") * config.max_epochs).otherwise(0)
    )

    budget_from_share = F.round(F.sum("supply") * config.share)
    total_budget = (
        budget_from_share if config.tokens is None else F.max(lit(config.tokens))
    ).cast("bigint")
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth in depths:
        parents = nodes.select(
            col("path").alias("parent"), col("budget").alias("to_share")
        )
        children = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": _weight(config, depth),
                }
            )
        )
        nodes = _allocate_sibling_budgets(
            lookup_join(
                children, materialize(parents, "parents"), ["parent"], ["path"], "inner"
            )
        )
    return nodes


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate each sibling (one row each) a ``budget`` proportional to its weight and capped at its capacity.

    Sorting by capacity per unit weight puts the saturated siblings first. The others split the remaining
    budget; rounding their running total gives integer allocations with an exact sum. Siblings are
    distributed across tasks because a language may have one source for every web host.
    """
    running_totals = with_running_aggregates(
        children.withColumn(
            "reach", try_divide("capacity", col("weight").cast("double"))
        ),
        ["parent"],
        ["reach", "path"],
        sums={"capacity_so_far": col("capacity"), "weight_so_far": col("weight")},
        totals={"all_weight": col("weight")},
    )
    weight_after = col("all_weight") - col("weight_so_far")
    remaining_weight = weight_after + col("weight")
    remaining_tokens = col("to_share") - col("capacity_so_far") + col("capacity")
    is_unsaturated = col("capacity") * remaining_weight.cast(
        "double"
    ) > remaining_tokens * col("weight").cast("double")
    # Both values are non-increasing, so their maxima occur at the first unsaturated sibling.
    remainder_aggs = F.max(remaining_tokens).alias("rest"), F.max(
        remaining_weight
    ).alias("claims")
    remainders = materialize(
        running_totals.filter(is_unsaturated).groupBy("parent").agg(*remainder_aggs),
        "splits",
    )

    def prorate_tokens(weight: Column) -> Column:
        return rint(
            col("rest") * (weight.cast("double") / col("claims").cast("double"))
        ).cast("bigint")

    share = when(
        remaining_weight <= col("claims"),
        prorate_tokens(remaining_weight) - prorate_tokens(weight_after),
    )
    budget = least(share, "capacity").alias("budget")
    return lookup_join(running_totals, remainders, ["parent"], ["path"]).select(
        "path", "supply", budget
    )
