"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down in proportion to the weights. A node's shortfall is redistributed to its siblings, and
propagates upward only when they are also at capacity. Each leaf is treated as an unbounded sequence of epochs,
each with its own seeded ordering, and the mix takes the shortest prefix that meets the leaf's budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.llm.frames import (
    document_key,
    group_size,
    salted_join,
    unique_column_name,
)
from scanprep.session import materialize, shuffle_partitions

BLOCKS_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Target weights and token budget for a data mix.

    ``levels`` lists the hierarchy's (column, weight) pairs from the top down. A weight is relative to the node's
    siblings and may depend on its own and higher levels. The budget is ``budget_tokens`` if set, otherwise
    ``budget_share`` of all tokens. Each leaf is capped at ``max_epochs`` times its token count. Token counts
    default to word counts unless a ``tokens`` expression is provided.
    """

    levels: Sequence[tuple[Column, Column]]
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 1.0
    tokens: Column | None = None
    seed: int = 42


def weights_by_value(
    level: Column, weights: Mapping[str, float], default: float = 0.0
) -> Column:
    """Look up the weight for each value of a level, using ``default`` for nulls and unlisted values."""
    lookup = F.create_map(
        *(
            F.lit(entry)
            for value, weight in weights.items()
            for entry in (value, float(weight))
        )
    )
    return F.coalesce(
        F.try_element_at(lookup.cast("map<string, double>"), level),
        F.lit(float(default)),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``n_tokens``, ``leaf_budget``, ``epoch`` and ``epoch_order``.

    A leaf exceeds its budget by less than the size of its last document. A null level value is a regular node.
    A null or non-positive weight excludes its subtree, and documents without tokens are never sampled. Rows
    with the same id and text tie in every epoch and are sampled together. Long texts are not truncated, and
    empty input produces empty output. Existing columns with the four output names are overwritten.
    """
    sample_col = unique_column_name("draw", docs)
    df = _with_sampled_epochs(docs, sample_col, config, id_col, text_col)
    return df.withColumns(
        {c: F.col(sample_col)[c] for c in df.schema[sample_col].dataType.names}
    ).drop(sample_col)


def resample(
    docs: DataFrame, config: MixConfig, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the same rows as ``mix_sources``, preserving the input schema."""
    sample_col = unique_column_name("draw", docs)
    return _with_sampled_epochs(docs, sample_col, config, id_col, text_col).drop(
        sample_col
    )


def _with_sampled_epochs(
    docs: DataFrame, sample_col: str, config: MixConfig, id_col: str, text_col: str
) -> DataFrame:
    """Compute leaf budgets and cutoffs on a narrow index, then join them to the documents and explode by epoch."""
    word_count = F.regexp_count(F.col(text_col), F.lit(r"\S+"))
    path = F.array(*(level.cast("string") for level, _ in config.levels))
    doc_fields = [
        (word_count if config.tokens is None else config.tokens)
        .cast("long")
        .alias("n_tokens"),
        F.xxhash64(document_key(id_col, text_col)).alias("identity"),
    ]
    weights = [
        weight.cast("double").alias(f"weight{depth}")
        for depth, (_, weight) in enumerate(config.levels)
    ]
    index = materialize(docs.select(path.alias("leaf"), *doc_fields, *weights)).where(
        F.col("n_tokens") > 0
    )
    cutoffs = _find_partial_epoch_cutoffs(
        index, _compute_leaf_budgets(index, config), config.seed
    )

    leaf_col, doc_col, plan_col = (
        unique_column_name(prefix, docs) for prefix in ("leaf", "own", "plan")
    )
    plans = cutoffs.select(
        F.col("leaf").alias(leaf_col),
        "group_size",
        F.struct("budget", "n_full", "last").alias(plan_col),
    )
    rows = docs.withColumns({leaf_col: path, doc_col: F.struct(*doc_fields)})
    n_tokens = F.col(doc_col)["n_tokens"]
    doc_hash = F.col(doc_col)["identity"]
    budget, n_full, cutoff = (
        F.col(plan_col)[name] for name in ("budget", "n_full", "last")
    )
    n_epochs = n_full + F.when(
        _order(config.seed, n_full, doc_hash) <= cutoff, 1
    ).otherwise(0)
    epochs = F.when((n_tokens > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1))

    def build_epoch_struct(epoch: Column) -> Column:
        order = _order(config.seed, epoch, doc_hash).alias("epoch_order")
        return F.struct(
            n_tokens.alias("n_tokens"),
            budget.alias("leaf_budget"),
            epoch.alias("epoch"),
            order,
        )

    joined = salted_join(rows, materialize(plans), leaf_col, doc_hash)
    return joined.withColumn(
        sample_col, F.explode(F.transform(epochs, build_epoch_struct))
    ).drop(leaf_col, doc_col, plan_col)


def _compute_leaf_budgets(index: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each leaf's ``budget``, split into ``n_full`` complete epochs and ``rest`` remaining tokens."""
    weight_cols = [f"weight{depth}" for depth in range(len(config.levels))]
    aggs = [
        group_size(),
        F.sum("n_tokens").alias("available"),
        *(F.max(name).alias(name) for name in weight_cols),
    ]
    leaves = materialize(index.groupBy("leaf").agg(*aggs))
    budget = config.budget_tokens
    if budget is None:
        budget = config.budget_share * (leaves.agg(F.sum("available")).first()[0] or 0)
    eligible = leaves.where(F.forall(F.array(*weight_cols), lambda weight: weight > 0))
    parents = None
    for depth, weight_col in enumerate(weight_cols):
        nodes = eligible.groupBy(
            F.slice("leaf", 1, depth).alias("parent"),
            F.slice("leaf", 1, depth + 1).alias("path"),
        )
        capacity = F.sum("available") * float(config.max_epochs)
        nodes = nodes.agg(capacity.alias("capacity"), F.max(weight_col).alias("weight"))
        budgeted = (
            nodes.withColumn("budget", F.lit(float(budget)))
            if parents is None
            else nodes.join(parents, "parent")
        )
        parents = _allocate_sibling_budgets(budgeted).toDF("parent", "budget")
    budgets = leaves.join(
        parents.selectExpr("parent AS leaf", "bigint(round(budget)) AS budget"), "leaf"
    )
    epoch_exprs = ["int(budget div available) AS n_full", "budget % available AS rest"]
    return materialize(budgets.selectExpr("leaf", "group_size", "budget", *epoch_exprs))


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate the parent's ``budget`` to each ``path`` in proportion to ``weight``, capped at ``capacity``.

    This is water-filling: siblings saturate in order of capacity per unit weight. Each sibling gives a candidate
    rate per unit weight by assuming all earlier siblings are saturated. The actual rate is the largest candidate.
    """
    siblings = Window.partitionBy("parent")
    by_saturation = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    all_siblings = by_saturation.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.col("budget") - F.coalesce(
        F.sum("capacity").over(preceding), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(all_siblings) - F.coalesce(
        F.sum("weight").over(preceding), F.lit(0)
    )
    with_rates = nodes.withColumn(
        "rate", remaining_budget / F.greatest(remaining_weight, "weight")
    )
    return with_rates.select(
        "path", F.least("capacity", F.max("rate").over(siblings) * F.col("weight"))
    )


def _find_partial_epoch_cutoffs(
    index: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Add ``last``, the sort key of the last document sampled from each leaf's partial epoch, if any.

    A running sum per leaf would put a large source in a single task. Instead, the leading bits of the sort key
    split the epoch into even blocks, and only the block that exhausts the budget needs a row-level running sum.
    """

    def filter_to_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        prior_tokens = F.sum("n_tokens").over(
            Window.partitionBy("block.leaf").orderBy(order_col)
        ) - F.col("n_tokens")
        return df.withColumn("rest", F.col("rest") - prior_tokens).where(
            F.col("rest").between(1, F.col("n_tokens"))
        )

    block_bits = (BLOCKS_PER_TASK * shuffle_partitions(index.sparkSession)).bit_length()
    rows = salted_join(index, budgets.where(F.col("rest") > 0), "leaf", "identity")
    rows = rows.withColumn("order", _order(seed, F.col("n_full"), F.col("identity")))
    rows = rows.withColumn(
        "block",
        F.struct("leaf", F.shiftright("order", 64 - block_bits).alias("number")),
    )
    token_sum = F.sum("n_tokens").alias("n_tokens")
    cutoff_blocks = filter_to_cutoff(
        rows.groupBy("block", "rest").agg(token_sum, group_size()), "block.number"
    )
    block_rows = salted_join(
        rows.drop("rest"),
        materialize(cutoff_blocks.drop("n_tokens")),
        "block",
        "identity",
    )
    cutoff_rows = filter_to_cutoff(
        block_rows.groupBy("block", "rest", "order").agg(token_sum), "order"
    )
    return budgets.join(
        cutoff_rows.select("block.leaf", F.col("order").alias("last")), "leaf", "left"
    )


def _order(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_hash)
