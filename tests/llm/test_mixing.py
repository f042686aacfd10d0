"""Test hierarchical token budgets against a recursive reference, and sampled prefixes against full epochs."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from scanprep.llm import queries, settings
from scanprep.llm.mixing import MixConfig, mix_sources, resample, weights_by_value
from tests.llm.corpus import (
    documents_table,
    generate_text,
    sample_folder,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows


def allocate_budgets(capacities, weight_fn, budget, depth=0):
    """Recursively allocate a budget by weight, redistributing any excess to children with spare capacity."""
    if len(next(iter(capacities))) == depth:
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for leaf, capacity in capacities.items():
        children[leaf[depth]][leaf] = capacity
    child_capacities = {
        child: sum(leaves.values()) for child, leaves in children.items()
    }
    allocated = dict.fromkeys(children, 0.0)
    for _ in children:
        weights = {
            child: weight_fn(depth, child)
            for child in children
            if allocated[child] < child_capacities[child]
        }
        remaining = budget - sum(allocated.values())
        for child, weight in weights.items():
            allocated[child] = min(
                child_capacities[child],
                allocated[child] + remaining * weight / sum(weights.values()),
            )
    subtree_budgets = (
        allocate_budgets(leaves, weight_fn, allocated[child], depth + 1)
        for child, leaves in children.items()
    )
    return {
        leaf: amount
        for leaf_budgets in subtree_budgets
        for leaf, amount in leaf_budgets.items()
    }


def make_language_source_recipe(weights, **limits):
    return MixConfig(
        [
            (F.col("lang"), weights_by_value(F.col("lang"), weights, 1)),
            (F.col("source"), F.lit(1)),
        ],
        **limits,
    )


def test_query_allocates_expected_budget_to_each_leaf(spark):
    domain_by_source = {
        source: name
        for name, sources in settings.SOURCES_OF_DOMAIN.items()
        for source in sources
    }
    available_tokens = Counter()
    for text, lang, source in read_sample_rows("documents", "text", "lang", "source"):
        available_tokens[domain_by_source.get(source, "web"), lang, source] += len(
            text.split()
        )
    weights = [settings.DOMAIN_WEIGHTS, settings.LANGUAGE_WEIGHTS, {}]
    capacities = {leaf: settings.MAX_EPOCHS * n for leaf, n in available_tokens.items()}
    total_budget = settings.BUDGET_SHARE * available_tokens.total()
    expected = allocate_budgets(
        capacities, lambda depth, value: weights[depth].get(value, 1), total_budget
    )

    rows_by_leaf = defaultdict(list)
    for row in (
        queries.source_mix(spark, sample_folder())
        .orderBy("epoch", "epoch_order")
        .collect()
    ):
        rows_by_leaf[row.domain, row.lang, row.source].append(row)
    assert {
        leaf: rows[0].leaf_budget for leaf, rows in rows_by_leaf.items()
    } == pytest.approx(expected, abs=0.51)
    for *preceding, last in rows_by_leaf.values():
        assert (
            0
            < last.leaf_budget - sum(row.n_tokens for row in preceding)
            <= last.n_tokens
        )
        assert last.epoch < settings.MAX_EPOCHS


@pytest.mark.parametrize(
    "budget, expected",
    [
        (400, {("de", "scarce"): 20, ("de", "ample"): 180, ("en", "ample"): 200}),
        (1000, {("de", "scarce"): 20, ("de", "ample"): 300, ("en", "ample"): 680}),
        (9000, {("de", "scarce"): 20, ("de", "ample"): 300, ("en", "ample"): 1000}),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, budget, expected
):
    leaves = [("de", "scarce")] * 2 + [("de", "ample")] * 30 + [("en", "ample")] * 100
    docs_df = documents_table(
        spark, [(n, generate_text(n, 10), *leaf) for n, leaf in enumerate(leaves)]
    )
    mixed_df = mix_sources(
        docs_df, make_language_source_recipe({}, budget_tokens=budget)
    )
    assert {
        leaf: 10 * n
        for leaf, n in Counter(mixed_df.select("lang", "source").collect()).items()
    } == expected


def test_each_leaf_takes_a_prefix_of_its_seeded_epochs(spark, no_broadcast):
    sources = ["hot"] * 300 + ["small"] * 40
    docs_df = documents_table(
        spark,
        [
            (n, generate_text(n, 1 + n % 30), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    config = make_language_source_recipe({}, budget_share=3, max_epochs=3)

    def collect_ordered_mix(df, mix_config):
        mixed_df = mix_sources(df, mix_config).orderBy("source", "epoch", "epoch_order")
        return mixed_df.select("source", "epoch", "doc_id", "n_tokens").collect()

    all_rows = collect_ordered_mix(docs_df, config)
    tokens_by_source = Counter()
    expected = []
    epoch_orders = [
        tuple(row.doc_id for row in all_rows if row.epoch == epoch)
        for epoch in range(3)
    ]
    assert len(set(epoch_orders)) == 3 and all(
        sorted(order) == list(range(340)) for order in epoch_orders
    )
    for row in all_rows:
        if tokens_by_source[row.source] < 1500:
            tokens_by_source[row.source] += row.n_tokens
            expected.append(row)
    assert (
        collect_ordered_mix(docs_df.repartition(5), replace(config, budget_tokens=3000))
        == expected
    )
    assert (
        collect_ordered_mix(docs_df, replace(config, budget_tokens=3000, seed=1))
        != expected
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " \n", "en", "a"),
        (3, "left out", "de", "a"),
        (None, "no id", "en", "a"),
    ]
    rows += [
        (4, "no language", None, "a"),
        (5, "no source", "en", None),
        (6, generate_text(1, 200_000), "en", "a"),
    ]
    docs_df = with_clashing_columns(
        documents_table(spark, rows + [(7, "same row", "es", "b")] * 2)
    )
    mixed_df = mix_sources(docs_df, make_language_source_recipe({"de": 0}))
    expected = [
        (None, 2, 0),
        (4, 2, 0),
        (5, 2, 0),
        (6, 200_000, 0),
        (7, 2, 0),
        (7, 2, 0),
    ]
    assert_same_rows(mixed_df.select("doc_id", "n_tokens", "epoch"), expected)
    tied_df = resample(
        docs_df.where("doc_id = 7"), make_language_source_recipe({}, budget_tokens=1)
    )
    assert_same_rows(
        tied_df.select(*(f"`{name}`" for name in docs_df.columns)),
        docs_df.where("doc_id = 7"),
    )
    assert tied_df.columns == docs_df.columns


def test_empty_table(spark):
    assert resample(documents_table(spark, []), settings.training_mix()).collect() == []
