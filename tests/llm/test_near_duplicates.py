"""Test near-duplicate detection and connected components against brute-force references."""

import itertools
import random
import re
from unittest import mock

import numpy as np

from scanprep.llm import buckets, queries
from scanprep.llm.components import connected_components
from scanprep.llm.minhash import CirculantMinHash
from scanprep.llm.near_duplicates import drop_near_duplicates, near_duplicates
from scanprep.sources.tables import create_small_table
from tests.llm.corpus import (
    components_of,
    replace_random_words,
    generate_text,
    sample_folder,
    read_sample_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows, written_tables


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    shingle_sets = {
        (doc_id, row_index): get_shingles(text)
        for row_index, (doc_id, text) in enumerate(rows)
    }
    candidates = [
        (key, shingles)
        for key, shingles in shingle_sets.items()
        if shingles and key[0] is not None
    ]
    edges = [
        (a, b)
        for (a, first), (b, second) in itertools.combinations(candidates, 2)
        if 4 * min(len(first), len(second)) >= 3 * max(len(first), len(second))
        and 100 * (overlap := len(first & second))
        >= 75 * (len(first) + len(second) - overlap)
    ]
    labels = components_of(shingle_sets, edges)
    return [
        (key[0], len(shingles), labels[key][0], labels[key][0] == key[0])
        for key, shingles in shingle_sets.items()
    ]


def test_query_matches_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(queries.duplicate_documents(spark, sample_folder()), expected)


def test_skewed_buckets_match_brute_force_with_small_tiles(spark, no_broadcast):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [base_text] * 100 + [
        replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(120)
    ]
    texts += [
        f"{passage} {generate_text(seed, 6 + seed % 20)}" for seed in range(100, 150)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, seed, 3),
        initial=generate_text(3, 150),
    )
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    with mock.patch.object(
        buckets, "_break_up_crowds", wraps=buckets._break_up_crowds
    ) as bucket_split_spy:
        assert_same_rows(
            near_duplicates(texts_table(spark, rows), shingles_per_tile=3000),
            brute_force(rows),
        )
    assert bucket_split_spy.called


def test_candidates_sharing_only_boilerplate_are_pruned_before_tiling(spark):
    passage = generate_text(1, 64)
    texts = [f"{passage} {generate_text(seed, 30)}" for seed in range(10, 610)]
    # A Jaccard similarity of 90/120 shingles is exactly at the threshold; 90/121 is just below it.
    texts += [
        f"{text} {generate_text(1000 + n, 30 + n % 2)}"
        for n, text in enumerate(texts[:20])
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert sum(not is_kept for *_, is_kept in expected) == 10
    with mock.patch.object(
        buckets, "_into_tiles", wraps=buckets._into_tiles
    ) as tiling_spy:
        assert_same_rows(
            near_duplicates(texts_table(spark, rows), shingles_per_tile=700), expected
        )
    assert tiling_spy.call_args.args[0].select("doc").distinct().count() < 60


def test_edge_case_rows(spark):
    words = [f"w{number}" for number in range(80)]
    long_text = generate_text(4, 60_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO",
        "one two two",
        "É",
        "é",
        "a b",
        "a b",
        "\x00",
    ]
    texts += [
        " ".join(words[:7]),
        " ".join(words[:8]),
        " ".join(words[20:46]),
        " ".join(words[20:54]),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                long_text,
                replace_random_words(long_text, 0, 100),
                long_text[:100_000] + generate_text(5, 40_000),
            ]
        )
    ]
    rows += [
        (None, "one two"),
        (None, "one two"),
        (50, "same row"),
        (50, "same row"),
        (51, "same row"),
    ]
    docs_df = with_clashing_columns(texts_table(spark, rows))
    expected = brute_force(rows)
    assert (13, 4, 12, False) in expected and (15, 30, 15, True) in expected
    assert_same_rows(near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = {
        doc_id for doc_id, *_, is_kept in expected if is_kept and doc_id is not None
    }
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in [*expected_ids, None, None]],
    )


def test_duplicate_rows_and_ids_do_not_cause_row_explosion(spark, no_broadcast):
    base_text = generate_text(1, 150)
    unrelated_rows = [(7, generate_text(seed, 40)) for seed in range(100, 150)]
    rows = (
        [(1, base_text), (2, replace_random_words(base_text, 0, 1))] * 600
        + unrelated_rows
        + [(7, replace_random_words(base_text, seed, 1)) for seed in range(50)]
    )
    docs_df = texts_table(spark, rows)
    with written_tables() as intermediate_dfs:
        assert_same_rows(
            drop_near_duplicates(docs_df), [(1, base_text), *unrelated_rows]
        )
    assert max(df.count() for df in intermediate_dfs) == len(rows)


def test_supports_string_ids(spark):
    rows = [
        ("b", generate_text(1, 80)),
        ("a", replace_random_words(generate_text(1, 80), 0, 1)),
        ("b", generate_text(2, 80)),
        ("c", generate_text(2, 80)),
    ]
    assert_same_rows(
        near_duplicates(
            create_small_table(spark, rows, "url string, text string"), "url"
        ),
        brute_force(rows),
    )


def test_empty_table(spark):
    assert drop_near_duplicates(texts_table(spark, [])).collect() == []


def test_signatures_are_minima_under_shifts_of_one_permutation():
    minhash = CirculantMinHash(n_bands=4, rows_per_band=3, universe=64)
    initial, circulant = minhash.permutations()
    assert sorted(initial) == sorted(circulant[:64]) == list(range(64))
    shingles = np.array([3, 17, 40, 63], np.uint64)
    expected = [
        np.roll(circulant[:64], -shift)[initial[shingles]].min() for shift in range(12)
    ]
    assert minhash.signatures([shingles], (initial, circulant))[0].tolist() == expected


def test_pairs_at_the_threshold_share_a_bucket():
    minhash = CirculantMinHash()
    shingle_hashes = np.random.default_rng(1).integers(0, 2**63, (2000, 80), np.uint64)
    permutations = minhash.permutations()
    first, second = (
        minhash.signatures(list(subset), permutations)
        for subset in (shingle_hashes[:, :70], shingle_hashes[:, 10:])
    )
    assert abs((first == second).mean() - 0.75) < 0.005
    assert (minhash.buckets(first) == minhash.buckets(second)).any(axis=1).all()
    assert minhash.miss_probability(0.75) < 1e-5


def test_connected_components_on_path_and_large_star_graphs(spark, no_broadcast):
    path = random.Random(0).sample(range(1000, 1020), 20)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(300) if leaf != 150),
        (7, 8),
        (8, 7),
    ]
    expected = components_of({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(create_small_table(spark, edges, "a bigint, b bigint")),
        expected.items(),
    )
