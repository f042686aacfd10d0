"""Test k-d tree sharding for balanced byte sizes, contiguous slots and disjoint bounding boxes."""

import itertools
import math
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from scanprep.llm import queries, settings, sharding
from scanprep.llm.sharding import assign_shards, write_shards
from scanprep.session import materialize
from scanprep.sources.tables import create_small_table
from tests.llm.corpus import (
    assert_only_built_in_functions,
    documents_table,
    generate_text,
    sample_folder,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.checks import (
    assert_same_rows,
    plan_of,
    get_shuffle_columns,
    written_tables,
)


def collect_shards(sharded_df):
    """Collect rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def assert_balanced_shards(shards, n_shards):
    sizes = [row.size for rows in shards.values() for row in rows]
    assert sorted(shards) == list(range(n_shards))
    for rows in shards.values():
        assert abs(sum(row.size for row in rows) - sum(sizes) / n_shards) <= max(sizes)


def test_query_creates_forty_balanced_shards_without_python_udfs(spark):
    with written_tables() as intermediate_dfs:
        sharded_df = queries.document_shards(spark, sample_folder())
    assert_only_built_in_functions([*intermediate_dfs, sharded_df])
    assert_balanced_shards(collect_shards(sharded_df), 40)
    encoded = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert_same_rows(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )


def test_shards_meet_target_size_and_have_disjoint_bounding_boxes(spark):
    rng = random.Random(0)
    rows = [
        (n, "x" * rng.randrange(50), rng.random(), rng.random() * 1000)
        for n in range(2000)
    ]
    docs_df = create_small_table(
        spark, rows, "doc_id bigint, text string, x double, y double"
    )
    shards = collect_shards(assign_shards(docs_df, ["x", "y"], target_bytes=12_000))
    assert_balanced_shards(
        shards, math.ceil(sum(len(text) + 16 for _, text, *_ in rows) / 12_000)
    )
    boxes = [
        [sorted(row[axis] for row in shard_rows) for axis in "xy"]
        for shard_rows in shards.values()
    ]
    for first, second in itertools.combinations(boxes, 2):
        assert any(a[-1] < b[0] or b[-1] < a[0] for a, b in zip(first, second))
    # Nodes split on the widest dimension, so no bounding box spans an entire axis.
    assert all(xs[-1] - xs[0] < 0.8 and ys[-1] - ys[0] < 800 for xs, ys in boxes)


def test_skewed_source_of_duplicates_is_balanced_regardless_of_partitioning(
    spark, no_broadcast
):
    rows = [(n, "one and the same text", "en", "hot") for n in range(900)]
    docs_df = documents_table(
        spark,
        rows
        + [(n, generate_text(n, 5), "de", f"src{n % 7}") for n in range(900, 1100)],
    )
    sharded_df = assign_shards(docs_df, settings.shard_dimensions(), 4)
    assert_balanced_shards(collect_shards(sharded_df), 4)
    assert_same_rows(
        assign_shards(docs_df.repartition(9), settings.shard_dimensions(), 4),
        sharded_df,
    )


def reference_tree_shards(points, first_shard, n_shards, start_offset, shard_bytes):
    """Assign each ``(id, size, *coordinates)`` point to a shard by sorting the points at every k-d tree node."""
    if n_shards == 1:
        return [(point[0], first_shard) for point in points]
    widths = [max(axis) - min(axis) for axis in list(zip(*points))[2:]]
    points, n_left_shards = (
        sorted(points, key=lambda point: point[2 + widths.index(max(widths))]),
        n_shards // 2,
    )
    offsets = list(
        itertools.accumulate((point[1] for point in points), initial=start_offset)
    )
    split_index = sum(
        (start + end) / 2 <= (first_shard + n_left_shards) * shard_bytes
        for start, end in itertools.pairwise(offsets)
    )
    left = reference_tree_shards(
        points[:split_index], first_shard, n_left_shards, start_offset, shard_bytes
    )
    return left + reference_tree_shards(
        points[split_index:],
        first_shard + n_left_shards,
        n_shards - n_left_shards,
        offsets[split_index],
        shard_bytes,
    )


def test_histogram_refinement_matches_reference_tree_splits(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_LAST_PASS", 20)
    monkeypatch.setattr(sharding, "BINS_PER_PASS", 64)
    rng = random.Random(1)
    xs, ys = ([value / 999 for value in rng.sample(range(1000), 1000)] for _ in "xy")
    rows = [
        (n, "x" * rng.randrange(200), x, y**0.5) for n, (x, y) in enumerate(zip(xs, ys))
    ]
    points = [(n, len(text) + 16, x, y) for n, text, x, y in rows]
    sharded_df = assign_shards(
        create_small_table(
            spark, rows, "doc_id bigint, text string, x double, y double"
        ),
        ["x", "y"],
        7,
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard"),
        reference_tree_shards(points, 0, 7, 0, sum(p[1] for p in points) / 7),
    )


def test_shards_stay_balanced_with_many_duplicate_rows(spark):
    rows = [(None, "the very same row", "en", "hot")] * 2000 + [
        (n, generate_text(n, 3), "de", "web") for n in range(2000)
    ]
    sharded_df = assign_shards(
        documents_table(spark, rows).repartition(3), settings.shard_dimensions(), 40
    )
    assert_balanced_shards(collect_shards(sharded_df), 40)


def test_query_plans_stay_small_with_ten_thousand_shards(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 97 AS x", "id % 101 AS y"
    )
    with written_tables() as intermediate_dfs:
        sharded_df = assign_shards(docs_df, ["x", "y"], 10_000)
    assert max(len(plan_of(df)) for df in [*intermediate_dfs, sharded_df]) < 20_000
    assert_same_rows(
        sharded_df.groupBy("shard").count(), [(shard, 4) for shard in range(10_000)]
    )


def test_text_column_is_shuffled_once_and_only_when_selected(spark):
    docs_df = documents_table(
        spark, [(n, generate_text(n, 8), "en", f"src{n % 3}") for n in range(20)]
    )
    sharded_df = assign_shards(materialize(docs_df), ["source"], 2)
    for result_df, n_shuffles in [(sharded_df, 1), (sharded_df.drop("text"), 0)]:
        assert (
            sum("text" in columns for columns in get_shuffle_columns(result_df))
            == n_shuffles
        )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (None, "", "en", math.nan),
        (2, "é😀", "de", math.inf),
    ]
    rows += [(3, "x" * 10**6, "en", -1e308)] + [(4, "same row", "en", 1e308)] * 3
    docs_df = with_clashing_columns(
        create_small_table(
            spark, rows, "doc_id bigint, text string, lang string, rating double"
        )
    )
    sharded_df = assign_shards(docs_df, ["lang", "rating"], 3)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assigned_rows = [
        row for shard_rows in collect_shards(sharded_df).values() for row in shard_rows
    ]
    expected = [(1, 16), (None, 16), (2, 22), (3, 10**6 + 16), *[(4, 24)] * 3]
    assert_same_rows([(row.doc_id, row.size) for row in assigned_rows], expected)
    assert {row.node for row in assigned_rows} == {"unrelated"}


def test_empty_table_and_invalid_shard_count(spark):
    docs_df = documents_table(spark, [])
    assert assign_shards(docs_df, ["lang"], 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, ["lang"], 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = documents_table(
        spark, [(n, generate_text(n, 8), "en", f"src{n % 3}") for n in range(100)]
    )
    sharded_df = assign_shards(docs_df, ["source"], 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, rows in collect_shards(sharded_df).items():
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_texts = [
            text
            for path in part_files
            for text in pq.ParquetFile(path).read()["text"].to_pylist()
        ]
        assert written_texts == [
            row.text for row in sorted(rows, key=lambda row: row.slot)
        ]
