"""Allow and block rules for URLs, applied by sort-merge range joins.

With its host labels reversed, an address becomes ``org.example.www./en/7``, so all addresses with a given host
or path prefix form an interval in sort order. These intervals are either nested or disjoint, so one sweep over
the sorted addresses and rules, with a stack of open intervals, finds all matching rules for each address.
A rule's path also applies to all subdomains of its host, so there are two sweeps: the first finds the rule
hosts that match an address, and the second finds the matching path prefixes under each of those hosts.

Neither side is broadcast or held in memory, so the rules table can be as large as the pages table.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.frames import group_size, salted_join, unique_column_name
from scanprep.session import materialize, shuffle_partitions

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SAMPLES_PER_RANGE = 32


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its highest-priority matching ``rule``, if any, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. Its name is its host followed by its path. The longest name takes priority, then the
    longest host, then ``block`` over ``allow``. Hosts are ASCII-lowercased for comparison but not otherwise normalized.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, the verdict is ``default``.
    Rules without a host or verdict are ignored, and a null rule path is treated as empty. All rows are preserved,
    including duplicates; the id is only used to salt the join for skewed addresses. URLs are not truncated, and
    an empty input gives an empty result. Existing columns with the four output names are overwritten.
    """
    host, path = (
        F.coalesce(F.regexp_extract(F.col(url_col), HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    address = F.struct(_lower_ascii(host).alias("host"), path.alias("path"))
    addresses = materialize(pages.groupBy(address.alias("address")).agg(group_size()))
    rules = materialize(_normalize_rules(rules))

    host_key = _host_key(F.col("address.host"))
    url_path = F.col("address.path")
    by_host = addresses.select(F.concat(host_key, url_path).alias("key"), "address")
    host_matches = materialize(
        prefix_join(by_host, rules.select(F.col("host_key").alias("prefix")).distinct())
    )
    # Hosts and paths never contain #. Appending the URL's host keeps keys distinct, avoiding skew from home pages.
    by_path = host_matches.select(
        F.concat_ws("#", "prefix", url_path, host_key).alias("key"), "address"
    )
    rule_matches = prefix_join(
        by_path,
        rules.select(F.concat_ws("#", "host_key", "path").alias("prefix"), "decision"),
    )
    decisions = rule_matches.groupBy("address").agg(F.max("decision").alias("decision"))

    key_col = unique_column_name("address", pages)
    decision_col = unique_column_name("decision", pages)
    verdicts = addresses.join(decisions, "address", "left").toDF(
        key_col, "group_size", decision_col
    )
    joined = salted_join(
        pages.withColumn(key_col, address),
        materialize(verdicts),
        key_col,
        F.col(id_col),
    )
    new_cols = {name: F.col(key_col)[name] for name in ("host", "path")}
    new_cols |= {
        "rule": F.col(decision_col)["rule"],
        "verdict": F.coalesce(F.col(decision_col)["verdict"], F.lit(default)),
    }
    return joined.withColumns(new_cols).drop(key_col, decision_col)


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each point to the rows of ``prefixes`` where ``key`` starts with ``prefix``. Prefixes must be distinct.

    Keys are sampled to choose balanced range partitions. Each prefix is replicated to every partition that its
    interval overlaps, and each task sweeps its partition in sorted order. ``points`` is read twice.
    """
    n_ranges = shuffle_partitions(points.sparkSession)
    points = points.withColumn("position", F.col("key").cast("binary"))
    sample = (
        points.select("position")
        .orderBy(F.xxhash64("position"))
        .limit(SAMPLES_PER_RANGE * n_ranges)
    )
    boundaries = sorted(sample.toArrow()[0].to_pylist())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]

    @F.arrow_udf("int")
    def get_range_id(positions: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, position) for position in positions.to_pylist()],
            pa.int32(),
        )

    # UTF-8 never contains the byte 0xFF, so appending it gives an upper bound for all keys with the prefix.
    start = F.col("prefix").cast("binary")
    range_ids = F.sequence(
        get_range_id(start), get_range_id(F.concat(start, F.lit(b"\xff")))
    )
    interval = F.struct("*").alias("interval")
    intervals = prefixes.select(
        F.explode(range_ids).alias("range"), start.alias("position"), interval
    )
    point = F.struct(*points.drop("position").columns).alias("point")
    events = intervals.unionByName(
        points.select(get_range_id("position").alias("range"), "position", point), True
    )
    sorted_events = events.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("position", F.isnull("interval"))
    return sorted_events.mapInArrow(
        _sweep_intervals, events.select("point", "interval").schema
    ).select("point.*", "interval.*")


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each point with the intervals that contain it."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        point_indices, matched_intervals = [], []
        for i, (position, interval) in enumerate(
            zip(batch["position"].to_pylist(), batch["interval"].to_pylist())
        ):
            while stack and not position.startswith(stack[-1][0]):
                stack.pop()
            if interval is not None:
                stack.append((position, interval))
            else:
                point_indices += [i] * len(stack)
                matched_intervals += [open_interval for _, open_interval in stack]
        if point_indices:
            intervals = pa.array(matched_intervals, batch["interval"].type)
            yield pa.record_batch(
                {"point": batch["point"].take(point_indices), "interval": intervals}
            )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by ``host_key`` and ``path``, keeping the highest-priority decision."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    priority_cols = [
        F.length(rule_name).alias("length"),
        F.length(host).alias("host_length"),
    ]
    decision = F.struct(*priority_cols, "verdict", rule_name.alias("rule"))
    valid_rules = rules.where(
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/[^?#]*)?\z")
        & F.isnotnull("verdict")
    )
    grouped = valid_rules.groupBy(_host_key(host).alias("host_key"), path.alias("path"))
    return grouped.agg(F.max(decision).alias("decision"))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
