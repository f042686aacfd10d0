"""Test importance resampling against a brute-force reference that builds every n-gram. All texts are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scanprep.llm import queries
from scanprep.llm.blocks import iter_blocks
from scanprep.llm.importance import (
    NgramFeatures,
    sample_documents,
    fit_importance_model,
    importance_resample,
    compute_importance_weights,
)
from scanprep.llm.prefix_crc import RunningCrcs, crc_between
from tests.llm.corpus import (
    generate_text,
    sample_folder,
    read_sample_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows, plan_of, collect_rows

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "One, TWO",
    "a\0b_c-d",
    "ÄÖÜ äöü İ ß x",
    "日本語 😀 42",
    "x" * 70_000 + " y z",
]


def hash_ngrams(text, max_words=3, n_buckets=10_000):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    ngrams = (
        words[start : start + n]
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return len(words), [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]


def brute_force(rows, target_texts, percent=5, max_words=3, n_buckets=10_000):
    features = [hash_ngrams(text, max_words, n_buckets) for _, text in rows]
    source_counts = Counter(bucket for _, buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in hash_ngrams(text, max_words, n_buckets)[1]
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1.0)
                * source_total
                / ((source_counts[b] + 1.0) * target_total)
            )
        )
        for b in source_counts
    }
    results = []
    for (doc_id, _), (_, buckets) in zip(rows, features):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 4294967296))
        )
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [
        result for result, (n_words, _) in zip(results, features) if n_words >= 20
    ]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0] or 0))
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return results


def draw(spark, rows, target_texts, fraction=0.05, features=NgramFeatures()):
    docs = texts_table(spark, rows).repartition(3)
    target = texts_table(spark, list(enumerate(target_texts)))
    return sample_documents(
        compute_importance_weights(docs, fit_importance_model(docs, target, features)),
        fraction,
    ).select(COLUMNS)


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5_000, 17_000_000])
def test_substring_crcs_match_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.integers(0, 256, size, np.uint8)
    starts, ends = np.sort(
        np.vstack([rng.integers(0, size + 1, (40, 2)), [0, size], [size, size]])
    ).T
    prefix_crcs = RunningCrcs(data)
    crcs = crc_between(
        prefix_crcs.before(starts), prefix_crcs.before(ends), ends - starts
    )
    assert crcs.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


def test_blocks_preserve_order_and_split_at_size_threshold():
    texts = [
        None if n % 7 == 0 else "x" * random.Random(n).randrange(900)
        for n in range(200)
    ]
    batches = [
        pa.array(texts[start:stop], pa.string())
        for start, stop in [(0, 1), (1, 1), (1, 3), (3, 200)]
    ]
    blocks = [block.to_pylist() for block in iter_blocks(batches, 3000)]
    assert [text for block in blocks for text in block] == texts
    sizes = [[64 + len(text or "") for text in block] for block in blocks]
    assert all(sum(block[:-1]) < 3000 <= sum(block) for block in sizes[:-1])


def test_query_matches_brute_force(spark):
    expected = brute_force(
        read_sample_rows("documents", "doc_id", "text"),
        [t for (t,) in read_sample_rows("benchmark", "text")],
    )
    result = queries.importance_draw(spark, sample_folder())
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("percent", "features"), [(29, NgramFeatures()), (100, NgramFeatures(5, 97))]
)
def test_edge_case_rows_match_brute_force(spark, percent, features):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 70_000),
                *(generate_text(n, 18 + n % 5) for n in range(1, 160)),
            ]
        )
    )
    rows += [
        (None, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (-5, generate_text(3, 25)),
        *[(900, generate_text("target", 40))] * 70,
    ]
    target = [generate_text("target", 60), None, "", "ÄÖÜ one two"]
    expected = brute_force(
        rows, target, percent, features.max_words, features.n_buckets
    )
    assert_same_rows(draw(spark, rows, target, percent / 100, features), expected)


def test_score_ties_are_broken_by_smallest_id(spark):
    weighted = spark.range(3000).selectExpr(
        "if(id = 0, NULL, id) AS doc_id", "20L AS n_words", "0L AS weight"
    )
    tied = sample_documents(weighted).selectExpr(
        "doc_id", "n_words", "-score AS weight"
    )
    sampled = sample_documents(tied.repartition(5)).dropna(subset=["rank"])
    assert sorted(collect_rows(sampled.select("doc_id", "score", "rank"))) == [
        (n, 0, n) for n in range(1, 151)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(n, generate_text(n, 25)) for n in range(19)]]
)
@pytest.mark.parametrize("target", [[], ["some words"]])
def test_handles_inputs_too_small_to_sample(spark, rows, target):
    assert_same_rows(draw(spark, rows, target), brute_force(rows, target))


def test_resampling_selects_target_language_and_preserves_columns(spark):
    rows = [
        (n, generate_text(n, 80, "de" if n % 10 == 0 else "en")) for n in range(300)
    ]
    docs = with_clashing_columns(texts_table(spark, rows)).selectExpr(
        "*", "1 AS row", "2 AS _id", "'w' AS weight"
    )
    sampled = importance_resample(
        docs,
        texts_table(spark, [(n, generate_text(-n, 400, "de")) for n in range(1, 50)]),
    )
    assert set(sampled.columns) == {*docs.columns, "n_words", "n_features"}
    actual = collect_rows(
        sampled.select("rank", "doc_id", "text", "row", "_id", "`odd.name`")
    )
    assert sorted(rank for rank, *_ in actual) == list(range(1, 16))
    assert all(
        doc_id % 10 == 0 and rest == [rows[doc_id][1], 1, 2, "unrelated"]
        for _, doc_id, *rest in actual
    )


def test_weights_are_computed_in_one_pass_without_shuffle(spark):
    docs = spark.read.parquet(f"{sample_folder('sf0.001')}/documents.parquet")
    plan = plan_of(compute_importance_weights(docs, fit_importance_model(docs, docs)))
    assert "Exchange" not in plan and plan.count("run(") == 1


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        NgramFeatures(n_buckets=1 << 30)
    with pytest.raises(ValueError):
        sample_documents(spark.range(1), share=5)
