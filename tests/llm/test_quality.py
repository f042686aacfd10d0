"""Test the weakly supervised classifier: its label model on simulated votes and its accuracy on held-out labels."""

import base64
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanprep.llm import quality, queries
from scanprep.llm.fitting import collect_bounded_sample, fit_on_sample, sampling_columns
from scanprep.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from scanprep.llm.words import split_words
from tests.llm.corpus import (
    junk,
    generate_text,
    sample_folder,
    read_sample_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows


def training_texts():
    clean_texts = [
        generate_text(seed, 3 + seed, lang)
        for seed in range(100)
        for lang in ("en", "de", "es")
    ]
    return clean_texts + [junk(seed, 10 + seed) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(texts_table(spark, enumerate(training_texts())))


def test_query_agrees_with_manual_labels(spark):
    predictions = dict(
        queries.document_quality(spark, sample_folder())
        .select("doc_id", "kept")
        .collect()
    )
    assert len(predictions) == len(read_sample_rows("documents", "doc_id"))
    labels = read_sample_rows("labels", "doc_id", "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_clean in labels if is_clean])
        >= 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_clean in labels if not is_clean])
        <= 0.05
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    clean_accuracy = np.array([0.97, 0.95, 0.7, 0.65, 0.6])
    junk_accuracy = np.array([0.9, 0.85, 0.6, 0.55, 0.7])
    is_clean = rng.random((50_000, 1)) < 0.8
    is_correct = rng.random((50_000, 5)) < np.where(
        is_clean, clean_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_clean, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.clean_share == pytest.approx(0.8, abs=0.01)
    assert label_model.accuracy_on_clean == pytest.approx(clean_accuracy, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.03)
    y_true = is_clean.ravel()
    assert (
        np.mean((label_model.posterior(votes) >= 0.5) == y_true)
        > np.mean((votes.sum(axis=1) >= 0) == y_true) + 0.02
    )


def test_model_generalizes_to_unseen_texts(spark, model):
    clean_rows = [
        (seed, generate_text(seed, seed - 999, "de")) for seed in range(1000, 1100)
    ]
    junk_rows = [(seed, junk(seed, 40)) for seed in range(2000, 2040)]
    assert_same_rows(
        drop_low_quality(texts_table(spark, clean_rows + junk_rows), model), clean_rows
    )


@pytest.mark.parametrize("is_in_corpus", [False, True])
def test_drops_junk_without_spaces_but_keeps_cjk_text(spark, model, is_in_corpus):
    # All of these texts are synthetic.
    noise = random.Random(0).randbytes(3000)
    blob = base64.b64encode(noise).decode()
    junk_texts = [
        "a" * 5000,
        noise.hex(),
        blob,
        base64.encodebytes(noise).decode(),
        "buynow," * 800,
        "快来买吧" * 500,
    ]
    junk_texts.append(f"{generate_text(1, 30)} {blob}")
    chinese = "今天早上我们沿着河边散步，看见几位老人在树下下棋。孩子们背着书包走向学校，路边的小店已经开门，空气里有热豆浆的香味。到了中午，天色转阴，大家便回家休息了。"
    japanese = "昨日は友達と一緒に山へ登りました。朝早く駅に集まり、バスで登山口まで行きました。頂上からは遠くの海がよく見えて、みんなでお弁当を食べながら長い時間話をしました。"
    clean_texts = [
        chinese,
        japanese,
        f"{generate_text(2, 40)} https://example.org/{blob[:300]}",
        f"{generate_text(3, 200)} {blob[:80]}",
    ]
    if is_in_corpus:
        model = fit_quality_model(
            texts_table(spark, enumerate(training_texts() + junk_texts + clean_texts))
        )
    assert_same_rows(
        drop_low_quality(
            texts_table(spark, enumerate(clean_texts + junk_texts)), model
        ),
        enumerate(clean_texts),
    )


def test_scores_match_per_word_reference_sum(spark, model):
    texts = [*training_texts()[::9], "x" * 600 + " and some words"]
    expected = []
    for n, text in enumerate(texts):
        words = split_words(pa.array([text]))
        features = quality._extract_features(words, quality._extract_traits(words)[0]).T
        word_weights = [
            len(word) // 6 if len(word) >= 64 else 1 for word in text.split()
        ]
        total = sum(
            weight * float(model.weights[feature])
            for weight, word_features in zip(word_weights, features)
            for feature in word_features
        )
        expected.append((n, 1 / (1 + np.exp(-model.bias - total / sum(word_weights)))))
    scored_df = score_quality(texts_table(spark, enumerate(texts)), model)
    assert_same_rows(
        scored_df.select("doc_id", "quality_score"), expected, tolerance=1e-5
    )


def test_model_does_not_depend_on_partitions_or_row_order(spark, model):
    shuffled_df = texts_table(spark, enumerate(reversed(training_texts()))).repartition(
        7
    )
    assert np.array_equal(fit_quality_model(shuffled_df).weights, model.weights)


def test_keeps_all_rows_of_clean_corpus_dominated_by_duplicates(spark):
    docs_df = texts_table(
        spark,
        enumerate(
            [generate_text(seed, 1 + seed) for seed in range(100)]
            + [generate_text(0, 80)] * 200
        ),
    )
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == 300


def test_edge_case_rows(spark, model):
    clean_text = generate_text(7, 50)
    text_with_junk_suffix = f"{generate_text(8, 2000)} {junk(0, 60_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
        (5, generate_text(9, 400_000)),
    ]
    docs_df = with_clashing_columns(
        texts_table(spark, [*rows, (6, text_with_junk_suffix)])
    )
    expected = [
        (1, False),
        (2, False),
        (3, False),
        (None, True),
        (4, True),
        (4, True),
        (5, True),
        (6, False),
    ]
    scored_df = score_quality(docs_df, model)
    assert_same_rows(scored_df.select("doc_id", "kept"), expected)
    assert_same_rows(
        scored_df.where("doc_id <= 3").select("quality_score"), [(0.0,)] * 3
    )
    assert score_quality(docs_df, model, threshold=0).where("kept").count() == len(
        expected
    )
    assert (
        drop_low_quality(docs_df, fit_quality_model(docs_df)).columns == docs_df.columns
    )


def test_empty_table(spark):
    docs_df = texts_table(spark, [])
    assert score_quality(docs_df, fit_quality_model(docs_df)).collect() == []


def test_sample_respects_size_limits_and_covers_rare_groups(spark):
    rows = [(0, generate_text(seed, 20)) for seed in range(300)] + [
        (1, "rare"),
        (2, "x" * 5000),
        (3, "x" * 50_000),
    ]
    texts_df = texts_table(spark, rows).withColumnRenamed("doc_id", "group")
    groups, sample = collect_bounded_sample(
        texts_df,
        texts_df.select(*sampling_columns(), "group"),
        max_texts=50,
        max_bytes=30_000,
    )
    assert len(sample) == 50 and set(groups) == {0, 1, 2}
    assert set(zip(groups, sample.to_pylist())) <= set(rows)


def test_fit_peak_driver_memory_is_below_sample_size(spark, model):
    texts = [generate_text(seed, 5000) for seed in range(400)]
    docs_df = texts_table(spark, enumerate(texts))
    tracemalloc.start()
    try:
        fitted_model = fit_quality_model(docs_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        fitted_model.weights.any() and fitted_model.weights.shape == model.weights.shape
    )
    assert peak_bytes < sum(map(len, texts))


@pytest.mark.parametrize("n_texts", [0, 90])
def test_fit_function_receives_bounded_sample_in_order(spark, n_texts):
    def fingerprint(groups, sample):
        return np.float64(
            [*groups, *(zlib.crc32(text.encode()) for text in sample.to_pylist())]
        )

    texts_df = texts_table(
        spark, [(n, generate_text(n % 20, 30)) for n in range(n_texts)]
    )
    sample_args = (
        texts_df,
        texts_df.select(*sampling_columns(), (F.col("doc_id") % 3).alias("group")),
        50,
        30_000,
    )
    assert (
        fit_on_sample(*sample_args, fingerprint).tolist()
        == fingerprint(*collect_bounded_sample(*sample_args)).tolist()
    )
