"""Test the language ID conditional random field: inference vs. brute force, and held-out and code-switched accuracy."""

import dataclasses
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from scanprep.llm import language, queries
from scanprep.llm.chains import forward_backward
from scanprep.llm.language import fit_language_model, identify_language, label_words
from tests.llm.corpus import (
    documents_table,
    generate_text,
    sample_folder,
    read_sample_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows

LANGUAGES = ("de", "en", "es")


def training_rows():
    return [
        (n, generate_text(n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3], "web")
        for n in range(150)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (200, None, "xx", "web"),
        (201, "123 !", "yy", "web"),
        (None, generate_text(1, 9), None, None),
    ]
    return fit_language_model(
        with_clashing_columns(documents_table(spark, training_rows() + invalid_rows))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for indices in np.split(np.arange(len(scores)), lengths.cumsum()):
        if len(indices):
            paths = np.array(list(itertools.product(range(3), repeat=len(indices))))
            weights = np.exp(
                scores[indices, paths].sum(axis=1)
                + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
            )
            log_partition += np.log(weights.sum())
            for path, prob in zip(paths, weights / weights.sum()):
                marginals[indices, path] += prob
                np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    posterior = forward_backward(scores, lengths, transitions)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )
    assert posterior.log_partition == pytest.approx(log_partition)


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_folder()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    relabeled = [
        (n, text, "xx" if is_held_out(n) else lang, "other")
        for n, text, lang, _ in training_rows()
    ]
    for name, rows in (("true", training_rows()), ("false", relabeled[::-1])):
        documents_table(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    assert_same_rows(
        *(
            queries.document_languages(spark, f"{tmp_path}/{name}")
            for name in ("true", "false")
        )
    )


def test_labels_each_word_in_code_switched_texts(spark, model):
    lang_sequences = [*itertools.permutations(LANGUAGES)] * 5
    texts = [
        " ".join(
            generate_text(1000 + n, 8 + 4 * k, lang) for k, lang in enumerate(langs)
        )
        for n, langs in enumerate(lang_sequences)
    ]
    rows = identify_language(
        label_words(texts_table(spark, enumerate(texts)), model), model
    ).collect()
    is_correct = []
    for row in rows:
        true_labels = [
            lang
            for k, lang in enumerate(lang_sequences[row.doc_id])
            for _ in range(8 + 4 * k)
        ]
        is_correct += [
            word.lang == lang for word, lang in zip(row.words, true_labels, strict=True)
        ]
        assert row.lang_pred == true_labels[-1] and row.score == pytest.approx(
            16 / 36, abs=0.06
        )
    assert np.mean(is_correct) >= 0.98
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(LANGUAGES)
    late_switch_text = (
        f"{generate_text(1, 20_000, 'en')} {generate_text(2, 40_000, 'es')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … 😀"),
        (None, generate_text(3, 9, "de")),
        (4, late_switch_text),
        (5, "ción" * 100_000),
    ]
    docs = with_clashing_columns(
        texts_table(spark, rows + [(6, "THE")] * 2 + [(7, "漢")])
    )
    predictions = (
        identify_language(docs, model).select("doc_id", "lang_pred", "score").collect()
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "de"),
        (4, "es"),
        (5, "es"),
        (6, "en"),
        (6, "en"),
    ]
    assert_same_rows([row[:2] for row in predictions if row.doc_id != 7], expected)
    assert all(
        0 < row.score <= 1 if row.lang_pred in LANGUAGES else row.score == 0
        for row in predictions
    )
    assert sum(row.lang_pred == "und" for row in predictions) == 3


def test_learns_language_with_only_very_long_texts(spark):
    rows = [row for row in training_rows() if row[2] != "de"] + [
        (900, generate_text(0, 300_000, "de"), "de", "books")
    ]
    rows.append((901, "😀 1 " * 400_000 + "да нет спасибо", "ru", "logs"))
    model = fit_language_model(documents_table(spark, rows))
    assert len(rows[-2][1]) > 2_000_000 and model.languages == [*LANGUAGES, "ru"]
    test_docs = documents_table(
        spark,
        [
            (n, generate_text(500 + n, 20, lang), lang, None)
            for n, lang in enumerate(LANGUAGES * 9)
        ],
    )
    assert identify_language(test_docs, model).where("lang_pred != lang").isEmpty()
    with pytest.raises(ValueError, match="4 languages"):
        fit_language_model(documents_table(spark, rows), max_texts=3)


def test_predictions_match_brute_force(spark, model):
    texts = [
        f"{generate_text(n, 1 + n % 3, 'de')} {generate_text(n, 1 + n % 4, LANGUAGES[n % 3])}"
        for n in range(24)
    ]
    expected = []
    for n, text in enumerate(texts):
        words = [pa.array([word.strip(".")]) for word in text.lower().split()]
        scores = np.array(
            [
                language._extract_features(word, model.lexicon).times(model.weights, 1)[
                    :, 0
                ]
                for word in words
            ]
        )
        lang_weights = np.zeros(3)
        for path in itertools.product(range(3), repeat=len(words)):
            transition_score = model.priors[path[0]] + sum(
                model.transitions[pair] for pair in itertools.pairwise(path)
            )
            lang_weights += np.exp(
                scores[range(len(path)), path].sum() + transition_score
            ) * np.bincount(path, minlength=3)
        expected.append(
            (
                n,
                LANGUAGES[lang_weights.argmax()],
                lang_weights.max() / lang_weights.sum(),
            )
        )
    predictions = identify_language(texts_table(spark, enumerate(texts)), model)
    assert_same_rows(
        predictions.select("doc_id", "lang_pred", "score"), expected, tolerance=1e-6
    )


def test_language_ties_are_broken_alphabetically(spark, model):
    zero_params = {
        name: np.zeros_like(getattr(model, name))
        for name in ("priors", "weights", "transitions")
    }
    predictions = identify_language(
        texts_table(spark, [(1, "the and of")]),
        dataclasses.replace(model, **zero_params),
    )
    assert predictions.first()[2:] == ("de", pytest.approx(1 / 3))


def test_language_is_undetermined_without_training_data(spark, model):
    assert fit_language_model(documents_table(spark, [])) is None
    assert identify_language(texts_table(spark, [(1, "the")]), None).first()[2:] == (
        "und",
        0.0,
    )
    assert identify_language(texts_table(spark, []), model).collect() == []
    assert label_words(texts_table(spark, [(1, "the")]), None).first().words is None
