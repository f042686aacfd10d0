"""Test the source divergence audit against a brute-force reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from scanprep.llm import divergence
from scanprep.llm.divergence import AuditConfig, audit_sources
from tests.llm.corpus import documents_table, generate_text, with_clashing_columns
from tests.support.checks import (
    assert_same_rows,
    assert_scalable_plan,
    plan_of,
    collect_rows,
    shuffled_columns,
    written_tables,
)

SMALL_AUDIT = AuditConfig(min_docs=3, top_terms=4)


def brute_force(rows, config):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_probs(counts, vocab):
        total = sum(counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocab
        }

    results = []
    for lang, source_counts in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= config.min_docs]
        source_probs = {
            source: compute_smoothed_probs(counts, vocab)
            for source, counts in source_counts.items()
        }
        lang_probs = compute_smoothed_probs(
            sum(source_counts.values(), Counter()), vocab
        )
        for source, probs in source_probs.items():
            distances = {
                other: sum(abs(probs[t] - source_probs[other][t]) for t in vocab)
                for other in source_probs
                if other != source
            }
            terms = {
                t: probs[t] - lang_probs[t]
                for t in vocab
                if source_counts[source][t] and probs[t] > lang_probs[t]
            }
            for part, values, limit in [
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ]:
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return results


def edge_case_rows():
    rows = [
        (n, generate_text(n, 60, lang), lang, f"s{n % 11 if n % 3 else 0}")
        for n in range(90)
        for lang in ("en", "de")
    ]
    rows += [
        (1, None, "en", "silent"),
        (2, "12 + 3", "en", "digits"),
        (3, generate_text(0, 40_000), "en", "long"),
    ]
    rows += [
        (None, "Tie zie ÄÖ äö 😀 \uffff a_b", lang, source)
        for lang in (None, "")
        for source in (None, "", "x")
    ]
    rows += [
        (4, "only once", "rare", "a"),
        (5, "", "rare", "b"),
        (6, "elsewhere", "", "y"),
    ]
    return rows + [(7, "said again", "alone", "one")] * 3


@pytest.mark.parametrize(
    ("sources_per_block", "terms_per_block"), [(64, 4096), (3, 7), (1, 50)]
)
def test_audit_matches_brute_force_across_block_sizes(
    spark, sources_per_block, terms_per_block
):
    config = replace(
        SMALL_AUDIT,
        sources_per_block=sources_per_block,
        terms_per_block=terms_per_block,
    )
    docs = with_clashing_columns(documents_table(spark, edge_case_rows())).repartition(
        3
    )
    assert_same_rows(audit_sources(docs, config), brute_force(edge_case_rows(), config))


def test_audit_is_correct_and_scalable_without_broadcast(spark, no_broadcast):
    docs = documents_table(spark, edge_case_rows()).toDF(
        "term", "body", "tongue", "site", "source"
    )
    with written_tables() as tables:
        result = audit_sources(docs, SMALL_AUDIT, "body", "tongue", "site")
    assert_same_rows(result, brute_force(edge_case_rows(), SMALL_AUDIT))
    assert "WindowGroupLimit" in plan_of(result)
    for df in [*tables, result]:
        assert_scalable_plan(df)
        assert not {"body", "text"} & shuffled_columns(df)


def test_source_with_mislabeled_language_is_most_divergent(spark):
    rows = [
        (n, generate_text(n, 150, "de" if n % 5 == 4 else "en"), "en", f"s{n % 5}")
        for n in range(200)
    ]
    top_rows = collect_rows(
        audit_sources(documents_table(spark, rows))
        .where("rank = 1")
        .select("source", "part", "item")
    )
    assert {
        item for source, part, item in top_rows if part == "pair" and source != "s4"
    } == {"s4"}
    assert {item for *key, item in top_rows if key == ["s4", "term"]} < {
        "der",
        "die",
        "und",
        "zu",
        "mit",
        "im",
    }


def test_smoothed_probability_is_exact_for_large_counts(spark):
    totals = spark.sql("SELECT 9000000000000007L AS whole, 3000000000L AS n_terms")
    prob = totals.select(
        divergence._smoothed_probability(F.lit(3 * 10**15), "whole", AuditConfig())
    ).first()[0]
    assert prob == 1 + 10**9 * (3 * 10**15 + 5) // (9000000000000007 + 5 * 3 * 10**9)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_input_without_documents_or_terms_returns_no_rows(spark, rows):
    assert audit_sources(documents_table(spark, rows)).collect() == []
