"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.llm import settings
from scanprep.llm.byte_pairs import encode_texts, load_vocabulary
from scanprep.llm.decontamination import flag_contaminated
from scanprep.llm.divergence import audit_sources
from scanprep.llm.embedding_duplicates import find_embedding_duplicates
from scanprep.llm.importance import (
    sample_documents,
    fit_importance_model,
    compute_importance_weights,
)
from scanprep.llm.language import fit_language_model, identify_language
from scanprep.llm.license_notices import build_notice_templates
from scanprep.llm.licenses import scan_licenses
from scanprep.llm.mixing import mix_sources
from scanprep.llm.near_duplicates import near_duplicates
from scanprep.llm.personal_data import fit_span_model, redact_personal_data
from scanprep.llm.quality import fit_quality_model, score_quality
from scanprep.llm.settings import load
from scanprep.llm.sharding import assign_shards
from scanprep.llm.span_candidates import STRICT_GENERATORS
from scanprep.llm.span_examples import generate_example_sentences
from scanprep.llm.url_rules import apply_url_rules
from scanprep.sources.tables import create_small_table


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9 and its connected component."""
    return find_embedding_duplicates(load(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being clean prose, using a classifier trained on the corpus itself."""
    docs = load(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the best-matching item."""
    flagged = flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    mix = mix_sources(load(spark, data_dir, "documents"), settings.training_mix())
    leaf_cols = [settings.domain().alias("domain"), "lang", "source"]
    return mix.select(
        "doc_id", *leaf_cols, "epoch", "epoch_order", "n_tokens", "leaf_budget"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicates(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum that readers can use to verify its text.

    The ``law`` column names the sharding strategy, here balancing by ``bytes``. That strategy does not define
    how rows move when a shard is added, so ``grown_shard`` is null.
    """
    docs = load(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    sharded = assign_shards(docs, settings.shard_dimensions(), settings.N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with the rule that allows or blocks its URL. Pages that match no rule are allowed."""
    rules = create_small_table(
        spark, settings.URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(load(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: per-kind counts and a digest of the base spans, and a list of all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    redacted = redact_personal_data(
        load(spark, data_dir, "documents"),
        fit_span_model(generate_example_sentences(spark)),
    )
    base_spans = F.filter("spans", lambda span: span.is_base)
    counts = (count_base_spans(generator.kind) for generator in STRICT_GENERATORS)
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return redacted.select(
        "doc_id", *counts, digest, serialize_spans(F.col("spans")).alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their most restrictive terms."""
    scanned = scan_licenses(
        load(spark, data_dir, "documents"), build_notice_templates(spark)
    )
    return scanned.select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        "licenses",
        "terms",
        "containment",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` to evaluate accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank in a 5% weighted sample."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    weighted = compute_importance_weights(
        docs, fit_importance_model(docs, load(spark, data_dir, "benchmark"))
    )
    return sample_documents(weighted.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = encode_texts(
        load(spark, data_dir, "documents"),
        load_vocabulary(),
        packed=True,
        round_trip=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language, the pairwise source distances and each source's 50 most overrepresented terms."""
    return audit_sources(load(spark, data_dir, "documents"))
