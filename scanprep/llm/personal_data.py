"""Detect and redact personal data (PII) by scoring candidate spans with gradient-boosted trees.

High-recall generators produce overlapping candidate spans. The trees score each one on format and context, and
thresholds calibrated on held-out examples select the spans to redact. The trees compile to a SQL expression,
so the operator is a single projection of built-in functions, with no Python UDF or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.arrays import exclusive_scan, let
from scanprep.llm.boosting import Tree, fit_trees
from scanprep.llm.fitting import minimize, sigmoid
from scanprep.llm.span_candidates import KINDS, generate_candidate_spans

CALIBRATION_FOLDS = 3
# Prepended to each UTF-32 slice so that a leading character of the text is not mistaken for a BOM.
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, a linear calibration from their sum to log odds, and a probability threshold per span kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        raw_score = " + ".join(tree.sql(features) for tree in self.trees)
        return (
            f"1 / (1 + exp(-({self.slope!r}D * ({raw_score}) + {self.intercept!r}D)))"
        )


def fit_span_model(
    annotated: DataFrame,
    min_precision: float = 0.98,
    max_texts: int = 20_000,
    n_trees: int = 40,
    depth: int = 5,
) -> SpanModel:
    """Fit a model on at most ``max_texts`` rows of ``text`` and annotated PII ``spans`` (``kind, start, end``).

    A candidate is positive if it exactly matches an annotation. A third of the texts are held out to calibrate
    the probabilities and choose each kind's threshold: the lowest value of at least 0.5 that meets ``min_precision``.
    The model never adds a kind with no such threshold. Raises ``ValueError`` on empty input or too few candidates.
    """
    texts = (
        annotated.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(max_texts)
    )
    repartitioned = texts.repartition(
        annotated.sparkSession.sparkContext.defaultParallelism
    )
    candidates = repartitioned.select(
        "*", F.inline(generate_candidate_spans(F.col("text")))
    ).where(~F.col("is_base"))
    candidate_span = F.struct("kind", "start", "end")
    is_match = F.exists(
        "spans",
        lambda span: F.struct(span["kind"], span["start"], span["end"])
        == candidate_span,
    )
    is_held_out = F.crc32("text") % CALIBRATION_FOLDS == 0
    counts = sorted(
        candidates.groupBy(is_held_out, "kind", "features")
        .agg(F.count_if(is_match), F.count("*"))
        .collect()
    )
    if len({row[0] for row in counts}) < 2:
        raise ValueError(
            "The annotated texts hold too few candidate spans to learn from."
        )
    held_out, kinds, features, n_positive, n_total = map(np.array, zip(*counts))

    trees = fit_trees(
        features[~held_out], n_positive[~held_out], n_total[~held_out], n_trees, depth
    )
    kinds, features, n_positive, n_total = (
        values[held_out] for values in (kinds, features, n_positive, n_total)
    )
    inputs = np.column_stack(
        [sum(tree.predict(features) for tree in trees), np.ones(len(features))]
    )

    def calibration_loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ coefs
        loss = n_total @ np.logaddexp(0, logits) - n_positive @ logits
        return (
            loss + coefs @ coefs / 2,
            (n_total * sigmoid(logits) - n_positive) @ inputs + coefs,
        )

    coefs = minimize(calibration_loss, 2, max_steps=50)
    probabilities = sigmoid(inputs @ coefs)
    thresholds = {}
    for kind in KINDS:
        for threshold in np.unique(
            np.maximum(np.append(probabilities[kinds == kind], 0), 0.5)
        ):
            selected = (kinds == kind) & (probabilities >= threshold)
            if (
                n_positive[selected].sum()
                >= min_precision * n_total[selected].sum()
                > 0
            ):
                thresholds[kind] = float(threshold)
                break
    return SpanModel(trees, *coefs.tolist(), thresholds)


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add the detected ``spans`` (``kind, start, end, is_base, probability``) and the ``redacted`` text.

    Base spans (valid email addresses, IPv4 addresses, card numbers and international phone numbers) are
    always included. The model adds others unless another span already covers them. Spans are sorted by start,
    then by kind in ``KINDS`` order; offsets are in code points and ``end`` is exclusive. Each run of
    overlapping spans is replaced by a placeholder for its first kind, such as ``[EMAIL]``.

    Results depend only on each row's full text, so duplicate rows and nulls in other columns have no effect.
    Null text has no spans and stays null, texts are never truncated, and empty input produces empty output.
    Existing columns with the two output names are overwritten.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    probability = (
        f"if(span.is_base, 1D, {model.probability_sql('span.features')}) AS probability"
    )
    scored = F.expr(
        f"transform(spans, span -> struct(span.kind, span.start, span.`end`, span.is_base, {probability}))"
    )
    thresholds = F.create_map(
        *(
            F.lit(entry)
            for kind in KINDS
            for entry in (kind, model.thresholds.get(kind, np.inf))
        )
    )
    selected = F.filter(
        scored,
        lambda span: span["is_base"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    sorted_spans = _sort_spans_by(
        selected,
        lambda span: F.struct(span["start"], -span["end"], -span["probability"]),
    )
    spans = _sort_spans_by(
        let(sorted_spans, _drop_covered_spans),
        lambda span: F.struct(span["start"], _rank(span["kind"])),
    )
    with_spans = docs.withColumn("spans", generate_candidate_spans(text)).withColumn(
        "spans", spans
    )
    return with_spans.withColumn(
        "redacted",
        let(F.col("spans"), lambda detected: _redact_spans(F.col(text_col), detected)),
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_prev_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["is_base"] | (span["end"] > max_prev_ends[i])
        )

    return let(_max_preceding_end(spans), filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Fixed-width UTF-32 allows slicing without rescanning from the start."""

    def build_redacted_text(utf32: Column) -> Column:
        def slice_text(start: Column, length: Column | None = None) -> Column:
            slice_bytes = F.substr(
                utf32, 4 * start + 1, None if length is None else 4 * length
            )
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, prev_end: Column) -> Column:
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"] - prev_end), marker),
            )

        redacted_prefix = F.array_join(
            F.zip_with(spans, _max_preceding_end(spans), build_segment), ""
        )
        return F.concat(redacted_prefix, slice_text(F.array_max(spans["end"])))

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), build_redacted_text)
    ).otherwise(text)


def _max_preceding_end(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def _sort_spans_by(spans: Column, key: Callable[[Column], Column]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(key(span), span.alias("span")))
    )["span"]


def _rank(kind: Column) -> Column:
    return F.array_position(F.lit(list(KINDS)), kind)
