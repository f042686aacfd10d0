"""Licence notices in documents, by MinHash bands over overlapping windows. Only built-in functions are used.

Templates are classed by length. For each class a text is cut into windows that overlap by at least that
length, so any notice lies whole in one. A window keeps only the shingles that some template of the class
has, which changes no containment and empties nearly all windows. If it contains a template, their Jaccard
similarity has a known floor, and the window gets as many bands as that floor needs for a collision to be
all but certain. Retrieved templates are verified on the exact shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.arrays import let
from scanprep.llm.frames import join_results, document_key, group_size, salted_join
from scanprep.llm.license_notices import TERMS
from scanprep.operators.joins import join_skewed
from scanprep.session import materialize

WORD = r"[\p{L}\p{N}]+"
# "All rights reserved" within this many words of a grant is only part of its copyright line.
PROXIMITY_WORDS = 40


@dataclass(frozen=True)
class NoticeSearch:
    """A window matches a template if it has ``threshold`` of its shingles, and is missed with at most ``max_miss``."""

    threshold: float = 0.8
    shingle_words: int = 3
    rows_per_band: int = 2
    max_miss: float = 1e-6

    def n_bands(self, window_size: Column, smallest_template: Column) -> Column:
        """The bands that keep the promise for a window of so many shingles and every template of a class."""
        common = smallest_template * self.threshold
        similarity = F.least(
            common / (window_size + smallest_template - common), F.lit(0.99)
        )
        return F.ceil(
            math.log(self.max_miss) / F.log1p(-F.pow(similarity, self.rows_per_band))
        )


def find_notices(
    docs: DataFrame,
    templates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: NoticeSearch = NoticeSearch(),
) -> DataFrame:
    """One row per document and licence stated in it: ``key``, ``license``, ``terms``, ``containment``, ``near_word``.

    ``templates`` has ``license``, ``terms`` and ``text``; ``key.id`` is the document's id. A match's strength is
    the shingles that it finds less those that it misses. It gives way to a stronger one that finds all the same
    shingles, as the two-clause BSD text does inside the three-clause one; on a tie both stay. A reservation of all
    rights gives way to a grant beside it. The notice lies at or soon after word number ``near_word``.

    Case and punctuation are ignored, and texts of any length are searched whole. Null texts and templates match
    nothing, repeated rows of either table count once, and an empty table has no matches. A template with fewer
    words than a shingle is refused.
    """
    n_words = F.regexp_count("text", F.lit(WORD))
    if (
        too_short := templates.where(n_words.between(1, search.shingle_words - 1))
        .select("text")
        .take(1)
    ):
        raise ValueError(
            f"The template {too_short[0].text!r} needs more words, or the search shorter shingles."
        )
    known = materialize(_build_template_sets(templates, search))
    vocabulary = materialize(
        known.select(
            F.explode("wording").alias("shingle"), "stride", "smallest"
        ).distinct()
    )
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    shingles = _explode_shingles(texts, search)
    stretch = F.floor(F.col("position") / F.col("stride"))
    hits = join_skewed(shingles, vocabulary, "shingle").withColumn(
        "window", F.explode(F.array(stretch - 1, stretch))
    )
    windows = hits.groupBy("key", "stride", "smallest", "window").agg(
        F.struct(
            "stride",
            "smallest",
            F.sort_array(F.collect_set("shingle")).alias("shingles"),
        ).alias("content"),
        F.min("position").alias("near_word"),
        F.max("position").alias("far_word"),
    )
    is_full_enough = F.size("content.shingles") / F.col("smallest") >= search.threshold
    windows = materialize(
        windows.where(is_full_enough).select("key", "near_word", "far_word", "content")
    )
    # Windows around the same notice have the same content, which is searched once.
    contents = materialize(windows.groupBy("content").agg(group_size()))
    matches = (
        salted_join(
            windows, _match_templates(contents, known, search), "content", "key"
        )
        .groupBy("key", "template", "license", "terms")
        .agg(
            F.max("fit").alias("fit"),
            F.min("near_word").alias("near_word"),
            F.max("far_word").alias("far_word"),
        )
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct("license", "terms", "fit", "near_word", "far_word")
            ).alias("matches")
        )
    )
    standing = matches.select(
        "key",
        F.inline(
            let(_drop_subsumed_matches(F.col("matches")), _drop_overridden_reservations)
        ),
    )
    best = [
        F.max("fit.containment").alias("containment"),
        F.min("near_word").alias("near_word"),
    ]
    return standing.groupBy("key", "license", "terms").agg(*best)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **settings,
) -> DataFrame:
    """Add to every row its sorted ``licenses``, their strictest ``terms`` and the best ``containment``.

    See ``find_notices`` for what matches. A document without a notice, or without a text, has an empty
    list, null and 0. Rows with null or repeated ids each come back. Columns of these names are replaced.
    """
    strictness = F.struct(F.array_position(F.lit(list(TERMS)), F.col("terms")), "terms")
    findings = (
        find_notices(docs, templates, id_col, text_col, **settings)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max_by("terms", strictness).alias("terms"),
            F.max("containment").alias("containment"),
        )
    )
    none = {"licenses": F.array(), "containment": F.lit(0.0)}
    scanned = join_results(docs, document_key(id_col, text_col), findings)
    return scanned.withColumns(
        {name: F.coalesce(name, value) for name, value in none.items()}
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    def explains(other: Column, own: Column) -> Column:
        return (other["strength"] > own["strength"]) & (
            F.size(F.array_except(own["found"], other["found"])) == 0
        )

    return F.filter(
        matches,
        lambda own: ~F.exists(
            matches, lambda other: explains(other["fit"], own["fit"])
        ),
    )


def _drop_overridden_reservations(matches: Column) -> Column:
    """A reservation stands if its first or its last occurrence has no grant beside it."""

    def is_grant(match: Column) -> Column:
        return ~match["terms"].eqNullSafe(TERMS[-1])

    def is_by_a_grant(word: Column) -> Column:
        grants = F.filter(matches, is_grant)
        return F.exists(
            grants,
            lambda own: F.greatest(own["near_word"] - word, word - own["far_word"])
            <= PROXIMITY_WORDS,
        )

    def stands(match: Column) -> Column:
        return (
            is_grant(match)
            | ~is_by_a_grant(match["near_word"])
            | ~is_by_a_grant(match["far_word"])
        )

    return F.filter(matches, stands)


def _match_templates(
    contents: DataFrame, known: DataFrame, search: NoticeSearch
) -> DataFrame:
    """Each window ``content`` with the templates that its bands retrieve and its exact shingles confirm."""
    most_bands = search.n_bands(2 * F.col("stride"), F.col("smallest"))
    index = materialize(
        known.select("template", _explode_buckets("wording", most_bands, search))
    )
    named = contents.withColumn("content_hash", F.xxhash64("content"))
    own_buckets = _explode_buckets(
        "shingles", search.n_bands(F.size("shingles"), F.col("smallest")), search
    )
    probes = materialize(
        named.select("content_hash", "content.*").select("content_hash", own_buckets)
    )
    retrieved = materialize(
        join_skewed(probes, index, "bucket").drop("bucket").distinct()
    )
    pairs = join_skewed(retrieved, known, "template").join(named, "content_hash")
    pairs = pairs.withColumn("found", F.array_intersect("content.shingles", "wording"))
    strength = 2 * F.size("found") - F.size("wording")
    containment = F.size("found") / F.size("wording")
    fit = F.struct(
        strength.alias("strength"), containment.alias("containment"), "found"
    ).alias("fit")
    confirmed = pairs.where(containment >= search.threshold)
    return materialize(
        confirmed.select("content", "group_size", "template", "license", "terms", fit)
    )


def _explode_shingles(texts: DataFrame, search: NoticeSearch) -> DataFrame:
    """Replace ``text`` by one row per ``shingle``, a 64-bit hash, with the ``position`` of its first word."""
    split = texts.withColumn(
        "text", F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    )
    n_shingles = F.greatest(F.size("text") - (search.shingle_words - 1), F.lit(0))
    shifted = (
        F.slice("text", step + 1, n_shingles).alias(f"word{step}")
        for step in range(search.shingle_words)
    )
    rows = split.select(
        *split.drop("text").columns,
        F.posexplode(F.arrays_zip(*shifted)).alias("position", "shingle"),
    )
    return rows.withColumn("shingle", F.xxhash64("shingle"))


def _build_template_sets(templates: DataFrame, search: NoticeSearch) -> DataFrame:
    """Each template's ``wording`` as a set, its class's ``stride`` in words, and the ``smallest`` set of that class."""
    described = ["license", "terms"]
    numbered = templates.select(
        *described, "text", F.xxhash64(*described, "text").alias("template")
    )
    stride = F.pow(
        2, F.length(F.bin(F.max("position") + search.shingle_words - 1))
    ).cast("long")
    sets = _explode_shingles(numbered, search).groupBy("template", *described)
    sets = sets.agg(F.collect_set("shingle").alias("wording"), stride.alias("stride"))
    return sets.join(
        sets.groupBy("stride").agg(F.min(F.size("wording")).alias("smallest")), "stride"
    )


def _explode_buckets(
    shingles_col: str, n_bands: Column, search: NoticeSearch
) -> Column:
    """One row per band: a hash of the class, the band's number and the set's minima under the band's functions."""

    def bucket(band: Column) -> Column:
        def minimum(row: int) -> Column:
            return F.array_min(
                F.transform(
                    shingles_col, lambda shingle: F.xxhash64(band, F.lit(row), shingle)
                )
            )

        return F.xxhash64("stride", band, *map(minimum, range(search.rows_per_band)))

    return F.explode(F.transform(F.sequence(F.lit(1), n_bands), bucket)).alias("bucket")
