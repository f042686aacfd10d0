"""Test that Bloom filter splits preserve all rows and avoid shuffling non-candidate texts."""

from unittest import mock

from pyspark.sql import functions as F

from scanprep.llm import bloom
from scanprep.llm.decontamination import drop_contaminated
from scanprep.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows, settings_changed


def collect_with_shuffled_text_count(df):
    """Return the ``(doc_id, text)`` rows of ``df`` and the number of shuffled records that include the text column."""

    def count_shuffled_texts(node):
        shuffles_text = (
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
        )
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return n_records + sum(
            count_shuffled_texts(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings_changed(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        result = df.select("doc_id", "text")
        return result.collect(), count_shuffled_texts(
            result._jdf.queryExecution().executedPlan()
        )


def test_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(
        F.nullif("id", F.lit(0)).alias("word"), F.lit("unrelated").alias("bits")
    )
    keys = df.where("word IS NULL OR word % 20 = 0").select("word")
    candidates, non_candidates = (
        split.collect() for split in bloom.split_by_bloom_filter(df, "word", keys)
    )
    assert_same_rows(candidates + non_candidates, df)
    assert {row.word for row in keys.collect()} <= {row.word for row in candidates}
    assert len(candidates) < 1_200


def test_split_handles_empty_and_oversized_key_sets(spark):
    df = spark.range(50)
    assert [
        split.count() for split in bloom.split_by_bloom_filter(df, "id", spark.range(0))
    ] == [0, 50]
    with mock.patch.object(bloom, "MAX_KEYS", 3):
        assert [
            split.count()
            for split in bloom.split_by_bloom_filter(df, "id", spark.range(4))
        ] == [50, 0]


def test_drop_near_duplicates_shuffles_few_unique_texts(spark, no_broadcast):
    originals = [(seed, generate_text(seed, 80)) for seed in range(500)]
    duplicates = [
        (1000 + seed, replace_random_words(text, seed, 1))
        for seed, text in originals[:20]
    ] + originals[20:25]
    rows, n_shuffled = collect_with_shuffled_text_count(
        drop_near_duplicates(texts_table(spark, originals + duplicates))
    )
    assert_same_rows(rows, originals)
    assert 25 <= n_shuffled < 60


def test_drop_contaminated_shuffles_few_clean_texts(spark, no_broadcast):
    question = generate_text(900, 25)
    clean = [(seed, generate_text(seed, 40)) for seed in range(500)] + [
        (None, None),
        (None, None),
        (7, ""),
    ]
    contaminated = [
        (doc_id, f"{generate_text(901, 40)} {question}")
        for doc_id in (None, 7, 7, *range(1000, 1017))
    ]
    docs = with_clashing_columns(texts_table(spark, clean + contaminated))
    result = drop_contaminated(
        docs, texts_table(spark, [(1, question)]).toDF("item_id", "text")
    )
    rows, n_shuffled = collect_with_shuffled_text_count(result)
    assert result.columns == docs.columns
    assert_same_rows(rows, clean)
    assert 20 <= n_shuffled < 50
