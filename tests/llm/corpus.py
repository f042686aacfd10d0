"""Small synthetic corpora and shared test helpers."""

import os
import random
import re

import pyarrow.parquet as pq

from scanprep.sources.tables import create_small_table
from tests.support.checks import plan_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly sh wh".split(),
    "de": "sch ein ung keit ver ge ch pf tz ä ö ü ß lich ber".split(),
    "es": "ción ado os as ñ ll rr mente ez í ó ja ga bo ue".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a is".split(),
    "de": "der die und zu mit im".split(),
    "es": "el la y de un su".split(),
}
# Column names that the operators use, added to inputs as unrelated columns to test for name collisions.
CLASHING_NAMES = (
    "key doc id salt rank kept group_size component_id shingles size shard slot epoch n_tokens leaf plan host path "
    "rule verdict spans score quality lang_pred licenses containment contaminated block node SALT_ odd.name "
    "key_hash address decision draw own point keys offset language group redacted quality_score terms item_id"
).split()


def sample_folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_folder()}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words that resemble the given language."""
    rng = random.Random(f"{lang}{seed}")
    words, starts_sentence = [], True
    for position in range(n_words):
        if rng.random() < 0.3:
            word = rng.choice(FUNCTION_WORDS[lang])
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1 or position == n_words - 1
        words.append(word + "." * starts_sentence)
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def junk(seed, n_words):
    """Generate low-quality text using one of four corruption patterns."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    variants = [
        " ".join(word + rng.choice(["###", "$$$", "***"]) for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join([words[0]] * n_words),
    ]
    return variants[seed % len(variants)]


def texts_table(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, text string")


def documents_table(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` rows."""
    return create_small_table(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'unrelated' AS `{name}`"
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def assert_only_built_in_functions(dfs):
    assert not any(
        re.search("Python|Pandas|Arrow|ExistingRDD", plan_of(df)) for df in dfs
    )


def components_of(nodes, edges):
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
