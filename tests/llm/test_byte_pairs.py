"""Test byte pair encoding (BPE) against tiktoken and a naive reference implementation. All texts are synthetic."""

import base64
import hashlib
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanprep.llm import queries
from scanprep.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_texts,
    load_vocabulary,
)
from scanprep.sources.tables import create_small_table
from tests.llm.corpus import (
    generate_text,
    sample_folder,
    read_sample_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows, plan_of, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a  b   c \n\n d\t\te \r\n",
    "It's they'll I'VE 'sss ''d",
    "<|endoftext|> stays plain",
    "\0\x1c\x1f \x85\u00a0\u2028\u200b\ufeff x",
    "naïve Ärger 日本語のテキスト 😀👩\u200d👩\u200d👧 ½ Ⅷ ٣",
    "a" * 4097 + " " + "ab" * 999 + " " * 300 + "-" * 1001 + "0" * 77,
]


def make_tiktoken_encoder(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_merge(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while candidates := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoder()


def test_query_matches_tiktoken(spark, expected_ids):
    def compute_count_and_hashes(text):
        ids = expected_ids(text)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = queries.document_tokens(spark, sample_folder())
    assert_same_rows(
        result,
        [
            (n, *compute_count_and_hashes(text or ""))
            for n, text in read_sample_rows("documents", "doc_id", "text")
        ],
    )
    assert "Exchange" not in plan_of(result) and plan_of(result).count("run(") == 1


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_token_sequences_match_tiktoken(name):
    vocab = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    decoded = vocab.decode(
        pa.array([rng.choices(range(50_256), k=100) for _ in range(1500)])
    ).to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        *(raw_bytes.decode(errors="ignore") for raw_bytes in decoded),
    ]
    assert vocab.encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(name), texts)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1, max_size=5)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_whitespace_sequences_match_tiktoken(vocabulary, expected_ids):
    rng = random.Random(2)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [*whitespace, *" " * 20, *"\n" * 5, *"as1!'«€あ", "'s", "'ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_custom_split_pattern_can_match_across_spaces():
    vocabulary = Vocabulary(BYTE_RANKS | {b"a ": 256, b"a b": 257}, "[^,]+")
    assert vocabulary.encode(pa.array(["a b,a b c", ""])).to_pylist() == [
        [257, 257, *b" c"],
        [],
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids
):
    # The "'s" suffix is one token after a letter or number, and two after a symbol.
    texts = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        f"{ord(text[0]):X}"
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize("seed", range(40))
def test_random_merge_ranks_match_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), len(tokens))))
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    expected = [reference_bpe_merge(word.encode(), ranks) for word in words]
    assert Vocabulary(ranks).encode(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("is_packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, is_packed):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
        (None, "no id"),
        *[(7, "said twice")] * 2,
    ]
    docs = with_clashing_columns(texts_table(spark, rows)).selectExpr(
        "*", "0 AS token_ids", "0 AS decoded"
    )
    encoded = encode_texts(
        docs.repartition(3), vocabulary, packed=is_packed, block_bytes=500
    )
    result = decode_tokens(encoded, vocabulary)
    assert result.columns == docs.columns
    format_ids = packed if is_packed else list
    expected = [
        (
            n,
            len(ids := expected_ids(text or "")),
            format_ids(ids),
            (text or "").encode(),
        )
        for n, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "n_tokens", "token_ids", "decoded"), expected
    )


def test_multi_megabyte_words_round_trip(spark, vocabulary, expected_ids):
    docs = texts_table(
        spark,
        [
            (1, "a" * 2_000_000),
            (2, "".join(random.Random(0).choices("etaoinsh", k=2_000_000))),
        ],
    )
    encoded = encode_texts(docs, vocabulary, round_trip=True)
    checks = encoded.select(
        "doc_id",
        F.col("decoded") == F.col("text").cast("binary"),
        F.array_distinct("token_ids"),
    )
    (_, first_round_trips, ids), (_, second_round_trips, _) = sorted(
        collect_rows(checks)
    )
    assert first_round_trips and second_round_trips and ids == expected_ids("aaaa")


def test_invalid_utf8_is_replaced_and_invalid_ids_decode_to_null(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        encode_texts(invalid_utf8_df, vocabulary, round_trip=True)
        .select("decoded")
        .first()[0]
        == "a\ufffdb".encode()
    )
    array_df = create_small_table(
        spark,
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([50_256],)],
        "ids array<bigint>",
    )
    assert [
        row[1] for row in collect_rows(decode_tokens(array_df, vocabulary, "ids"))
    ] == [b"ab", b"", *[None] * 4]
    binary_df = create_small_table(
        spark,
        [(packed([64]),), (b"",), (None,), (b"\x40\0",), (packed([2**32 - 1]),)],
        "ids binary",
    )
    assert [
        row[1] for row in collect_rows(decode_tokens(binary_df, vocabulary, "ids"))
    ] == [b"a", b"", *[None] * 3]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(texts_table(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("ranks", "pattern"),
    [
        ({b"a": 0}, "."),
        (BYTE_RANKS | {b"ab": 3}, "."),
        (BYTE_RANKS | {b"ab": 1 << 30}, "."),
        (BYTE_RANKS, "(.)"),
    ],
)
def test_rejects_invalid_vocabularies(ranks, pattern):
    with pytest.raises(ValueError):
        Vocabulary(ranks, pattern)
