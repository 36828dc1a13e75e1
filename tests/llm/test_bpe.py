import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ratecraft.llm import bpe, queries
from ratecraft.llm.rank_queue import NO_RANK, MergeTable, RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


@pytest.fixture(scope="module")
def tokens():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    return [base64.b64decode(line.split()[0]) for line in lines]


def assert_matches_tiktoken(texts, tokens):
    actual = bpe.encode_texts(pa.array(texts), MergeTable.of(tokens)).to_pylist()
    assert actual == list(map(make_tiktoken_encoder(tokens), texts))


def test_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    queue.push(np.arange(6), np.array([299_999, 64, 4096, NO_RANK, 64, 63]))
    assert queue.pop()[0] == 63
    queue.push(np.array([9]), np.array([0]))
    popped = [queue.pop() for _ in range(4)]
    expected = [(0, [9]), (64, [1, 4]), (4096, [2]), (299_999, [0])]
    assert [
        (rank, positions.tolist()) for rank, positions in popped
    ] == expected and not queue


def test_random_edge_case_strings_match_tiktoken(tokens):
    rng = random.Random(1)
    parts = [
        *"aesAZ09 \n\t\r'.,@[`{é中😀²\x00\x1c\x7f\x85\xa0\u2003\u0301",
        "  ",
        "'ll",
        "'s",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    assert_matches_tiktoken([*texts, "<|endoftext|>"], tokens)


def test_character_classes_match_tiktoken_for_all_code_points():
    """Every byte merges with a following letter, digit or dot, except at a pre-token boundary."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = byte_tokens + [
        byte + suffix for byte in byte_tokens for suffix in (b"a", b"1", b".")
    ]
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    chunks = [
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    ]
    merge_table = MergeTable.of(tokens)
    encode = make_tiktoken_encoder(tokens)
    for chunk in chunks:
        texts = [suffix.join(chunk) + suffix for suffix in "a1."]
        matches = bpe.encode_texts(pa.array(texts), merge_table).to_pylist() == list(
            map(encode, texts)
        )
        assert matches, f"from U+{ord(chunk[0]):04X}"


def test_very_long_pre_tokens(tokens):
    texts = [
        "a" * 200_001,
        " " * 50_000 + "x",
        generate_text(1, 30_000).replace(" ", ""),
        "=-" * 40_000,
    ]
    assert_matches_tiktoken(texts, tokens)


@pytest.mark.parametrize("texts", [[""], ["a"], ["", "ab", ""], ["é\n"]])
def test_tiny_batches(tokens, texts):
    assert_matches_tiktoken(texts, tokens[:3000])


@pytest.mark.parametrize("seed", range(8))
def test_out_of_order_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, len(merged))
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(300)]
    assert_matches_tiktoken(texts, tokens)


def test_tokenizer_encodes_and_decodes_edge_case_rows(spark, tokens):
    tokenizer = bpe.Tokenizer.load(spark)
    encode = make_tiktoken_encoder(tokens)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "coded", "token_ids"
    )
    encoded_df = tokenizer.round_trip(docs_df).withColumn(
        "packed", tokenizer.encode_packed("text", 4)
    )
    for row in encoded_df.withColumn(
        "again", tokenizer.decode(tokenizer.encode("text"))
    ).collect():
        text = row.text or ""
        assert (
            row.token_ids == np.frombuffer(row.packed, "<u4").tolist() == encode(text)
        )
        assert row.decoded == row.again == text.encode() and row.coded == "mine"
    ids_df = make_df(
        spark, [(None,), ([],), ([-1, 64, None, 10**6, 65],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"",
        b"",
        b"ab",
    ]
    assert tokenizer.round_trip(make_documents_df(spark, [])).collect() == []


def test_token_digests_query_matches_tiktoken(spark, data_dir, tokens):
    encode = make_tiktoken_encoder(tokens)

    def build_expected_row(row):
        ids = encode(row["text"])
        texts = ",".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in texts),
        )

    expected = map(build_expected_row, read_rows(data_dir, "documents"))
    assert_same_rows(queries.token_digests(spark, data_dir), expected)
