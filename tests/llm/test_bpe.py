from __future__ import annotations

import os
import random
import re
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken

from shelfshare.llm import bpe
from shelfshare.llm.bpe import BytePairCodec, read_ranks, tokenize
from shelfshare.llm.queries import VOCABULARY_FILE, bpe_round_trip
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, edge_case_documents

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)


def make_tiktoken_encoder(ranks):
    readme = Path(os.environ["TOKENIZER_DIR"], "README.md").read_text()
    pattern = re.search('PATTERN = r"""(.*)"""', readme)[1]
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, rows, ranks):
    codec = BytePairCodec(ranks)
    encode = make_tiktoken_encoder(ranks)
    actual = (
        tokenize(create_documents_df(spark, rows).coalesce(2), codec)
        .withColumn("back", codec.decode("token_ids"))
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        ids = encode(row.text or "")
        assert (row.token_ids, row.n_tokens, row.back) == (
            ids,
            len(ids),
            (row.text or "").encode(),
        )


def test_matches_tiktoken_on_edge_cases_and_random_texts(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 1000)
    fragments = [
        *" \n\t\x00\x1c\x85\u00a0\u2581\u0100é中1٣'!",
        "  ",
        "'ll",
        "'S",
        "the",
        "ing",
    ]
    fragments += ["<unk>", "<|endoftext|>"]
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    assert_matches_tiktoken(
        spark, edge_case_documents() + list(enumerate(random_texts)), ranks
    )


def test_unicode_pretokenization_matches_tiktoken(spark, ranks):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert_matches_tiktoken(spark, list(enumerate(texts)), ranks)


def test_handles_rank_gaps_tied_pairs_and_tokens_unreachable_by_merges(spark):
    ranks = {b"xyz": 900, b"aaa": 700, b"aa": 300, b"ab": 299, **SINGLE_BYTE_RANKS}
    assert_matches_tiktoken(
        spark, list(enumerate(["xyz", "xyzz", "aaaaa", "aaab"])), ranks
    )


def test_decode_handles_edge_case_token_ids(spark):
    ids_df = spark.createDataFrame(
        list(enumerate([[195], [], None, [97, 999], [None]])), "n int, ids array<int>"
    )
    decoded = collect_sorted_rows(
        ids_df.select("n", BytePairCodec(SINGLE_BYTE_RANKS).decode("ids"))
    )
    assert [row[1] for row in decoded] == [b"\xc3", b"", b"", None, None]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_encodes_each_text_once(spark, medium_chain, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{medium_chain}/documents.parquet"), "doc_id", "text"
    ):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    audit_df = bpe_round_trip(spark, medium_chain)
    assert collect_sorted_rows(audit_df) == expected
    assert (
        audit_df._jdf.queryExecution().optimizedPlan().toString().count("cast(text#")
        == 1
    )
