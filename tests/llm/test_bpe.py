from __future__ import annotations

import hashlib
import json
import random
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from annalake.llm import bpe
from annalake.llm.jobs import token_digests, tokenizer_path
from tests.llm.support import to_multiset, documents, make_edge_case_documents

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_sibling_path(name):
    return str(Path(tokenizer_path()).with_name(name))


def codec(name):
    return bpe.Codec(
        **bpe.build_codec_tables(
            json.loads(Path(tokenizer_sibling_path(name)).read_text("utf-8"))
        )
    )


def make_garbled_texts():
    """Generate deliberately garbled synthetic text to fuzz the tokenizer."""
    rng = random.Random(5)
    parts = [
        *"aeinrstAT  \n\t\x00\x1c\x85\xa0 　̸́'.!<>|/19²½ÉßİΣσςǅ中文😀하Å",
        *(
            "the",
            "'s",
            "'LL",
            "</w>",
            "<|endoftext|>",
            "<|startoftext|>",
            "<|ENDOFTEXT|>",
            "aaaaaaa",
        ),
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    return [
        *texts,
        "a" * 5001,
        "ha" * 777,
        "!" * 333,
        "".join(rng.choices("aeinrst", k=20_000)),
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate(make_garbled_texts()),
        *make_edge_case_documents("It's 1 tëxt."),
        (-1, "very long " * 350_000),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_sibling_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (
            id_,
            len(encoding.ids),
            encoding.ids,
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for (id_, _), encoding in zip(rows, encodings)
    ]
    assert to_multiset(
        bpe.encode(
            documents(spark, rows), tokenizer_sibling_path(name), with_decoded=True
        )
    ) == to_multiset(expected)


def test_encoding_matches_reference_tokenizer_across_first_two_unicode_planes():
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, 0x20000, 11),
    ]
    texts = [
        f"A{chr(code_point)}{chr(code_point)}b {chr(code_point)}! 1{chr(code_point)}'s"
        for code_point in code_points
    ]
    offsets, ids = codec(WORD_LEVEL).encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_sibling_path(WORD_LEVEL)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


def test_splits_words_only_at_unmergeable_byte_pairs():
    offsets, fragments = codec(WORD_LEVEL).fragments(
        pa.array(["international", "caféñandu"], pa.binary())
    )
    assert offsets[1] == 1 and offsets[2] > 2
    assert bytes(fragments[1].as_py()[::2]) == "café".encode()


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_round_trip(spark, packed):
    rows = [*enumerate(make_garbled_texts()), *make_edge_case_documents("text")]
    encoded_df = bpe.encode(
        documents(spark, rows), tokenizer_sibling_path(BYTE_LEVEL), packed
    )
    assert to_multiset(
        bpe.decode(encoded_df, tokenizer_sibling_path(BYTE_LEVEL))
    ) == to_multiset((id_, text or "") for id_, text in rows)


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, 10**6, -1, 65])], "doc_id int, token_ids array<int>"
    )
    assert to_multiset(
        bpe.decode(encoded_df, tokenizer_sibling_path(WORD_LEVEL))
    ) == to_multiset([(1, ""), (2, "a b")])


def test_token_digests_job_hashes_ids_and_decoded_text(spark, sample):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in spark.read.parquet(f"{sample}/documents.parquet").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_multiset(token_digests(spark, sample)) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    encoded_df = bpe.encode(documents(spark, rows), tokenizer_path(), with_decoded=True)
    assert to_multiset(encoded_df) == to_multiset([(1, 0, [], "")] * len(rows))
