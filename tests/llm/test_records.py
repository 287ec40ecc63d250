"""Tests for tokenization and token record files, including deliberately corrupted files."""

import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from mealmill.llm import queries, tokens
from mealmill.llm.records import (
    encode_record,
    read_index,
    read_records,
    decode_record,
    write_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import records, sample_dir, read_sample_rows, values


def tokenizer_path(name=tokens.DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=tokens.DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def as_list(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_reference_regardless_of_split_points(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 50_000)
    rng = random.Random(11)
    encoder = tokens.Encoder(tokenizer_path(name).read_text())
    fragments = [
        *"   \n\n\t\r..,,'stZ7é😀\x00\x1c\x85\xa0\u180e\u2003\u200b\u2028\u3000日",
        "re",
        "the",
        "<|endoftext|>",
    ]
    for size in 0, 1, 2, 5, 40, 40, 400:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, size))) for _ in range(300)
        ]
        assert list(
            map(as_list, encoder.encode(pa.array(texts)[1:]).to_pylist())
        ) == reference_token_ids(texts[1:], name)


@pytest.mark.parametrize("slot_bits, added", [(22, []), (2, []), (22, ["heré"])])
def test_ids_and_counts_are_exact_with_unicode_and_hash_collisions(
    monkeypatch, slot_bits, added
):
    monkeypatch.setattr(tokens, "_SLOT_BITS", slot_bits)
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    tokenizer.add_tokens(added)
    encoder = tokens.Encoder(tokenizer.to_str())
    texts = [
        "",
        *(f"a{chr(code)}s {chr(code) * 2} wheréver" for code in range(0x600)),
        "x" * 999,
        "",
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert (
            list(map(as_list, encoder.encode(pa.array(texts)).to_pylist())) == expected
        )
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_counts_match_reference_for_non_byte_level_tokenizer():
    name = "word_bpe_49k.json"
    texts = ["", "Some words, and é.\nMore"]
    counts = tokens.Encoder(tokenizer_path(name).read_text()).count(pa.array(texts))
    assert counts.tolist() == list(map(len, reference_token_ids(texts, name)))


def test_sample_records_match_reference_tokenization(spark):
    rows = sorted(
        read_sample_rows("sf0.001", "documents"), key=lambda row: row["doc_id"]
    )
    ids = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(row["text"] for row in rows)
    ]
    starts = accumulate(map(len, ids), initial=0)
    records_df = queries.token_records(spark, sample_dir("sf0.001"))
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert values(records_df, *records_df.columns) == expected


@pytest.mark.parametrize("end_id, width", [(50_256, 2), (70_000, 4)])
def test_shards_store_edge_case_rows_in_order_and_parse_without_index(
    spark, out_dir, as_on_cluster, end_id, width
):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(text and text[:2000] for text in EDGE_CASE_TEXTS),
    ]
    rows += [(20, "again")] * 3 + [(21, "long text, " * 100_000)]
    write_records(
        with_conflicting_columns(documents(spark, rows[::-1])), out_dir, end_id
    )

    shards = sorted(Path(out_dir, "shards").iterdir())
    data = b"".join(shard.read_bytes() for shard in shards)
    parsed = []
    while data:
        (length,) = struct.unpack_from("<Q", data)
        for part, crc_offset in (data[:8], 8), (data[12 : 12 + length], 12 + length):
            unmasked = (
                struct.unpack_from("<I", data, crc_offset)[0] - 0xA282EAD8
            ) % 2**32
            assert (unmasked << 15 | unmasked >> 17) % 2**32 == zlib.crc32(part)
        doc_id, has_id = struct.unpack_from("<q?", data, 12)
        parsed.append(
            (
                doc_id if has_id else None,
                np.frombuffer(data[24 : 12 + length], f"<u{width}").tolist(),
            )
        )
        data = data[16 + length :]

    expected = [
        (row[0], [*ids, end_id])
        for row, ids in zip(rows, reference_token_ids(row[1] for row in rows))
    ]
    assert len(shards) > 1 and parsed == expected
    actual = values(
        read_records(read_index(spark, out_dir), out_dir), "start", "doc_id", "ids"
    )
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    assert [(start, (doc_id, as_list(ids))) for start, doc_id, ids in actual] == list(
        zip(starts, expected)
    )


def test_seed_shuffles_read_order_and_corruption_is_detected(spark, out_dir):
    write_records(
        make_numbered_documents(spark, [f"text {i}" for i in range(50)]),
        out_dir,
        end_id=0,
    )

    def read_doc_ids(seed):
        return [
            row["doc_id"]
            for row in records(read_records(read_index(spark, out_dir), out_dir, seed))
        ]

    first_order = read_doc_ids(1)
    assert first_order == read_doc_ids(1) != read_doc_ids(2) and first_order != sorted(
        first_order
    ) == list(range(50))

    shard = next(Path(out_dir, "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="Damaged record"):
        read_records(read_index(spark, out_dir), out_dir).collect()
    with pytest.raises(FileExistsError):
        write_records(make_numbered_documents(spark, ["new"]), out_dir, end_id=0)


def test_decode_rejects_bit_flip_in_any_byte():
    record = encode_record(b"payload")
    assert decode_record(record) == b"payload"
    assert not any(
        decode_record(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
        for i in range(len(record))
    )


def test_empty_input_produces_no_records(spark, out_dir):
    write_records(make_numbered_documents(spark, []), out_dir, end_id=0)
    assert read_records(read_index(spark, out_dir), out_dir).isEmpty()
