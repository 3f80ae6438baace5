"""Tests for lossless sequence packing and Hilbert curve ordering."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from driftmark.llm.packing import (
    PackingConfig,
    hilbert_keys,
    pack_documents,
    build_sequences,
)
from driftmark.llm.queries import packed_pieces, get_standard_tokenizer_path
from driftmark.llm.tokens import CachingEncoder
from tests.llm.made_up import (
    make_documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_records, collect_rows, table_records


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_standard_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous(pieces: list[dict], sequence_length: int) -> None:
    """Assert that the pieces, in the given order, fill consecutive sequences without gaps."""
    total_tokens = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            total_tokens, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        total_tokens += piece["length"]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, remembered=3000)
    parts = [
        *"   \n\t\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000'sa1.é€漢😀",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    for batch_size in (1, 700, 700, 700):
        texts = [
            "",
            *(
                "".join(rng.choices(parts, k=rng.randrange(30)))
                for _ in range(batch_size - 1)
            ),
        ]
        token_ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, end_offsets[:-1])
        ] == expected


def test_packing_round_trips_edge_case_rows(spark, plain_ids):
    pieces = collect_records(
        pack_documents(
            with_colliding_columns(make_documents(spark, edge_case_rows())),
            get_standard_tokenizer_path(),
            PackingConfig(64),
        )
    )
    assert_contiguous(pieces, 64)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(actual[piece["doc_id"]]) % piece["doc_tokens"]
        actual[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for doc_id, text, _ in edge_case_rows():
        expected[doc_id] += plain_ids(text)
    assert actual == expected


def test_packs_documents_on_same_topic_together(spark):
    rng = random.Random(4)
    topics = [
        "goal match team league coach",
        "flour oven butter sugar dough",
        "orbit planet rocket moon star",
    ]
    df = documents_from_texts(
        spark,
        [
            " ".join(rng.choices(topics[doc_id % 3].split(), k=200))
            for doc_id in range(300)
        ],
    )
    packed_df = pack_documents(df, get_standard_tokenizer_path())
    topic_order = [
        doc_id % 3
        for (doc_id,) in collect_rows(packed_df.filter("start = 0").select("doc_id"))
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) < 15
    assert physical_plan(packed_df).count(") Exchange") == 1
    assert collect_rows(packed_df) == collect_rows(
        pack_documents(df.repartition(3), get_standard_tokenizer_path())
    )


def test_each_epoch_repeats_same_document_order(spark):
    df = documents_from_texts(
        spark, [generate_text(i, 9) for i in range(20)]
    ).selectExpr("*", "explode(array(1, 0)) AS epoch")
    order = collect_rows(
        pack_documents(df, get_standard_tokenizer_path(), lap=df["epoch"])
        .filter("start = 0")
        .select("lap", "doc_id")
    )
    assert order == [(epoch, doc_id) for epoch in (0, 1) for _, doc_id in order[:20]]


def test_concatenates_pieces_and_pads_last_sequence(spark, plain_ids):
    config = PackingConfig(length=16, separator=70_000)
    text = generate_text(1, 10)
    sequences = collect_records(
        build_sequences(
            pack_documents(
                documents_from_texts(spark, [text] * 2),
                get_standard_tokenizer_path(),
                config,
            ),
            config,
            padding=9,
        )
    )
    stream = b"".join(
        row["ids"] for row in sorted(sequences, key=lambda row: row["sequence_id"])
    )
    expected = [*plain_ids(text)[:-1], 70_000] * 2
    assert np.frombuffer(stream, "<u4").tolist() == expected + [9] * (
        -len(expected) % 16
    )
    assert sum(sum(row["piece_lengths"]) for row in sequences) == len(expected)


def test_invalid_utf8_does_not_affect_other_documents(spark, plain_ids):
    # The first text deliberately contains invalid UTF-8.
    texts = [b"one \xff\xff two three", b"two three four"]
    df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text binary"
    ).coalesce(1)
    pieces = collect_records(
        pack_documents(
            df.selectExpr("doc_id", "string(text)"), get_standard_tokenizer_path()
        )
    )
    actual = {
        piece["doc_id"]: np.frombuffer(piece["ids"], "<u4").tolist() for piece in pieces
    }
    assert actual == {
        doc_id: plain_ids(text.decode(errors="replace"))
        for doc_id, text in enumerate(texts)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            pack_documents(
                documents_from_texts(spark, []), get_standard_tokenizer_path()
            )
        )
        == []
    )


def test_packed_pieces_query_matches_reference(spark, given_dir, plain_ids):
    token_ids_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in table_records(given_dir, "documents")
    }
    pieces = collect_records(packed_pieces(spark, given_dir))
    assert_contiguous(pieces, 1024)
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        doc_token_ids = np.array(token_ids_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(doc_token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
