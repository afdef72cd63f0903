"""Test tokenizer optimisations, the Feistel permutation, and the shard write/read round trip."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorglow.llm.feistel import permute
from floorglow.llm.token_shards import read_token_shards, write_token_shards
from floorglow.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    *"aZ sStdlm'.,1\n\t\r\x0b\x1c\x00\x85\xa0é 　—あ🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [
        token
        for text in texts
        for token in [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
    ]
    assert tokenizer.encode(pa.array(texts)).tolist() == expected


def test_long_whitespace_run_round_trips(tokenizer):
    text = " " * 1_200_000 + "x"
    assert (
        tokenizer.encoding.decode(tokenizer.encode(pa.array([text]))[:-1].tolist())
        == text
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1000])
def test_feistel_network_is_an_invertible_permutation(size):
    slots = permute(np.arange(size), size, key=7)
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, key=7, inverse=True).tolist() == list(range(size))


def test_different_keys_give_uncorrelated_permutations_over_large_range():
    slots_a, slots_b = (permute(np.arange(5000), 10**15, key) for key in (0, -1))
    assert (
        np.abs(np.corrcoef([np.arange(5000), slots_a, slots_b]) - np.eye(3)).max()
        < 0.06
    )


def test_documents_round_trip_through_shards(spark, tokenizer, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(50)
    ] + edge_case_documents()
    docs_df = with_conflicting_columns(documents(spark, rows))
    size_options = dict(sequence_length=64, shard_sequences=150, block_bytes=9000)
    index_rows = (
        write_token_shards(
            docs_df, str(tmp_path / "a b"), tokenizer, key=3, **size_options
        )
        .orderBy("sequence")
        .collect()
    )
    sequences = list(read_token_shards((tmp_path / "a b").as_uri()))
    assert [row.slot for row in index_rows] == permute(
        np.arange(len(sequences)), len(sequences), 3
    ).tolist()

    decoded_docs, token_ids = [], []
    for row in index_rows:
        shard_bytes = (tmp_path / "a b" / Path(row.path).name).read_bytes()
        assert (
            shard_bytes[row.byte_offset : row.byte_offset + 128]
            == sequences[row.slot].tobytes()
            == row.tokens
        )
        segments = np.split(sequences[row.slot][: row.n_tokens], row.doc_starts[1:])
        for doc_id, segment in zip(row.doc_ids, segments, strict=True):
            token_ids += segment.tolist()
            if token_ids[-1] == tokenizer.end_id:
                decoded_docs.append((doc_id, tokenizer.encoding.decode(token_ids[:-1])))
                token_ids = []
    assert sort_rows(decoded_docs) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )

    for slot in (149, 150, 333, len(sequences), len(sequences) + 5):
        assert np.array_equal(
            list(read_token_shards((tmp_path / "a b").as_uri(), slot)), sequences[slot:]
        )
    write_token_shards(
        docs_df.repartition(3),
        str(tmp_path / "again"),
        tokenizer,
        key=3,
        waves=1,
        **size_options,
    )
    assert np.array_equal(list(read_token_shards(str(tmp_path / "again"))), sequences)


def test_empty_input_commits_empty_output_that_cannot_be_overwritten(
    spark, tokenizer, out
):
    assert (
        write_token_shards(documents(spark, []), out, tokenizer).collect()
        == list(read_token_shards(out))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, [(1, "more")]), out, tokenizer)
