"""Test suffix-array deduplication against a brute-force lookup of all sliding windows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorglow.llm.burrows_wheeler import compute_bounded_lcp, build_suffix_array
from floorglow.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1) if doc_id is not None else ():
            if first_doc_by_window[text[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        removed_spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append(
            (
                doc_id,
                len(text),
                removed_spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return sort_rows(results)


def collect_sorted(df) -> list[tuple]:
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in df.collect()
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 256]), max_size=80), st.integers(1, 12))
def test_bounded_lcp_matches_brute_force(text, limit):
    symbols = np.array([*text, 0], np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    suffixes = [symbols[start : start + limit].tolist() for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected


def test_edge_cases_and_length_threshold_boundary(spark):
    alphabet = "".join(map(chr, range(48, 98)))
    rows = [(5, f"<{alphabet}>"), (6, alphabet[:49]), (7, f"é{alphabet}é{alphabet}")]
    rows += [
        (8, alphabet[:25]),
        (9, alphabet[25:]),
        (3, generate_text(1) + generate_text(1)),
        *edge_case_documents(),
    ]
    assert collect_sorted(
        remove_repeated_substrings(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_remove_repeats(rows, 50)


@pytest.mark.parametrize("length", [7, 50])
def test_splitting_skewed_passages_and_rows_does_not_change_result(spark, length):
    shared_text = generate_text(0, 25)
    rows = [
        (
            90 - n,
            f"{generate_text(n, 9)} {shared_text[n % 7 :]} {generate_text(n % 5, 9)}",
        )
        for n in range(60)
    ]
    rows += [(200, generate_text(77, 40))] * 40 + [(150, generate_text(77, 30))]
    rows += [(300, "ab" * 40_000), (299, "ab" * 30), (301, "ba" * 99)]
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, group_segments=2, block_bytes=8000
    )
    assert collect_sorted(result_df) == brute_force_remove_repeats(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_empty_corpus_or_documents_shorter_than_window(spark, rows):
    assert collect_sorted(
        remove_repeated_substrings(documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 50)
