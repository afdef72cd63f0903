"""Tests for greedy string tiling against a brute-force reference, and for flagging contaminated documents."""

from __future__ import annotations

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from floorglow.llm import decontamination
from floorglow.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from floorglow.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = words(1, 40)


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_length - 1, -1):
        for p, t in product(
            range(len(pattern) - length + 1), range(len(text) - length + 1)
        ):
            if pattern[p : p + length] == text[t : t + length]:
                pattern[p : p + length], text[t : t + length] = [-1] * length, [
                    -2
                ] * length
                tiles.append((p, t, length))
    return tiles


def benchmark(spark, rows: list[tuple]):
    return with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 1), max_size=40),
    st.lists(st.integers(0, 1), max_size=60),
    st.integers(1, 6),
)
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    for search_text in (text, text + pattern[::-1] + pattern[3:]):
        assert greedy_tiles(pattern, search_text, min_length) == brute_force_tiles(
            pattern, search_text, min_length
        )


def test_excerpt_tiling_matches_full_document_tiling_even_with_saturated_filter(
    spark, monkeypatch
):
    texts = [
        words(2, 30) + BENCHMARK_ITEM + words(3, 30),
        BENCHMARK_ITEM[30:]
        + words(4, 9)
        + BENCHMARK_ITEM[:12]
        + words(5, 9)
        + BENCHMARK_ITEM[12:30],
        BENCHMARK_ITEM[:20],
        BENCHMARK_ITEM[:19] + words(6, 5) + BENCHMARK_ITEM[:19],
        [
            word
            for start in range(0, 40, 4)
            for word in (*BENCHMARK_ITEM[start : start + 4], "but")
        ],
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    expected = [
        (n, coverage, brute_force_tiles(BENCHMARK_ITEM, texts[n], 5))
        for n, coverage in enumerate([1, 1, 0.5])
    ]
    for filter_bits in (decontamination.MAX_FILTER_BITS, 64):
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
        matches = benchmark_matches(
            docs_df,
            benchmark(spark, [(7, " ".join(BENCHMARK_ITEM)), (8, generate_text(9))]),
        ).collect()
        assert (
            sorted(
                (row.document.doc_id, row.coverage, list(map(tuple, row.tiles)))
                for row in matches
            )
            == expected
        )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    reformatted_item = (
        "“"
        + ",\n".join(word.capitalize().replace("Ss", "ß") for word in BENCHMARK_ITEM)
        + "”"
    )
    contaminated_rows = [
        (1004, reformatted_item),
        (None, " ".join(BENCHMARK_ITEM)),
        (None, " ".join(BENCHMARK_ITEM)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, contaminated_rows + edge_case_documents())
    )
    benchmark_df = benchmark(
        spark,
        [
            (9, " ".join(BENCHMARK_ITEM)),
            (7, " ".join(BENCHMARK_ITEM)),
            (7, " ".join(BENCHMARK_ITEM)),
            (1, None),
            (None, "x"),
        ],
    )
    expected = [(doc_id, True, 7, 1.0) for doc_id, _ in contaminated_rows] + [
        (i, False, None, None) for i, _ in edge_case_documents()
    ]
    assert sort_rows(flag_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_documents()
    )


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, generate_text(1))])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1))]), benchmark(spark, [])
        ).count()
        == 1
    )
