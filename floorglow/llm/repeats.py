"""Suffix-array deduplication: remove every long byte string that also occurs in an earlier document.

A *window* is a substring of the minimum length. The corpus is too large to index in one task, so it is first split
into passages and partitioned such that equal windows always land in the same small group:

1. A window's *anchor* is its minimizer, the smallest hash of its shorter substrings, so equal windows have equal
   anchors. An *anchor run* is a run of windows with the same anchor. Anchors are counted across the whole corpus.
2. A run whose anchor occurs nowhere else cannot be a duplicate. The others are routed to the anchor's *owner*, one of
   the text segments that contain it. Adjacent runs of a copied text share an owner and are shuffled as one passage.
3. Each group builds a suffix array and its Burrows-Wheeler transform, then finds equal windows by interval expansion.
   Hashes are only used for routing; equality is decided on the bytes.
4. To limit skew, the group of a very frequent anchor is divided into splits, and the first occurrence of a window in
   each split remains *unresolved*. A final pass searches only these, with each window as its own anchor and its
   earliest segment as owner. The owner's passage is replicated to every split, so this pass resolves every window.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floorglow.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    run_start_mask,
    list_array,
    mix,
    chunk_by_size,
    concat_ranges,
    find_runs,
    find_true_runs,
    unpack_binary,
)
from floorglow.llm.blocks import BLOCK_BYTES, TextBlocks, decode_responses
from floorglow.llm.burrows_wheeler import min_label_per_substring
from floorglow.llm.frames import select_id_and_text, checkpoint_table
from floorglow.llm.text import sliding_uint64, text_bytes

MIN_LENGTH = 50
MAX_GROUP_SEGMENTS = 512

# Shorter anchors produce fewer anchor runs, but match by chance more often.
_ANCHOR_LENGTH_RATIO = 0.56
_SEGMENT_BYTES = 2048
_HASH_BATCH_SIZE = 1 << 15
_INDEX_BATCH_SIZE = 1 << 17
_SPLIT_BITS = 6
_DOC_ID_SENTINEL = np.iinfo(np.int64).max

_ORIGIN_COLUMNS = ["origin_block", "place", "start"]
_LOCATION_SCHEMA = "origin_block int, place int, start long, doc_id long"
_PASSAGE_SCHEMA = (
    f"{_LOCATION_SCHEMA}, text binary, group long, stays_open boolean, task int"
)
_MATCH_SCHEMA = f"{_LOCATION_SCHEMA}, length long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    group_segments: int = MAX_GROUP_SEGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (zero-based ``start``,
    ``length``) and the ``kept`` bytes. ``kept`` is binary because a span boundary may fall inside a character.
    Substrings are matched against the original input and never cross documents. ``group_segments`` and
    ``block_bytes`` control task size and do not affect the result.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and rows with
    a null ``doc_id`` are excluded from matching. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    blocks = TextBlocks.of(select_id_and_text(docs), block_bytes)
    matches = _find_repeats(
        blocks, _SearchPass(min_length, group_segments, is_final=False)
    )
    unresolved = matches.filter(col("text").isNotNull()).drop("length")
    if not unresolved.isEmpty():
        final_pass = _SearchPass(min_length, group_segments, is_final=True)
        matches = matches.unionByName(
            _find_repeats(TextBlocks.of(unresolved, block_bytes // 8), final_pass)
        )
    repeats = matches.filter(col("text").isNull()).select(*_ORIGIN_COLUMNS, "length")
    return blocks.map_with(
        repeats.withColumnRenamed("origin_block", "block"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


class _SearchPass(NamedTuple):
    """Settings for one pass over the documents or, if ``is_final``, over the unresolved spans extracted from them."""

    length: int
    group_segments: int
    is_final: bool


def _find_repeats(blocks: TextBlocks, search: _SearchPass) -> DataFrame:
    """Return repeated and unresolved spans, located in the original blocks. Only unresolved spans have ``text``."""
    routes = blocks.tally(
        partial(_collect_anchor_stats, search=search),
        partial(_route_anchors, search=search),
        search.is_final,
    )
    passages = blocks.map_with(
        routes,
        partial(_extract_passages, search=search, tasks=blocks.count),
        _PASSAGE_SCHEMA,
    )
    groups = blocks.grouped(passages, "task")
    return checkpoint_table(
        groups.applyInArrow(
            lambda table: _search_groups(table, search.length), _MATCH_SCHEMA
        ),
        "repeats",
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor, with their byte offset in the block, row index (``place``) and segment."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    segment: np.ndarray


def _window_anchors(
    data: np.ndarray, window_length: int, anchor_length: int
) -> np.ndarray:
    """Return the minimum hash (never 0) of the ``anchor_length``-byte substrings in each full window of ``data``."""
    words = (
        sliding_uint64(data) << np.uint64(8 * max(8 - anchor_length, 0))
    ) * GOLDEN_GAMMA
    words ^= words >> 32
    hashes = np.zeros(len(data) - anchor_length + 1, np.uint64)
    for offset in [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    width = 1
    target_width = window_length - anchor_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes | np.uint64(1)


def _window_start_mask(sizes: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return a mask over concatenated texts that is true for the first ``window_counts`` bytes of each."""
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).reshape(-1),
    )


def _find_anchor_runs(block: pa.Table, search: _SearchPass) -> _AnchorRuns:
    length = search.length
    anchor_length = length if search.is_final else round(_ANCHOR_LENGTH_RATIO * length)
    data, bounds = text_bytes(block["text"])
    sizes = np.diff(bounds)
    is_window = _window_start_mask(
        sizes, np.maximum(sizes - length + 1, 0) * block["doc_id"].is_valid().to_numpy()
    )
    run_batches = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        anchors = _window_anchors(
            data[offset : offset + _HASH_BATCH_SIZE + length - 1], length, anchor_length
        )
        anchors *= is_window[offset : offset + len(anchors)]
        starts, window_counts = find_runs(anchors)
        is_valid = anchors[starts] > 0
        run_batches.append(
            (
                offset + starts[is_valid],
                window_counts[is_valid],
                anchors[starts[is_valid]],
            )
        )
    start, window_counts, anchor = map(np.concatenate, zip(*run_batches))
    row_index = np.searchsorted(bounds, start, "right") - 1
    segment = (
        mix(
            block["row"].to_numpy()[row_index]
            + (start - bounds[row_index]) // _SEGMENT_BYTES
        )
        >> 33
    )
    return _AnchorRuns(
        start,
        window_counts,
        mix(anchor),
        row_index,
        np.maximum(segment.astype(np.int32), 1),
    )


def _min_row_per_run(columns: list[np.ndarray], starts: np.ndarray) -> list[np.ndarray]:
    """Return the lexicographically smallest row in each run of ``int32`` rows."""
    minima = []
    lengths = np.diff(starts, append=len(columns[0]))
    is_tied = True
    for column in columns:
        minima.append(
            np.minimum.reduceat(
                np.where(is_tied, column, np.iinfo(np.int32).max), starts
            )
        )
        is_tied &= column == np.repeat(minima[-1], lengths)
    return minima


def _collect_anchor_stats(
    block: pa.Table, search: _SearchPass
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct anchors, each with its segment count and the sort key of its best owner candidate."""
    runs = _find_anchor_runs(block, search)
    anchors, anchor_index = np.unique(runs.anchor, return_inverse=True)
    anchor_segment_keys = anchor_index << 32 | runs.segment
    order = np.argsort(anchor_segment_keys)
    order = order[run_start_mask(anchor_segment_keys[order])]
    owner_key = [runs.segment[order]]
    if search.is_final:
        doc_id = block["doc_id"].to_numpy()[runs.place[order]]
        owner_key = [doc_id >> 32, (doc_id & 0xFFFFFFFF) - (1 << 31), *owner_key]
    anchor_starts, segment_counts = find_runs(anchor_index[order])
    return anchors, np.column_stack(
        [segment_counts, *_min_row_per_run(owner_key, anchor_starts)]
    )


def _route_anchors(
    reports: np.ndarray, starts: np.ndarray, search: _SearchPass
) -> np.ndarray:
    """Encode each anchor's owner, with log2 of its split count in the low bits. Single-segment anchors get 0."""
    counts, *owner_key = reports.T
    segment_counts = np.add.reduceat(counts, starts, dtype=np.int64)
    owner = _min_row_per_run(owner_key, starts)[-1].astype(np.int64)
    log2_splits = np.frexp((segment_counts - 1) // search.group_segments)[1]
    return np.where(segment_counts > 1, owner << _SPLIT_BITS | log2_splits, 0)


def _extract_passages(
    block: pa.Table, answers: pa.Table, search: _SearchPass, tasks: int
) -> pa.Table:
    """Assign the block's shared anchor runs to groups, merging adjacent runs with the same route into passages."""
    runs = _find_anchor_runs(block, search)
    route = decode_responses(answers, np.int64)[
        np.unique(runs.anchor, return_inverse=True)[1]
    ]
    route, start, window_counts, _, row, segment = (
        column[route > 0] for column in (route, *runs)
    )
    num_splits = 1 << (route & ((1 << _SPLIT_BITS) - 1))
    split = segment % num_splits
    replicas = np.where(
        search.is_final & (segment == route >> _SPLIT_BITS), num_splits, 1
    )
    # Across contiguous runs, the start offset minus the cumulative window count is constant.
    first_runs, _ = find_runs(
        route, split, replicas, start - lengths_to_bounds(window_counts)[:-1]
    )
    sizes = np.repeat(
        np.add.reduceat(window_counts, first_runs) + search.length - 1,
        replicas[first_runs],
    )
    run_index = np.repeat(first_runs, replicas[first_runs])
    group = mix(
        mix(route[run_index]).view(np.int64)
        + concat_ranges(split[first_runs], replicas[first_runs]) % num_splits[run_index]
    )

    data, bounds = text_bytes(block["text"])
    start, row = start[run_index], row[run_index]
    if search.is_final:
        origin_block, origin_row, origin_offset = (
            block[name].to_numpy()[row] for name in _ORIGIN_COLUMNS
        )
    else:
        origin_block = block["block"].to_numpy()[row]
        origin_row = row.astype(np.int32)
        origin_offset = 0
    text_chunks = [
        data[concat_ranges(start[chunk], sizes[chunk])]
        for chunk in chunk_by_size(sizes, _INDEX_BATCH_SIZE)
    ]
    columns = {
        "origin_block": origin_block,
        "place": origin_row,
        "start": origin_offset + start - bounds[row],
        "doc_id": block["doc_id"].take(row),
        "text": binary_array(
            np.concatenate([data[:0], *text_chunks]), lengths_to_bounds(sizes)
        ),
        "group": group.view(np.int64),
        "stays_open": (num_splits[run_index] > 1) & (not search.is_final),
        "task": (group % np.uint64(tasks)).astype(np.int32),
    }
    return pa.table(columns)


def _search_groups(passages: pa.Table, window_length: int) -> pa.Table:
    """Search a task's groups for repeats, batching small groups into one index."""
    passages = passages.sort_by("group")
    group_bounds = np.append(find_runs(passages["group"].to_numpy())[0], len(passages))
    group_sizes = np.diff(unpack_binary(passages["text"])[1][group_bounds])
    batches = (
        passages[group_bounds[chunk.start] : group_bounds[chunk.stop]]
        for chunk in chunk_by_size(group_sizes, _INDEX_BATCH_SIZE)
    )
    return pa.concat_tables(_search_passages(batch, window_length) for batch in batches)


def _search_passages(passages: pa.Table, window_length: int) -> pa.Table:
    """Return the repeated spans, plus the spans that a split group leaves unresolved, which include their text."""
    data, bounds = unpack_binary(passages["text"])
    sizes = np.diff(bounds)
    is_window = _window_start_mask(sizes, sizes - window_length + 1)
    doc_ids = np.where(
        is_window, np.repeat(passages["doc_id"].to_numpy(), sizes), _DOC_ID_SENTINEL
    )
    is_repeat = is_window & (
        min_label_per_substring(data, doc_ids, window_length) < doc_ids
    )
    is_unresolved = (
        is_window & ~is_repeat & np.repeat(passages["stays_open"].to_numpy(), sizes)
    )

    def build_matches(mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, window_counts = find_true_runs(mask)
        passage_index = np.searchsorted(bounds, starts, "right") - 1
        lengths = window_counts + window_length - 1
        columns = {
            name: passages[name].take(passage_index)
            for name in ("origin_block", "place", "doc_id")
        }
        columns |= {
            "start": passages["start"].to_numpy()[passage_index]
            + starts
            - bounds[passage_index],
            "length": lengths,
        }
        if with_text:
            return pa.table(
                columns
                | {
                    "text": binary_array(
                        data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
                    )
                }
            )
        return pa.table(columns | {"text": pa.nulls(len(starts), pa.binary())})

    return pa.concat_tables(
        [build_matches(is_repeat, False), build_matches(is_unresolved, True)]
    )


def _remove_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Merge each row's overlapping or adjacent repeats into maximal spans and remove them from the text."""
    data, bounds = text_bytes(block["text"])
    repeats = repeats.sort_by([("place", "ascending"), ("start", "ascending")])
    row_index = repeats["place"].to_numpy()
    starts = bounds[row_index] + repeats["start"].to_numpy()
    max_end = np.maximum.accumulate(starts + repeats["length"].to_numpy())
    is_span_start = run_start_mask(row_index) | (starts > np.roll(max_end, 1))
    row_index = row_index[is_span_start]
    starts = starts[is_span_start]
    ends = max_end[np.roll(is_span_start, -1)]

    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).reshape(-1), [len(data)]]
    )
    is_kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_bounds = np.searchsorted(row_index, np.arange(len(bounds)))
    removed = pa.StructArray.from_arrays(
        [starts - bounds[row_index], ends - starts], ["start", "length"]
    )
    columns = {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(bounds),
        "removed": list_array(removed, span_bounds),
        "kept": binary_array(
            data[is_kept], bounds - lengths_to_bounds(ends - starts)[span_bounds]
        ),
    }
    return pa.table(columns)
