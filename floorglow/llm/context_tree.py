"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, *The Context-Tree Weighting Method*, 1995).

A byte is encoded as eight binary decisions. A *node* is one such decision, conditioned on the earlier bits of the
byte and a context of preceding bytes. The Krichevsky-Trofimov (KT) estimate of its training bits is averaged with the
product of its children's weighted probabilities, where the children are the same decision under contexts one byte
longer. A new bit is predicted by a mixture of all depths, weighted by their posteriors given the training bits.

A *gram* is a byte and its ``depth`` preceding bytes, packed into one integer with later bytes more significant. The
tree is split at depth two. Regardless of corpus size, the top levels have at most 256^2 entries, and at the default
depth each subtree below the split has at most 256^3, so each can be processed in a single task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log10, pmod, shiftright, xxhash64

from floorglow.llm.frames import checkpoint_table
from floorglow.session import repartition_across_cores

DEFAULT_DEPTH = 4
SUPPORTED_DEPTHS = range(2, 7)

_SPLIT_DEPTH = 2
_BITS = range(8)
_SUBTREE_GROUPS_PER_CORE = 16


def gram_log_probabilities(
    counts_df: DataFrame, depth: int = DEFAULT_DEPTH, least_groups: int = 1
) -> DataFrame:
    """Compute the ``log10`` probability of each ``gram``'s last byte from the training ``count``s, which may be 0.

    A task holds one group of subtrees in memory at a time. Scale ``least_groups`` with the corpus size so that group
    size does not depend on the number of cores currently available.
    """

    def bit_columns(prefix: str, type_suffix: str = "") -> list[str]:
        return [f"{prefix}_{bit}{type_suffix}" for bit in _BITS]

    num_groups = max(
        least_groups,
        _SUBTREE_GROUPS_PER_CORE
        * counts_df.sparkSession.sparkContext.defaultParallelism,
    )
    subtree_key = shiftright("gram", 8 * (depth - _SPLIT_DEPTH)).bitwiseAND(
        256**_SPLIT_DEPTH - 1
    )
    partitioned_df = repartition_across_cores(
        counts_df.select(
            "gram", "count", pmod(xxhash64(subtree_key), num_groups).alias("group")
        ),
        "group",
    )
    schema = ", ".join(
        [
            "gram long",
            "count long",
            *bit_columns("chance", " double"),
            *bit_columns("evidence", " double"),
        ]
    )
    subtrees_df = partitioned_df.groupBy("group").applyInArrow(
        lambda rows: _weight_subtrees(rows, depth), schema
    )

    subtrees_df = checkpoint_table(subtrees_df, "context-branches").withColumn(
        "pair", shiftright("gram", 8 * (depth - _SPLIT_DEPTH + 1))
    )
    pairs_df = subtrees_df.groupBy("pair").agg(
        *(F.sum(name).alias(name) for name in ["count", *bit_columns("evidence")])
    )
    schema = ", ".join(
        ["pair long", *bit_columns("own", " double"), *bit_columns("deeper", " double")]
    )
    top_levels_df = (
        pairs_df.withColumn("crown", lit(0))
        .groupBy("crown")
        .applyInArrow(_weight_top_levels, schema)
    )
    log10_prob = sum(
        log10(col(f"own_{bit}") + col(f"deeper_{bit}") * col(f"chance_{bit}"))
        for bit in _BITS
    )
    return subtrees_df.join(broadcast(top_levels_df), "pair").select(
        "gram", log10_prob.alias("log10")
    )


def _weight_subtrees(rows: pa.Table, depth: int) -> pa.Table:
    """Compute each gram's eight bit probabilities from the subtree levels, plus the log evidence for the top levels."""
    rows = rows.sort_by("gram")
    grams = rows["gram"].to_numpy()
    counts = rows["count"].to_numpy()
    columns = {"gram": grams, "count": counts}
    for bit in _BITS:
        columns[f"chance_{bit}"], _, columns[f"evidence_{bit}"] = (
            _mix_predictions_bottom_up(grams, counts, None, bit, depth, _SPLIT_DEPTH)
        )
    return pa.table(columns)


def _weight_top_levels(rows: pa.Table) -> pa.Table:
    """Compute the top levels' probability term (``own``) and the subtree weight (``deeper``) per byte pair and bit."""
    rows = rows.sort_by("pair")
    pairs = rows["pair"].to_numpy()
    counts = rows["count"].to_numpy()
    columns = {"pair": pairs}
    for bit in _BITS:
        log_evidence = rows[f"evidence_{bit}"].to_numpy()
        columns[f"own_{bit}"], columns[f"deeper_{bit}"], _ = _mix_predictions_bottom_up(
            pairs, counts, log_evidence, bit, _SPLIT_DEPTH - 1, 0
        )
    return pa.table(columns)


def _mix_predictions_bottom_up(
    grams: np.ndarray,
    counts: np.ndarray,
    log_evidence: np.ndarray | None,
    bit: int,
    max_depth: int,
    min_depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the predictions for one bit of each gram, from ``max_depth`` (the grams' depth) up to ``min_depth``.

    Summing ``log_evidence`` over a node's grams gives its children's log weighted probability; pass None for leaves.
    Returns ``partial_prob``, ``subtree_weight`` and the log evidence for the next level up. The bit's probability is
    ``partial_prob`` plus ``subtree_weight`` times the children's prediction.
    """
    target_byte = grams >> 8 * max_depth
    context = grams & (256**max_depth - 1)
    bit_prefix = (256 | target_byte) >> (8 - bit)
    is_one = (target_byte >> (7 - bit) & 1).astype(bool)
    partial_prob = np.zeros(len(grams))
    subtree_weight = np.ones(len(grams))
    for depth in range(max_depth, min_depth - 1, -1):
        node_keys = context >> 8 * (max_depth - depth) << 8 | bit_prefix
        _, first_gram_idx, node_idx = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        ones = np.bincount(node_idx, counts * is_one)
        zeros = np.bincount(node_idx, counts * ~is_one)
        log_kt = (
            _log_gamma(ones + 0.5)
            + _log_gamma(zeros + 0.5)
            - _log_gamma(ones + zeros + 1)
            - math.log(math.pi)
        )
        if log_evidence is None:
            log_weighted = log_kt
            node_weight = np.ones_like(log_kt)
            child_weight = np.zeros_like(log_kt)
        else:
            log_children = np.bincount(node_idx, log_evidence)
            log_total = np.logaddexp(log_kt, log_children)
            log_weighted = log_total - math.log(2)
            node_weight = np.exp(log_kt - log_total)
            child_weight = np.exp(log_children - log_total)
        kt_prob = (np.where(is_one, ones[node_idx], zeros[node_idx]) + 0.5) / (
            ones + zeros + 1
        )[node_idx]
        partial_prob = (
            node_weight[node_idx] * kt_prob + child_weight[node_idx] * partial_prob
        )
        subtree_weight = child_weight[node_idx] * subtree_weight
        log_evidence = np.zeros(len(grams))
        log_evidence[first_gram_idx] = log_weighted
    return partial_prob, subtree_weight, log_evidence


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(
        map(math.lgamma, unique_values.tolist()), np.float64, len(unique_values)
    )[inverse]
