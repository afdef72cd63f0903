"""Distributed graph and set operations for relating sites or sensors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from floorglow.operators.joins import join_lookup
from floorglow.session import materialise, repartition_across_cores

TILE_SIZE = 64


def compute_set_fingerprints(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``size`` and 128-bit set ``fingerprint``, given one row per distinct ``member``."""
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)]
    return members.groupBy(*keys).agg(
        count("*").alias("size"), array(hashes).alias("fingerprint")
    )


def generate_member_pairs(
    members: DataFrame, keys: Sequence[str], tile: int = TILE_SIZE
) -> DataFrame:
    """Generate all pairs ``a < b`` per group, given one row per distinct ``member`` with its group's ``size``.

    Members are hashed into tiles of about ``tile`` members, and the tiles are self-joined. No task has to hold a
    whole group, and each joined row explodes into at most about ``tile`` squared pairs.
    """
    num_tiles = ceil(col("size") / tile)
    by_tile = members.groupBy(
        *keys,
        num_tiles.alias("tiles"),
        pmod(xxhash64("member"), num_tiles).alias("tile"),
    )
    tiles = by_tile.agg(collect_list("member").alias("seconds"))
    left = tiles.selectExpr(
        *keys,
        "tile AS own",
        "seconds AS firsts",
        "explode(sequence(tile, tiles - 1)) AS tile",
    )
    return (
        repartition_across_cores(left, *keys, "tile")
        .join(tiles.hint("shuffle_hash"), [*keys, "tile"])
        .withColumn("a", explode("firsts"))
        .withColumn("b", explode("seconds"))
        .filter((col("own") != col("tile")) | (col("a") < col("b")))
        .select(*keys, least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    # A star's centre is the ``low`` endpoint of all its edges, so this join must be able to split a hot key.
    with_lowest = join_lookup(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest"),
        ["low"],
        "left",
    )
    return with_lowest.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    with_lowest = edges.join(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_lowest.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star centre or a leaf with exactly one edge, to its centre."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of the pairs ``a < b`` with its ``component``, the smallest node it is connected to.

    Uses the alternating star algorithm (Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014).
    The number of iterations is logarithmic in the length of a chain, and each iteration is checkpointed.
    """
    edges = materialise(pairs.select(col("b").alias("high"), col("a").alias("low")))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()
