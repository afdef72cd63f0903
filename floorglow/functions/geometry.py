"""Column expressions for 2D geometry on polygon rings.

A ring is an array of edges ``(x1, y1, x2, y2)`` stored in one column, so a point-in-polygon test against a floor or
an area needs neither a per-edge join nor a shuffle. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

EDGE_TOLERANCE = 1e-6
MIN_AREA = 1e-6

# The x and y deltas of edge ``e``, the variable bound by the SQL lambdas below.
_DX, _DY = "(e.x2 - e.x1)", "(e.y2 - e.y1)"


def ring_edges(vertices: str) -> Column:
    """Build the edges between consecutive ``(x, y)`` vertices, closing the ring from the last vertex to the first."""
    next_vertex = f"{vertices}[(i + 1) % size({vertices})]"
    edge = f"struct(v.x AS x1, v.y AS y1, {next_vertex}.x AS x2, {next_vertex}.y AS y2)"
    return expr(f"transform({vertices}, (v, i) -> {edge})")


def _sum_over_edges_sql(ring: str, term: str) -> str:
    return f"aggregate({ring}, 0D, (total, e) -> total + {term})"


def _distance_to_edge_sql(x: str, y: str) -> str:
    projection = f"try_divide(({x} - e.x1) * {_DX} + ({y} - e.y1) * {_DY}, {_DX} * {_DX} + {_DY} * {_DY})"
    # A zero-length edge has a null projection, which ``greatest`` ignores.
    clamped = f"least(greatest({projection}, 0D), 1D)"
    return f"hypot({x} - e.x1 - {clamped} * {_DX}, {y} - e.y1 - {clamped} * {_DY})"


def distance_to_ring(ring: str, x: str, y: str) -> Column:
    """Return the distance from a point to the nearest edge of the ring."""
    return expr(f"array_min(transform({ring}, e -> {_distance_to_edge_sql(x, y)}))")


def _within_edge_bounds_sql(axis: str, value: str) -> str:
    endpoints = f"e.{axis}1, e.{axis}2"
    return f"{value} >= least({endpoints}) - {2 * EDGE_TOLERANCE} AND {value} <= greatest({endpoints}) + {2 * EDGE_TOLERANCE}"


def _covers_sql(ring: str, edges: str, x: str, y: str) -> str:
    """Build the SQL predicate for :func:`covers`. ``edges`` only needs to include the ring's edges that span ``y``."""
    crosses_ray = f"(e.y1 > {y}) != (e.y2 > {y}) AND {x} < e.x1 + try_divide(({y} - e.y1) * {_DX}, {_DY})"
    is_on_edge = f"{_within_edge_bounds_sql('x', x)} AND {_distance_to_edge_sql(x, y)} <= {EDGE_TOLERANCE}"
    is_inside = f"aggregate({edges}, false, (odd, e) -> odd != ({crosses_ray}))"
    return f"array_size({ring}) >= 3 AND ({is_inside} OR exists({edges}, e -> {is_on_edge}))"


def covers(ring: str, x: str, y: str) -> Column:
    """Return whether a point is inside the ring (even-odd rule) or on an edge. False for fewer than three vertices."""
    return expr(_covers_sql(ring, ring, x, y))


def grid_mask(ring: str, xs: str, ys: str) -> Column:
    """Return a row-major boolean mask of the nodes covered by the ring on the grid with axes ``xs`` and ``ys``."""
    scanlines = f"transform({ys}, y -> struct(y AS y, filter({ring}, e -> {_within_edge_bounds_sql('y', 'y')}) AS edges))"
    is_covered = _covers_sql(ring, "line.edges", "x", "line.y")
    return expr(
        f"flatten(transform({scanlines}, line -> transform({xs}, x -> {is_covered})))"
    )


def perimeter(ring: str) -> Column:
    """Return the total length of the ring's edges."""
    return expr(_sum_over_edges_sql(ring, f"hypot({_DX}, {_DY})"))


def _triangle_area_sql(ring: str) -> str:
    """Build SQL for an edge's signed triangle area, anchored at the first vertex for precision far from the origin."""
    x0, y0 = f"{ring}[0].x1", f"{ring}[0].y1"
    return f"((e.x1 - {x0}) * (e.y2 - {y0}) - (e.x2 - {x0}) * (e.y1 - {y0})) / 2"


def signed_area(ring: str) -> Column:
    """Return the shoelace area: positive for a counter-clockwise ring and exactly 0 for a degenerate one."""
    area = _sum_over_edges_sql(ring, _triangle_area_sql(ring))
    return expr(f"if(abs({area}) < {MIN_AREA}, 0D, {area})")


def centroid(ring: str, axis: str) -> Column:
    """Return the ``"x"`` or ``"y"`` coordinate of the polygon's centroid, or null for a degenerate ring."""
    moment = _sum_over_edges_sql(
        ring,
        f"{_triangle_area_sql(ring)} * ({ring}[0].{axis}1 + e.{axis}1 + e.{axis}2) / 3",
    )
    return try_divide(expr(moment), signed_area(ring))


def linspace(values: str, count: int) -> Column:
    """Return an array of ``count`` evenly spaced numbers from the minimum to the maximum of the ``values`` array."""
    low = f"array_min({values})"
    high = f"array_max({values})"
    return expr(
        f"transform(sequence(0, {count - 1}), step -> {low} + step * ({high} - {low}) / {count - 1})"
    )
