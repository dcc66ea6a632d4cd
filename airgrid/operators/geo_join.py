"""Distributed spatial joins.

A distance predicate alone plans as a nested loop.  These joins turn it into
an equi-join on grid cells sized to the radius: one side is expanded to its
neighbouring cells (3x3 in the plane, 3x3x3 on the sphere), the other stays in
its own cell, so every candidate pair meets exactly once in one cell.  The
exact distance test runs after the join.  Work is proportional to the pairs
within about twice the radius, never to the product of the two sides.

Metrics:

``planar``
    sqrt(dlat^2 + dlon^2) <= r / 6371 with the differences in radians and no
    cos(latitude) factor: the sensor-pairing rule of the Distance table, whose
    east-west reach is shorter than a great circle's.
``haversine``
    true great-circle distance <= r.  Cells are taken on the 3-D unit vectors
    by chord length, so poles and the date line need no special case.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.geo import EARTH_RADIUS_KM, haversine_km, planar_radian_distance
from airgrid.session import ensure_checkpoint_dir

# Cells are widened by this factor so rounding can never push a pair at the
# bound into a non-neighbouring cell.
_CELL_SLACK = 1.0 + 1e-9


def _planar_cells(lat: str, lon: str, radius_km: float):
    size = radius_km / EARTH_RADIUS_KM * _CELL_SLACK
    return [F.floor(F.radians(F.col(lat)) / size), F.floor(F.radians(F.col(lon)) / size)]


def _sphere_cells(lat: str, lon: str, radius_km: float):
    angle = radius_km / EARTH_RADIUS_KM
    chord = 2.0 if angle >= math.pi else 2.0 * math.sin(angle / 2.0)
    size = chord * _CELL_SLACK
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    xyz = [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]
    return [F.floor(v / size) for v in xyz]


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    metric: str = "planar",
    left_pos: tuple[str, str] = ("lat", "lon"),
    right_pos: tuple[str, str] = ("lat", "lon"),
) -> DataFrame:
    """All (left, right) row pairs within ``radius_km``, bound included, with ``distance_km``
    (haversine, Earth radius 6371 km).  Rows with a null coordinate never pair.

    Column names of the two sides must not collide.
    """
    if metric not in ("planar", "haversine"):
        raise ValueError(f"unknown metric {metric!r}")
    cells = _planar_cells if metric == "planar" else _sphere_cells
    llat, llon = left_pos
    rlat, rlon = right_pos
    lcells = cells(llat, llon, radius_km)
    rcells = cells(rlat, rlon, radius_km)
    dims = len(lcells)
    names = [f"_c{i}" for i in range(dims)]

    lpos = left.where(F.col(llat).isNotNull() & F.col(llon).isNotNull())
    rpos = right.where(F.col(rlat).isNotNull() & F.col(rlon).isNotNull())
    neighbours = F.array(*[
        F.struct(*[(lcells[i] + d[i]).cast("long").alias(names[i]) for i in range(dims)])
        for d in product((-1, 0, 1), repeat=dims)
    ])
    lx = lpos.withColumn("_cell", F.explode(neighbours)).select("*", *[F.col(f"_cell.{n}").alias(n) for n in names]).drop("_cell")
    rx = rpos.select("*", *[rcells[i].cast("long").alias(f"_r{names[i]}") for i in range(dims)])
    cond = None
    for n in names:
        c = lx[n] == rx[f"_r{n}"]
        cond = c if cond is None else cond & c
    joined = lx.join(rx, cond, "inner")
    if metric == "planar":
        keep = planar_radian_distance(llat, llon, rlat, rlon) <= F.lit(radius_km / EARTH_RADIUS_KM)
    else:
        keep = haversine_km(llat, llon, rlat, rlon) <= F.lit(radius_km)
    return (
        joined.where(keep)
        .drop(*names, *[f"_r{n}" for n in names])
        .withColumn("distance_km", haversine_km(llat, llon, rlat, rlon))
    )


def connected_components(nodes: DataFrame, edges: DataFrame, node_key: str) -> DataFrame:
    """Label every node with the smallest ``node_key`` in its connected component.

    ``edges`` has columns ``src`` and ``dst`` (undirected).  Each round takes
    the minimum label over a node's neighbours, then shortcuts: a node adopts
    the label of its label, which halves the length of label chains, so long
    chains of sensors need about log2(length) rounds rather than one round per
    link.  Rounds are joins and aggregations, checkpointed to cut lineage; the
    loop stops when no label changes.  Returns (node_key, component_id, size).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select(F.col(node_key).alias("node"), F.col(node_key).alias("label")).distinct()
    labels = labels.checkpoint(eager=True)
    while True:
        pushed = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        merged = labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        merged = merged.join(parent, merged["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        )
        merged = merged.checkpoint(eager=True)
        changed = merged.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        labels = merged
        if changed.isEmpty():
            break
    # Sizes by aggregation and join rather than a window, so one large
    # component is counted with map-side partial counts instead of in one task.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node_key), F.col("label").alias("component_id"), "size"
    )
