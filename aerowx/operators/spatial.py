"""Distance joins on a sphere without comparing all pairs, and connected components.

Points on the right are placed in grid cells of ``cell_deg`` degrees. Each left point is
sent to every cell that can hold a point within the radius: the latitude band widened by
the radius, and a longitude span widened by ``radius / cos(latitude)`` (all longitudes near
a pole), wrapping at the antimeridian. The join is then an equi-join on the cell followed
by the exact great-circle test, so no pair within the radius is missed and distant pairs
are never formed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.geo import haversine_km, km_to_lat_degrees
from aerowx.operators.components import connected_components


def _cell_count(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def _home_cells(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    n_lon = _cell_count(cell_deg)
    return (
        F.floor((lat + 90.0) / cell_deg).cast("int"),
        F.pmod(F.floor((lon + 180.0) / cell_deg).cast("int"), F.lit(n_lon)),
    )


def _reach_cells(lat: Column, lon: Column, radius_km: float, cell_deg: float) -> DataFrame | Column:
    """Array of (cell_lat, cell_lon) structs that may hold points within the radius."""
    dlat = km_to_lat_degrees(radius_km)
    n_lon = _cell_count(cell_deg)
    lo_lat = F.greatest(lat - dlat, F.lit(-90.0))
    hi_lat = F.least(lat + dlat, F.lit(90.0))
    # Widest longitude span needed anywhere in the latitude band.
    max_abs = F.greatest(F.abs(lo_lat), F.abs(hi_lat))
    cos_band = F.cos(F.radians(max_abs))
    dlon = F.when(cos_band > 1e-6, F.lit(dlat) / cos_band)
    whole_ring = dlon.isNull() | (dlon >= 180.0) | (F.lit(radius_km) >= 20000.0)
    lat_cells = F.sequence(
        F.floor((lo_lat + 90.0) / cell_deg).cast("int"), F.floor((hi_lat + 90.0) / cell_deg).cast("int")
    )
    first_lon = F.floor((lon - dlon + 180.0) / cell_deg).cast("int")
    last_lon = F.floor((lon + dlon + 180.0) / cell_deg).cast("int")
    lon_cells = F.when(whole_ring, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.array_distinct(
            F.transform(F.sequence(first_lon, last_lon), lambda c: F.pmod(c, F.lit(n_lon)))
        )
    )
    return F.flatten(
        F.transform(lat_cells, lambda a: F.transform(lon_cells, lambda o: F.struct(a.alias("cell_lat"), o.alias("cell_lon"))))
    )


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_cols: tuple[str, str] = ("lat", "lon"),
    right_cols: tuple[str, str] = ("lat", "lon"),
    cell_deg: float | None = None,
) -> DataFrame:
    """All (left, right) row pairs whose great-circle distance is at most ``radius_km``.

    Output has every left and right column (prefixed ``l_`` and ``r_``) and ``distance_km``.
    Rows with a null coordinate take part in no pair.
    """
    if cell_deg is None:
        cell_deg = min(max(km_to_lat_degrees(radius_km), 0.05), 10.0)
    la, lo = left_cols
    ra, ro = right_cols
    lsel = left.filter(F.col(la).isNotNull() & F.col(lo).isNotNull()).select(
        *[F.col(c).alias(f"l_{c}") for c in left.columns]
    )
    rsel = right.filter(F.col(ra).isNotNull() & F.col(ro).isNotNull()).select(
        *[F.col(c).alias(f"r_{c}") for c in right.columns]
    )
    cl, co = _home_cells(F.col(f"r_{ra}"), F.col(f"r_{ro}"), cell_deg)
    rcell = rsel.withColumns({"_cell_lat": cl, "_cell_lon": co})
    reach = _reach_cells(F.col(f"l_{la}"), F.col(f"l_{lo}"), radius_km, cell_deg)
    lcell = lsel.select("*", F.explode(reach).alias("_c")).select(
        "*", F.col("_c.cell_lat").alias("_cell_lat"), F.col("_c.cell_lon").alias("_cell_lon")
    ).drop("_c")
    joined = lcell.join(rcell, ["_cell_lat", "_cell_lon"], "inner").drop("_cell_lat", "_cell_lon")
    dist = haversine_km(F.col(f"l_{la}"), F.col(f"l_{lo}"), F.col(f"r_{ra}"), F.col(f"r_{ro}"))
    return joined.withColumn("distance_km", dist).filter(F.col("distance_km") <= radius_km)


def nearest(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    radii_km: Sequence[float] = (50.0, 200.0, 800.0, 3200.0, 20100.0),
    left_cols: tuple[str, str] = ("lat", "lon"),
    right_cols: tuple[str, str] = ("lat", "lon"),
) -> DataFrame:
    """The nearest right row of every left row (ties to the smallest right keys), exactly.

    Searches within growing radii; a left row whose nearest point lies within the current
    radius is settled, the rest go on to the next radius. The last radius covers the globe,
    so every left row with any candidate is matched. Columns: left keys, right keys (null
    when there is no candidate) and ``distance_km``.
    """
    lk = [f"l_{k}" for k in left_keys]
    rk = [f"r_{k}" for k in right_keys]
    pending = left
    found: list[DataFrame] = []
    for radius in radii_km:
        pairs = pairs_within(pending, right, radius, left_cols, right_cols)
        best = pairs.groupBy(*lk).agg(F.min(F.struct("distance_km", *rk)).alias("_b")).select(
            *[F.col(c).alias(c[2:]) for c in lk],
            *[F.col(f"_b.{c}").alias(c[2:]) for c in rk],
            F.col("_b.distance_km").alias("distance_km"),
        )
        found.append(best)
        done = best.select(*[F.col(k).alias(f"_done_{k}") for k in left_keys])
        # Keys may be null (an airport row without an icao), so match them null-safely.
        same = [pending[k].eqNullSafe(done[f"_done_{k}"]) for k in left_keys]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        pending = pending.join(done, cond, "left_anti")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    unmatched = pending.select(*left_keys).select(
        *left_keys, *[F.lit(None).cast("string").alias(k) for k in right_keys], F.lit(None).cast("double").alias("distance_km")
    )
    return out.unionByName(unmatched)


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node.

    ``nodes`` has a string column ``id``; ``edges`` has ``src`` and ``dst``. Lineage is cut
    with ``checkpoint()`` (the session's checkpoint folder) in every round.
    """
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    roots = connected_components(links, lambda table: table.checkpoint())
    return nodes.join(roots, nodes["id"] == roots["node"], "left").select("id", F.coalesce("root", "id").alias("label"))


def nearest_others(
    points: DataFrame, key: str, k: int, radii_km: Sequence[float] = (200.0, 800.0, 3200.0, 20100.0)
) -> DataFrame:
    """The ``k`` nearest other points of each point (``key``, ``lat``, ``lon``), as ``key``, ``other``, ``distance_km``.

    The search widens only for points that have fewer than ``k`` others within a radius. Equal
    distances go to the smaller key.
    """
    by_distance = Window.partitionBy("key").orderBy("distance_km", "other")
    found = []
    searching = points
    for radius in radii_km:
        near = (
            pairs_within(searching, points, radius)
            .select(F.col(f"l_{key}").alias("key"), F.col(f"r_{key}").alias("other"), "distance_km")
            .filter(F.col("key") != F.col("other"))
            .withColumn("rank", F.row_number().over(by_distance))
            .filter(F.col("rank") <= k)
        )
        if radius != radii_km[-1]:
            full = near.filter(F.col("rank") == k).select(F.col("key").alias(key))
            near = near.join(full.withColumnRenamed(key, "key"), "key", "left_semi")
            searching = searching.join(full, key, "left_anti")
        found.append(near.select(F.col("key").alias(key), "other", "distance_km"))
    return reduce(DataFrame.unionByName, found)
