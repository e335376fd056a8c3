"""Nearest-zone assignment (geotagging) of located rows.

The zone dimension is small and fixed (tens of cities). After a bounded size
check its rows are read once on the driver and shipped with the task code, so
geotagging is a narrow, map-only step: events are neither joined nor
shuffled, whatever their volume.

Inside each task the nearest zones are found per Arrow batch with numpy: zones
are ranked by the dot product of unit vectors, which is monotone in distance, and
all that could be among the nearest within rounding get the exact haversine
distance and a final ``(km, zone_id)`` order.

For a zone table above ``max_inline_zones`` rows the same answer comes from an
exact multi-level grid search made of equi-joins (:func:`_nearest_zone_grid`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import DEG_TO_RAD, EARTH_RADIUS_KM, haversine_km, unit_vector_km
from geomarts.sources.layout import ensure_checkpoint_dir

MAX_INLINE_ZONES = 512
# Zones that the runner-up search ships with the task code.
MAX_RUNNER_UP_ZONES = 20_000
# Dot products this close may stand for equal distances.
ROUNDING = 1e-12

ZONE_COLUMNS = ["zone_id", "city", "lat", "lng", "timezone"]


def small_zone_rows(zones: DataFrame, limit: int = MAX_INLINE_ZONES):
    """The zone rows, or None when there are more than ``limit`` of them.

    At most ``limit + 1`` rows are ever fetched, so the check never pulls a
    large table to the driver.
    """
    rows = zones.select(*ZONE_COLUMNS).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(rows, key=lambda r: r["zone_id"])


def _lookup(rows, key: Column, field: str, typ: str = "string") -> Column:
    """``CASE key WHEN id THEN value ...`` over the zone rows (compiled, no map object)."""
    out = None
    for r in rows:
        hit = key == F.lit(int(r["zone_id"]))
        val = F.lit(r[field]).cast(typ)
        out = F.when(hit, val) if out is None else out.when(hit, val)
    return out


def _vectorized_kernel(rows, k: int):
    """Pandas UDF returning the ``k`` nearest zones of each (lat, lon) in a batch.

    Per batch: unit vectors of the points, a (points x zones) matrix of dot
    products, the ``k`` largest per row and all within rounding of them, exact
    haversine distances for those, and the final order by ``(km, zone_id)``. NULL or NaN coordinates
    give NULL results.
    """
    ids = np.array([int(r["zone_id"]) for r in rows], dtype=np.int64)
    zlat = np.array([float(r["lat"]) for r in rows]) * DEG_TO_RAD
    zlon = np.array([float(r["lng"]) for r in rows]) * DEG_TO_RAD
    zvec = np.stack([np.cos(zlat) * np.cos(zlon), np.cos(zlat) * np.sin(zlon), np.sin(zlat)], axis=1)
    fields = ", ".join(f"id{r}: int, km{r}: double" for r in range(k))

    @F.pandas_udf(f"struct<{fields}>")
    def kernel(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        la = lat.to_numpy(dtype="float64", na_value=np.nan) * DEG_TO_RAD
        lo = lon.to_numpy(dtype="float64", na_value=np.nan) * DEG_TO_RAD
        bad = np.isnan(la) | np.isnan(lo)
        la, lo = np.where(bad, 0.0, la), np.where(bad, 0.0, lo)
        pvec = np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)
        dots = pvec @ zvec.T
        # However many zones share a centre, each of them must be compared for the lower id to win.
        kth = np.partition(dots, -min(k, len(rows)), axis=1)[:, -min(k, len(rows)), None]
        n_cand = int((dots >= kth - ROUNDING).sum(axis=1).max(initial=min(k, len(rows))))
        if n_cand < len(rows):
            cand = np.argpartition(-dots, n_cand - 1, axis=1)[:, :n_cand]
        else:
            cand = np.broadcast_to(np.arange(len(rows)), (len(la), len(rows)))
        s_dphi = np.sin((zlat[cand] - la[:, None]) / 2.0)
        s_dlam = np.sin((zlon[cand] - lo[:, None]) / 2.0)
        a = s_dphi * s_dphi + np.cos(la)[:, None] * np.cos(zlat[cand]) * s_dlam * s_dlam
        km = 2.0 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
        cid = ids[cand]
        order = np.lexsort((cid, km), axis=1)
        out = {}
        for r in range(k):
            if r < n_cand:
                pick = order[:, r]
                rid = pd.array(np.take_along_axis(cid, pick[:, None], axis=1)[:, 0], dtype="Int32")
                rkm = pd.array(np.take_along_axis(km, pick[:, None], axis=1)[:, 0], dtype="Float64")
            else:
                rid = pd.array([None] * len(la), dtype="Int32")
                rkm = pd.array([None] * len(la), dtype="Float64")
            rid[bad] = pd.NA
            rkm[bad] = pd.NA
            out[f"id{r}"], out[f"km{r}"] = rid, rkm
        return pd.DataFrame(out)

    return kernel


def _ranked_vectorized(points: DataFrame, rows, lat: str, lon: str, k: int) -> DataFrame:
    """Add ``__gz_km{r}`` and ``__gz_id{r}`` for the ``k`` nearest zones, nearest first."""
    kern = _vectorized_kernel(rows, k)
    df = points.withColumn("__gz_near", kern(F.col(lat), F.col(lon)))
    for r in range(k):
        df = df.withColumn(f"__gz_km{r}", F.col(f"__gz_near.km{r}")).withColumn(f"__gz_id{r}", F.col(f"__gz_near.id{r}"))
    return df.drop("__gz_near")


def _empty(points: DataFrame, extra: dict[str, str]) -> DataFrame:
    out = points.where(F.lit(False))
    for name, typ in extra.items():
        out = out.withColumn(name, F.lit(None).cast(typ))
    return out


def nearest_zone(
    points: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    max_inline_zones: int = MAX_INLINE_ZONES,
) -> DataFrame:
    """Add ``zone_id, city, city_timezone, distance_km`` of each row's nearest zone.

    Distance is haversine on a sphere of radius 6371.0 km; equidistant zones go
    to the lower ``zone_id``; there is no distance limit. ``zones`` is a zone
    dimension (``zone_id, city, lat, lng, timezone``) of usable centres. Rows
    must have non-NULL coordinates. Every input row is kept; with no zones the
    result is empty.
    """
    extra = {"zone_id": "int", "city": "string", "city_timezone": "string", "distance_km": "double"}
    rows = small_zone_rows(zones, max_inline_zones)
    if rows is None:
        return _nearest_zone_grid(points, zones, lat, lon)
    if not rows:
        return _empty(points, extra)
    ranked = _ranked_vectorized(points, rows, lat, lon, 1)
    zid = F.col("__gz_id0")
    return ranked.select(
        *[F.col(c) for c in points.columns],
        zid.cast("int").alias("zone_id"),
        _lookup(rows, zid, "city").alias("city"),
        _lookup(rows, zid, "timezone").alias("city_timezone"),
        F.col("__gz_km0").alias("distance_km"),
    )


def nearest_two_zones(points: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the nearest and second-nearest zones and their distances.

    Columns added: ``zone_id, nearest_km, runner_up_zone_id, runner_up_km,
    margin_km``. The runner-up is NULL when there is a single zone. Ranking is
    by distance, ties to the lower id, as in :func:`nearest_zone`.
    """
    rows = small_zone_rows(zones, MAX_RUNNER_UP_ZONES)
    if rows is None:
        raise ValueError(f"runner-up search supports up to {MAX_RUNNER_UP_ZONES} zones")
    extra = {
        "zone_id": "int",
        "nearest_km": "double",
        "runner_up_zone_id": "int",
        "runner_up_km": "double",
        "margin_km": "double",
    }
    if not rows:
        return _empty(points, extra)
    ranked = _ranked_vectorized(points, rows, lat, lon, 2)
    if len(rows) == 1:
        ranked = ranked.withColumn("__gz_km1", F.lit(None).cast("double")).withColumn("__gz_id1", F.lit(None).cast("int"))
    return ranked.select(
        *[F.col(c) for c in points.columns],
        F.col("__gz_id0").cast("int").alias("zone_id"),
        F.col("__gz_km0").alias("nearest_km"),
        F.col("__gz_id1").cast("int").alias("runner_up_zone_id"),
        F.col("__gz_km1").alias("runner_up_km"),
        (F.col("__gz_km1") - F.col("__gz_km0")).alias("margin_km"),
    )


# --- exact search for large zone tables ------------------------------------

# Finest grid cell edge in km; each further level doubles it until one cell
# holds the whole sphere, so the search always ends.
GRID_BASE_KM = 8.0


def _grid_levels(base_km: float) -> int:
    return int(math.ceil(math.log2(2.0 * EARTH_RADIUS_KM / base_km))) + 1


def _cell_cols(x: Column, y: Column, z: Column, size: Column):
    return F.floor(x / size), F.floor(y / size), F.floor(z / size)


def _nearest_zone_grid(points: DataFrame, zones: DataFrame, lat: str, lon: str, base_km: float = GRID_BASE_KM):
    """Exact nearest zone for a large zone table, by equi-joins on grid cells.

    Points and zones are placed in cubes of edge ``s`` in 3-D coordinates. The
    27 cubes around a point cover every zone within chord distance ``s``, so
    if the best candidate found there is within ``s`` it is the true nearest.
    Points not settled at one level move to the next, with ``s`` doubled.
    Each level is an equi-join of the unsettled points (27 cells each) with
    the zones of that level; no pair of all points and all zones is formed.
    """
    offsets = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    off = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offsets])
    levels = _grid_levels(base_km)

    zx, zy, zz = unit_vector_km(F.col("lat"), F.col("lng"))
    zones_xyz = zones.select(
        F.col("zone_id").alias("_zid"),
        F.col("city").alias("_zcity"),
        F.col("timezone").alias("_ztz"),
        F.col("lat").alias("_zlat"),
        F.col("lng").alias("_zlng"),
        zx.alias("_zx"), zy.alias("_zy"), zz.alias("_zz"),
    )
    zone_levels = zones_xyz.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    size = F.lit(base_km) * F.pow(F.lit(2.0), F.col("_lvl"))
    cx, cy, cz = _cell_cols(F.col("_zx"), F.col("_zy"), F.col("_zz"), size)
    zone_cells = zone_levels.select("*", cx.alias("_cx"), cy.alias("_cy"), cz.alias("_cz"))

    px, py, pz = unit_vector_km(F.col(lat), F.col(lon))
    # Row ids are fixed by a reliable checkpoint, so every branch below sees the same ids.
    ensure_checkpoint_dir(points.sparkSession)
    pending = (
        points.withColumn("_pid", F.monotonically_increasing_id())
        .select("*", px.alias("_px"), py.alias("_py"), pz.alias("_pz"))
        .checkpoint()
    )
    settled = None
    cols = points.columns
    for lvl in range(levels):
        s = base_km * (2.0 ** lvl)
        pcx, pcy, pcz = _cell_cols(F.col("_px"), F.col("_py"), F.col("_pz"), F.lit(s))
        probes = pending.select("*", F.explode(off).alias("_o")).select(
            "*",
            (pcx + F.col("_o.dx")).alias("_cx"),
            (pcy + F.col("_o.dy")).alias("_cy"),
            (pcz + F.col("_o.dz")).alias("_cz"),
        )
        zl = zone_cells.where(F.col("_lvl") == lvl)
        cand = probes.join(zl, ["_cx", "_cy", "_cz"]).select(
            "_pid",
            F.struct(
                haversine_km(F.col(lat), F.col(lon), F.col("_zlat"), F.col("_zlng")).alias("km"),
                F.col("_zid").alias("zone_id"),
                F.col("_zcity").alias("city"),
                F.col("_ztz").alias("tz"),
                F.sqrt(
                    (F.col("_px") - F.col("_zx")) ** 2 + (F.col("_py") - F.col("_zy")) ** 2 + (F.col("_pz") - F.col("_zz")) ** 2
                ).alias("chord"),
            ).alias("_c"),
        )
        best = cand.groupBy("_pid").agg(F.min("_c").alias("_b"))
        last = lvl == levels - 1
        joined = pending.join(best, "_pid", "left")
        ok = F.lit(True) if last else (F.col("_b.chord") <= F.lit(s * (1 - 1e-9)))
        done = joined.where(F.col("_b").isNotNull() & ok).select(
            *cols,
            F.col("_b.zone_id").cast("int").alias("zone_id"),
            F.col("_b.city").alias("city"),
            F.col("_b.tz").alias("city_timezone"),
            F.col("_b.km").alias("distance_km"),
        )
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        # Cut lineage each level: the next level reads this set twice.
        pending = joined.where(~(F.col("_b").isNotNull() & ok)).select(*pending.columns).checkpoint()
    return settled
