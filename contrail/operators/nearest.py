"""Exact nearest-neighbour join on the sphere without comparing every pair.

Each point is matched to the candidate (an airport) with the smallest great-circle
distance rounded half away from zero to whole km; ties go to the smallest label,
a null label last.

Plan. Points and candidates are placed on a 3-D grid over their unit vectors. At
one grid level a point looks up the block of 2 x 2 x 2 cells nearest to it, so
each candidate is copied into the eight blocks that contain its cell. A block is one
row with the list of its candidates: a point meets one row and takes the smallest
(rounded km, label rank), encoded as one long, from its list. Points are never grouped
for this, so a task holds no more of them however many there are. A point is *settled* when
that best distance is provably smaller than the distance of any candidate
outside the block: each of those is at least the chord from the point to the
block's boundary away. Other points go on to a level with cells twice as large, and
then to a third.

The few points that no level settles, far from every candidate, are searched by bounds
from the coarsest cells down. The box around a cell's candidates says how near the
nearest of them is at least and at most. A cell is only opened if it can still hold
a candidate as near as the nearest that another cell surely holds.

The candidate side is counted first. Up to ``broadcast_limit`` candidates the
block tables are broadcast and the point side is joined without a shuffle;
above it the joins shuffle on the block key, and adaptive execution splits blocks
that very many points look up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.geo import EARTH_RADIUS_KM
from contrail.operators.sizing import broadcast_if_small
from contrail.session import materialize

# Candidates expected per 2x2x2 block at the finest level.
_TARGET_PER_BLOCK = 4
# Growth of the cell size from one level to the next, for points that look up blocks and in the search by bounds.
_GROWTH, _SEARCH_GROWTH = 2.0, 4.0
# Levels at which points look up blocks. Blocks of larger cells hold too many candidates; the search by bounds is cheaper.
_LOOKUPS = 3
# Cells that the search by bounds divides further: those with more candidates, down to this size (about 1 km).
_CROWDED, _SMALLEST = 64, 2e-4
# Slack, in km, for floating-point error when comparing a distance with a bound.
_EPS_KM = 1e-3
# Score = rounded km * _RANK_SPAN + label rank, so that min(score) orders by km, then label.
_RANK_SPAN = 1 << 32


def _grid_sizes(n: int, per_block: float = _TARGET_PER_BLOCK, growth: float = _GROWTH) -> list[float]:
    first = math.sqrt(per_block * math.pi / max(n, 1))
    first = min(max(first, 0.002), 1.0)
    sizes = []
    c = first
    while c < 1.0:
        sizes.append(c)
        c *= growth
    return sizes


def _cell_key(bx: Column, by: Column, bz: Column, c: float) -> Column:
    off = int(math.ceil(1.0 / c)) + 3
    width = 2 * off + 1
    return ((bx + off) * width + (by + off)) * width + (bz + off)


def _unit(lat: Column, lon: Column) -> list[Column]:
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def _blocks_of_candidates(cands: DataFrame, c: float) -> DataFrame:
    """One row per block with its candidates, each of which is in the eight blocks containing its cell."""
    shifts = F.array(F.lit(0), F.lit(-1))
    cells = [F.floor(F.col(a) / F.lit(c)) for a in ("_x", "_y", "_z")]
    expanded = (cands.select(cells[0].alias("_cx"), cells[1].alias("_cy"), cells[2].alias("_cz"),
                             "_rank", "_ccos", "_csin", "_crad")
                .withColumn("_dx", F.explode(shifts)).withColumn("_dy", F.explode(shifts))
                .withColumn("_dz", F.explode(shifts)))
    key = _cell_key(F.col("_cx") + F.col("_dx"), F.col("_cy") + F.col("_dy"),
                    F.col("_cz") + F.col("_dz"), c)
    return expanded.groupBy(key.alias("_bkey")).agg(_listed())


def _listed() -> Column:
    return F.collect_list(F.struct("_rank", "_ccos", "_csin", "_crad")).alias("_near")


def _block_of_point(c: float) -> tuple[Column, Column]:
    """Block key of a point and the chord from the point to the block's boundary."""
    coords, bounds = [], []
    for a in ("_px", "_py", "_pz"):
        q = F.col(a) / F.lit(c)
        cell = F.floor(q)
        b = F.when(q - cell >= 0.5, cell).otherwise(cell - 1)
        coords.append(b)
        bounds.append(F.least(F.col(a) - b * F.lit(c), (b + 2) * F.lit(c) - F.col(a)))
    return _cell_key(*coords, c), F.least(*bounds)


def _score(cand: Callable[[str], Column] = F.col) -> Column:
    """Rounded km between a point and a candidate, combined with the candidate's label rank."""
    km = F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.lit(1.0), F.greatest(
        F.lit(-1.0),
        F.col("_pcos") * cand("_ccos") * F.cos(cand("_crad") - F.col("_prad"))
        + F.col("_psin") * cand("_csin"))))
    return F.floor(km + F.lit(0.5)) * F.lit(_RANK_SPAN) + cand("_rank")


def _best_listed() -> Column:
    """Smallest score among the candidates listed in a point's row."""
    return F.array_min(F.transform("_near", lambda c: _score(c.getField)))


def _located(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add the point's cosine, sine, radian longitude and unit vector."""
    pp, pl = F.radians(F.col(lat)), F.radians(F.col(lon))
    d = df.select("*", F.cos(pp).alias("_pcos"), F.sin(pp).alias("_psin"), pl.alias("_prad"))
    return d.select("*", (F.col("_pcos") * F.cos("_prad")).alias("_px"),
                    (F.col("_pcos") * F.sin("_prad")).alias("_py"), F.col("_psin").alias("_pz"))


def _cells(cands: DataFrame, size: float, parent: float | None) -> DataFrame:
    """Cells of one size that hold candidates, each with its parent cell and the box around its candidates."""
    cell = lambda c: _cell_key(*[F.floor(F.col(a) / F.lit(c)) for a in ("_x", "_y", "_z")], c)
    inside = F.lit(0).cast("long") if parent is None else cell(parent)
    return cands.groupBy(cell(size).alias("_cell"), inside.alias("_in")).agg(
        *[f(a).alias(f"{a}_{end}") for a in ("_x", "_y", "_z") for f, end in ((F.min, "lo"), (F.max, "hi"))])


def _search_sizes(cands: DataFrame, sizes: list[float]) -> list[float]:
    """Cell sizes from large to small, the last so small that no cell is crowded, even if candidates cluster."""
    sizes = sizes[::-1]
    while sizes[-1] > _SMALLEST:
        fullest = cands.groupBy(*[F.floor(F.col(a) / F.lit(sizes[-1])) for a in ("_x", "_y", "_z")]).count().agg(F.max("count")).first()[0]
        if fullest <= _CROWDED:
            break
        sizes.append(sizes[-1] / _SEARCH_GROWTH)
    return sizes


def _km_to_box(farthest: bool) -> Column:
    """Distance from a point to the nearest place in a cell's box, or to the farthest."""
    squares = []
    for a, p in (("_x", "_px"), ("_y", "_py"), ("_z", "_pz")):
        below, above = F.col(f"{a}_lo") - F.col(p), F.col(p) - F.col(f"{a}_hi")
        side = F.greatest(F.abs(below), F.abs(above)) if farthest else F.greatest(below, above, F.lit(0.0))
        squares.append(side * side)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(squares[0] + squares[1] + squares[2]) / F.lit(2.0)))


def _search(points: DataFrame, key: list[str], cands: DataFrame, sizes: list[float], small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Best score of each point, opening cells from the largest size down only where a best candidate can be."""
    points = points.withColumn("_in", F.lit(0).cast("long"))
    held = points.columns[:-1]
    for parent, size in zip([None, *sizes], sizes):
        cells = _cells(cands, size, parent)
        # The largest cells are at most a few hundred, however many candidates there are.
        found = points.join(F.broadcast(cells) if parent is None else small(cells), "_in")
        sure = F.min(_km_to_box(True)).over(Window.partitionBy(*key))
        found = found.select(*held, "_cell", _km_to_box(False).alias("_least"), sure.alias("_sure"))
        # Distances count in whole km, so candidates up to 1 km farther can still tie.
        points = found.where(F.col("_least") <= F.col("_sure") + F.lit(1 + _EPS_KM)).select(*held, F.col("_cell").alias("_in"))
    cell = _cell_key(*[F.floor(F.col(a) / F.lit(sizes[-1])) for a in ("_x", "_y", "_z")], sizes[-1])
    pairs = points.join(small(cands.select(cell.alias("_in"), "_rank", "_ccos", "_csin", "_crad")), "_in")
    return pairs.groupBy(*key, "_mult").agg(F.min(_score()).alias("_best"))


def nearest_join(points: DataFrame, candidates: DataFrame, *, lat: str = "latitude",
                 lon: str = "longitude", cand_lat: str = "latitude", cand_lon: str = "longitude",
                 cand_label: str = "iata", label_out: str = "nearest_airport",
                 km_out: str = "nearest_airport_km", how: str = "inner",
                 broadcast_limit: int = 50_000, per_block: float = _TARGET_PER_BLOCK,
                 growth: float = _GROWTH) -> DataFrame:
    """Add ``label_out`` and ``km_out`` (bigint) to every point row.

    Candidates without coordinates are ignored; duplicates are harmless. With no
    candidate at all an inner join returns no rows and a left join null columns.
    Points without coordinates get nulls (left) or are dropped (inner).
    """
    cols = points.columns
    cands = (candidates.where(F.col(cand_lat).isNotNull() & F.col(cand_lon).isNotNull())
             .select(F.col(cand_label).alias("_label"), F.col(cand_lat).alias("_clat"),
                     F.col(cand_lon).alias("_clon")))
    # The candidate side is a dimension: rank its distinct labels (ascending, null last) and
    # materialize it once, so every level reads the same small table.
    ranks = cands.select(F.col("_label").alias("_ranked")).distinct()
    ranks = ranks.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_ranked").asc_nulls_last())).cast("long"))
    cands = cands.join(ranks, F.col("_label").eqNullSafe(F.col("_ranked")))
    cp, lp = F.radians("_clat"), F.radians("_clon")
    # Of candidates at one place the first label counts.
    cands = cands.groupBy("_clat", "_clon").agg(F.min("_rank").alias("_rank"), F.min_by("_label", "_rank").alias("_label"))
    cands = materialize(cands.select(
        *[u.alias(a) for u, a in zip(_unit(F.col("_clat"), F.col("_clon")), ("_x", "_y", "_z"))],
        "_label", "_rank", F.cos(cp).alias("_ccos"), F.sin(cp).alias("_csin"),
        lp.alias("_crad")), "candidates")
    n = cands.count()
    if n == 0:
        out = points.withColumn(label_out, F.lit(None).cast("string")) \
                    .withColumn(km_out, F.lit(None).cast("long"))
        return out.limit(0) if how == "inner" else out
    use_broadcast = n <= broadcast_limit

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if use_broadcast else df

    labels = broadcast_if_small(cands.select("_rank", "_label").distinct(), broadcast_limit)

    df = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumn("_best", F.lit(None).cast("long"))
    # Settled points look up nothing. Where the join shuffles, they are spread over keys that no block has.
    idle = F.lit(None).cast("long") if use_broadcast else F.lit(-1) - F.pmod(
        F.xxhash64(*[F.col(x) for x in cols]), F.lit(1 << 20))
    sizes = _grid_sizes(n, per_block, growth)
    for c in sizes[:_LOOKUPS]:
        key, bound = _block_of_point(c)
        bound_km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), bound / F.lit(2.0)))
        keyed = _located(df, lat, lon).select(*cols, "_best", F.when(F.col("_best").isNull(), key).otherwise(idle).alias("_pkey"))
        # Blocks take many times the space of the candidates' file, by which Spark would choose to broadcast them.
        blocks = small(_blocks_of_candidates(cands, c))
        met = keyed.join(blocks if use_broadcast else blocks.hint("merge"), F.col("_pkey") == F.col("_bkey"), "left")
        met = _located(met, lat, lon).select(*cols, "_best", bound_km.alias("_bound"), _best_listed().alias("_level"))
        sure = F.floor(F.col("_level") / F.lit(_RANK_SPAN)) + F.lit(0.5 + _EPS_KM) <= F.col("_bound")
        df = met.select(*cols, F.coalesce("_best", F.when(sure, F.col("_level"))).alias("_best"))
    if sizes:
        # Stored once, because settled points and the others go different ways.
        df = materialize(df, "settled")
        best, far = df.where("_best IS NOT NULL"), df.where("_best IS NULL").drop("_best")
        if not far.isEmpty():
            far = _located(far.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult")), lat, lon)
            found = _search(far, cols, cands, _search_sizes(cands, _grid_sizes(n, per_block, _SEARCH_GROWTH)), small)
            copies = F.explode(F.array_repeat(F.lit(0), F.col("_mult").cast("int")))
            best = best.union(found.select(*cols, "_best", copies.alias("_copy")).drop("_copy"))
    else:
        # So few candidates that the grid has no level: every point meets them all.
        best = _located(df.drop("_best").crossJoin(F.broadcast(cands.agg(_listed()))), lat, lon).select(
            *cols, _best_listed().alias("_best"))

    result = best.join(labels, F.pmod(F.col("_best"), F.lit(_RANK_SPAN)) == F.col("_rank"))
    out = result.select(*cols, F.col("_label").alias(label_out),
                        F.floor(F.col("_best") / F.lit(_RANK_SPAN)).cast("long").alias(km_out))
    if how != "inner":
        has_coords = F.col(lat).isNotNull() & F.col(lon).isNotNull()
        missing = points.where(~has_coords).select(*cols, F.lit(None).cast("string").alias(label_out),
                                                   F.lit(None).cast("long").alias(km_out))
        out = out.unionByName(missing)
    return out


def pairs_within(points: DataFrame, candidates: DataFrame, radius_km: float, *,
                 lat: str = "latitude", lon: str = "longitude", cand_label: str = "iata",
                 broadcast_limit: int = 2_000_000) -> DataFrame:
    """Every (point, candidate) pair within ``radius_km`` (distance rounded to whole km).

    Cells are at least twice the radius in chord length and each point looks up
    the 2 x 2 x 2 block of cells nearest to it, whose boundary is at least one
    radius away, so a pair can only be missed if it is farther than the radius.
    Candidates are copied into the eight blocks containing their cell and joined
    on the block key; only nearby pairs are ever formed.
    """
    reach = radius_km + 0.5 + _EPS_KM
    c = min(2.0, 2.0 * 2.0 * math.sin(min(reach / EARTH_RADIUS_KM, math.pi) / 2.0) * 1.001)
    cands = candidates.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col(cand_label).alias(cand_label), F.col("latitude").alias("_clat"),
        F.col("longitude").alias("_clon"))
    cp, lp = F.radians("_clat"), F.radians("_clon")
    cands = cands.select("*", (F.cos(cp) * F.cos(lp)).alias("_x"), (F.cos(cp) * F.sin(lp)).alias("_y"),
                         F.sin(cp).alias("_z"))
    shifts = F.array(F.lit(0), F.lit(-1))
    cands = (cands.withColumn("_dx", F.explode(shifts)).withColumn("_dy", F.explode(shifts))
             .withColumn("_dz", F.explode(shifts)))
    ckey = _cell_key(F.floor(F.col("_x") / c) + F.col("_dx"), F.floor(F.col("_y") / c) + F.col("_dy"),
                     F.floor(F.col("_z") / c) + F.col("_dz"), c)
    cands = cands.select(cand_label, "_clat", "_clon", ckey.alias("_bkey"))
    pp, pl = F.radians(F.col(lat)), F.radians(F.col(lon))
    coords = [F.cos(pp) * F.cos(pl), F.cos(pp) * F.sin(pl), F.sin(pp)]
    blocks = []
    for a in coords:
        q = a / F.lit(c)
        cell = F.floor(q)
        blocks.append(F.when(q - cell >= 0.5, cell).otherwise(cell - 1))
    pts = points.withColumn("_pkey", _cell_key(*blocks, c))
    n = cands.count()
    right = F.broadcast(cands) if n <= broadcast_limit else cands
    from contrail.functions.geo import great_circle_km
    joined = pts.join(right, pts["_pkey"] == right["_bkey"])
    km = F.round(great_circle_km(F.col(lat), F.col(lon), F.col("_clat"), F.col("_clon")), 0).cast("long")
    return joined.withColumn("km", km).where(F.col("km") <= F.lit(radius_km)).drop(
        "_pkey", "_bkey", "_clat", "_clon")
