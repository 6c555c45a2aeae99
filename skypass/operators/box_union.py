"""Compute the union of each set of boxes as non-overlapping boxes, using a south-to-north sweep line.

The active intervals change only at a box's edge. A *slab* is the band between two such latitudes and has a fixed set of
longitude intervals. A *piece* is one such interval, extended over the consecutive slabs in which it is unchanged.
Output bounds are always selected from the input, never computed.

A box is processed once per slab that it spans. To limit this cost, a large set is first swept in small tiles. Only the
pieces that touch a tile's east or west boundary are swept again, in strips that are eight times as wide.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypass.columns import BBOX_COLS
from skypass.functions.earth import WGS84_RADIUS_KM
from skypass.functions.scalars import clamp
from skypass.operators.joins import lookup_join
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.sources.scratch import materialize

_BOXES_PER_TILE = 256

# Tile sizes are this many degrees divided by a power of eight, so tile indexes and boundaries have no rounding error.
_WORLD_DEG = 512
_BITS_PER_LEVEL = 3

# A set has ``depth`` levels of tiles. At depth 0 it is a single tile.
_TILE_KEY = ("_set", "depth", "lat_tile", "lon_tile")


def area_km2() -> Column:
    """Return the area of a box clipped to valid coordinates, on a sphere with the equatorial radius."""
    south, north = (
        F.sin(F.radians(clamp(F.col(name), -90, 90))) for name in ("min_lat", "max_lat")
    )
    west, east = (clamp(F.col(name), -180, 180) for name in ("min_lon", "max_lon"))
    return WGS84_RADIUS_KM**2 * F.radians(east - west) * (north - south)


def _tile_deg(level: int) -> Column:
    return F.expr(
        f"{_WORLD_DEG} / shiftleft(1L, {_BITS_PER_LEVEL} * (depth - {level}))"
    )


def _explode_tiles(boxes: DataFrame, with_neighbours: bool = False) -> DataFrame:
    """Return one row per box and intersecting tile, clipped to the tile.

    ``with_neighbours`` also includes the adjacent tiles to the south and west, and leaves the boxes unclipped.
    """
    for axis in ("lat", "lon"):
        bounds = (clamp(F.col(f"{end}_{axis}"), -180, 180) for end in ("min", "max"))
        first, last = (
            F.when(F.col("depth") > 0, F.floor(bound / _tile_deg(0))).otherwise(0)
            for bound in bounds
        )
        boxes = boxes.withColumn(
            f"{axis}_tile", F.explode(F.sequence(first - int(with_neighbours), last))
        )
        if not with_neighbours:
            tile = F.col(f"{axis}_tile")
            low = F.when(tile == first, F.col(f"min_{axis}")).otherwise(
                tile * _tile_deg(0)
            )
            high = F.when(tile == last, F.col(f"max_{axis}")).otherwise(
                (tile + 1) * _tile_deg(0)
            )
            boxes = boxes.withColumns({f"min_{axis}": low, f"max_{axis}": high}).where(
                f"min_{axis} < max_{axis}"
            )
    return boxes


def _merge_intervals(
    intervals: DataFrame, low: str, high: str, key: Sequence[str]
) -> DataFrame:
    """Merge touching or overlapping ``low`` to ``high`` intervals for each key."""
    window = Window.partitionBy(*key).orderBy(low, high)
    starts_run = F.col(low) > F.max(high).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = intervals.withColumn("_run", starts_run).withColumn(
        "_run", F.count_if("_run").over(window)
    )
    return (
        runs.groupBy(*key, "_run")
        .agg(F.min(low).alias(low), F.max(high).alias(high))
        .drop("_run")
    )


def _sweep_tiles(boxes: DataFrame) -> DataFrame:
    """Run the sweep line within each tile and return the resulting pieces."""
    edges = (
        boxes.select(*_TILE_KEY, *BBOX_COLS)
        .distinct()
        .withColumn("lat", F.explode(F.array("min_lat", "max_lat")))
    )
    edges = edges.withColumn(
        "slab", F.dense_rank().over(Window.partitionBy(*_TILE_KEY).orderBy("lat"))
    )
    edges = materialize(edges, "box-edges")
    spans = edges.groupBy(*_TILE_KEY, *BBOX_COLS).agg(
        F.min("slab").alias("south"), F.max("slab").alias("north")
    )
    spans = repartition_by_key(
        spans,
        [*_TILE_KEY, *BBOX_COLS],
        estimate_partitions(spans, F.expr("north - south")),
    )
    active = spans.selectExpr(
        *_TILE_KEY,
        "min_lon",
        "max_lon",
        "explode(sequence(south, north - 1)) AS min_lat",
    )
    active = _merge_intervals(
        active, "min_lon", "max_lon", [*_TILE_KEY, "min_lat"]
    ).withColumn("max_lat", F.col("min_lat") + 1)
    pieces = _merge_intervals(
        active, "min_lat", "max_lat", [*_TILE_KEY, "min_lon", "max_lon"]
    )

    latitudes = edges.select(*_TILE_KEY, "slab", "lat").distinct().hint("merge")
    for bound in ("min_lat", "max_lat"):
        pieces = pieces.withColumnRenamed(bound, "slab").join(
            latitudes, [*_TILE_KEY, "slab"]
        )
        pieces = pieces.drop("slab").withColumnRenamed("lat", bound)
    return materialize(pieces, "pieces")


def _merge_tile_pieces(tile_pieces: DataFrame, n_levels: int) -> DataFrame:
    """Merge pieces across tile boundaries to get the pieces of each whole set."""
    finished, pieces = [], tile_pieces
    for level in range(n_levels):
        west, east = (
            (F.col("lon_tile") + offset) * _tile_deg(level) for offset in (0, 1)
        )
        is_final = (F.col("depth") == level) | (F.col("min_lon") > west) & (
            F.col("max_lon") < east
        )
        finished.append(pieces.where(is_final))
        parent_tile = F.when(F.col("depth") == level + 1, 0).otherwise(
            F.shiftright("lon_tile", _BITS_PER_LEVEL)
        )
        pieces = _sweep_tiles(
            pieces.where(~is_final).withColumn("lon_tile", parent_tile)
        )
    pieces = reduce(DataFrame.unionByName, finished, pieces)
    return _merge_intervals(
        pieces, "min_lat", "max_lat", ["_set", "min_lon", "max_lon"]
    )


def _find_uncovered_boxes(
    degenerate_boxes: DataFrame, tile_pieces: DataFrame
) -> DataFrame:
    """Return the degenerate boxes (lines and points) that are not fully covered by the pieces they intersect."""
    pieces = tile_pieces.select(*_TILE_KEY, F.struct(*BBOX_COLS).alias("piece")).hint(
        "merge"
    )
    intersects = " AND ".join(
        f"piece.min_{x} <= max_{x} AND piece.max_{x} >= min_{x}" for x in ("lat", "lon")
    )

    def bound_sql(prefix: str, end: str) -> str:
        return f"if(min_lat = max_lat, {prefix}{end}_lon, {prefix}{end}_lat)"

    hits = (
        _explode_tiles(degenerate_boxes, with_neighbours=True)
        .join(pieces, list(_TILE_KEY))
        .where(intersects)
    )
    hits = hits.selectExpr(
        "_set",
        *BBOX_COLS,
        f"{bound_sql('piece.', 'min')} AS low",
        f"{bound_sql('piece.', 'max')} AS high",
    )
    covered = _merge_intervals(hits, "low", "high", ["_set", *BBOX_COLS])
    covered = covered.where(
        f"low <= {bound_sql('', 'min')} AND high >= {bound_sql('', 'max')}"
    )
    return degenerate_boxes.join(
        covered.hint("merge"), ["_set", *BBOX_COLS], "left_anti"
    )


def union_of_boxes(boxes: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Return the pieces that exactly cover the boxes of each ``key``, which may be null, with their ``area_km2``.

    Pieces share at most an edge and do not depend on input order or duplicates. A box with zero height or width is
    returned as its own piece, unless the other boxes of its set cover it. Boxes do not wrap at the antimeridian.
    """
    boxes = boxes.select(
        F.struct(F.lit(0).alias("_none"), *key).alias("_set"), *BBOX_COLS
    ).distinct()
    boxes = materialize(boxes, "distinct-boxes")
    depth = F.greatest(
        F.ceil(F.log2(F.count("*") / _BOXES_PER_TILE) / (2 * _BITS_PER_LEVEL)), F.lit(0)
    ).cast("int")
    large_sets = boxes.groupBy("_set").agg(depth.alias("depth")).where("depth > 0")
    n_large, n_levels = large_sets.agg(F.count("*"), F.max("depth")).first()
    boxes = lookup_join(
        boxes, large_sets, ["_set"], salt=BBOX_COLS, how="left", lookup_rows=n_large
    ).fillna({"depth": 0})

    has_area = F.expr("min_lat < max_lat AND min_lon < max_lon")
    tile_pieces = _sweep_tiles(_explode_tiles(boxes.where(has_area)))
    parts = _merge_tile_pieces(tile_pieces, n_levels or 0), _find_uncovered_boxes(
        boxes.where(~has_area), tile_pieces
    )
    pieces = reduce(
        DataFrame.union, (part.select("_set.*", *BBOX_COLS) for part in parts)
    )
    return pieces.select(*key, *BBOX_COLS, area_km2().alias("area_km2"))
