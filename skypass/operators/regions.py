"""Spatial joins between points and regions.

Boxes are indexed by grid cells of about their own size (:mod:`skypass.operators.box_index`). An equi-join on the cell
compares each point only with the boxes in its cells, so the cost per point does not grow with the number of regions
elsewhere.
"""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import BBOX_COLS
from skypass.functions.scalars import clamp
from skypass.functions.shapes import (
    NUM_CORNERS,
    BoundingBox,
    Corners,
    envelope,
    region_status,
)
from skypass.operators.box_index import CELL, BoxIndex, point_cell
from skypass.operators.joins import lookup_join, with_lookup_flag

_POINT_COLUMNS = ("lat_deg", "lon_deg")
_CORNERS_TYPE = pa.list_(pa.struct([("lat", pa.float64()), ("lon", pa.float64())]))


class InvalidRegionError(ValueError):
    """Raised in strict mode when a region has no valid bounding box."""


def create_region_table(spark: SparkSession, regions: Sequence[Corners]) -> DataFrame:
    """Create a DataFrame of zero-based ``region_id`` and ``corners`` from lists of (lat, lon) pairs."""
    corners = pa.array(
        [[tuple(corner) for corner in region] for region in regions], _CORNERS_TYPE
    )
    return spark.createDataFrame(
        pa.table(
            {"region_id": pa.array(range(len(regions)), pa.int64()), "corners": corners}
        )
    )


def with_box(regions: DataFrame) -> DataFrame:
    """Add each region's ``status`` and its bounding box columns, which are null unless the status is ``ok``."""
    validated = regions.withColumn("status", region_status(F.col("corners")))
    box = F.when(F.col("status") == "ok", envelope(F.col("corners")))
    return validated.withColumns({name: box[name] for name in BBOX_COLS})


def bounding_boxes(regions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``region_id``, the bounds and any ``extra_cols`` of the valid regions. Only four corners are kept."""
    valid = (
        with_box(regions)
        .where("status = 'ok'")
        .withColumn("corners", F.slice("corners", 1, NUM_CORNERS))
    )
    return valid.select("region_id", *BBOX_COLS, *extra_cols)


def buffer_boxes(boxes: DataFrame, degrees: float, *extra_cols: str) -> DataFrame:
    """Expand boxes to cover every point within an angular distance of ``degrees``.

    A negative distance shrinks them instead, so that they contain only points at least that far inside.
    """
    south, north = (clamp(F.col(name), -90, 90) for name in ("min_lat", "max_lat"))
    west, east = (clamp(F.col(name), -180, 180) for name in ("min_lon", "max_lon"))
    max_abs_lat = F.greatest(F.abs(south), F.abs(north))
    lon_delta = F.degrees(
        F.asin(F.sin(F.radians(F.lit(degrees))) / F.cos(F.radians(max_abs_lat)))
    )
    lon_margin = (
        F.when(east - west == 360, 0)
        .when(max_abs_lat + abs(degrees) < 90, lon_delta)
        .otherwise(360 if degrees > 0 else -360)
    )
    wrap_offset = F.col("lap") * 360
    buffered = boxes.withColumn("lap", F.explode(F.lit([-1, 0, 1]))).select(
        *extra_cols,
        (south - degrees).alias("min_lat"),
        (north + degrees).alias("max_lat"),
        (west - lon_margin + wrap_offset).alias("min_lon"),
        (east + lon_margin + wrap_offset).alias("max_lon"),
    )
    return buffered.where(
        "min_lat <= max_lat AND min_lon <= max_lon AND min_lon <= 180 AND max_lon >= -180"
    )


def in_box(points: DataFrame, box: BoundingBox) -> DataFrame:
    """Return the points inside ``box``, including those on its edges."""
    return points.where(box.holds(*map(F.col, _POINT_COLUMNS)))


def _join_box_index(points: DataFrame, index: BoxIndex, how: str) -> DataFrame:
    inside = BoundingBox(*map(F.col, BBOX_COLS)).holds(*map(F.col, _POINT_COLUMNS))
    n_entries = sum(index.sizes.values())
    join_args = index.probes(points), index.entries, [CELL]
    return lookup_join(
        *join_args,
        salt=_POINT_COLUMNS,
        condition=inside,
        how=how,
        lookup_rows=n_entries,
        crowded=True,
    ).drop(*BBOX_COLS)


def _with_match_flag(points: DataFrame, index: BoxIndex, flag_col: str) -> DataFrame:
    """Flag the points that lie in any box, probing one mesh at a time to avoid duplicating rows."""
    inside = BoundingBox(*map(F.col, BBOX_COLS)).holds(
        *(F.col(axis).outer() for axis in _POINT_COLUMNS)
    )
    mesh_by_flag = {f"_in_mesh_{mesh}": mesh for mesh in index.sizes}
    for flag, mesh in mesh_by_flag.items():
        join_args = (
            points.withColumn(CELL, point_cell(mesh)),
            index.in_mesh(mesh),
            [CELL],
        )
        points = with_lookup_flag(
            *join_args,
            flag,
            salt=_POINT_COLUMNS,
            condition=inside,
            lookup_rows=index.sizes[mesh],
        )
    return points.withColumn(flag_col, F.expr(" OR ".join(mesh_by_flag))).drop(
        CELL, *mesh_by_flag
    )


def filter_in_any_region(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the points that lie in at least one box, without duplicating those in several."""
    if len((index := BoxIndex.of(boxes)).sizes) == 1:
        return _join_box_index(points, index, "left_semi").drop(CELL)
    return _with_match_flag(points, index, "_inside").where("_inside").drop("_inside")


def join_regions(
    points: DataFrame, boxes: DataFrame, keep_outside: bool = False
) -> DataFrame:
    """Return one row per point and containing box, with all of the box's columns except its bounds.

    With ``keep_outside`` this is a left join: each unmatched point gets one row with null box columns.
    """
    index = BoxIndex.of(boxes)
    if not keep_outside or len(index.sizes) == 1:
        return _join_box_index(points, index, "left" if keep_outside else "inner").drop(
            CELL
        )
    flagged_index = replace(
        index, entries=index.entries.withColumn("_met", F.lit(True))
    )
    is_first_unmatched_probe = ~F.col("_inside") & (
        F.col(CELL) == point_cell(min(index.sizes))
    )
    joined = _join_box_index(
        _with_match_flag(points, index, "_inside"), flagged_index, "left"
    )
    return joined.where(F.col("_met") | is_first_unmatched_probe).drop(
        CELL, "_inside", "_met"
    )


def with_inside_flag(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add ``inside``, which is true if the point lies in at least one box."""
    return _with_match_flag(points, BoxIndex.of(boxes), "inside")
