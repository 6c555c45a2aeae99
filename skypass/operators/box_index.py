"""A multi-level grid index of bounding boxes that keeps false positives per point low for any number of boxes.

The index is a family of grids (*meshes*) whose cell size is ten degrees divided by a power of four, independently in
latitude and longitude. Each box is indexed in the mesh whose cells roughly match its height and width, so a city block,
a thin band and a continent each overlap only a few cells and cover much of them. A point probes one cell per used mesh.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.functions.scalars import clamp

CELL = "_cell"

_ROOT_CELL_DEG = 10
_N_LEVELS = 8
_MESH_SHIFT = 40
_AXIS_LIMITS_DEG = {"lat": 90, "lon": 180}

# A box spans at most this many cells along each axis, except in the coarsest mesh.
_CELLS_PER_SIDE = 1.5

# Meshes with fewer boxes are merged into the coarsest: that adds under one test per point, cheaper than another lookup.
_MIN_BOXES_PER_MESH = 256


def _clamp_degrees(col_name: str, axis: str) -> Column:
    """Clamp and shift degrees to start at 0. Out-of-range values use the outermost cells and still match their boxes."""
    return (
        clamp(F.col(col_name), -_AXIS_LIMITS_DEG[axis], _AXIS_LIMITS_DEG[axis])
        + _AXIS_LIMITS_DEG[axis]
    )


def _select_mesh() -> Column:
    def get_level(axis: str) -> Column:
        extent = F.greatest(F.col(f"max_{axis}") - F.col(f"min_{axis}"), F.lit(1e-9))
        return clamp(
            F.floor(F.log(4.0, _CELLS_PER_SIDE * _ROOT_CELL_DEG / extent)),
            0,
            _N_LEVELS - 1,
        )

    return (get_level("lat") * _N_LEVELS + get_level("lon")).cast("int")


def _cell_divisions(mesh: Column, axis: str) -> Column:
    """Return the mesh's number of cells per ten degrees along an axis."""
    level = F.floor(mesh / _N_LEVELS) if axis == "lat" else mesh % _N_LEVELS
    return F.call_function("shiftleft", F.lit(1), 2 * level.cast("int"))


def _cell_index(mesh: Column, col_name: str, axis: str) -> Column:
    return F.floor(
        _clamp_degrees(col_name, axis) * (_cell_divisions(mesh, axis) / _ROOT_CELL_DEG)
    )


def _cell_index_range(mesh: Column, axis: str) -> tuple[Column, Column]:
    return _cell_index(mesh, f"min_{axis}", axis), _cell_index(
        mesh, f"max_{axis}", axis
    )


def _count_cells(mesh: Column) -> Column:
    (south, north), (west, east) = (
        _cell_index_range(mesh, axis) for axis in _AXIS_LIMITS_DEG
    )
    return (F.abs(north - south) + 1) * (F.abs(east - west) + 1)


def _cell(mesh: Column, row: Column, column: Column) -> Column:
    n_columns = 360 // _ROOT_CELL_DEG * _cell_divisions(mesh, "lon") + 1
    return F.shiftleft(mesh.cast("bigint"), _MESH_SHIFT) + row * n_columns + column


def point_cell(mesh: int) -> Column:
    """Return the id of the cell in ``mesh`` that contains ``lat_deg`` and ``lon_deg``."""
    return _cell(
        F.lit(mesh),
        *(_cell_index(F.lit(mesh), f"{axis}_deg", axis) for axis in _AXIS_LIMITS_DEG),
    )


@dataclass(frozen=True)
class BoxIndex:
    """A grid index: ``entries`` has one row per box and intersecting cell, and ``sizes`` counts them per used mesh."""

    entries: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, boxes: DataFrame) -> Self:
        """Index a table of any size. Only one row of counts per mesh is collected to the driver."""
        with_mesh = boxes.withColumn("_mesh", _select_mesh())
        mesh = F.col("_mesh")
        counts = with_mesh.groupBy(mesh).agg(
            F.count("*"), F.sum(_count_cells(mesh)), F.sum(_count_cells(F.lit(0)))
        )
        sizes = Counter()
        for mesh_id, n_boxes, n_cells, n_coarse_cells in zip(
            *counts.toArrow().to_pydict().values(), strict=True
        ):
            sizes.update(
                {mesh_id: n_cells}
                if n_boxes >= _MIN_BOXES_PER_MESH
                else {0: n_coarse_cells}
            )

        mesh = F.when(mesh.isin(*sizes), mesh).otherwise(0) if any(sizes) else F.lit(0)
        entries = (
            with_mesh.withColumn(
                "_row", F.explode(F.sequence(*_cell_index_range(mesh, "lat")))
            )
            .withColumn(
                "_column", F.explode(F.sequence(*_cell_index_range(mesh, "lon")))
            )
            .select(
                *boxes.columns, _cell(mesh, F.col("_row"), F.col("_column")).alias(CELL)
            )
        )
        return cls(entries, dict(sorted(sizes.items())) or {0: 0})

    def in_mesh(self, mesh: int) -> DataFrame:
        """Return the entries of one mesh."""
        return (
            self.entries
            if len(self.sizes) == 1
            else self.entries.where(F.shiftright(CELL, _MESH_SHIFT) == mesh)
        )

    def probes(self, points: DataFrame) -> DataFrame:
        """Return one row per point and used mesh, with the point's cell id in that mesh."""
        first, *others = map(point_cell, self.sizes)
        return points.withColumn(
            CELL, F.explode(F.array(first, *others)) if others else first
        )
