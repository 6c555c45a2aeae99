"""Cluster objects into families that share an orbital plane and altitude, such as the planes of a constellation.

A dense plane would produce an edge for nearly every pair of its members, so edges are never enumerated per object.
Objects are bucketed into *groups*, grid cells small enough that all members are linked to each other, and the graph is
built on those. Each group is represented by its ``leader``, the member with the lowest object ID.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS, VELOCITY_COLS
from skypass.functions.earth import axis_km
from skypass.functions.time import instant
from skypass.functions.vectors import (
    Vector,
    cross,
    subtract,
    alias_components,
    norm,
    unit,
    vector,
)
from skypass.operators.cells import get_cell_id, explode_box_cells
from skypass.operators.components import connected_components
from skypass.operators.ephemeris import states_at, filter_successful
from skypass.operators.joins import lookup_join, skew_join
from skypass.plans import standard
from skypass.sources.scratch import materialize

# The orbital plane's normal vector and the semi-major axis, each normalized by its own link threshold.
_POINT_COLUMNS = ("nx", "ny", "nz", "height")

_GROUP_CELL_SIZE = 0.99 / math.sqrt(3)
_SEARCH_CELL_SIZE = 3.0
_MEMBERS_PER_TILE = 4096


def _is_link(offset: Vector) -> Column:
    return (norm(offset[:3]) <= 1) & (F.abs(offset[3]) <= 1)


def _box_gap(low_a: Vector, high_a: Vector, low_b: Vector, high_b: Vector) -> Vector:
    """Return the distance between two bounding boxes in each dimension, or zero where they overlap."""
    return [
        F.greatest(gap_ab, gap_ba, F.lit(0.0))
        for gap_ab, gap_ba in zip(
            subtract(low_a, high_b), subtract(low_b, high_a), strict=True
        )
    ]


def _bounds(prefix: str) -> tuple[Vector, Vector]:
    return vector(_POINT_COLUMNS, f"{prefix}low_"), vector(
        _POINT_COLUMNS, f"{prefix}high_"
    )


def _find_neighbouring_groups(groups: DataFrame) -> DataFrame:
    """Return group pairs (structs ``a`` and ``b``) whose bounding boxes are in link range. Each join cell holds few groups."""
    low, high = _bounds("")
    group_cells = explode_box_cells(
        groups, [c - 0.501 for c in low], [c + 0.501 for c in high], _SEARCH_CELL_SIZE
    )
    left, right = (
        group_cells.select("cell", F.struct(*groups.columns).alias(side))
        for side in "ab"
    )
    is_candidate = (F.col("a.leader") < F.col("b.leader")) & _is_link(
        _box_gap(*_bounds("a."), *_bounds("b."))
    )
    return (
        left.join(right.hint("merge"), "cell")
        .where(is_candidate)
        .select("a", "b")
        .distinct()
    )


def _find_linked_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges between groups as pairs of leader IDs. Members are compared only if the leaders are not linked."""
    candidate_pairs = materialize(
        _find_neighbouring_groups(groups), "neighbouring-groups"
    )
    leader_cols = F.col("a.leader").alias("leader_a"), F.col("b.leader").alias(
        "leader_b"
    )
    leaders_linked = _is_link(
        subtract(vector(_POINT_COLUMNS, "a."), vector(_POINT_COLUMNS, "b."))
    )
    n_pairs = candidate_pairs.count()

    def find_boundary_points(side: str, other_side: str) -> DataFrame:
        unresolved_pairs = candidate_pairs.where(~leaders_linked).withColumn(
            "group_id", F.col(f"{side}.group_id")
        )
        is_in_range = _is_link(
            _box_gap(
                vector(_POINT_COLUMNS),
                vector(_POINT_COLUMNS),
                *_bounds(f"{other_side}."),
            )
        )
        boundary_members = lookup_join(
            members,
            unresolved_pairs,
            ["group_id"],
            salt=["object_id"],
            condition=is_in_range,
            lookup_rows=n_pairs,
        )
        return boundary_members.select(
            *leader_cols,
            *(F.col(name).alias(f"{side}_{name}") for name in _POINT_COLUMNS),
        ).distinct()

    member_links = skew_join(
        find_boundary_points("a", "b"),
        find_boundary_points("b", "a"),
        ["leader_a", "leader_b"],
        by=[f"a_{name}" for name in _POINT_COLUMNS],
        tile_rows=_MEMBERS_PER_TILE,
        condition=_is_link(
            subtract(vector(_POINT_COLUMNS, "a_"), vector(_POINT_COLUMNS, "b_"))
        ),
        how="left_semi",
    )
    return (
        candidate_pairs.where(leaders_linked)
        .select(*leader_cols)
        .unionByName(member_links.select("leader_a", "leader_b"))
    )


def cluster_plane_families(
    states: DataFrame, max_angle_deg: float, max_axis_gap_km: float
) -> DataFrame:
    """Assign each object to a family: its connected component, identified by the lowest object ID in it.

    ``states`` has one state and mean motion per object. Two objects are linked if they are within both thresholds.
    """
    max_chord = 2 * math.sin(math.radians(max_angle_deg) / 2)
    normal = unit(cross(vector(POSITION_COLS), vector(VELOCITY_COLS)))
    points = states.select(
        "object_id",
        *alias_components(
            [*(c / max_chord for c in normal), axis_km() / max_axis_gap_km],
            _POINT_COLUMNS,
        ),
    )
    members = materialize(
        points.withColumn(
            "group_id", get_cell_id(vector(_POINT_COLUMNS), _GROUP_CELL_SIZE)
        ),
        "plane-members",
    )
    groups = members.groupBy("group_id").agg(
        F.min("object_id").alias("leader"),
        F.count("*").alias("n_members"),
        *(F.min_by(name, "object_id").alias(name) for name in _POINT_COLUMNS),
        *(F.min(name).alias(f"low_{name}") for name in _POINT_COLUMNS),
        *(F.max(name).alias(f"high_{name}") for name in _POINT_COLUMNS),
    )
    groups = materialize(groups, "plane-groups")
    n_groups = groups.count()

    components = connected_components(
        _find_linked_groups(members, groups), "leader_a", "leader_b"
    )
    labelled_groups = groups.join(
        components, groups.leader == components.node, "left"
    ).select("group_id", "n_members", F.coalesce("root", "leader").alias("family_id"))
    family_sizes = labelled_groups.groupBy("family_id").agg(
        F.sum("n_members").alias("family_size")
    )
    families = lookup_join(
        labelled_groups,
        family_sizes,
        ["family_id"],
        salt=["group_id"],
        lookup_rows=n_groups,
    )
    result = lookup_join(
        members, families, ["group_id"], salt=["object_id"], lookup_rows=n_groups
    )
    return result.select("object_id", "family_id", "family_size")


def orbit_plane_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster objects by single linkage, with thresholds of half a degree between planes and 10 km in semi-major axis."""
    orbits_at_start = standard.load_object_orbits(spark, data_dir).withColumn(
        "ts", instant(standard.START)
    )
    return cluster_plane_families(
        filter_successful(states_at(orbits_at_start)),
        max_angle_deg=0.5,
        max_axis_gap_km=10,
    )
