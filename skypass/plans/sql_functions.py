"""The search as a Spark SQL table function that maps a TLE line pair to its hits, for one row or a whole table.

The function is pure SQL, so calling it runs no Python. To avoid duplicating logic, its body is generated by applying
the DataFrame search operators to a :class:`_QueryBuilder`, which records their projections as SQL.
"""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skypass.columns import BBOX_COLS, ELEMENT_COLS, HIT_COLS
from skypass.functions import tle
from skypass.functions.shapes import NUM_CORNERS
from skypass.functions.time import MAX_TIMESTAMP_US, MICROS_PER_DAY, MICROS_PER_SECOND
from skypass.operators.ephemeris import span_ground_track
from skypass.operators.partitioning import default_partitions
from skypass.operators.timegrid import split_spans
from skypass.plans import standard
from skypass.sources.hits import HIT_FIELDS
from skypass.sources.tables import read_table

_PARAMETERS = (
    "line1 string, line2 string, start timestamp, step_seconds double, days double, "
    "regions array<array<struct<lat: double, lon: double>>>"
)

# The analyzer resolves one level of nested subqueries per iteration, and the orbit models exceed its default limit.
_PASSES_SETTING = "spark.sql.analyzer.maxIterations"
_PASSES_NEEDED = 2000


@dataclass(frozen=True)
class _QueryBuilder:
    """Builds SQL text through a DataFrame-like API. ``shadow`` is an empty DataFrame that tracks the query's schema."""

    text: str
    shadow: DataFrame

    @property
    def columns(self) -> list[str]:
        return self.shadow.columns

    @property
    def schema(self) -> StructType:
        return self.shadow.schema

    def selectExpr(self, *expressions: str) -> Self:
        return _QueryBuilder(
            f"SELECT {', '.join(expressions)} FROM ({self.text})",
            self.shadow.selectExpr(*expressions),
        )

    def where(self, condition: str) -> Self:
        return _QueryBuilder(
            f"SELECT * FROM ({self.text}) WHERE {condition}", self.shadow
        )

    def drop(self, *cols: str) -> Self:
        cols_to_drop = [name for name in self.columns if name in cols]
        return (
            self.selectExpr(f"* EXCEPT ({', '.join(cols_to_drop)})")
            if cols_to_drop
            else self
        )

    def repartition(self, partitions: int) -> Self:
        return _QueryBuilder(
            f"SELECT /*+ REPARTITION({partitions}) */ * FROM ({self.text})", self.shadow
        )

    def unionByName(self, other: Self) -> Self:
        return _QueryBuilder(
            f"({self.text}) UNION ALL ({other.selectExpr(*self.columns).text})",
            self.shadow,
        )


def _to_micros(duration: str, unit_us: int) -> str:
    """Return SQL converting a duration to whole microseconds, capped to fit int64, or 0 unless finite and positive."""
    return f"if({duration} > 0 AND {duration} < double('Infinity'), bigint(least(round({duration} * {unit_us}), 9e18)), 0)"


def _spans(args_query: _QueryBuilder, *passthrough_cols: str) -> _QueryBuilder:
    """Derive each call's orbit, span and ``boxes``, dropping malformed TLEs, invalid grids and invalid regions."""
    corners = f"slice(region, 1, {NUM_CORNERS})"
    corner_is_finite = " AND ".join(
        f"abs(corner.{axis}) < double('Infinity')" for axis in ("lat", "lon")
    )
    valid_regions = f"filter(regions, region -> size(region) >= {NUM_CORNERS} AND forall({corners}, corner -> {corner_is_finite}))"
    box_fields = ", ".join(
        f"'{name}', array_{name[:3]}({corners}.{name[-3:]})" for name in BBOX_COLS
    )
    step_us = _to_micros("step_seconds", MICROS_PER_SECOND)
    span_us = f"least({_to_micros('days', MICROS_PER_DAY)}, {MAX_TIMESTAMP_US + 1} - unix_micros(start))"
    valid_calls = args_query.where(
        f"{tle.is_well_formed_sql()} AND start IS NOT NULL AND {step_us} > 0 AND {span_us} > 0"
    )
    return valid_calls.selectExpr(
        *passthrough_cols,
        *map(tle.field_sql, ELEMENT_COLS),
        f"transform({valid_regions}, region -> named_struct({box_fields})) AS boxes",
        "unix_micros(start) AS start_us",
        f"{step_us} AS step_us",
        "0L AS first_tick",
        f"({span_us} - 1) div {step_us} + 1 AS end_tick",
    )


def _build_hits_query(
    args_query: _QueryBuilder, partitions: int, *passthrough_cols: str
) -> _QueryBuilder:
    """Build a query for each call's samples that lie in one of its regions, keeping ``passthrough_cols``."""
    spans = _spans(args_query, *passthrough_cols).repartition(partitions)
    track = span_ground_track(
        spans,
        deep_space=True,
        deal=lambda query: split_spans(query).repartition(partitions),
    )
    in_box = " AND ".join(
        f"{axis}_deg >= box.min_{axis} AND {axis}_deg <= box.max_{axis}"
        for axis in ("lat", "lon")
    )
    return track.where(f"exists(boxes, box -> {in_box})")


def register_overflights(
    spark: SparkSession, name: str = "overflights", partitions: int | None = None
) -> None:
    """Register the SQL table function ``name(line1, line2, start, step_seconds, days, regions)`` in the session.

    The function returns ``ts``, the TEME state and the subpoint for each tick at which the satellite is over one of
    the regions. The orbit model is chosen by orbital period. Each region is an array of ``lat`` and ``lon`` corners.
    A malformed TLE, a null argument or an invalid grid returns no rows, and invalid regions are ignored. Blocks of
    ticks are distributed over ``partitions`` tasks, which defaults to the session's shuffle partitions.

    ``LATERAL`` calls are supported, but Spark shuffles and sorts all hits to join them back to the calling rows. For a
    large table, name six of its columns after the arguments and run ``EXECUTE IMMEDIATE name USING 'table' AS calls``.
    This makes the same call for every row and passes the other columns through to each hit, so no hits are shuffled.

    As a side effect, this increases the session's ``spark.sql.analyzer.maxIterations`` so that calls can be resolved.
    """
    param_schema = StructType.fromDDL(_PARAMETERS)
    partitions = partitions or default_partitions(spark)
    param_names = ", ".join(param_schema.names)
    empty_df = spark.createDataFrame([], param_schema)
    spark.conf.set(
        _PASSES_SETTING, max(int(spark.conf.get(_PASSES_SETTING)), _PASSES_NEEDED)
    )

    hits = _build_hits_query(
        _QueryBuilder(f"SELECT {param_names}", empty_df), partitions
    )
    # Force a sort-merge join back to the calling rows: Spark underestimates the hits and would broadcast them.
    body = (
        f"SELECT /*+ MERGE(hits) */ * FROM ({hits.selectExpr(*HIT_COLS).text}) AS hits"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({_PARAMETERS}) RETURNS TABLE ({HIT_FIELDS}) RETURN {body}"
    )

    cast_exprs = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in param_schema
    )
    calls_sql = f"SELECT {cast_exprs}, struct(* EXCEPT ({param_names})) AS caller FROM IDENTIFIER(:calls)"
    hits = _build_hits_query(
        _QueryBuilder(calls_sql, empty_df.selectExpr("*", "struct() AS caller")),
        partitions,
        "caller",
    )
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} string")
    spark.sql(
        f"SET VARIABLE {name} = :body",
        {"body": hits.selectExpr("caller.*", *HIT_COLS).text},
    )


def sql_feed_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits over the standard region for each element feed message, for the three hours after its arrival."""
    register_overflights(spark)
    corners = ", ".join(
        f"named_struct('lat', {lat}d, 'lon', {lon}d)"
        for lat, lon in standard.WIDE_REGION
    )
    calls_sql = f"""
        SELECT *, 60 AS step_seconds, 0.125 AS days, array(array({corners})) AS regions
        FROM (SELECT DISTINCT set_id, object_id, line1, line2, received_at AS start FROM {{sets}})"""
    view_name = f"feed_calls_{uuid.uuid4().hex}"
    spark.sql(
        calls_sql, sets=read_table(spark, data_dir, "element_sets")
    ).createTempView(view_name)
    try:
        return spark.sql(f"EXECUTE IMMEDIATE overflights USING '{view_name}' AS calls")
    finally:
        spark.catalog.dropTempView(view_name)
