"""Long-range forecast of satellite longitude drift, which later runs extend incrementally."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS
from skypass.functions.time import utc_day
from skypass.operators.deep_space import RESONANCE, resonance_states
from skypass.operators.ephemeris import (
    deep_space_states,
    partition_in_two_stages,
    split_by_model,
    filter_successful,
)
from skypass.operators.geodesy import with_geodetic
from skypass.operators.partitioning import repartition_by_key
from skypass.operators.timegrid import SPAN, TimeGrid, with_span
from skypass.operators.versions import OBJECT_KEY, get_versions_as_of
from skypass.plans import standard
from skypass.sources.parquet import store, write_table
from skypass.sources.scratch import materialize, new_scratch_path
from skypass.sources.tables import read_table
from skypass.sources.versioned import VersionedTable, new_write_id

_ORBIT_COLS = ("object_id", "set_id", *ELEMENT_COLS)

# Drift state: an object's first and latest longitude, and its net eastward antimeridian crossings between them.
_NULL_DRIFT_STATE = (
    "CAST(NULL AS struct<first_lon: double, last_lon: double, laps: double>)"
)


def get_geosynchronous_orbits(element_sets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the deep-space versions known at ``as_of`` with a mean motion of 0.8 to 1.2 revolutions per day."""
    _, deep_space_orbits = split_by_model(
        get_versions_as_of(element_sets, as_of).where(
            "mean_motion_rev_day BETWEEN 0.8d AND 1.2d"
        )
    )
    return deep_space_orbits.select(*_ORBIT_COLS)


def _compute_daily_drift(legs: DataFrame) -> DataFrame:
    """Aggregate drift per object and day, with the end-of-day drift state in ``course``.

    Longitude is unwrapped by counting whole antimeridian crossings, so rounding errors do not accumulate.
    """
    spans, second_stage = partition_in_two_stages(legs, OBJECT_KEY)
    track = with_geodetic(
        filter_successful(deep_space_states(spans, POSITION_COLS, second_stage))
    )
    tick_window = Window.partitionBy(*OBJECT_KEY).orderBy("tick")
    cumulative_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_lon = F.coalesce(
        F.lag("lon_deg").over(tick_window), "course.last_lon", "lon_deg"
    )
    drift_state = F.struct(
        F.coalesce(
            "course.first_lon", F.first("lon_deg").over(cumulative_window)
        ).alias("first_lon"),
        F.col("lon_deg").alias("last_lon"),
        (
            F.coalesce("course.laps", F.lit(0)) + F.sum("lap").over(cumulative_window)
        ).alias("laps"),
    )
    drift = F.expr("lon_deg - course.first_lon + 360 * course.laps")
    return (
        track.withColumn("lap", F.rint((previous_lon - F.col("lon_deg")) / 360))
        .withColumn("course", drift_state)
        .groupBy(*OBJECT_KEY, utc_day("ts").alias("day"), "set_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.min_by("lon_deg", "tick").alias("lon_deg"),
            F.min(drift).alias("min_drift_deg"),
            F.max(drift).alias("max_drift_deg"),
            F.max_by("course", "tick").alias("course"),
        )
    )


class DriftOutlook:
    """Drift forecast per object and UTC day: ``n_samples``, first longitude, and min and max drift since the start.

    Daily rows are stored in ``path/days``. Each run also checkpoints, under ``path/runs``, the resonance integrator's
    state for every orbit and leg, and each orbit's final state. The next run resumes from that checkpoint and produces
    exactly the rows that a single long run would. A run commits atomically, so an interrupted run can simply be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._days = VersionedTable(spark, f"{path}/days", "day")

    def read(self) -> DataFrame:
        """Read all committed days of the outlook."""
        return self._days.read()

    def start(
        self, orbits: DataFrame, first_day: date, days: int, step_seconds: float = 600
    ) -> None:
        """Create an outlook for deep-space orbits, each of which must have an ``object_id`` and a ``set_id``."""
        if self._days.exists:
            raise FileExistsError(f"{self._path} already holds an outlook")
        if days < 1:
            raise ValueError("an outlook needs at least one day")
        settings = {"first_day": first_day.isoformat(), "step_seconds": step_seconds}
        self._run(
            orbits.selectExpr(*_ORBIT_COLS, f"{_NULL_DRIFT_STATE} AS course"),
            0,
            days,
            **settings,
        )

    def extend_to(self, days: int) -> None:
        """Extend the outlook to a total of ``days`` days. Only new days are computed, and the call is idempotent."""
        if not (last_run := self._days.notes):
            raise FileNotFoundError(f"{self._path} holds no outlook")
        if days > last_run["days"]:
            orbits = self._spark.read.parquet(
                f"{self._path}/runs/{last_run['run']}/orbits"
            )
            self._run(
                orbits,
                last_run["days"],
                days,
                last_run["first_day"],
                last_run["step_seconds"],
            )

    def _run(
        self,
        orbits: DataFrame,
        completed_days: int,
        days: int,
        first_day: str,
        step_seconds: float,
    ) -> None:
        start = datetime.combine(date.fromisoformat(first_day), time())
        run_id = new_write_id()
        completed_grid, grid = (
            TimeGrid.of(start, step_seconds, n_days)
            for n_days in (completed_days, days)
        )
        if completed_grid.n_ticks == grid.n_ticks:
            return
        spans = repartition_by_key(
            with_span(
                orbits,
                grid.start_us,
                grid.step_us,
                completed_grid.n_ticks,
                grid.n_ticks,
            ),
            OBJECT_KEY,
        )
        legs = store(resonance_states(spans), f"{self._path}/runs/{run_id}/legs")
        new_days = materialize(
            _compute_daily_drift(legs), "daily-drift", adaptive=False
        )

        latest_drift = new_days.groupBy(*OBJECT_KEY).agg(
            F.max_by("course", "day").alias("latest")
        )
        final_states = (
            legs.where(F.col("end_tick") == grid.n_ticks)
            .drop(*SPAN)
            .join(latest_drift, list(OBJECT_KEY), "left")
        )
        final_states = final_states.select(
            *_ORBIT_COLS, RESONANCE, F.coalesce("latest", "course").alias("course")
        )
        write_table(final_states, f"{self._path}/runs/{run_id}/orbits")
        metadata = {
            "first_day": first_day,
            "step_seconds": step_seconds,
            "days": days,
            "run": run_id,
        }
        self._days.replace(
            new_days.drop("course").hint("rebalance", "day"),
            grid.since(completed_grid.end_us).days(),
            **metadata,
        )


def geosynchronous_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of longitude drift for geosynchronous satellites, sampled every ten minutes."""
    outlook = DriftOutlook(spark, new_scratch_path(spark, "drift-outlook"))
    orbits = get_geosynchronous_orbits(
        read_table(spark, data_dir, "element_sets"), standard.START
    )
    outlook.start(orbits, standard.START.date(), days=30)
    return outlook.read()
