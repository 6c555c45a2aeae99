"""Greedy maximum coverage: select a few satellites that together cover as many region-hours as possible."""

import operator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skypass.columns import RECORD_COLS, RECORD_KEY_COLS
from skypass.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, period_index
from skypass.operators.joins import lookup_join
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.plans.traffic import day_hits
from skypass.sources.scratch import materialize

_PICKS_SCHEMA = pa.schema(
    {
        "pick_no": "int32",
        "source": "string",
        "rec_no": "int64",
        "sat_id": "int32",
        "n_new": "int64",
        "n_covered": "int64",
    }
)
_REGION_DAY_KEY = ["region_id", "day_no"]


def _build_hour_bitmasks(hits: DataFrame) -> DataFrame:
    """Build a bitmask per record, region and day, with one bit set for each hour that has a hit."""
    hour_bit = F.call_function(
        "shiftleft",
        F.lit(1),
        F.pmod(period_index("ts", MICROS_PER_HOUR), 24).cast("int"),
    )
    grouped = hits.groupBy(
        *RECORD_COLS, "region_id", period_index("ts", MICROS_PER_DAY).alias("day_no")
    )
    return grouped.agg(F.bit_or(hour_bit).alias("hours"))


def _find_best_candidate(
    masks: DataFrame, picks: list[Row], n_region_days: int
) -> Row | None:
    """Return the record that covers the most slots not yet covered by ``picks``, or None if no record adds any."""
    if picks:
        pick_predicates = (
            (F.col("source") == pick.source) & (F.col("rec_no") == pick.rec_no)
            for pick in picks
        )
        covered = masks.where(reduce(operator.or_, pick_predicates)).groupBy(
            *_REGION_DAY_KEY
        )
        covered = covered.agg(F.bit_or("hours").alias("covered"))
        masks = lookup_join(
            masks,
            covered,
            _REGION_DAY_KEY,
            salt=RECORD_KEY_COLS,
            how="left",
            lookup_rows=n_region_days,
        )
        masks = masks.withColumn("hours", F.expr("hours & ~coalesce(covered, 0)"))
    gains = masks.groupBy(*RECORD_COLS).agg(F.sum(F.bit_count("hours")).alias("n_new"))
    return gains.where("n_new > 0").orderBy(F.desc("n_new"), *RECORD_KEY_COLS).first()


def select_greedily(hits: DataFrame, max_picks: int) -> DataFrame:
    """Repeatedly select the record that adds the most (region, hour) slots, breaking ties by record key.

    The hits are aggregated into bitmasks once. Each iteration is then one pass over the masks that collects one row.
    """
    masks = materialize(_build_hour_bitmasks(hits), "hour-masks")
    masks = repartition_by_key(
        masks, RECORD_KEY_COLS, estimate_partitions(masks, 1)
    ).persist()
    try:
        n_region_days = masks.select(*_REGION_DAY_KEY).distinct().count()
        picks = []
        while len(picks) < max_picks and (
            best := _find_best_candidate(masks, picks, n_region_days)
        ):
            picks.append(best)
    finally:
        masks.unpersist()
    rows = [
        {
            "pick_no": pick_no,
            **pick.asDict(),
            "n_covered": sum(row.n_new for row in picks[:pick_no]),
        }
        for pick_no, pick in enumerate(picks, start=1)
    ]
    return hits.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _PICKS_SCHEMA))


def coverage_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten satellites that together cover the regions for as much of the day as possible."""
    return select_greedily(day_hits(spark, data_dir), max_picks=10)
