"""Run many search requests as one job. Each request specifies its own catalogue file, grid, regions and record limit."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypass.columns import BBOX_COLS, ELEMENT_COLS, HIT_COLS
from skypass.functions.scalars import is_finite
from skypass.functions.shapes import BoundingBox, envelope, region_status
from skypass.functions.time import (
    MAX_TIMESTAMP_US,
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_div,
)
from skypass.operators.ephemeris import partition_in_two_stages, propagate_spans
from skypass.operators.geodesy import with_geodetic
from skypass.operators.joins import skew_join
from skypass.operators.near_earth import OK, with_model
from skypass.operators.records import (
    extract_file_records,
    file_sizes,
    records_to_orbits,
)
from skypass.operators.regions import with_box
from skypass.operators.timegrid import (
    SPAN,
    explode_ticks,
    spread_spans,
    with_julian_date,
    with_span,
)
from skypass.sources.hits import HIT_FIELDS
from skypass.sources.parquet import store
from skypass.sources.scratch import materialize, new_scratch_path
from skypass.sources.tables import read_table

REQUEST_HIT_FIELDS = f"request_id bigint, rec_no bigint, sat_id int, {HIT_FIELDS}"
OUTCOME_FIELDS = "request_id bigint, status string, n_samples bigint, n_failed bigint, n_near_hits bigint, n_deep_hits bigint"

_SECONDS_PER_DAY = MICROS_PER_DAY // MICROS_PER_SECOND
_MAX_INT64 = (1 << 63) - 1
_CHUNK_RECORDS = 256
_REQUESTS_PER_TILE = 4096

# Number of ticks that fall before the end of the year 9999, treating the request's grid as unbounded.
_N_REPRESENTABLE_TICKS_SQL = f"""if(unix_micros(start_ts) > {MAX_TIMESTAMP_US}, 0,
    coalesce(try_subtract({MAX_TIMESTAMP_US}, unix_micros(start_ts)) div nullif(step_us, 0), 0) + 1)"""

# Keeps each bucket of stored hits to roughly 1 GB or less.
_SAMPLES_PER_BUCKET = 10_000_000


def _chunk_id(rec_no_sql: str) -> Column:
    """Return a record's chunk number. Joining on it reduces skew from large files and skips chunks past the limit."""
    return floor_div(F.expr(rec_no_sql), _CHUNK_RECORDS)


@dataclass(frozen=True)
class Catalog:
    """Catalogue data needed to run requests: ``n_records`` per file and the orbits of the accepted records."""

    sizes: DataFrame
    orbits: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        """Build a catalogue from a DataFrame with ``source`` and ``content`` columns."""
        orbits = records_to_orbits(extract_file_records(files)).withColumn(
            "chunk_no", _chunk_id("rec_no")
        )
        return cls(file_sizes(files).drop("n_lines"), orbits)

    def stored(self) -> Self:
        """Return a materialized copy, so that later reads do not parse the files again."""
        return type(self)(
            materialize(self.sizes, "file-sizes"), materialize(self.orbits, "orbits")
        )


def _with_grid(requests: DataFrame) -> DataFrame:
    """Add ``good_grid``, ``step_us`` and ``n_ticks``. The last two are null for an invalid grid or on int64 overflow.

    Steps and spans of up to 37 digits use exact decimal division; larger ones fall back to floating point.
    """
    step, span = (F.col(name) for name in ("step_seconds", "span_days"))
    span_us = F.greatest(F.round(span * MICROS_PER_DAY), F.lit(0))
    rounded_cols = {"_step": F.round(step * MICROS_PER_SECOND), "_span": span_us}
    decimal_step, decimal_span = (
        f"try_cast({name} AS decimal(37, 0))" for name in rounded_cols
    )
    ratio = f"if(greatest(_span, _step) < 1e37, _span / _step, span_days / step_seconds * {_SECONDS_PER_DAY})"
    fits_int64 = f"coalesce({decimal_span} <= try_multiply({decimal_step}, {_MAX_INT64}BD), {ratio} < {_MAX_INT64}d)"
    n_ticks = f"""CASE WHEN NOT good_grid THEN NULL WHEN _span = 0 THEN 0
        WHEN {fits_int64} THEN coalesce(({decimal_span} - 1) div {decimal_step} + 1, greatest(ceil({ratio}), 1)) END"""
    return (
        requests.withColumns(rounded_cols)
        .withColumn(
            "good_grid", is_finite(step) & is_finite(span) & (F.col("_step") > 0)
        )
        .withColumns(
            {
                "n_ticks": F.expr(n_ticks),
                "step_us": F.expr(f"try_cast({decimal_step} AS bigint)"),
            }
        )
        .drop(*rounded_cols)
    )


def validate_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``status``, the grid columns, ``record_limit``, ``n_records`` and ``n_samples`` to each request.

    The counts cover the accepted records below the limit. A request is ``too_large`` if its tick or sample count
    overflows int64. Each request joins only the chunk containing its last record, which has a running count of the
    accepted records in preceding chunks.
    """
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("chunk_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = catalog.orbits.groupBy("source", "chunk_no").agg(
        F.collect_list("rec_no").alias("accepted")
    )
    chunks = chunks.withColumn(
        "n_before",
        F.coalesce(F.sum(F.size("accepted")).over(preceding_window), F.lit(0)),
    )

    all_regions_valid = F.forall(
        "regions", lambda corners: region_status(corners) == "ok"
    )
    status = (
        F.when(~F.col("good_grid"), "bad_grid")
        .when(F.isnull("record_limit"), "unknown_source")
        .when(~all_regions_valid.eqNullSafe(True), "bad_region")
        .when(F.isnull("n_samples"), "too_large")
        .otherwise("ok")
    )
    return (
        _with_grid(requests)
        .join(catalog.sizes, "source", "left")
        .withColumn(
            "record_limit",
            F.expr("if(max_records < n_records, max_records, n_records)"),
        )
        .withColumn("chunk_no", _chunk_id("record_limit - 1"))
        .join(chunks, ["source", "chunk_no"], "left")
        .withColumn(
            "n_records",
            F.expr(
                "coalesce(n_before + size(filter(accepted, n -> n < record_limit)), 0)"
            ),
        )
        .withColumn("n_samples", F.try_multiply("n_records", "n_ticks"))
        .withColumn("status", status)
        .drop("good_grid", "chunk_no", "accepted", "n_before")
    )


def compute_request_sizes(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each request's status and, for ``ok`` requests, its tick, region, record and sample counts."""
    validated = validate_requests(requests, Catalog.of(files)).withColumn(
        "n_regions", F.size("regions")
    )
    size_cols = "n_ticks", "n_regions", "n_records", "n_samples"
    size_exprs = (f"if(status = 'ok', {name}, NULL) AS {name}" for name in size_cols)
    return validated.selectExpr("request_id", "status", *size_exprs)


def expand_grids(requests: DataFrame) -> DataFrame:
    """Return one row per request and grid tick, with the Julian date. Times after the year 9999 are null."""
    grids = _with_grid(requests).selectExpr(
        "request_id", "start_ts", "step_us AS own_step_us", "n_ticks"
    )
    ticks = explode_ticks(
        spread_spans(with_span(grids, 0, 0, 0, F.col("n_ticks")), ["request_id"])
    )
    ts = f"if(tick < {_N_REPRESENTABLE_TICKS_SQL}, timestamp_micros(unix_micros(start_ts) + tick * coalesce(step_us, 0)), NULL) AS ts"
    return with_julian_date(
        ticks.withColumnRenamed("own_step_us", "step_us").selectExpr(
            "request_id", "tick", ts
        )
    )


def compute_request_samples(
    validated: DataFrame, catalog: Catalog, deep_space: bool
) -> DataFrame:
    """Return all samples of the ``ok`` requests, with ``model``, ``error``, the subpoint and an ``is_hit`` flag.

    Each request's bounding boxes are attached to its orbit rows, so samples are tested without being shuffled. Ticks
    after the year 9999 have no valid timestamp and produce no samples.
    """
    runnable = validated.where("status = 'ok' AND n_samples > 0")
    n_valid_ticks = F.least("n_ticks", F.expr(_N_REPRESENTABLE_TICKS_SQL))
    runnable = with_span(
        runnable,
        F.unix_micros("start_ts"),
        F.coalesce("step_us", F.lit(1)),
        0,
        n_valid_ticks,
    )
    request_chunks = runnable.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), _chunk_id("record_limit - 1")))
    ).select(
        "request_id",
        "source",
        "chunk_no",
        "record_limit",
        *SPAN,
        F.transform("regions", envelope).alias("boxes"),
    )
    spans = (
        skew_join(
            request_chunks,
            catalog.orbits,
            ["source", "chunk_no"],
            by=["request_id"],
            tile_rows=_REQUESTS_PER_TILE,
        )
        .where("rec_no < record_limit")
        .select("request_id", "rec_no", "sat_id", "boxes", *SPAN, *ELEMENT_COLS)
    )
    spans, repartition_fn = partition_in_two_stages(
        materialize(with_model(spans), "request-spans"), ["request_id", "rec_no"]
    )
    in_any_box = F.exists(
        "boxes",
        lambda box: BoundingBox(*(box[name] for name in BBOX_COLS)).holds(
            F.col("lat_deg"), F.col("lon_deg")
        ),
    )
    return with_geodetic(
        propagate_spans(spans, deep_space=deep_space, deal=repartition_fn)
    ).withColumn("is_hit", in_any_box)


def filter_request_hits(samples: DataFrame) -> DataFrame:
    """Filter the output of :func:`compute_request_samples` to the hits."""
    return samples.where("is_hit").select("request_id", "rec_no", "sat_id", *HIT_COLS)


def summarize_request_outcomes(validated: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each request's status and, for ``ok`` requests, counts of samples, failed samples and hits per model.

    ``samples`` only needs to contain the hits and the failures.
    """
    predicates = {
        "n_failed": f"error != {OK}",
        "n_near_hits": "is_hit AND model = 'near_earth'",
        "n_deep_hits": "is_hit AND model = 'deep_space'",
    }
    agg_exprs = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in predicates.items()
    )
    counts = samples.groupBy("request_id").agg(*agg_exprs)
    count_exprs = (
        f"if(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
        for name in ("n_samples", *predicates)
    )
    return validated.join(counts.hint("merge"), "request_id", "left").selectExpr(
        "request_id", "status", *count_exprs
    )


def run_requests(
    requests: DataFrame, files: DataFrame, output_dir: str, deep_space: bool = True
) -> DataFrame:
    """Write the hits of all valid requests to ``output_dir/hits`` and return them.

    Invalid requests are written to ``output_dir/faulty``. Hits are hash-bucketed by request ID, and the number of
    buckets scales with the total sample count. If ``deep_space`` is false, orbits with a period of 225 minutes or more
    are skipped.
    """
    catalog = Catalog.of(files).stored()
    validated = materialize(validate_requests(requests, catalog), "requests")
    validated.where("status != 'ok'").select(*requests.columns, "status").write.parquet(
        f"{output_dir}/faulty"
    )

    searchable = validated.where("status = 'ok' AND size(regions) > 0")
    n_buckets = math.ceil(
        (searchable.agg(F.expr("sum(double(n_samples))")).first()[0] or 1)
        / _SAMPLES_PER_BUCKET
    )
    partition_cols = {
        "n_buckets": F.lit(n_buckets).cast("bigint"),
        "bucket": F.pmod(F.xxhash64("request_id"), n_buckets),
    }
    hits = filter_request_hits(
        compute_request_samples(searchable, catalog, deep_space)
    ).withColumns(partition_cols)
    return store(
        hits.sortWithinPartitions(*partition_cols, "request_id"),
        f"{output_dir}/hits",
        [*partition_cols],
    ).drop(*partition_cols)


def read_request_hits(
    spark: SparkSession, output_dir: str, request_id: int
) -> DataFrame:
    """Read one request's stored hits, pruning the scan to its bucket and the Parquet pages that contain it."""
    hits = spark.read.schema(
        f"{REQUEST_HIT_FIELDS}, n_buckets bigint, bucket bigint"
    ).parquet(f"{output_dir}/hits")
    predicate = f"bucket = pmod(xxhash64({request_id:d}L), n_buckets) AND request_id = {request_id:d}L"
    return hits.where(predicate).drop("n_buckets", "bucket")


def list_boxes(watch_regions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the status and bounding box of every watch region and every requested region."""
    watched = watch_regions.selectExpr(
        "'watch' AS origin", "region_id AS owner_id", "0 AS region_no", "corners"
    )
    requested = requests.selectExpr(
        "'request' AS origin",
        "request_id AS owner_id",
        "posexplode(regions) AS (region_no, corners)",
    )
    return with_box(watched.unionByName(requested)).drop("corners")


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the search requests and compute their workload sizes without running them."""
    return compute_request_sizes(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "catalog_files"),
    )


def request_time_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request's start, step and span into its ticks."""
    return expand_grids(read_table(spark, data_dir, "run_requests"))


def region_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounding boxes for the watch regions and requested regions, and flag invalid ones."""
    return list_boxes(
        read_table(spark, data_dir, "watch_regions"),
        read_table(spark, data_dir, "run_requests"),
    )


def overflight_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all search requests as one batch against the near-Earth records."""
    requests = read_table(spark, data_dir, "run_requests")
    files = read_table(spark, data_dir, "catalog_files")
    return run_requests(
        requests, files, new_scratch_path(spark, "request-batch"), deep_space=False
    )
