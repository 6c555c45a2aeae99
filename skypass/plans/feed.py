"""Jobs that validate the element set feed and maintain a current catalogue from it."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skypass.functions import tle
from skypass.functions.scalars import normalize_label
from skypass.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    instant,
    micros_between,
    utc_day,
)
from skypass.operators.records import MalformedRecordError, validate_records
from skypass.operators.versions import (
    get_current_versions,
    get_versions_as_of,
    get_latest_sets,
    decode_object_sets,
    version_sort_struct,
)
from skypass.plans import standard
from skypass.sources.daily import append_new_rows, read_daily_table
from skypass.sources.latest import LatestRowsTable
from skypass.sources.scratch import new_scratch_path, temporary_tables
from skypass.sources.tables import SCHEMAS, read_table
from skypass.sources.text import read_records
from skypass.sources.versioned import VersionedTable, new_write_id

_RECORDS_PER_EXPORT_FILE = 100_000


class CatalogStore:
    """A persistent table of each object's latest element set, with a separate quarantine table for invalid sets.

    A merge writes only the changed objects, as a batch of :class:`skypass.sources.latest.LatestRowsTable`. Over n
    merges, an unchanged object is therefore rewritten at most log2(n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = ("sat_id", "line1", "line2"),
    ):
        """``columns`` are stored in addition to ``object_id``, ``epoch``, ``received_at`` and ``set_id``."""
        self.spark = spark
        self.columns = columns
        self._current = LatestRowsTable(f"{path}/current", "object_id")
        self._quarantine = f"{path}/quarantine"

    def read(self) -> DataFrame:
        """Return the current catalogue, with one row per object."""
        return self._current.read(self.spark)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated element sets rejected by merges, with their ``reason`` and arrival ``day``."""
        return read_daily_table(
            self.spark,
            self._quarantine,
            StructType.fromDDL(f"{SCHEMAS['element_sets']}, reason string"),
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that a retention job can delete once all earlier readers have finished."""
        return self._current.superseded_folders(self.spark)

    def _news(self, incoming: DataFrame, batch_no: int) -> DataFrame:
        """Return the incoming sets that are new or newer than the stored ones, reading only the stored key and ordering columns."""
        existing = self._current.before(batch_no, like=incoming).join(
            incoming, "object_id", "left_semi"
        )
        stored_versions = existing.groupBy("object_id").agg(
            F.max(version_sort_struct()).alias("stored")
        )
        is_newer = F.isnull("stored") | (version_sort_struct() > F.col("stored"))
        return (
            incoming.join(stored_versions, "object_id", "left")
            .where(is_newer)
            .drop("stored")
        )

    def merge(self, element_sets: DataFrame) -> None:
        """Upsert a batch of the feed, keeping the latest set per object. The merge is idempotent and order-independent.

        Replaying a batch writes nothing. An interrupted merge leaves the table unchanged and is safe to retry.
        """
        reject_reason = F.coalesce(
            tle.reject_reason(), F.when(F.col("object_id").isNull(), "no_object")
        )
        rejected = element_sets.withColumn("reason", reject_reason).where(
            "reason IS NOT NULL"
        )
        append_new_rows(rejected, self._quarantine, "set_id", utc_day("received_at"))

        batch_no = self._current.n_batches(self.spark)
        with temporary_tables(self.spark) as materialize_temp:
            updates = get_latest_sets(decode_object_sets(element_sets), self.columns)
            if batch_no:
                updates = materialize_temp(
                    self._news(materialize_temp(updates, "offered-sets"), batch_no),
                    "newer-sets",
                )
            if not (batch_no and updates.isEmpty()):
                self._current.add(updates, batch_no)


def export_catalog(element_sets: DataFrame, path: str) -> DataFrame:
    """Export each object's current element set as TLE text with corrected checksums, and return the records read back.

    Each export is written to a new directory under ``path`` and supersedes earlier ones only after it has been read back
    and validated. A search of ``path`` reads only that directory; other programs can locate it with
    :func:`get_latest_export_path`.
    """
    spark = element_sets.sparkSession
    tle_text = F.concat_ws("\n", *map(tle.with_right_checksum, tle.LINE_COLS))
    export_df = get_current_versions(element_sets, tle.LINE_COLS).select(
        tle_text.alias("value")
    )
    write_id = new_write_id()
    export_path = f"{path}/write={write_id}"
    export_df.write.option("maxRecordsPerFile", _RECORDS_PER_EXPORT_FILE).text(
        export_path
    )

    records = validate_records(read_records(spark, export_path))
    if not records.where("checksum_ok IS NOT TRUE").isEmpty():
        raise MalformedRecordError(f"the export in {path} did not read back as written")
    VersionedTable(spark, path).commit(write_id, export_df.schema)
    return records.select(tle.field("sat_id"), "line1", "line2")


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of text files written by the last successful :func:`export_catalog`."""
    (export_path,) = VersionedTable(spark, path).folders()
    return export_path


def compare_catalogs(
    element_sets: DataFrame,
    old_as_of: datetime,
    new_as_of: datetime,
    max_age: timedelta,
) -> DataFrame:
    """Return the objects that differ between two catalogue snapshots, both computed in a single pass over the feed.

    A snapshot holds each object's latest version known at its as-of time, unless that version is older than ``max_age``.
    """

    def latest_version_as_of(as_of: datetime) -> Column:
        is_eligible = (F.col("received_at") < instant(as_of)) & (
            F.col("epoch") >= instant(as_of - max_age)
        )
        return F.max(F.when(is_eligible, version_sort_struct()))

    change_type = F.expr(
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped'
            WHEN old.epoch != new.epoch THEN 'updated' ELSE 'reissued' END AS change"""
    )
    version_cols = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("set_id", "epoch")
        for side in ("old", "new")
    )
    return (
        decode_object_sets(
            element_sets.where(
                F.col("received_at") < instant(max(old_as_of, new_as_of))
            )
        )
        .groupBy("object_id")
        .agg(
            latest_version_as_of(old_as_of).alias("old"),
            latest_version_as_of(new_as_of).alias("new"),
        )
        .where("old.set_id IS DISTINCT FROM new.set_id")
        .select("object_id", change_type, *version_cols)
    )


def summarize_feed_quality(
    element_sets: DataFrame, late_after_hours: float
) -> DataFrame:
    """Count received rows, distinct element sets, and malformed or late sets per provider and arrival day."""
    delivery_counts = element_sets.groupBy(
        "set_id", "provider", "received_at", "line1", "line2"
    ).count()
    delay_hours = F.when(
        F.col("reject_reason").isNull(),
        micros_between(tle.field("epoch"), "received_at") / MICROS_PER_HOUR,
    )
    return (
        validate_records(delivery_counts)
        .withColumn("delay_hours", delay_hours)
        .groupBy(
            normalize_label("provider").alias("provider"),
            utc_day("received_at").alias("day"),
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_sets"),
            F.count("reject_reason").alias("n_rejected"),
            F.count_if(~F.col("checksum_ok")).alias("n_bad_checksum"),
            F.count_if(F.col("delay_hours") > late_after_hours).alias("n_late"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def find_missing_or_stale_objects(
    objects: DataFrame, element_sets: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return registered objects whose version at ``as_of`` is ``missing`` or ``stale`` (older than ``max_age``)."""
    return (
        objects.join(
            get_versions_as_of(element_sets, as_of, columns=()), "object_id", "left"
        )
        .where(F.col("epoch").isNull() | (F.col("epoch") < instant(as_of - max_age)))
        .select(
            "object_id",
            "object_name",
            F.expr("if(epoch IS NULL, 'missing', 'stale') AS status"),
            "set_id",
            "epoch",
            (micros_between("epoch", instant(as_of)) / MICROS_PER_DAY).alias(
                "age_days"
            ),
        )
    )


def element_set_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every element set in the feed with its reject reason and checksum status."""
    element_sets = read_table(spark, data_dir, "element_sets").select(
        "set_id", "object_id", *tle.LINE_COLS
    )
    return validate_records(element_sets).drop(*tle.LINE_COLS).distinct()


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current element sets as text files that the search can read."""
    return export_catalog(
        read_table(spark, data_dir, "element_sets"), new_scratch_path(spark, "export")
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that were added, dropped, updated or reissued between two daily catalogue snapshots."""
    element_sets = read_table(spark, data_dir, "element_sets")
    return compare_catalogs(
        element_sets, standard.START, standard.NEXT_DAY, max_age=timedelta(days=7)
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each provider's daily feed was duplicated, malformed or more than a day late."""
    return summarize_feed_quality(
        read_table(spark, data_dir, "element_sets"), late_after_hours=24
    )


def stale_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered objects whose orbit is missing or more than three days old at the start of the run."""
    objects = read_table(spark, data_dir, "space_objects")
    element_sets = read_table(spark, data_dir, "element_sets")
    return find_missing_or_stale_objects(
        objects, element_sets, standard.START, max_age=timedelta(days=3)
    )
