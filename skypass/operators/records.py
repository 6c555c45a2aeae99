"""Parse TLE catalogue text into a typed table of orbits.

Lines 2k and 2k + 1 of a file form record k. Records are keyed by ``source`` and ``rec_no``, never by satellite
number, which can be reused. Records are not deduplicated.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, RECORD_COLS, RECORD_KEY_COLS
from skypass.functions import tle
from skypass.operators.equations import solve

_ADJACENT_LINE_EXPRS = {
    "before": "slice(array_prepend(lines, NULL), 1, size(lines))",
    "after": "slice(lines, 2, size(lines))",
}


class MalformedRecordError(ValueError):
    """Raised in strict mode when a record cannot be parsed."""


def split_lines(content: Column | str) -> Column:
    """Split text into an array of lines on LF or CRLF, dropping trailing blank lines."""
    text = F.replace(content, F.lit("\r\n"), F.lit("\n"))
    trimmed = F.rtrim(text, F.lit(" \n"))
    n_newlines = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit("\n"))
    )
    return F.slice(F.split(text, "\n"), 1, n_newlines + (trimmed != "").cast("int"))


def _explode_numbered_lines(files: DataFrame, **array_exprs: str) -> DataFrame:
    """Explode files into one row per line, with ``line_no`` and one column per array expression over ``lines``."""
    lines = files.select("source", split_lines("content").alias("lines"))
    zipped = lines.selectExpr(
        "source",
        f"posexplode(arrays_zip({', '.join(array_exprs.values())})) AS (line_no, views)",
    )
    renamed = F.col("views").cast(
        f"struct<{', '.join(f'{name}: string' for name in array_exprs)}>"
    )
    return zipped.select(
        "source",
        F.col("line_no").cast("long"),
        *(renamed[name].alias(name) for name in array_exprs),
    )


def explode_file_lines(files: DataFrame, *adjacent_cols: str) -> DataFrame:
    """Explode a table of ``source`` and ``content`` into numbered lines.

    ``adjacent_cols`` may include ``before`` and ``after`` to add the previous and next line.
    """
    return _explode_numbered_lines(
        files,
        line="lines",
        **{name: _ADJACENT_LINE_EXPRS[name] for name in adjacent_cols},
    )


def pair_with_next(lines: DataFrame) -> DataFrame:
    """Pair numbered lines into records using the ``after`` column. An unpaired last line gets a null ``line2``."""
    first_lines = lines.where("line_no % 2 = 0")
    return first_lines.selectExpr(
        "source", "line_no div 2 AS rec_no", "line AS line1", "after AS line2"
    )


def extract_file_records(files: DataFrame) -> DataFrame:
    """Extract records from a table of ``source`` and ``content`` without a shuffle."""
    return pair_with_next(explode_file_lines(files, "after"))


def file_sizes(files: DataFrame) -> DataFrame:
    """Return ``n_lines`` and ``n_records`` for every file, including empty files."""
    line_counts = files.select(
        "source", F.size(split_lines("content")).cast("long").alias("n_lines")
    )
    return line_counts.withColumn("n_records", F.expr("(n_lines + 1) div 2"))


def records_from_pairs(
    spark: SparkSession,
    pairs: Sequence[tuple[str | None, str | None]],
    source: str = "memory",
) -> DataFrame:
    """Create a DataFrame of records from an in-memory list of line pairs."""
    schema = pa.schema(
        {
            "source": pa.string(),
            "rec_no": pa.int64(),
            "line1": pa.string(),
            "line2": pa.string(),
        }
    )
    rows = [
        dict(zip(schema.names, (source, rec_no, *pair), strict=True))
        for rec_no, pair in enumerate(pairs)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def limit_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records by source and record number, including malformed ones."""
    return records.orderBy(*RECORD_KEY_COLS).limit(limit)


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``checksum_ok``, which is null for rejected records."""
    labelled = records.withColumn("reject_reason", tle.reject_reason())
    result_exprs = {"checksum_ok": "if(reject_reason IS NULL, both_ok = 1, NULL)"}
    return solve(
        labelled, {"both_ok": f"int({tle.BOTH_CHECKSUMS_OK_SQL})"}, results=result_exprs
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their ``reject_reason``."""
    return records.withColumn("reject_reason", tle.reject_reason()).where(
        "reject_reason IS NOT NULL"
    )


def require_well_formed(records: DataFrame) -> None:
    """Raise :class:`MalformedRecordError` for the first rejected record, if there is one."""
    rejected = get_rejected_records(records).orderBy(*RECORD_KEY_COLS).first()
    if rejected is not None:
        raise MalformedRecordError(
            f"record {rejected.rec_no} of {rejected.source} is malformed: {rejected.reject_reason}"
        )


def decode_records(
    records: DataFrame, fields: Sequence[str] = tle.FIELD_NAMES
) -> DataFrame:
    """Filter to well-formed records and parse each of ``fields`` into a typed column."""
    return records.where(tle.is_well_formed()).select("*", *map(tle.field, fields))


def records_to_orbits(records: DataFrame) -> DataFrame:
    """Build the orbit table from the well-formed records."""
    return decode_records(records, ["sat_id", *ELEMENT_COLS]).select(
        *RECORD_COLS, *ELEMENT_COLS
    )
