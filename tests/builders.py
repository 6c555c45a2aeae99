"""Builders for small test inputs. All satellites, operators and measurements here are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skypass.columns import ELEMENT_COLS
from skypass.functions.time import to_micros
from skypass.operators.records import records_to_orbits, records_from_pairs
from skypass.plans.standard import START
from skypass.sources.tables import SCHEMAS
from tests.compare import run_sql


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def with_checksum(line):
    return line + str(sum(int(c) if c in "0123456789" else c == "-" for c in line) % 10)


def element_lines(
    sat_id=1,
    epoch=START,
    inclination=51.6,
    raan=10,
    eccentricity=0.001,
    perigee=30,
    anomaly=40,
    motion=15,
    bstar=0,
):
    """Build a well-formed pair of TLE lines."""
    day_of_year = (epoch - datetime(epoch.year, 1, 1, tzinfo=UTC)) / timedelta(
        days=1
    ) + 1
    mantissa, exponent = f"{bstar: .4e}".replace(".", "").split("e")
    drag = f"{mantissa}{int(exponent) + 1:+d}"
    plane = f"{inclination:8.4f} {raan % 360:8.4f}"
    angles = f"{plane} {round(eccentricity * 1e7):07d} {perigee % 360:8.4f} {anomaly % 360:8.4f}"
    return (
        with_checksum(
            f"1 {sat_id:0>5}U 98067A   {epoch.year % 100:02d}{day_of_year:012.8f}  .00000100  00000-0 {drag} 0  999"
        ),
        with_checksum(f"2 {sat_id:0>5} {angles} {motion:11.8f}  123"),
    )


def overwrite_at(line, position, text):
    """Return ``line`` overwritten with ``text``, starting at the 1-based ``position``."""
    return line[: position - 1] + text + line[position - 1 + len(text) :]


def catalog_text(pairs, newline="\n"):
    return "".join(line + newline for pair in pairs for line in pair)


def corners(min_lat, max_lat, min_lon, max_lon):
    return [
        (min_lat, max_lon),
        (max_lat, min_lon),
        (min_lat, min_lon),
        (max_lat, max_lon),
    ]


def make_record_orbits(spark, pairs):
    return records_to_orbits(records_from_pairs(spark, pairs))


def make_object_orbits(spark, pairs):
    """Build an orbits DataFrame whose ``object_id`` is each TLE pair's position in the list."""
    return make_record_orbits(spark, pairs).selectExpr(
        "rec_no AS object_id", *ELEMENT_COLS
    )


def element_set(
    set_id, object_id, lines, received_at=START - timedelta(hours=1), provider="north"
):
    return set_id, object_id, provider, received_at, *lines


def position_fix(fix_id, object_id, ts, position, delay_s=60, frame="ecef"):
    return (
        fix_id,
        object_id,
        ts,
        (ts or START) + timedelta(seconds=delay_s),
        frame,
        *position,
        None,
        None,
        None,
    )


def reference_states(pairs, timestamps):
    """Run the near-Earth model in DuckDB for each TLE pair (index ``n``) and timestamp, omitting failed samples."""
    lines = pa.table(
        {
            "n": range(len(pairs)),
            "line1": [p[0] for p in pairs],
            "line2": [p[1] for p in pairs],
        }
    )
    times = pa.table({"us": [to_micros(ts) for ts in timestamps]})
    statement = """WITH $decoded, samples AS (SELECT n, $elements, us FROM orbits, times), $states, $located
        SELECT * FROM located ORDER BY n, us"""
    states = run_sql(None, statement, pairs=lines, times=times).to_pandas()
    return states.assign(ts=states.ts.dt.tz_localize(UTC))


def arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_table_df(spark, name, rows):
    """Build a DataFrame from tuples, using the schema of the named standard table."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **rows):
    """Write all standard tables to a directory and return its path. Tables are empty unless rows are given."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_texts(folder: Path, texts):
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def inject_commit_failure(monkeypatch, table, after_commits):
    """Patch the table to fail between staging and committing, after ``after_commits`` successful commits."""
    original_commit = table.commit
    remaining_commits = iter(range(after_commits))

    def failing_commit(*args, **kwargs):
        if next(remaining_commits, None) is None:
            raise InterruptedError
        original_commit(*args, **kwargs)

    monkeypatch.setattr(table, "commit", failing_commit)
