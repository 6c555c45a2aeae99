"""Validation and parsing of two-line element sets (TLEs) stored in the ``line1`` and ``line2`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skypass.functions.time import MICROS_PER_DAY

LINE_COLS = ("line1", "line2")
LINE_LENGTH = 68

# In Alpha-5 satellite numbers, the leading letter encodes the ten-thousands, starting at A = 10.
_ALPHA5_LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZ"

# 1-based positions of the required spaces and decimal points in each line.
_SPACE_POSITIONS = {"line1": (9, 33, 44, 53, 62, 64), "line2": (8, 17, 26, 34, 43, 52)}
_DECIMAL_POINT_POSITIONS = {"line1": (24, 35), "line2": (12, 21, 38, 47)}


def _padded_digits_pattern(width: int) -> str:
    """Build a regex for digits left-padded with spaces to exactly ``width`` characters."""
    return rf"(?: |\d(?! )){{{width - 1}}}\d"


_SAT_ID_PATTERN = rf"(?:{_padded_digits_pattern(5)}|[{_ALPHA5_LETTERS}]\d{{4}})"
_ANGLE_PATTERN = rf"{_padded_digits_pattern(3)}\.\d{{4}}"
_EXPONENTIAL_PATTERN = r"[ +-]\d{5}[+-]\d"
_MEAN_MOTION_PATTERN = "|".join(
    rf"{_padded_digits_pattern(int_width)}\.\d{{{10 - int_width}}}"
    for int_width in range(1, 10)
)
_LINE_PATTERNS = {
    "line1": rf"(?s)^1 {_SAT_ID_PATTERN}. .{{9}}\d\d{_padded_digits_pattern(3)}\.\d{{8}} [ +-]\.\d{{8}} {_EXPONENTIAL_PATTERN} {_EXPONENTIAL_PATTERN} \d {_padded_digits_pattern(4)}",
    "line2": rf"^2 {_SAT_ID_PATTERN} {_ANGLE_PATTERN} {_ANGLE_PATTERN} \d{{7}} {_ANGLE_PATTERN} {_ANGLE_PATTERN} (?:{_MEAN_MOTION_PATTERN}){_padded_digits_pattern(5)}",
}


def _substring_sql(line: str, start: int, end: int) -> str:
    return f"substring({line}, {start}, {end - start + 1})"


def _parse_number_sql(
    line: str, start: int, end: int, data_type: str = "double"
) -> str:
    return f"try_cast({_substring_sql(line, start, end)} AS {data_type})"


def _parse_exponential_sql(start: int) -> str:
    """Build SQL to parse a line 1 field that encodes 0.MMMMM x 10^E as a sign, MMMMM and a signed E."""
    sign, mantissa, exponent = (
        _substring_sql("line1", start + low, start + high)
        for low, high in ((0, 0), (1, 5), (6, 7))
    )
    return f"try_cast(concat({sign}, '0.', {mantissa}, 'e', {exponent}) AS double)"


def _parse_epoch_sql() -> str:
    """Build SQL to parse the epoch, mapping two-digit years to 1957-2056.

    The day fraction has a resolution of 864 microseconds, so the conversion is exact.
    """
    year = f"1957 + pmod({_parse_number_sql('line1', 19, 20, 'int')} - 57, 100)"
    day = f"unix_date(make_date({year}, 1, 1)) + {_parse_number_sql('line1', 21, 23, 'bigint')} - 1"
    return f"timestamp_micros(({day}) * {MICROS_PER_DAY} + {_parse_number_sql('line1', 25, 32, 'bigint')} * 864)"


_ALPHA5_ID_SQL = f"(instr('{_ALPHA5_LETTERS}', {_substring_sql('line1', 3, 3)}) + 9) * 10000 + {_parse_number_sql('line1', 4, 7, 'int')}"

_FIELD_EXPRS = {
    "sat_id": f"coalesce({_parse_number_sql('line1', 3, 7, 'int')}, {_ALPHA5_ID_SQL})",
    "classification": _substring_sql("line1", 8, 8),
    "intl_designator": f"trim({_substring_sql('line1', 10, 17)})",
    "epoch": _parse_epoch_sql(),
    "ndot": _parse_number_sql("line1", 34, 43),
    "nddot": _parse_exponential_sql(45),
    "bstar": _parse_exponential_sql(54),
    "ephemeris_type": _parse_number_sql("line1", 63, 63, "int"),
    "element_set_no": _parse_number_sql("line1", 65, 68, "int"),
    "inclination_deg": _parse_number_sql("line2", 9, 16),
    "raan_deg": _parse_number_sql("line2", 18, 25),
    "eccentricity": f"{_parse_number_sql('line2', 27, 33, 'int')} / 1e7",
    "arg_perigee_deg": _parse_number_sql("line2", 35, 42),
    "mean_anomaly_deg": _parse_number_sql("line2", 44, 51),
    "mean_motion_rev_day": _parse_number_sql("line2", 53, 63),
    "rev_no": _parse_number_sql("line2", 64, 68, "int"),
}
FIELD_NAMES = tuple(_FIELD_EXPRS)


def field_sql(name: str) -> str:
    """Build SQL to parse one field. The result is only meaningful for well-formed TLEs, but malformed ones never raise."""
    return f"{_FIELD_EXPRS[name]} AS {name}"


def field(name: str) -> Column:
    """Return :func:`field_sql` as a column."""
    return F.expr(field_sql(name))


def _has_valid_layout(line: str) -> Column:
    separators = dict.fromkeys(_SPACE_POSITIONS[line], " ") | dict.fromkeys(
        _DECIMAL_POINT_POSITIONS[line], r"\."
    )
    return F.col(line).rlike(
        "(?s)^"
        + "".join(
            separators.get(position, ".") for position in range(1, max(separators) + 1)
        )
    )


def is_well_formed_sql(line1_col: str = "line1", line2_col: str = "line2") -> str:
    """Build a SQL predicate for a well-formed TLE, using one regex match per line. Null if a line is missing."""
    matches = (
        f"{name} RLIKE r'{_LINE_PATTERNS[line]}'"
        for name, line in zip((line1_col, line2_col), LINE_COLS, strict=True)
    )
    return " AND ".join(
        [
            f"{_substring_sql(line1_col, 3, 7)} = {_substring_sql(line2_col, 3, 7)}",
            *matches,
        ]
    )


def is_well_formed(line1_col: str = "line1", line2_col: str = "line2") -> Column:
    """Return :func:`is_well_formed_sql` as a column."""
    return F.expr(is_well_formed_sql(line1_col, line2_col))


def reject_reason() -> Column:
    """Return the TLE's first validation error, or null if it is well formed. Bad checksums never cause rejection."""
    return (
        F.when(is_well_formed(), None)
        .when(F.expr("line1 IS NULL OR line2 IS NULL"), "missing_line")
        .when(
            F.expr(
                f"least(length(rtrim(line1)), length(rtrim(line2))) < {LINE_LENGTH}"
            ),
            "too_short",
        )
        .when(
            F.expr("NOT (startswith(line1, '1 ') AND startswith(line2, '2 '))"),
            "bad_line_number",
        )
        .when(~(_has_valid_layout("line1") & _has_valid_layout("line2")), "bad_layout")
        .when(
            F.expr(
                f"{_substring_sql('line1', 3, 7)} != {_substring_sql('line2', 3, 7)}"
            ),
            "id_mismatch",
        )
        .otherwise("bad_number")
    )


def _checksum_sql(line: str) -> str:
    """Build SQL for the expected checksum at position 69: the sum of the digits, plus 1 per minus sign, modulo 10.

    Occurrences of a character are counted as the difference in length after removing it.
    """
    text = _substring_sql(line, 1, LINE_LENGTH)
    weights = {str(digit): digit for digit in range(1, 10)} | {"-": 1}
    length_terms = " - ".join(
        f"{weight} * octet_length(replace({text}, '{char}'))"
        for char, weight in weights.items()
    )
    return f"string(({sum(weights.values())} * octet_length({text}) - {length_terms}) % 10)"


BOTH_CHECKSUMS_OK_SQL = " AND ".join(
    f"substring({line}, {LINE_LENGTH + 1}, 1) = {_checksum_sql(line)}"
    for line in LINE_COLS
)


def with_right_checksum(line: str) -> Column:
    """Return the line's 68 data characters followed by their recomputed checksum."""
    return F.expr(
        f"concat({_substring_sql(line, 1, LINE_LENGTH)}, {_checksum_sql(line)})"
    )
