"""Efficient evaluation of long arithmetic expression chains as Spark SQL projections.

A block of equations maps names to SQL expressions, each of which may reference input columns and earlier names. The
named values become *working columns*, which are prefixed to avoid collisions with the caller's columns.

Plain ``select`` calls would give the same results, but would be slow for three reasons:

* Whole-stage codegen would put the chain into one method too large for the JIT compiler, a tenfold slowdown. Codegen
  starts a new method at an operator that references all of its input, so each block ends in a *barrier*: a generator
  that references every column in a branch that is never taken, so it yields one null per row and allocates nothing.
* Catalyst would push a downstream filter through the chain by inlining every alias, which grows exponentially with
  chain depth. Results are therefore read through the last barrier. Pushdown of filters on other columns still works,
  and partitioning is preserved.
* Null checks would outnumber the arithmetic operations, so a value that cannot be computed is NaN instead of null.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

Equations = Mapping[str, str]

NAN = "double('NaN')"

_WORKING_PREFIX = "_eq_"
_BARRIER_COLUMN = _WORKING_PREFIX + "gate"
_IDENTIFIER_PATTERN = re.compile(r"\b[a-z]\w*\b(?!\()")


def working(name: str) -> str:
    """Return the working column name for a named value."""
    return _WORKING_PREFIX + name


def get_referenced_names(*blocks: Equations) -> set[str]:
    """Return every name referenced on the right-hand side of an equation."""
    return {
        name
        for block in blocks
        for expression in block.values()
        for name in _IDENTIFIER_PATTERN.findall(expression)
    }


def _working_names(df: DataFrame) -> list[str]:
    return [
        column.removeprefix(_WORKING_PREFIX)
        for column in df.columns
        if column.startswith(_WORKING_PREFIX)
    ]


def _resolve_names(
    expression: str, names: Collection[str], template: str = "{}"
) -> str:
    return _IDENTIFIER_PATTERN.sub(
        lambda match: (
            template.format(working(match[0])) if match[0] in names else match[0]
        ),
        expression,
    )


def _resolve_with_barrier(expression: str, df: DataFrame) -> str:
    return _resolve_names(
        expression, _working_names(df), f"coalesce({_BARRIER_COLUMN}, {{}})"
    )


def _build_barrier(
    passthrough_fields: Sequence[StructField], computed_cols: Sequence[str]
) -> str:
    hashable_exprs = [
        f"`{f.name}`" if isinstance(f.dataType, AtomicType) else f"string(`{f.name}`)"
        for f in passthrough_fields
    ]
    return f"explode_outer(if(abs({computed_cols[0]}) < 0, array(hash({', '.join([*hashable_exprs, *computed_cols])})), NULL))"


def add_working_columns(df: DataFrame, block: Equations) -> DataFrame:
    """Add working columns of any type, for a block short enough not to need a barrier."""
    names = {*_working_names(df), *block}
    return df.selectExpr(
        "*",
        *(
            f"{_resolve_names(value, names)} AS {working(name)}"
            for name, value in block.items()
        ),
    )


def assign(df: DataFrame, results: Equations) -> DataFrame:
    """Add or replace regular columns using expressions over the working columns, which are retained."""
    names = _working_names(df)
    passthrough_cols = (f"`{column}`" for column in df.columns if column not in results)
    return df.selectExpr(
        *passthrough_cols,
        *(
            f"{_resolve_names(value, names)} AS {name}"
            for name, value in results.items()
        ),
    )


def drop_working_columns(df: DataFrame) -> DataFrame:
    """Drop all working columns."""
    return df.drop(*map(working, _working_names(df)))


def evaluate_blocks(
    df: DataFrame, *blocks: Equations, keep: Collection[str]
) -> DataFrame:
    """Evaluate numeric blocks in order and retain only the working columns named in ``keep``, as doubles."""
    for position, block in enumerate(blocks, start=1):
        required_cols = {
            working(name) for name in {*keep, *get_referenced_names(*blocks[position:])}
        }
        computed_cols = [name for name in map(working, block) if name in required_cols]
        unused_cols = [
            name
            for name in map(working, [*_working_names(df), *block])
            if name not in required_cols
        ]
        barrier = _build_barrier(
            [field for field in df.schema if field.name not in unused_cols],
            computed_cols,
        )
        non_null_block = {
            name: (
                f"coalesce({value}, {NAN})"
                if working(name) in required_cols or "try_divide" in value
                else value
            )
            for name, value in block.items()
        }
        projection = f"* EXCEPT ({', '.join(unused_cols)})" if unused_cols else "*"
        df = add_working_columns(df, non_null_block).selectExpr(
            projection, f"{barrier} AS {_BARRIER_COLUMN}"
        )
    return df


def restore_working_columns(stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from a stored result of :func:`evaluate_blocks`.

    Writing to a table makes the working columns nullable, so they are coalesced to be non-nullable again.
    """
    selected_cols = (column for column in columns if column != _BARRIER_COLUMN)
    return stored_df.selectExpr(
        *(
            (
                f"coalesce({c}, {NAN}) AS {c}"
                if c.startswith(_WORKING_PREFIX)
                else f"`{c}`"
            )
            for c in selected_cols
        )
    )


def filter_on_working_columns(df: DataFrame, condition: str) -> DataFrame:
    """Filter the result of :func:`evaluate_blocks` on its working columns."""
    return df.where(_resolve_with_barrier(condition, df))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on any computed columns while preventing predicate pushdown, which would inline their expressions."""
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def solve(df: DataFrame, *blocks: Equations, results: Equations) -> DataFrame:
    """Evaluate the blocks, add or replace the ``results`` as regular columns and drop all working columns."""
    df = evaluate_blocks(df, *blocks, keep=get_referenced_names(results))
    passthrough_cols = [
        f"`{column}`"
        for column in df.columns
        if not column.startswith(_WORKING_PREFIX) and column not in results
    ]
    return df.selectExpr(
        *passthrough_cols,
        *(
            f"{_resolve_with_barrier(value, df)} AS {name}"
            for name, value in results.items()
        ),
    )
