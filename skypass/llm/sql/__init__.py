"""Brute-force DuckDB SQL reference implementations of some corpus queries, used as test oracles.

A statement named after a query returns all of that query's columns. The others cover only the part of a result that
does not depend on training or random sampling.
"""

from pathlib import Path

from skypass.plans.sql import load_statements


def load_corpus_statements() -> dict[str, str]:
    """Load the SQL statements in this directory, keyed by name."""
    return load_statements(Path(__file__).parent)
