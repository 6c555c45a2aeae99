"""Reference implementations of the jobs in plain DuckDB SQL over the standard tables.

The queries are deliberately brute force and share no code with the jobs, so tests can compare the two independently.
A ``$name`` placeholder in a statement expands to the contents of ``shared/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expand_template(template: str) -> str:
    """Recursively replace ``$name`` placeholders with the shared SQL fragments."""
    return re.sub(
        r"\$(\w+)",
        lambda match: expand_template(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text().strip()
        ),
        template,
    )


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load and expand the SQL statements in a directory, keyed by file stem."""
    return {
        file.stem: expand_template(file.read_text())
        for file in sorted(sql_dir.glob("*.sql"))
    }
