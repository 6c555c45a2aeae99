"""Builders for small test corpora. All texts are synthetic."""

import random
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skypass.llm.corpus import SCHEMAS
from skypass.llm.sql import load_corpus_statements
from tests.compare import assert_same_rows, run_sql

_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ri"),
    "bb": ("dök", "für", "gän", "heß", "bru", "zwo"),
}

# Column names that the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_decision",
        "_DECISION_",
        "_tile",
        "row",
        "count",
        "n_rows",
        "fingerprint",
        "component_id",
        "root",
        "digest",
    ),
    *(
        "position",
        "lines",
        "n_lines",
        "keep_runs",
        "removed",
        "start",
        "end",
        "rank",
        "license",
        "words",
        "kept",
    ),
    *(
        "perplexity",
        "lane",
        "n_shards",
        "spans",
        "kind",
        "size",
        "weight",
        "copies",
        "target",
        "n_words",
        "piece_ids",
    ),
    *(
        "runs",
        "collapsed",
        "node",
        "depth",
        "last_turn",
        "n_bytes",
        "ids",
        "n_tokens",
        "length",
        "offset",
        "taken",
    ),
)


class TextGenerator:
    """Generate text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, seed=0, lang="aa"):
        self.random = random.Random(seed)
        self._words = [
            "".join(parts)
            for n in (1, 2, 3, 4)
            for parts in product(_SYLLABLES[lang], repeat=n)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self._words) + 1))
        )

    def words(self, n):
        return self.random.choices(self._words, cum_weights=self._weights, k=n)

    def sentence(self, n_words=10):
        return " ".join(self.words(n_words)).capitalize() + "."

    def prose(self, n_sentences, separator=" "):
        return separator.join(self.sentence() for _ in range(n_sentences))


def corpus_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def document_rows(texts, lang="aa", source="web"):
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def make_corpus_df(spark, rows, table_name="documents"):
    return spark.createDataFrame(corpus_table(table_name, rows))


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return make_corpus_df(spark, document_rows(texts))


def with_ignored_rows(docs):
    """Add duplicate rows, null-ID rows and conflicting columns, none of which should affect an operator's result."""
    noisy_docs = docs.union(docs).union(
        docs.withColumn(docs.columns[0], F.lit(None).cast("bigint"))
    )
    return noisy_docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(df, *columns):
    """Map each ``doc_id``, which must be unique, to a tuple of the given columns (a scalar for a single column)."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def write_corpus(corpus_dir: Path, **rows_by_table):
    for table_name in SCHEMAS:
        pq.write_table(
            corpus_table(table_name, rows_by_table.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


def assert_matches_sql(df, corpus_dir, query_name):
    tables = {
        table: pq.read_table(f"{corpus_dir}/{table}.parquet") for table in SCHEMAS
    }
    expected = run_sql(None, load_corpus_statements()[query_name], **tables)
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)
