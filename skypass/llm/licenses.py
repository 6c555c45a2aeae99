"""Detect licences using the Dice coefficient between the word bigrams of a text span and those of a template.

Each task holds a copy of the templates and scans its texts in one pass (:mod:`skypass.llm.license_runs`), so matching
needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import map_texts, deduplicate_by_key
from skypass.llm.license_runs import SentenceRunMatcher
from skypass.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

_MATCHES_SCHEMA = (
    "matches array<struct<first_line int, last_line int, license string, dice double>>"
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each document's best ``license`` and its ``dice`` score, plus all its ``licenses`` and ``matches``.

    Each match has a zero-based ``first_line`` and ``last_line`` and the licence of its best template, with ties broken
    by licence name. Among equally scored matches, the earliest in the document is the best. Documents with no match,
    including those with null or empty text, get nulls and empty arrays. Texts are never truncated. Rows with a null id
    are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input gives an empty result.
    """
    matcher = SentenceRunMatcher(templates, min_dice)
    matches_df = map_texts(
        deduplicate_by_key(docs_df),
        lambda text: (matcher(text.decode(errors="replace")),),
        _MATCHES_SCHEMA,
    )
    best_match = F.expr(
        "array_min(transform(matches, m -> struct(-m.dice AS loss, m))).m"
    )
    return matches_df.withColumn("best", best_match).selectExpr(
        "doc_id",
        "best.license",
        "best.dice",
        "sort_array(array_distinct(matches.license)) AS licenses",
        "matches",
    )
