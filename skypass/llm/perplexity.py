"""Quality classifier that drops documents with outlying perplexity under a language model trained on trusted text.

The threshold is a Tukey fence above each language's upper quartile of log-perplexity (Tukey, 1977). Using a quantile
directly as the threshold would discard a fixed fraction of any corpus, however clean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import deduplicate_by_key, select_documents, exclude_documents
from skypass.llm.kneser_ney import LanguageModel
from skypass.llm.ngram_scoring import score_texts
from skypass.operators.joins import lookup_join
from skypass.operators.quantiles import exact_percentiles
from skypass.sources.scratch import materialize

_QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}

# Minimum interquartile range, in nats. The quartiles coincide when most documents are duplicates of one.
_MIN_SPREAD = 0.5


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with ``quality`` 1 and not labelled ``toxic``."""
    return select_documents(
        deduplicate_by_key(docs),
        labels.where("quality = 1 AND toxic IS DISTINCT FROM 1"),
    )


def classify_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    iqr_multiplier: float = 3.0,
    prior_tokens: int = 10,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``kept`` for each document.

    The ``max_perplexity`` threshold is ``iqr_multiplier`` interquartile ranges above the upper quartile of
    log-perplexity. Quartiles are exact and cover all documents in a language, with training documents scored as if held
    out. Scores of short documents are noisy, so each document is smoothed with ``prior_tokens`` extra tokens at its
    language's median perplexity. A document exactly at its threshold is kept.

    Null, empty and blank texts have null perplexity and are not kept. A null language is treated as ``und``. Documents
    in a language without trusted text cannot be scored and are kept. Texts are never truncated. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input produces empty output.
    """
    scores = score_texts(deduplicate_by_key(docs), model)
    scores = scores.withColumns(
        {
            name: F.expr(f"if(n_tokens > 0, {name}, NULL)")
            for name in ("log_perplexity", "if_unseen")
        }
    )
    scores = materialize(scores, "scores")
    quartiles = materialize(
        exact_percentiles(scores, "lang", "if_unseen", _QUARTILES), "quartiles"
    )

    threshold = F.col("upper") + iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), F.lit(_MIN_SPREAD)
    )
    threshold += (threshold - F.col("median")) * F.try_divide(
        F.lit(prior_tokens), F.col("n_tokens")
    )
    return lookup_join(scores, quartiles, ["lang"], salt=["doc_id"], how="left").select(
        "doc_id",
        "lang",
        "n_tokens",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(threshold).alias("max_perplexity"),
        F.coalesce(F.col("log_perplexity") <= threshold, F.col("n_tokens") > 0).alias(
            "kept"
        ),
    )


def filter_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    iqr_multiplier: float = 3.0,
    prior_tokens: int = 10,
) -> DataFrame:
    """Return the documents kept by :func:`classify_by_perplexity`, preserving all columns."""
    classified = classify_by_perplexity(docs, model, iqr_multiplier, prior_tokens)
    return exclude_documents(deduplicate_by_key(docs), classified.where("NOT kept"))
