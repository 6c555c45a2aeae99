"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema and return an empty DataFrame for empty input.
Up to the mixing stage, rows with a null ``doc_id`` are dropped and the rest are deduplicated by id. No stage truncates
long texts, and ties between documents are broken by the smaller id.
"""

from pyspark.sql import DataFrame, SparkSession

from skypass.llm.corpus import read_corpus_table
from skypass.llm.kneser_ney import train_language_model
from skypass.llm.lines import drop_duplicate_lines
from skypass.llm.mixing import assign_cyclic_weights, mix_sources
from skypass.llm.perplexity import filter_by_perplexity, select_trusted_documents
from skypass.llm.pieces import load_default_piece_model, encode_pieces
from skypass.llm.simhash import drop_near_duplicates
from skypass.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no text or with high perplexity under a language model trained on those labelled good."""
    trusted_docs = select_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_perplexity(docs, train_language_model(trusted_docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line of ten or more characters only in the first document that contains it. Null text stays null."""
    return drop_duplicate_lines(docs, min_length=10)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words (e.g. emptied copies) are one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 and up to three copies per document. Drop texts with no words."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_copies=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix, including copies, and check the decode round trip. Null text yields nulls."""
    return encode_pieces(docs, load_default_piece_model())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mix", mix),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
