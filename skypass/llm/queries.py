"""Queries that run the corpus operators on the standard tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.llm.corpus import (
    deduplicate_by_key,
    read_corpus_table,
    text_or_empty,
    join_decisions,
)
from skypass.llm.identifiers import PII_KINDS
from skypass.llm.kneser_ney import train_language_model
from skypass.llm.licenses import scan_licenses
from skypass.llm.lines import filter_lines, build_line_keep_bitmaps
from skypass.llm.mixing import assign_cyclic_weights, plan_mix
from skypass.llm.packing import pack_pieces
from skypass.llm.passages import (
    group_passages_by_document,
    find_repeated_passages,
    remove_spans,
)
from skypass.llm.perplexity import classify_by_perplexity, select_trusted_documents
from skypass.llm.personal_data import find_personal_data
from skypass.llm.pieces import (
    load_default_piece_model,
    encode_pieces,
    resolve_tokenizer_path,
)
from skypass.llm.quality_rules import (
    COUNT_COLS,
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from skypass.llm.simhash import find_near_duplicate_groups
from skypass.llm.tokens import tokenize_documents
from skypass.llm.top_k import quantize, top_k_inner_products


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (links of Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen long lines and 50-word windows from each document, and report the removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    joined, spans_col = join_decisions(
        deduplicate_by_key(docs),
        group_passages_by_document(find_repeated_passages(docs)),
        "left",
    )
    removed = F.coalesce(F.col(spans_col)["removed"], F.array())
    return joined.select(
        "doc_id",
        F.size(removed).cast("bigint").alias("n_removed"),
        F.aggregate(
            removed,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("removed_chars"),
        removed.alias("removed"),
        remove_spans(F.col("text"), F.col(spans_col)["removed"]).alias("text"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that also occur in an earlier document, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    joined, bitmap_col = join_decisions(
        deduplicate_by_key(docs), build_line_keep_bitmaps(docs)
    )
    deduped_text = filter_lines(text_or_empty(), F.col(bitmap_col)["keep_runs"])
    return joined.select(
        "doc_id",
        f"{bitmap_col}.n_lines",
        f"{bitmap_col}.n_dropped",
        F.sha2(deduped_text, 256).alias("kept_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model trained on documents labelled good, and flag whether it passes."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_by_perplexity(
        docs, train_language_model(select_trusted_documents(docs, labels))
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the identifiers validated by their format."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    detections = detections.withColumn(
        "base", F.filter("spans", lambda span: span["proven"])
    )
    return detections.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base.kind, kind -> kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ),
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized in steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), load_default_piece_model()
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the result of the fixed and learned quality rules."""
    statistics = text_statistics(read_corpus_table(spark, data_dir, "documents"))
    rules = learn_quality_rules(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *COUNT_COLS[:5], "base_failed", "kept", "rejected_by"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_copies=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "part"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences, returning each chunk's position and a checksum of its ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokens = tokenize_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True
    )
    return pack_pieces(tokens, capacity=4096).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
