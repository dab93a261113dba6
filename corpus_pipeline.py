"""Pipeline from raw documents to training sequences: filter, deduplicate, mask secrets and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema and drop any extra
columns. Every stage supports empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from postlytics.llm import (
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
)
from postlytics.llm.jobs import PACKING_TOKENIZER, read_corpus_table, tokenizer_path
from postlytics.plans.scratch import materialize_and_clean_up
from postlytics.plans.shapes import with_column_once

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a blocked source."""
    quality_df = quality_rules.add_quality_metrics(docs.select(COLUMNS)).select(
        *COLUMNS, "failed"
    )
    return quality_rules.add_host_verdicts(quality_df).filter("kept").select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=3, max_distance=3
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, dropping documents that become blank."""
    repeats_df = repeated_passages.find_repeats(docs.select(COLUMNS), length=200)
    return _edit_text_spans(
        repeats_df, col("repeats"), repeated_passages.remaining_text
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected credential with a placeholder."""
    return _edit_text_spans(
        secret_scan.find_secrets(docs.select(COLUMNS)),
        col("secrets"),
        secret_scan.masked_text,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with their positions in 4,096-token sequences."""
    return packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), capacity=4096
    )


def _edit_text_spans(
    docs: DataFrame, spans: Column, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Edit texts that have spans, drop any that become blank and recompute ``n_chars``. Other rows are unchanged."""
    has_no_spans = size(spans) == 0
    return (
        with_column_once(docs, "text", edit_fn(col("text"), spans))
        .filter(has_no_spans | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_no_spans, col("n_chars")).otherwise(length("text"))
        )
        .select(COLUMNS)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet and cleaned up once the next is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        return materialize_and_clean_up(
            spark, name, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
