"""Entry points that each run one corpus operator, with production settings, on a full table in a data directory.

Where an operator returns full texts or token ids, the job reports counts and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from postlytics.llm import (
    embedding_dedup,
    language_model,
    line_quality,
    main_text,
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    sentence_pieces,
    simhash,
)
from postlytics.llm.columns import in_fold, text_or_empty
from postlytics.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.95."""
    return embedding_dedup.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one seventh of the documents from training."""
    held_out = in_fold(7, 2)
    scores = language_model.score_documents(
        read_corpus_table(spark, data_dir), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's sequence id and offset."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.pack_documents(read_corpus_table(spark, data_dir), tokenizer)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(
        "secrets", lambda span: span["rule"] < len(secret_scan.BASE_RULES)
    )
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in secret_scan.BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a digest of the rest."""
    n_removed = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_passages.find_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(
            repeated_passages.remaining_bytes(text_or_empty(), col("repeats")), 256
        ).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group at Hamming distance 3."""
    return simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the line quality model and score each document, holding out the labels of one third of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = line_quality.fit_line_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return line_quality.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_documents(
        read_corpus_table(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level filters."""
    metrics = quality_rules.add_quality_metrics(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    return quality_rules.add_host_verdicts(metrics.drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


HOST_QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           lower(trim(source, ' ')) AS address,
           nullif(regexp_extract(address, '^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS host
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM placed WINDOW in_order AS (PARTITION BY row_no ORDER BY place)),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY row_no),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) OR word_chars > 20 * n_words AS failed
    FROM docs LEFT JOIN covered USING (row_no)),
hosts AS (SELECT host, count(*) AS n, count(*) FILTER (failed) AS f FROM measured WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT sum(f) / sum(n) AS mean, mean * (1 - mean) AS spread,
           sum(f * f / n) - sum(n) * mean * mean - (count(*) - 1) * spread AS excess,
           (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) * spread AS utmost,
           if(excess > 0 AND utmost > 0, least(greatest(utmost / excess - 1, 2), 1000), 1000) AS strength
    FROM hosts),
verdicts AS (
    SELECT host, (f + mean * strength) / (n + strength) AS rate,
           rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean AS blocked
    FROM hosts, prior)
SELECT measured.* EXCLUDE (host, failed), NOT failed AND blocked IS NOT TRUE AS kept
FROM measured LEFT JOIN verdicts USING (host)
"""
