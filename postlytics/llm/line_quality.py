"""A quality classifier that labels each line good or bad, using the surrounding lines as context."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from postlytics.llm.batches import (
    Batches,
    select_ids_and_bytes,
    to_list_array,
    map_batches,
    iter_text_chunks,
)
from postlytics.llm.chain_crf import ChainCrf, fit_crf

# Byte classes whose proportions are used as line features. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
_SHAPE_FEATURES = 7
_N_FEATURES = 3 * (_N_BYTE_CLASSES + _SHAPE_FEATURES) + 1
_PASSAGE_LINES = 16
_PASSAGES_PER_CHAIN = 3


def _non_blank_lines(text: bytes) -> list[bytes]:
    """Return the stripped non-blank lines, or a single empty line if there are none."""
    return [line for line in map(bytes.strip, text.split(b"\n")) if line] or [b""]


def _shape_features(lines: list[bytes]) -> Iterator[tuple]:
    seen = set()
    for line in lines:
        words = line.split()
        yield len(line), len(words), len(set(words)), line in seen, line.endswith(
            _SENTENCE_ENDS
        ), line[:1].islower()
        seen.add(line)


def line_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix for all lines, the line count of each text, and the byte length of each line.

    Each row holds the features of the current, previous and next lines, followed by a bias term.
    """
    lines_by_text = [_non_blank_lines(text) for text in texts]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    n_bytes, n_words, n_distinct, *flags = np.array(
        [shape for lines in lines_by_text for shape in _shape_features(lines)]
    ).T
    class_ids = np.frombuffer(
        b"".join(map(b"".join, lines_by_text)).translate(_BYTE_TO_CLASS), np.uint8
    )
    class_counts = np.bincount(
        np.repeat(np.arange(len(n_bytes)) * _N_BYTE_CLASSES, n_bytes) + class_ids,
        minlength=len(n_bytes) * _N_BYTE_CLASSES,
    )
    inv_n_words = 1 / np.maximum(n_words, 1)
    features = np.column_stack(
        [
            4
            * np.sqrt(
                class_counts.reshape(-1, _N_BYTE_CLASSES)
                / np.maximum(n_bytes, 1)[:, None]
            ),
            np.log1p(n_bytes) / 2,
            np.log1p(n_bytes * inv_n_words),
            4 * (n_words - n_distinct) * inv_n_words,
            inv_n_words,
            *flags,
        ]
    )
    ends = np.cumsum(n_lines)
    prev_idx = np.arange(len(n_bytes)) - 1
    next_idx = np.arange(len(n_bytes)) + 1
    # At text boundaries, pad the missing neighbour with the line itself.
    prev_idx[ends - n_lines] += 1
    next_idx[ends - 1] -= 1
    return (
        np.column_stack(
            [features, features[prev_idx], features[next_idx], np.ones(len(n_bytes))]
        ),
        n_lines,
        n_bytes,
    )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000, penalty: float = 1.0
) -> ChainCrf:
    """Fit a CRF on ``labels`` (``doc_id``, ``quality`` 0 or 1), applying each document's label to all its lines.

    Samples at most ``sample_size`` labelled documents, splits them into passages of up to 16 lines, and samples at
    most ``sample_size`` of those. Both samples are hash-based. Passages from different documents are concatenated
    into chains so the model learns that quality can change within a text.

    Null and conflicting labels are ignored. Without any labels, every line is good with probability 0.5.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )

    def featurize_passages(batches: Batches) -> Iterator[tuple]:
        for batch, texts in iter_text_chunks(batches):
            features, n_lines, _ = line_features(texts)
            lengths = np.array(
                [
                    min(_PASSAGE_LINES, n - start)
                    for n in n_lines
                    for start in range(0, n, _PASSAGE_LINES)
                ]
            )
            quality = np.repeat(
                batch["quality"].to_numpy().astype(np.int64),
                -(-n_lines // _PASSAGE_LINES),
            )
            yield quality, to_list_array(features.ravel(), lengths * _N_FEATURES)

    labelled_docs = select_ids_and_bytes(docs).join(broadcast(sampled_labels), "doc_id")
    examples = map_batches(
        labelled_docs, featurize_passages, "quality long, features array<double>"
    )
    sample = (
        examples.orderBy(xxhash64("features"), "quality").limit(sample_size).toArrow()
    )
    features = sample["features"].combine_chunks()
    lengths = features.value_lengths().to_numpy().astype(np.int64) // _N_FEATURES
    chain_lengths = np.add.reduceat(
        lengths, np.arange(0, len(lengths), _PASSAGES_PER_CHAIN)
    )
    line_labels = np.repeat(sample["quality"].to_numpy(), lengths)
    return fit_crf(
        features.flatten().to_numpy().reshape(-1, _N_FEATURES),
        chain_lengths,
        line_labels,
        penalty,
    )


def score_documents(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Score every text in full, using only the text itself and without a shuffle.

    Returns ``doc_id``, ``line_scores`` (the probability that each non-blank line is good), ``score`` (their mean,
    weighted by line length), and ``predicted`` (1 if the score is at least 0.5). A null or blank text is scored
    as one empty line. Rows with a null or duplicate id are scored like any other.
    Other columns are ignored, and empty input returns no rows.
    """

    def score_batches(batches: Batches) -> Iterator[tuple]:
        for batch, texts in iter_text_chunks(batches):
            features, n_lines, n_bytes = line_features(texts)
            line_scores = model.marginals(features, n_lines)
            weights = np.maximum(n_bytes, 1)
            starts = np.cumsum(n_lines) - n_lines
            doc_scores = np.add.reduceat(
                line_scores * weights, starts
            ) / np.add.reduceat(weights, starts)
            yield batch["doc_id"], to_list_array(line_scores, n_lines), np.clip(
                doc_scores, 0, 1
            ).round(12)

    scored = map_batches(
        select_ids_and_bytes(docs),
        score_batches,
        "doc_id long, line_scores array<double>, score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
