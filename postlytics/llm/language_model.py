"""Score texts by their code length under a byte-level PPM model of the corpus, with a unigram baseline.

The trie is distributed: subtrees are partitioned by context suffix, and only the levels above them are broadcast.
The size of both is bounded by the alphabet rather than the corpus. Since a byte's code length depends only on its
context, it is computed once per distinct n-gram and then looked up.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, shiftright

from postlytics.llm.batches import (
    Batches,
    select_ids_and_bytes,
    map_batches,
    rebatch_by_group,
)
from postlytics.llm.item_tables import Itemizer, count_items, sum_weights
from postlytics.llm.ppm import TrieLevel, extract_ngrams, log10_probabilities
from postlytics.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_metrics,
)

_ORDERS = range(2, 6)
_GRAMS_PER_BATCH = 200_000


def _tokenize_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words. An appended space produces an empty word, which serves as the end token."""
    normalized = (text.strip().lower() for text in texts)
    words = pc.ascii_split_whitespace(
        pa.array([text and text + b" " for text in normalized], pa.string())
    )
    return words.flatten(), words.value_lengths().to_numpy().astype(np.int64)


def _byte_ngram_itemizer(order: int) -> Itemizer:
    def split_ngrams(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        ngrams, lengths = extract_ngrams([text.lower() for text in texts], order)
        return pa.array(ngrams), lengths

    return Itemizer("long", split_ngrams)


def _with_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Add the log10 probability of each materialized n-gram (``item``, ``count``) as ``weight``."""
    depth = max(2, order - 2)
    suffix_mask = (1 << 8 * depth) - 1
    suffix_counts = (
        ngrams.groupBy(col("item").bitwiseAND(suffix_mask))
        .agg(F.sum("count"))
        .toArrow()
    )
    counts_bc = ngrams.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in suffix_counts.columns]
    )

    def score_ngrams(batches: Batches) -> Iterator[tuple]:
        upper_levels = [TrieLevel(*counts_bc.value, level) for level in range(depth)]
        for batch in rebatch_by_group(batches, ["subtree"], _GRAMS_PER_BATCH):
            items, counts = batch["item"].to_numpy(), batch["count"].to_numpy()
            trie = upper_levels + [
                TrieLevel(items, counts, level) for level in range(depth, order + 1)
            ]
            yield items, counts, log10_probabilities(trie, items)

    by_subtree = ngrams.withColumn(
        "subtree", shiftright("item", 8).bitwiseAND(suffix_mask)
    ).repartition("subtree")
    return map_batches(
        by_subtree.sortWithinPartitions("subtree"),
        score_ngrams,
        "item long, count long, weight double",
    )


def score_documents(
    docs: DataFrame, training: Column, order: int = 5, n_common: int = 600_000
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every text in full, with ASCII letters lowercased.

    - ``score``: log10 probability of the text's ``n_bytes`` bytes and end token, each given ``order`` bytes of context
    - ``n_tokens``: number of words, split on ASCII whitespace, plus one end token
    - ``n_known``: how many of those tokens occur among the ``train_tokens`` tokens of the training texts
    - ``base_score``: log10 probability of the tokens under a unigram model with add-one smoothing

    A null or empty text contains only the end token. Without training texts, all bytes are equally likely and
    ``base_score`` is zero. Duplicate rows are each trained on and scored. ``n_common`` limits the size of a broadcast
    and does not affect scores. Other columns are ignored, and empty input returns no rows.
    """
    if order not in _ORDERS:
        raise ValueError(f"order must be from {_ORDERS[0]} to {_ORDERS[-1]}")
    texts = select_ids_and_bytes(docs, coalesce(training, lit(False)).alias("training"))
    word_itemizer = Itemizer("string", _tokenize_words)
    ngram_itemizer = _byte_ngram_itemizer(order)

    def compute_scores() -> DataFrame:
        words = count_items(texts.filter("training"), word_itemizer).withColumn(
            "weight", log10(col("count") + 1)
        )
        words, metrics = materialize_with_metrics(
            words, "word-counts", tokens=F.sum("count"), distinct=count("*")
        )
        train_tokens = metrics["tokens"] or 0
        ngrams = materialize(count_items(texts, ngram_itemizer), "gram-counts")
        ngrams = materialize(_with_log_probabilities(ngrams, order), "code-lengths")
        normalizer = math.log10(train_tokens + metrics["distinct"] + 1)
        return sum_weights(
            texts,
            {"words": (word_itemizer, words), "grams": (ngram_itemizer, ngrams)},
            n_common,
        ).select(
            "doc_id",
            col("words.n_items").alias("n_tokens"),
            col("words.n_found").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (col("words.weight") - col("words.n_items") * normalizer).alias(
                "base_score"
            ),
            col("grams.weight").alias("score"),
            (col("grams.n_items") - 1).alias("n_bytes"),
        )

    return materialize_and_clean_up(docs.sparkSession, "scores", compute_scores)
