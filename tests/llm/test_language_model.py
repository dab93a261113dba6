import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from postlytics.llm import item_tables
from postlytics.llm.language_model import score_documents
from postlytics.llm.ppm import TrieLevel, extract_ngrams, log10_probabilities
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def context_symbol_pairs(text, order):
    padded = b"\xff" * order + text + b"\xff"
    return [
        (padded[pos : pos + order], padded[pos + order]) for pos in range(len(text) + 1)
    ]


def train_reference_ppm(training_texts, order):
    context_counts = defaultdict(Counter)
    for context, symbol in (
        pair for text in training_texts for pair in context_symbol_pairs(text, order)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                candidate: n
                for candidate, n in context_counts[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
    )


def test_conditional_probabilities_sum_to_one():
    ngrams, counts = np.unique(
        extract_ngrams([generate_text(0, 300).encode()], 3)[0], return_counts=True
    )
    trie = [TrieLevel(ngrams, counts, level) for level in range(4)]
    for context in extract_ngrams([b"kalo mi, zzzka"], 3)[0] >> 8:
        assert (
            10 ** log10_probabilities(trie, context << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "n_common", "last_learnt"), [(4, 10**5, 101), (5, 40, 100), (2, 40, -1)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, n_common, last_learnt):
    monkeypatch.setattr(item_tables, "_COUNTS_PER_TASK", n_common)
    rows = make_edge_case_rows(4000)
    texts = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    training_texts = [
        text
        for doc_id, text in texts
        if doc_id is not None and 10 != doc_id <= last_learnt
    ]
    score = train_reference_ppm(training_texts, order)
    token_counts = Counter(
        word for text in training_texts for word in [*text.split(), None]
    )
    expected = []
    for doc_id, text in texts:
        counts = [token_counts[word] for word in [*text.split(), None]]
        base_score = sum(math.log10(n + 1) for n in counts) - len(counts) * math.log10(
            token_counts.total() + len(token_counts) + 1
        )
        expected.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                token_counts.total(),
                base_score,
                score(text),
                len(text),
            )
        )

    docs = make_documents_df(spark, rows, clashing="training row score")
    scores = score_documents(
        docs, (col("doc_id") != 10) & (col("doc_id") <= last_learnt), order, n_common
    )
    actual_rows, expected_rows = (
        sorted(records, key=lambda row: str(row[:2]))
        for records in (scores.collect(), expected)
    )
    assert [row[:4] for row in actual_rows] == [row[:4] for row in expected_rows]
    assert np.array([row[4:] for row in actual_rows]) == pytest.approx(
        np.array([row[4:] for row in expected_rows]), rel=1e-9
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents_df(spark, []), lit(True)).count() == 0
