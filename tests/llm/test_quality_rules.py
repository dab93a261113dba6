import random
import re
from collections import Counter

import pytest

from postlytics.llm.quality_rules import (
    fit_beta_prior,
    add_host_verdicts,
    add_quality_metrics,
)
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    small_vocab_rows = [
        (200 + n, " ".join(rng.choices(["a", "b", "#c", "d\n"], k=n)))
        for n in range(70)
    ]
    rows = make_edge_case_rows() + small_vocab_rows
    metrics_df = add_quality_metrics(
        make_documents_df(spark, rows, clashing="n_words row failed")
    )
    assert_rows(
        metrics_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_bounds_are_inclusive(spark):
    half_repeated = [f"w{i}" for i in range(30)] + [f"r{i}" for i in range(15)] * 2
    texts = [
        half_repeated,
        half_repeated[1:],
        [f"w{i}" for i in range(50)],
        [f"w{i}" for i in range(49)],
    ]
    metrics_df = add_quality_metrics(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows(
        metrics_df.select("doc_id", "base_failed"),
        [(0, False), (1, True), (2, False), (3, True)],
    )


@pytest.mark.parametrize("join", ["broadcast", "shuffle"])
def test_blocks_low_quality_host_only_with_sufficient_samples(spark, request, join):
    if join == "shuffle":
        request.getfixturevalue("nothing_is_small")
    counts_by_source = {
        "https://Spam.example/page": (3, 37),
        "unlucky.example": (1, 2),
        None: (1, 9),
    }
    counts_by_source |= {f"site{i}.example": (18, 2) for i in range(8)}
    texts = [
        (text, source)
        for source, (n_passed, n_failed) in counts_by_source.items()
        for text in [generate_text(i, 60) for i in range(n_passed)]
        + ["too short"] * n_failed
    ]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], SCHEMA)
    verdicts_df = add_host_verdicts(
        add_quality_metrics(docs.selectExpr("*", "1 AS host", "2 AS kept"))
    )
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(verdicts_df))
    rows = verdicts_df.collect()
    assert len(rows) == len(texts) and {row.host for row in rows} == {1}
    retained_counts = Counter(row.source for row in rows if row.kept)
    assert retained_counts == {
        source: n_passed
        for source, (n_passed, _) in counts_by_source.items()
        if source != "https://Spam.example/page"
    }
    rates = {row.source: row.host_failure_rate for row in rows}
    assert rates[None] is None
    assert (
        0.1
        < rates["site0.example"]
        < rates["unlucky.example"]
        < 2 / 3
        < rates["https://Spam.example/page"]
    )


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    sizes = [rng.randint(5, 200) for _ in range(1500)]
    hosts = [
        (n, sum(rng.random() < rate for _ in range(n)))
        for n in sizes
        for rate in [rng.betavariate(3, 12)]
    ]
    mean, strength = fit_beta_prior(
        spark.createDataFrame(hosts, "n_docs long, n_failed long")
    )
    assert mean == pytest.approx(0.2, abs=0.01) and strength == pytest.approx(
        15, rel=0.15
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        add_host_verdicts(
            add_quality_metrics(spark.createDataFrame([], SCHEMA))
        ).count()
        == 0
    )
