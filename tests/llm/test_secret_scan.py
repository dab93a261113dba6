"""Tests for secret scanning. All credentials in this file are dummy values."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from postlytics.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    find_candidates,
    find_secrets,
    masked_text,
)
from postlytics.llm.trigram_query import MATCH_ALL, trigram_query
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import make_documents_df, make_edge_case_rows

HEX = "0123456789abcdef" * 2
TEXTS = [
    f"😀 é token = \"{HEX}\" and Api_Key:'abc.def'﻿ SECRET=short passwd =\tno",
    f"{HEX[:24]} {HEX[:23]} {HEX.upper()} x{HEX}y",
    "AKIA" + "Z" * 16 + " AKIA" + "Z" * 15 + " akia" + "z" * 16 + " AKIA" + "1" * 30,
    "token:token:abcdef apikey=apikey=abcdef toKen=abcdefgh",
    "ghp_" + "x" * 36 + " xoxb-0000000000-none postgres://nobody:nothing@db.invalid/x",
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    + HEX,
    "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz ends here",
    " ".join(f"é password=hunter{i}" for i in range(5000)),
]
REGEX_TEMPLATES = st.sampled_from(
    ["{}{}", "({}|{})", "(?:{})?{}", "{}(?:{})+", "(?:{}){{2}}{}", "(?={}){}"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "ab", "abc", "Bca", "[ab]", "[^a]", ".", "é", r"\b"]),
    lambda inner: st.builds(str.format, REGEX_TEMPLATES, inner, inner),
    max_leaves=7,
)


def reference_secret_spans(text):
    return sorted(
        (match.start(), rank, match.end(), rule.kind)
        for rank, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    )


def masked(text):
    secret_positions = {
        pos
        for start, _, end, _ in reference_secret_spans(text)
        for pos in range(start, end)
    }
    return text and "".join(
        "*" * (pos - 1 not in secret_positions) if pos in secret_positions else c
        for pos, c in enumerate(text)
    )


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        (
            "(token|api_?key)['\"]? *=",
            ["tok oke ken", "api pik ike key", "api pi_ i_k _ke key"],
        ),
        ("abc.*(def|ghi+)", ["abc"]),
        ("abc.*(def|(ghi)+)", ["abc def", "abc ghi"]),
        ("[0-9a-f]{24,}", [""]),
        (r"abc\p{L}", [""]),
    ],
)
def test_trigram_query_returns_expected_alternatives(pattern, alternatives):
    assert trigram_query(pattern) == {
        frozenset(trigrams.split()) for trigrams in alternatives
    }


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(
        st.sampled_from(["a", "b", "ab", "abc", "Bca", "é", " "]), max_size=10
    ).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    if re.search(pattern, text):
        assert any(
            all(trigram in text.lower() for trigram in alternative)
            for alternative in trigram_query(pattern)
        )


def test_only_hex_rule_requires_full_scan(spark):
    queries = {rule.kind: trigram_query(rule.pattern) for rule in DEFAULT_RULES}
    assert queries.pop("hex") == MATCH_ALL and MATCH_ALL not in queries.values()
    docs = make_documents_df(
        spark, [(1, "a TOKEN"), (2, "tok oke"), (3, "kia, aki"), (4, None)]
    )
    assert_rows(
        find_candidates(docs, queries).select("key_id", "assign", "access"),
        [(1, True, False), (3, False, True)],
    )


@pytest.mark.parametrize("join", ["broadcast", "shuffle"])
def test_spans_and_masks_match_reference_scan(spark, request, join):
    if join == "shuffle":
        request.getfixturevalue("nothing_is_small")
    rows = (
        make_edge_case_rows()
        + list(enumerate(TEXTS, 200))
        + [(200, TEXTS[0]), (200, TEXTS[2]), (None, TEXTS[0])]
    )
    secrets_df = find_secrets(
        make_documents_df(spark, rows, clashing="secrets rule_0 key_id")
    )
    assert secrets_df.columns == ["doc_id", "text", "rule_0", "key_id", "secrets"]
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(secrets_df))
    actual_rows = secrets_df.withColumn(
        "masked", masked_text(col("text"), col("secrets"), "*")
    ).collect()
    assert len(actual_rows) == len(rows)
    assert {span.kind for row in actual_rows for span in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    for row in actual_rows:
        assert [tuple(span) for span in row.secrets] == reference_secret_spans(
            row.text
        ) and row.masked == masked(row.text)


def test_handles_empty_input_and_empty_index(spark):
    assert find_secrets(make_documents_df(spark, [])).count() == 0
    secrets_df = find_secrets(
        make_documents_df(spark, [(1, "pin 1234")]), [Rule("pin", r"\d{4}")]
    )
    assert [tuple(span) for span in secrets_df.first().secrets] == [(4, 0, 8, "pin")]
