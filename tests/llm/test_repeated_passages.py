import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from postlytics.llm import repeated_passages
from postlytics.llm.bwt_merge import (
    END,
    longest_common_prefixes,
    merge_transforms,
    build_suffix_array,
)
from postlytics.llm.repeated_passages import (
    find_repeats,
    remaining_bytes,
    remaining_text,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=25).map(bytes),
    min_size=1,
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4), st.integers(1, 6))
def test_bwt_merge_repeat_intervals_match_full_sort(shards, depth):
    transforms, suffixes, offsets = [], [], []
    for strings in shards:
        symbols = np.array(
            [
                symbol
                for string in strings
                for symbol in [*(b + 1 for b in string), END]
            ],
            np.uint16,
        )
        suffix_array = build_suffix_array(symbols)
        shard_suffixes = [
            (string[pos:], pos) for string in strings for pos in range(len(string) + 1)
        ]
        assert [shard_suffixes[row][0] for row in suffix_array] == sorted(
            suffix for suffix, _ in shard_suffixes
        )
        transforms.append(symbols[suffix_array - 1])
        suffixes += [shard_suffixes[row][0] for row in suffix_array]
        offsets += [shard_suffixes[row][1] for row in suffix_array]
    merged = merge_transforms(
        transforms, np.flatnonzero(np.array(offsets) >= depth), depth
    )
    prefix_counts = Counter(
        suffix[:depth] for suffix in suffixes if len(suffix) >= depth
    )
    intervals = np.split(merged.rows, np.flatnonzero(merged.interval_starts))[1:]
    expected = [[prefix] * n for prefix, n in sorted(prefix_counts.items()) if n > 1]
    assert [
        [suffixes[row][:depth] for row in interval] for interval in intervals
    ] == expected


@HYPOTHESIS_SETTINGS
@given(BYTE_STRING_LISTS, st.integers(1, 8))
def test_longest_common_prefixes_match_brute_force(strings, length):
    windows = [
        string[pos : pos + length]
        for string in strings
        for pos in range(len(string) - length + 1)
    ]
    expected = [
        max(
            (
                len(commonprefix([window, other]))
                for other in windows[:i] + windows[i + 1 :]
            ),
            default=0,
        )
        for i, window in enumerate(windows)
    ]
    assert longest_common_prefixes(strings, length).tolist() == expected


def assert_matches_brute_force(repeats_df, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    column_funcs = {"rest": remaining_bytes, "rest_text": remaining_text}
    actual_rows = repeats_df.withColumns(
        {name: func(col("text"), col("repeats")) for name, func in column_funcs.items()}
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(rows)
    for row in actual_rows:
        text = (row.text or "").encode()
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = b"\1" * length
        remaining_parts = [
            text[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        ]
        assert [tuple(span) for span in row.repeats] == [
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        ]
        assert row.rest == b"".join(remaining_parts)
        assert row.rest_text == (
            row.text
            and "".join(part.decode(errors="ignore") for part in remaining_parts)
        )


def test_spans_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_WINDOWS_PER_PASS", 5000)
    rng = random.Random(4)
    passages = [
        "".join(rng.choices("abcdefghij", k=size)) for size in (199, 200, 201, 200, 200)
    ]
    texts = [
        f"{i}{delimiter}{passage}{delimiter}"
        for i, passage in enumerate(passages[:3])
        for delimiter in "<>"
    ]
    texts += [
        passages[3] + passages[4],
        passages[4] + "x" + passages[3],
        "a" * 200,
        "b" * 201,
        "😀é" * 2000,
    ]
    texts += [
        generate_text(100, 8000)[4000:16000],
        "é" + generate_text(1, 70) + "é",
        "ĩ" + generate_text(1, 70) + "è",
    ]
    rows = make_edge_case_rows(8000) + list(enumerate(texts, 200))
    assert_matches_brute_force(
        find_repeats(make_documents_df(spark, rows, clashing="repeats group start")),
        rows,
        200,
    )


@pytest.mark.parametrize(("length", "max_group"), [(200, 3), (12, 2)])
def test_splitting_oversized_groups_preserves_results(spark, length, max_group):
    rng = random.Random(5)
    passage = generate_text(2, 50)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = [
        (i, generate_noise() + passage[rng.randint(0, 3) :] + generate_noise())
        for i in range(80)
    ]
    assert_matches_brute_force(
        find_repeats(make_documents_df(spark, rows), length, max_group), rows, length
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).count() == 0
