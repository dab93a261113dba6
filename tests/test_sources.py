import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlytics.operators.feed import classify_lines
from postlytics.sources import reports
from postlytics.sources.text_files import load_countries, load_lexicon
from tests.awkward import LOCATIONS
from tests.builders import make_feed_rows, make_df, post
from tests.comparing import assert_rows, collect_rows


def parse_strict_json(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None


def test_type_mismatch_nulls_only_affected_field(spark):
    record = post(retweet_count="100+", followers={"n": [1]}, urls=["u"])
    record["entities"]["hashtags"] = "none"
    (row,) = classify_lines(
        make_df(spark, "feed_lines", make_feed_rows([record]))
    ).collect()
    (expected,) = make_df(
        spark,
        "posts",
        [post(retweet_count=None, followers=None, urls=["u"], tags=None)],
    ).collect()
    assert (row.kind, row.post) == ("mistyped", expected)


def test_load_lexicon_overwrites_previous_version(spark, tmp_path):
    (tmp_path / "old.txt").write_text("gone\t1\n")
    (tmp_path / "new.txt").write_text('"Odd \t+2\tx\nbig\t2147483648\n\n \nno tab\n')
    for file_name in ("old.txt", "new.txt", "new.txt"):
        load_lexicon(
            spark, str(tmp_path / file_name), "editions", str(tmp_path / "it's here")
        )
    assert_rows(
        spark.table("editions.lexicon"),
        [('"Odd ', 2), ("big", None), (" ", None), ("no tab", None)],
    )


def test_load_countries_preserves_commas_and_trims_whitespace(spark, tmp_path):
    (tmp_path / "countries.txt").write_text("Aland\n\n Bérvia, {North}\t\nALAND\n")
    assert_rows(
        load_countries(spark, str(tmp_path / "countries.txt")),
        [("ALAND",), ("BÉRVIA, {NORTH}",)],
    )


LABELS = st.none() | st.text() | st.text(',"\\N\r\n\t #\ufeff\0')


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(LABELS, st.none() | st.floats(allow_nan=False)),
        min_size=40,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_arbitrary_labels(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("export"))
    schema = "label string, value double"
    rows = [*rows, *((location, None) for location in LOCATIONS)]
    reports.write_csv(make_df(spark, schema, rows), output_dir)
    assert_rows(reports.read_csv(spark, output_dir, schema), rows)


@pytest.mark.parametrize("label", ["\ufefffirst", "#first", "\r\nfirst", "", None])
def test_csv_round_trip_preserves_special_labels_in_first_row(spark, tmp_path, label):
    schema = "label string, value double"
    reports.write_csv(make_df(spark, schema, [(label, None)]), str(tmp_path))
    assert collect_rows(reports.read_csv(spark, str(tmp_path), schema)) == [
        (label, None)
    ]


def test_export_omits_header_and_overwrites_previous_output(spark, tmp_path):
    for rows in ([("old", 9)], [("Cup", 3)]):
        reports.export_reports(
            spark,
            {"top_hashtags": make_df(spark, "ht string, countht bigint", rows)},
            str(tmp_path),
        )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("top_hashtags/*.csv"))
        == "Cup,3\n"
    )


def test_unquoted_reports_split_at_the_last_comma(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "A, B, C,-2.0\nOslo ,\\N\n,5.0E-1\ncut short\nX,n/a\n"
    )
    parsed_df = reports.split_unquoted_lines(
        reports.read_unquoted_reports(spark, str(tmp_path))
    )
    expected_valid = [
        ("old.csv", "A, B, C", -2.0),
        ("old.csv", "Oslo ", None),
        ("old.csv", "", 0.5),
    ]
    assert_rows(
        parsed_df.filter("is_good").select("file_name", "location", "rating"),
        expected_valid,
    )
    assert_rows(
        parsed_df.filter("NOT is_good").select("line"), [("cut short",), ("X,n/a",)]
    )


def test_input_cannot_spoof_json_parser_envelope(spark):
    # Synthetic lines, intentionally corrupted.
    lines = [
        '{"id":1,"text":"striker"},{"__end":true}]}',
        '{"id":2,"__end":true,"retweet_count":"100+"}',
    ]
    classified_df = classify_lines(make_df(spark, "feed_lines", make_feed_rows(lines)))
    assert_rows(
        classified_df.select("kind", "post.id"), [("malformed", None), ("mistyped", 2)]
    )
