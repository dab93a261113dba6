"""Test schema profiling, file replay and SQL reporting for a recorded feed. All feed lines are synthetic."""

import random
from datetime import UTC
from pathlib import Path
from urllib.parse import urlparse

import pytest

from postlytics.jobs import ingest, sql_parts
from postlytics.jobs.reporting import capture_to_sql
from postlytics.operators import file_rolling
from postlytics.operators.cleaning import SpamRules
from postlytics.operators.feed_profile import profile_feed_schema
from postlytics.workflows.replay import replay_feed
from postlytics.workflows.views import RankingLengths
from tests.builders import (
    add_file,
    make_feed_rows,
    make_df,
    timestamp_at,
    post,
    write_tables,
)
from tests.comparing import assert_rows, collect_rows, run_sql


def test_schema_profile_lists_all_paths_and_types_of_valid_json_objects(spark):
    lines = [
        '{"id": 1, "user": {"name": null}, "x": [[1, 2e999], [], "3"]}',
        r'{"user.name": null, "id": "1", "ID": true, "": {}, "user": {"name": null}}',
        '{"id": 2}',
        '{"id": 2}',
        *("", "[1]", '{"id": 1', '{"id": 1}{"id": 2}', '{"id": NaN}', "{}"),
    ]
    expected = [
        ("id", "number", True, 3, 3, 1, 4),
        ("id", "string", True, 1, 1, 2, 2),
        ("ID", "boolean", False, 1, 1, 2, 2),
        ("", "object", False, 1, 1, 2, 2),
        ("user", "object", True, 2, 2, 1, 2),
        ("user.name", "null", True, 3, 2, 1, 2),
        ("x", "array", False, 1, 1, 1, 1),
        ("x[]", "array", False, 2, 1, 1, 1),
        ("x[]", "string", False, 1, 1, 1, 1),
        ("x[][]", "number", False, 2, 1, 1, 1),
    ]
    profile_df = profile_feed_schema(
        make_df(spark, "feed_lines", make_feed_rows(lines))
    )
    assert_rows(
        profile_df,
        [
            (*row, timestamp_at(first), timestamp_at(last))
            for *row, first, last in expected
        ],
    )
    assert_rows(profile_feed_schema(make_df(spark, "feed_lines", [])), [])


def test_schema_profile_counts_all_values_in_sample_feed(spark, sample_dir):
    query = f"""WITH {sql_parts.DOCS}
        SELECT regexp_replace(replace(lower(node.type), 'varchar', 'string'), 'u?bigint|double', 'number'), count(*)
        FROM docs, json_tree(doc) AS node WHERE node.parent IS NOT NULL GROUP BY ALL"""
    type_counts_df = (
        ingest.profile_feed_schema(spark, sample_dir)
        .groupBy("json_type")
        .sum("n_values")
    )
    assert_rows(type_counts_df, run_sql(query, sample_dir)[1])


def make_recorded_feed(n_lines: int) -> list[tuple]:
    rng = random.Random(3)
    elapsed_seconds = 0
    rows = []
    for line_id in rng.sample(range(1000), 1000)[:n_lines]:
        elapsed_seconds += rng.choice([0, 0, 0, 0.5, 1, 1, 5, 10])
        rows.append(
            (
                line_id,
                timestamp_at(elapsed_seconds).replace(tzinfo=UTC),
                rng.choice(["", " é ", f'{{"id": {line_id}']),
            )
        )
    return rows


def reference_file_rolling(
    rows: list[tuple], max_lines: int, max_seconds: int
) -> list[list[tuple]]:
    files = []
    for row in sorted(rows, key=lambda row: (row[1], row[0])):
        if (
            not files
            or len(files[-1]) == max_lines
            or (row[1] - files[-1][0][1]).total_seconds() >= max_seconds
        ):
            files.append([])
        files[-1].append(row)
    return files


@pytest.mark.parametrize("n_lines, max_seconds", [(53, 10), (65, 10), (27, 1000)])
def test_file_rolling_across_blocks_matches_sequential_reference(
    spark, monkeypatch, many_partitions, n_lines, max_seconds
):
    monkeypatch.setattr(file_rolling, "BLOCK_LINES", 13)
    rows = make_recorded_feed(n_lines)
    assigned_df = file_rolling.assign_files(
        make_df(spark, "feed_lines", rows), 5, max_seconds
    )
    expected = [
        (row[0], file_no)
        for file_no, file in enumerate(reference_file_rolling(rows, 5, max_seconds), 1)
        for row in file
    ]
    assert_rows(assigned_df.select("line_id", "file_no"), expected)


def test_file_rolling_on_sample_feed_matches_sequential_reference(spark, sample_dir):
    _, rows = run_sql(
        "SELECT line_id, make_timestamp(epoch_us(received_at)), line FROM feed_lines",
        sample_dir,
    )
    expected = []
    for file_no, file in enumerate(reference_file_rolling(rows, 10_000, 600), 1):
        ids, timestamps, lines = zip(*file)
        n_bytes = len("".join(lines).encode()) + len(lines)
        expected.append(
            (
                file_no,
                timestamps[0],
                timestamps[-1],
                ids[0],
                ids[-1],
                len(lines),
                n_bytes,
            )
        )
    assert_rows(ingest.replay_feed_to_files(spark, sample_dir), expected)


def test_replay_after_append_writes_each_line_exactly_once_in_order(spark, tmp_path):
    def replay(n_lines: int) -> list[tuple]:
        return sorted(
            collect_rows(
                replay_feed(
                    make_df(spark, "feed_lines", make_recorded_feed(n_lines)),
                    str(tmp_path),
                    5,
                    10,
                )
            )
        )

    assert replay(0) == []
    replay(20)
    manifest = replay(40)
    expected_files = reference_file_rolling(make_recorded_feed(40), 5, 10)
    assert len(list(tmp_path.glob("landing/*/part-*"))) == len(expected_files)
    for file_no, ((*row, path), file) in enumerate(
        zip(manifest, expected_files, strict=True), 1
    ):
        content = "".join(f"{line}\n" for *_, line in file).encode()
        timestamps = [line[1].replace(tzinfo=None) for line in (file[0], file[-1])]
        assert row == [
            file_no,
            *timestamps,
            file[0][0],
            file[-1][0],
            len(file),
            len(content),
        ]
        assert Path(urlparse(path).path).read_bytes() == content
    with pytest.raises(ValueError, match="longer replay"):
        replay(3)


def test_capture_to_sql_reflects_new_data_with_custom_settings(spark, tmp_path):
    posts = [
        post(n, text="what a fine goal", tags=[tag], statuses=20)
        for n, tag in enumerate("abbb")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        feed_lines=make_feed_rows(posts[:3]),
        tracked_phrases=["goal"],
    )
    settings = {
        "rules": SpamRules(min_statuses=10),
        "lengths": RankingLengths(top_hashtags=1),
    }

    def run_reports():
        reports_df = capture_to_sql(
            spark,
            data_dir,
            str(tmp_path / "out"),
            "2025-06-24T00:00:02Z",
            "followed",
            **settings,
        )
        return reports_df.filter("report IN ('raw_posts', 'top_hashtags')")

    first_snapshot = [(1, "raw_posts", None, 1.0), (1, "top_hashtags", "a", 1.0)]
    assert_rows(
        run_reports(),
        [*first_snapshot, (2, "raw_posts", None, 3.0), (2, "top_hashtags", "b", 2.0)],
    )
    add_file(
        tmp_path / "data", "feed_lines", make_feed_rows(posts[3:], first_line_id=4)
    )
    assert_rows(
        run_reports(),
        [*first_snapshot, (2, "raw_posts", None, 4.0), (2, "top_hashtags", "b", 3.0)],
    )
    spark.sql("DROP TABLE followed.raw_lines")
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("out/landing/*/part-*")
        )
        == 4
    )
