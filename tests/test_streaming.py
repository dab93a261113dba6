"""Streaming results match batch results regardless of batch boundaries, restarts and replays."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from postlytics.jobs import ingest, live, reporting
from postlytics.jobs.catalog import sql_of
from postlytics.plans import lookup
from postlytics.sources.tables import stream_table
from postlytics.streaming.authors import AuthorSessions, PolarityCounts
from postlytics.streaming.capture import capture
from postlytics.streaming.windows import HashtagLeaders
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    add_file,
    make_feed_rows,
    make_df,
    timestamp_at,
    post,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

STREAMING_JOBS = [
    ingest.capture_stream,
    ingest.land_stream,
    reporting.capture_to_country_report,
    live.stream_post_scores,
    live.stream_distinct_posts,
    live.stream_hashtag_leaders,
    live.stream_polarity_counts,
    live.stream_country_sentiment,
    live.stream_author_sessions,
    live.stream_first_hour_retweets,
    live.stream_capture_health,
]


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_three_parts(spark, job, folder):
    """Check the job against its SQL after each of three input increments, replaying a batch on each restart.

    Posts are not ordered by event time, so each increment is late data for most windows of the previous one.
    """
    tables = generate_edge_case_tables()
    streaming_tables = {name: tables.pop(name) for name in ("posts", "feed_lines")}
    data_dir = write_tables(folder / "data", **tables)
    output_dir = folder / "output"
    for part in range(3):
        for name, rows in streaming_tables.items():
            add_file(
                folder / "data",
                name,
                rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3],
            )
        assert_matches_sql(job(spark, data_dir, str(output_dir)), sql_of(job), data_dir)
        remove_last_commit(output_dir)


class TestEveryStreamingJob:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        selected_jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.cls is cls
        ]
        base_dir = tmp_path_factory.mktemp("live")
        with ThreadPoolExecutor(5) as pool:
            yield {
                job: pool.submit(
                    run_in_three_parts, spark, job, base_dir / job.__name__
                )
                for job in selected_jobs
            }

    @pytest.mark.parametrize("job", STREAMING_JOBS)
    def test_matches_batch_result_after_each_restart_and_replay(self, runs, job):
        runs[job].result()


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_starts_with_no_input_files(spark, empty_dir, tmp_path, job):
    data_dir = write_tables(tmp_path / "data")
    for table in ("posts", "feed_lines"):
        next(tmp_path.glob(f"data/{table}.parquet/*.parquet")).unlink()
    assert_matches_sql(job(spark, data_dir, f"{tmp_path}/out"), sql_of(job), empty_dir)


def test_landing_files_roll_over_by_line_count(spark, tmp_path):
    lines = [json.dumps({"text": f"Striker {i}"}) for i in range(25)]
    feed_df = stream_table(
        spark,
        write_tables(tmp_path / "data", feed_lines=make_feed_rows([*lines, "striker"])),
        "feed_lines",
    )
    phrases_df = make_df(spark, "tracked_phrases", ["striker"])
    capture(
        feed_df,
        phrases_df,
        f"{tmp_path}/landing",
        f"{tmp_path}/checkpoint",
        10,
        interval=None,
    ).awaitTermination()
    file_contents = sorted(
        path.read_text().splitlines() for path in tmp_path.glob("landing/*/*.txt")
    )
    assert file_contents == [lines[:10], lines[10:20], lines[20:]]


def test_landing_files_roll_over_by_trigger_interval(spark, tmp_path):
    feed_df = stream_table(spark, write_tables(tmp_path / "data"), "feed_lines")
    phrases_df = make_df(spark, "tracked_phrases", ["striker"])
    lines = ['{"text":"striker 1"}', '{"text":"striker 2"}']
    query = capture(
        feed_df,
        phrases_df,
        f"{tmp_path}/landing",
        f"{tmp_path}/checkpoint",
        interval="200 milliseconds",
    )
    try:
        for line in lines:
            add_file(tmp_path / "data", "feed_lines", make_feed_rows([line]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sorted(
            filter(
                None,
                (path.read_text().strip() for path in tmp_path.glob("landing/*/*.txt")),
            )
        )
        == lines
    )


@pytest.mark.parametrize(
    "job", [ingest.capture_stream, reporting.capture_to_country_report]
)
def test_capture_resumes_when_phrase_list_crosses_inline_limit_in_either_direction(
    spark, tmp_path, monkeypatch, job
):
    lookup_tables = {
        "tracked_phrases": ["match"],
        "lexicon_lines": ["good\t2"],
        "country_lines": ["Land0", "Land1", "Land2"],
    }
    data_dir = write_tables(tmp_path / "data", **lookup_tables)
    for i, inline_limit in enumerate((100, 0, 100)):
        monkeypatch.setattr(lookup, "MAX_INLINE_WORDS", inline_limit)
        line = post(i, text="a good match", location=f"Land{i}")
        add_file(
            tmp_path / "data", "feed_lines", make_feed_rows([line], first_line_id=i)
        )
        result_df = job(spark, data_dir, f"{tmp_path}/out")
        assert result_df.count() == i + 1
    assert_matches_sql(result_df, sql_of(job), data_dir)


def collect_results_per_batch(spark, table, data_dir, batches):
    """Return a snapshot of the table after each batch of posts, without restarting the query."""
    query = table.start(
        stream_table(spark, write_tables(data_dir), "posts"),
        interval="100 milliseconds",
    )
    try:
        snapshots = []
        for posts in batches:
            add_file(data_dir, "posts", posts)
            query.processAllAvailable()
            snapshots.append(spark.createDataFrame(table.read().toArrow()))
        return snapshots
    finally:
        query.stop()


def test_late_post_merges_two_sessions_across_midnight(spark, tmp_path):
    batches = [[post(at=-800), post(at=800)], [post(at=-1)]]
    before_df, after_df = collect_results_per_batch(
        spark, AuthorSessions(spark, f"{tmp_path}/out"), tmp_path / "data", batches
    )
    assert before_df.count() == 2
    assert_rows(after_df, [("zed", timestamp_at(-800), timestamp_at(800), 3, 0)])


def test_late_post_extends_multi_day_session_without_rewriting_unrelated_partitions(
    spark, tmp_path
):
    seconds_per_day = 86_400
    sessions = AuthorSessions(spark, str(tmp_path))
    long_session_posts = [
        post(at=second) for second in range(0, 3 * seconds_per_day + 1, 900)
    ]
    sessions.update(
        make_df(spark, "posts", [*long_session_posts, post(at=9 * seconds_per_day)]),
        "first",
    )
    unrelated_files = sorted(tmp_path.glob("sessions/day=2025-07-03/*"))
    sessions.update(make_df(spark, "posts", [post(at=-900)]), "late")
    last_session = (
        "zed",
        timestamp_at(9 * seconds_per_day),
        timestamp_at(9 * seconds_per_day),
        1,
        0,
    )
    assert_rows(
        sessions.read(),
        [
            (
                "zed",
                timestamp_at(-900),
                timestamp_at(3 * seconds_per_day),
                len(long_session_posts) + 1,
                0,
            ),
            last_session,
        ],
    )
    assert (
        unrelated_files
        and sorted(tmp_path.glob("sessions/day=2025-07-03/*")) == unrelated_files
    )


def test_hashtag_outside_top_k_can_reach_first_rank(spark, tmp_path):
    batches = [[post(tags=["a", "a", "a", "b", "b"])], [post(tags=["b", "b"])]]
    _, top_hashtags_df = collect_results_per_batch(
        spark, HashtagLeaders(spark, f"{tmp_path}/out", k=1), tmp_path / "data", batches
    )
    assert_rows(top_hashtags_df, [(timestamp_at(0), 1, "b", 4)])


def test_author_is_counted_once_after_polarity_change(spark, tmp_path):
    counts = PolarityCounts(
        spark, f"{tmp_path}/out", make_df(spark, "lexicon", [("good", 2), ("bad", -2)])
    )
    batches = [[post(text="a good start")], [post(text="bad bad finish")]]
    before_df, after_df = collect_results_per_batch(
        spark, counts, tmp_path / "data", batches
    )
    assert_rows(before_df, [(1, 0, 0)])
    assert_rows(after_df, [(0, 1, 0)])
