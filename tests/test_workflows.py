"""Tests for the output files and catalog entries of multi-step jobs, including reruns."""

import json

import pytest
from pyspark.sql.types import StructType

from postlytics import cli
from postlytics.jobs import reporting
from postlytics.jobs.catalog import all_jobs, sql_of
from postlytics.operators.cleaning import SpamRules
from postlytics.schemas import POST
from postlytics.sources.reports import REPORT_SCHEMAS
from postlytics.sources.tables import read_table, table_path
from postlytics.workflows import post_tables, views
from tests.builders import make_feed_rows, make_df, post, write_tables
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql

SECONDS_PER_DAY = 86_400


def test_cli_captures_analyses_publishes_and_charts_raw_files(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    lines = [
        json.dumps(post(text="a Good match", location="Port, Aland")),
        json.dumps(post(text="good weather")),
        "{",
    ]
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "0.json").write_text("\n".join(lines))
    (tmp_path / "phrases.txt").write_text("match\n")
    cli.main(
        [
            "capture_files",
            f"{tmp_path}/incoming",
            f"{tmp_path}/phrases.txt",
            f"{tmp_path}/out",
        ]
    )

    analyse_args = [
        "analyse_files",
        f"{tmp_path}/out/landing",
        f"{tmp_path}/words.txt",
        f"{tmp_path}/out",
    ]
    for rating, options in ((1, ["--save", f"{tmp_path}/saved"]), (-3, [])):
        (tmp_path / "words.txt").write_text(f"good\t{rating}\n")
        cli.main(analyse_args + options)

    assert ("location_sentiment", "Port, Aland", 1.0) in collect_rows(
        spark.read.parquet(f"{tmp_path}/saved")
    )
    assert "Port, Aland" in capsys.readouterr().out
    assert {path.name for path in (tmp_path / "out" / "reports").iterdir()} == set(
        REPORT_SCHEMAS
    )
    exported_csv = "".join(
        path.read_text()
        for path in tmp_path.glob("out/reports/location_sentiment/*.csv")
    )
    assert exported_csv == '"Port, Aland",-3.0\n'
    assert_rows(
        spark.table("analysis_run.post_words"),
        [(1, "zed", word) for word in ("a", "good", "match")],
    )

    cli.main(
        [
            "publish_files",
            *analyse_args[1:3],
            f"{tmp_path}/tables",
            "--database",
            "landed",
            "--min-length",
            "12",
        ]
    )
    (tmp_path / "incoming" / "1.json").write_text(
        json.dumps(post(2, text="a much longer match"))
    )
    cli.main(
        [
            "capture_files",
            f"{tmp_path}/incoming",
            f"{tmp_path}/phrases.txt",
            f"{tmp_path}/out",
        ]
    )
    spark.catalog.refreshTable("landed.raw_lines")
    assert_rows(spark.sql("SELECT id FROM landed.raw_posts"), [(1,), (2,)])
    assert_rows(spark.sql("SELECT id FROM landed.clean_posts"), [(2,)])

    (tmp_path / "countries.txt").write_text("Aland\n")
    cli.main(
        [
            "chart_files",
            f"{tmp_path}/out/reports",
            f"{tmp_path}/countries.txt",
            "--save",
            f"{tmp_path}/charts",
        ]
    )
    assert ("country_sentiment", 1, "ALAND", -3.0) in collect_rows(
        spark.read.parquet(f"{tmp_path}/charts")
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_published_views_match_job_results(spark, awkward_dir, empty_dir, tmp_path):
    for data_dir in (empty_dir, awkward_dir):
        views.publish_views(
            spark,
            table_path(data_dir, "posts"),
            table_path(data_dir, "lexicon"),
            "pub",
            str(tmp_path),
        )
    jobs = all_jobs()
    for name in (
        *REPORT_SCHEMAS,
        "remove_spam",
        "clean_posts",
        "extract_client",
        "rate_words",
        "author_sentiment",
    ):
        columns, expected_rows = run_sql(sql_of(jobs[name]), awkward_dir)
        assert_rows(spark.table(f"pub.{name}").select(columns), expected_rows)
    assert_matches_sql(
        spark.table("pub.post_words"), sql_of(jobs["build_word_table"]), awkward_dir
    )
    external_tables = {
        table.name
        for table in spark.catalog.listTables("pub")
        if table.tableType == "EXTERNAL"
    }
    assert external_tables == {"raw_posts", "lexicon", "post_words"}


def test_temporary_views_accept_custom_posts_and_spam_rules(spark):
    session = spark.newSession()
    posts_df = make_df(
        session,
        "posts",
        [post(text="a good match", statuses=20), post(text="a bad match", statuses=10)],
    )
    lexicon_df = make_df(session, "lexicon", [("good", 2), ("bad", -3)])
    views.publish_temporary_views(posts_df, lexicon_df, SpamRules(min_statuses=10))
    assert {table.name for table in session.catalog.listTables()} == set(
        views.PUBLISHED_NAMES
    )
    assert_rows(session.sql("SELECT * FROM location_sentiment"), [("Midtown", 2.0)])


def test_publishing_does_not_delete_managed_table_data(spark, empty_dir, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.raw_posts")
    posts_path = table_path(empty_dir, "posts")
    lexicon_path = table_path(empty_dir, "lexicon")
    with pytest.raises(ValueError, match="managed"):
        views.publish_views(spark, posts_path, lexicon_path, "taken", str(tmp_path))
    assert spark.table("taken.raw_posts").count() == 3


def test_validation_stores_posts_and_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        post(1),
        post(2, followers="many"),
        '{"id":3,',
        '{"text":"no id"}',
        '{"limit":{"track":1}}',
        " ",
    ]
    validated_feed = post_tables.ValidatedFeed(spark, str(tmp_path))
    validated_feed.write(make_df(spark, "feed_lines", make_feed_rows(lines)))
    assert validated_feed.posts().schema == StructType.fromDDL(POST)
    assert_rows(
        validated_feed.posts().select("id", "user.followers_count"),
        [(1, 100), (2, None)],
    )
    assert_rows(
        validated_feed.quarantine(),
        [(3, "malformed", lines[2]), (4, "no_id", lines[3])],
    )


def test_every_report_line_is_repaired_or_quarantined(spark, tmp_path):
    lines = [("a.csv", ' "Port", Aland ,0.5'), ("a.csv", " cut short"), ("b.csv", "")]
    repaired_df = reporting.read_report(
        spark, write_tables(tmp_path / "data", archive_lines=lines), f"{tmp_path}/out"
    )
    assert_rows(repaired_df, [("a.csv", ' "Port", Aland ', 0.5)])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), lines[1:])
