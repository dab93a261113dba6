"""Capture the streaming feed and expose it as a SQL database backed by the landing directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules
from postlytics.plans.shapes import union_all
from postlytics.sources.folders import Folder
from postlytics.sources.loads import FeedLedger
from postlytics.workflows import views
from postlytics.workflows.analysis import run_capture

LIVE_DATABASE = "live_posts"


def capture_to_database(
    feed: DataFrame,
    phrases: DataFrame,
    word_list_file: str,
    output_dir: str,
    database: str = LIVE_DATABASE,
    rules: SpamRules = DEFAULT_RULES,
    lengths: views.RankingLengths = views.DEFAULT_LENGTHS,
    publish: bool = True,
) -> DataFrame:
    """Start or resume the capture of a streaming ``feed``, and return the reports queried from the database.

    If ``publish`` is true, create all tables and views with the given settings. Otherwise, keep the definitions from
    an earlier call on this directory and refresh them to pick up new files; only the ``post_words`` table is rebuilt.
    """
    spark = feed.sparkSession
    landing_dir = run_capture(feed, phrases, output_dir)
    tables_dir = f"{output_dir}/tables"
    if publish:
        views.publish_landed_files(
            spark, landing_dir, word_list_file, tables_dir, database, rules, lengths
        )
    else:
        views.refresh_landed_tables(spark, database, tables_dir)
    return views.read_published_reports(spark, database)


def replay_in_two_stages(
    recorded_feed: DataFrame,
    is_early: Column,
    output_dir: str,
    capture: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Replay a recorded feed through ``capture`` in two stages, early lines first, and return the reports by ``stage``.

    ``capture`` takes the stream and a publish flag. The first stage's reports are final: a rerun on the same
    directory ingests only new lines and overwrites the second stage's reports.
    """
    spark = recorded_feed.sparkSession
    arrivals_dir, stages_dir = (
        Folder(spark, output_dir) / name for name in ("arrivals", "stages")
    )
    if not arrivals_dir.has("."):
        arrivals_dir.make()
    stream = (
        spark.readStream.schema("line string")
        .option("recursiveFileLookup", True)
        .parquet(arrivals_dir.path)
    )

    def write_batch(lines: DataFrame, load_id: str) -> None:
        lines.select("line").write.mode("overwrite").parquet(
            f"{arrivals_dir.path}/{load_id}"
        )

    def run_stage(stage: int, lines: DataFrame, publish: bool) -> None:
        FeedLedger(spark, output_dir).take(lines, write_batch)
        reports = capture(stream, publish).select(lit(stage).alias("stage"), "*")
        reports.write.mode("overwrite").parquet(f"{stages_dir.path}/{stage}")

    is_rerun = stages_dir.has("1.done")
    if not is_rerun:
        run_stage(1, recorded_feed.filter(is_early), publish=True)
        stages_dir.write_note("1.done")
    run_stage(2, recorded_feed, publish=is_rerun)
    reader = spark.read.schema("stage int, report string, label string, value double")
    return union_all(reader.parquet(f"{stages_dir.path}/{stage}") for stage in (1, 2))
