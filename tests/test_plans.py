"""Test the query plan properties that jobs rely on to scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, spark_partition_id, when
from postlytics.jobs import cleaning, ingest, models, rankings, sentiment
from postlytics.operators.cleaning import clean_posts
from postlytics.plans import joins, scratch
from postlytics.sources.folders import Folder
from postlytics.sources.tables import read_table
from tests.builders import make_df
from tests.comparing import assert_rows, get_query_plan


@pytest.mark.parametrize(
    "job", [cleaning.clean_posts, sentiment.post_sentiment, ingest.track_keywords]
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_query_plan(job(spark, sample_dir))


def test_ranking_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_query_plan(rankings.most_followed_authors(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "GreaterThan(user.statuses_count,50)" in plan
    assert not re.search(
        r"ReadSchema: .*(retweeted_status|user_mentions|verified|source)", plan
    )


def test_per_group_ranking_applies_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(rankings.top_authors_per_quarter_hour(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan
    assert not re.search(
        r"ReadSchema: .*(retweeted_status|user_mentions|verified|source)", plan
    )


def test_lexicon_is_broadcast_only_within_size_threshold(spark, sample_dir, request):
    assert "BroadcastHashJoin" in get_query_plan(
        sentiment.rate_words(spark, sample_dir)
    )
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in get_query_plan(sentiment.rate_words(spark, sample_dir))


def test_skew_join_distributes_hot_and_null_keys_across_partitions(
    spark, nothing_is_small
):
    join_key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    skewed_df = spark.range(0, 30_000, 1, 100).select(join_key.alias("key"))
    lookup_df = skewed_df.groupBy("key").agg(
        count("*").alias("n"), F.max(length("key")).alias("length")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = joins.left_join_skewed(skewed_df, lookup_df, "key", weight="n")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(length("key").eqNullSafe(col("length")))
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every intermediate table written during a test."""
    plans, original_write = [], scratch.write_measured

    def record_and_write(df, path, **metrics):
        plans.append(get_query_plan(df))
        return original_write(df, path, **metrics)

    monkeypatch.setattr(scratch, "write_measured", record_and_write)
    return plans


def test_topics_do_not_broadcast_words_or_word_pairs(spark, sample_dir, written_plans):
    topics_df = models.post_topics(spark, sample_dir)
    assert written_plans and not any(
        "BroadcastExchange" in plan
        for plan in [*written_plans, get_query_plan(topics_df)]
    )


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_data_uses_shared_root_and_is_deleted_on_scope_exit(spark):
    state = scratch.IterationState("steps")
    with scratch.scratch_scope():
        first_df, metrics = state.save(
            make_df(spark, "n int", [1, 2]), total=F.sum("n")
        )
        second_df, _ = state.save(first_df.filter("n > 1"))
        assert metrics == {"total": 3}
        assert_rows(second_df, [(2,)])
        assert get_input_folder(second_df).is_relative_to(
            urlparse(scratch.get_shared_root(spark)).path
        )
        assert not get_input_folder(first_df).exists()
    assert not get_input_folder(second_df).exists()


def test_multi_step_job_keeps_result_and_deletes_intermediate_data(spark):
    initial_conf = spark.conf.getAll
    intermediate_dirs = []

    def run_steps():
        intermediate_df = scratch.materialize(
            make_df(spark, "n int", [1, 2]), "halfway"
        )
        intermediate_dirs.append(get_input_folder(intermediate_df))
        return intermediate_df.filter("n > 1")

    assert_rows(scratch.materialize_and_clean_up(spark, "result", run_steps), [(2,)])
    assert not intermediate_dirs[0].exists()
    assert {value for _, value in spark.conf.getAll.items() - initial_conf.items()} <= {
        "false"
    }


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_preexisting_folder_cannot_be_deleted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.make()
    with pytest.raises(PermissionError):
        folder.discard()
    assert tmp_path.exists()
