"""Live tables of time-windowed aggregates, partitioned by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window

from postlytics.functions.scores import mean_rating, score_aggregates
from postlytics.operators.cleaning import clean_posts, filter_dated_posts
from postlytics.operators.countries import keep_known_countries
from postlytics.operators.feed import capture_health
from postlytics.operators.hashtags import hashtag_leaders, quarter_hour_hashtag_counts
from postlytics.operators.scoring import TokenScoreAggregator, word_scores
from postlytics.plans.scratch import cached
from postlytics.sources.stored_table import StoredTable, by_day
from postlytics.streaming.live_table import LiveTable


def _window_table(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> StoredTable:
    schema = ", ".join(["window_start timestamp_ltz", *columns])
    return StoredTable(spark, path, schema, by_day(unix_seconds("window_start")))


class HashtagLeaders(LiveTable):
    """Top ``k`` hashtags per 15-minute tumbling window in a stream of posts.

    Late data can move any hashtag into the top ``k``, so all counts are retained, in files rather than
    the state store. Each batch appends its counts and re-ranks the affected date partitions.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        super().__init__(path)
        self._k = k
        self._counts = _window_table(
            spark, f"{path}/counts", ["ht string", "countht bigint"]
        )
        self._board = _window_table(
            spark, f"{path}/board", ["rank int", "ht string", "countht bigint"]
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        with cached(quarter_hour_hashtag_counts(clean_posts(batch))) as counts:
            affected_partitions = self._counts.partitions_of(counts)
            self._counts.append(counts, load_id)
        self._board.replace_partitions(
            hashtag_leaders(self._counts.read(affected_partitions), self._k)
        )

    def read(self) -> DataFrame:
        return self._board.read()


class CountrySentiment(LiveTable):
    """Post count and pooled rating per country, over windows of ``length`` that slide by ``slide_duration``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lexicon: DataFrame,
        countries: DataFrame,
        length: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(path)
        self._score = TokenScoreAggregator(word_scores(lexicon))
        self._countries = countries
        self._window = window(timestamp_seconds("created"), length, slide_duration)
        self._table = _window_table(
            spark,
            f"{path}/windows",
            [
                "country string",
                "n_posts bigint",
                "n_matches bigint",
                "total_rating bigint",
            ],
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        scored = self._score(
            filter_dated_posts(
                keep_known_countries(clean_posts(batch), self._countries)
            )
        )
        totals = scored.groupBy(self._window, "country").agg(
            count("*").alias("n_posts"), *score_aggregates()
        )
        deltas = totals.withColumn("window_start", col("window.start")).drop("window")
        self._table.accumulate(deltas, load_id, key=["window_start", "country"])

    def read(self) -> DataFrame:
        return self._table.read().select(
            "window_start", "country", "n_posts", mean_rating()
        )


class CaptureHealth(LiveTable):
    """Metrics from :func:`~postlytics.operators.feed.capture_health` over a stream of feed lines.

    Uses a streaming aggregation whose state is one small row per 10-minute window. Each batch upserts
    the windows that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        metric_names = (
            "n_lines",
            "n_malformed",
            "n_limits",
            "n_posts",
            "n_late",
            "max_lag",
        )
        self._table = _window_table(
            spark, f"{path}/health", [f"{name} bigint" for name in metric_names]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return capture_health(stream)

    def update(self, batch: DataFrame, load_id: str) -> None:
        if self._table.has_load(load_id):
            # The state store only advances when a batch is evaluated, so force evaluation on replay too.
            batch.write.format("noop").mode("append").save()
        self._table.upsert(batch, load_id, key=["window_start"])

    def read(self) -> DataFrame:
        return self._table.read()
