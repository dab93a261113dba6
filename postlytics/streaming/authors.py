"""Author-level live tables. Each micro-batch is pre-aggregated by author before being merged into storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    explode,
    lit,
    sequence,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from postlytics.functions.scores import (
    POLARITIES,
    mean_rating,
    polarity,
    score_aggregates,
)
from postlytics.functions.times import (
    DAY,
    QUARTER_HOUR,
    period_index,
    period_start,
    utc_date,
)
from postlytics.operators.authors import activity_bursts, merge_sessions
from postlytics.operators.cleaning import clean_posts, flatten_posts
from postlytics.operators.scoring import TokenScoreAggregator, word_scores
from postlytics.plans.scratch import materialize
from postlytics.sources.folders import Folder
from postlytics.sources.reports import export_reports, read_report
from postlytics.sources.stored_table import StoredTable, by_day
from postlytics.sources.tiered_table import TieredTable, summed_by
from postlytics.streaming.live_table import LiveTable


class PolarityCounts(LiveTable):
    """Running author scores over a stream of posts, with the polarity report exported after each batch.

    Counts are updated incrementally from the old and new polarity of only the authors in the batch.
    """

    _REPORT = "polarity_counts"

    def __init__(self, spark: SparkSession, path: str, lexicon: DataFrame):
        super().__init__(path)
        self._folder = Folder(spark, path)
        self._score = TokenScoreAggregator(word_scores(lexicon))
        scores_schema = "screen_name string, n_matches bigint, total_rating bigint"
        self._authors = TieredTable(
            spark, f"{path}/author_scores", scores_schema, summed_by("screen_name")
        )
        self._sides = TieredTable(
            spark, f"{path}/sides", "side string, n bigint", summed_by("side")
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        def to_deltas(authors: DataFrame, delta: int) -> DataFrame:
            return authors.select(
                polarity(col("total_rating")).alias("side"), lit(delta).alias("n")
            )

        matched = self._score(clean_posts(batch)).filter(col("n_matches") > 0)
        score_deltas = materialize(
            matched.groupBy("screen_name").agg(*score_aggregates()), "author-changes"
        )
        old_scores = self._authors.look_up(score_deltas.select("screen_name"))
        new_scores = summed_by("screen_name")(old_scores.unionByName(score_deltas))
        # Write the polarity counts first, because their deltas depend on the pre-update author scores.
        self._sides.add(
            summed_by("side")(
                to_deltas(old_scores, -1).union(to_deltas(new_scores, 1))
            ),
            load_id,
        )
        self._authors.add(score_deltas, load_id)
        export_reports(
            self._folder.spark, {self._REPORT: self._counts()}, self._folder.path
        )

    def _counts(self) -> DataFrame:
        totals = (F.sum(when(col("side") == label, col("n"))) for label in POLARITIES)
        return self._sides.read().agg(*map(zeroifnull, totals)).toDF(*POLARITIES)

    def authors(self) -> DataFrame:
        """Return the current ``rating`` of every author with at least one lexicon match."""
        return self._authors.read().select("screen_name", mean_rating())

    def read(self) -> DataFrame:
        if not self._folder.has(self._REPORT):
            return self._counts()
        return read_report(self._folder.spark, self._folder.path, self._REPORT)


class AuthorSessions(LiveTable):
    """Per-author sessions, including open ones, split on inactivity gaps longer than ``max_gap`` seconds.

    Spark's session windows emit a session only after the watermark closes it, and shuffle all of an
    author's posts to one task. Instead, sessions are partitioned by end date, and each batch is
    merged into the partitions whose sessions it can affect.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap: int = QUARTER_HOUR):
        super().__init__(path)
        self._max_gap = max_gap
        self._table = StoredTable(
            spark,
            f"{path}/sessions",
            "screen_name string, first_at timestamp_ltz, last_at timestamp_ltz, n_posts bigint, n_retweets bigint",
            by_day(unix_seconds("last_at")),
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        def merge(sessions: DataFrame, bursts: DataFrame) -> DataFrame:
            return merge_sessions(sessions.unionByName(bursts), self._max_gap)

        self._table.merge(
            activity_bursts(flatten_posts(batch), self._max_gap),
            load_id,
            merge,
            self._days_within_reach,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _days_within_reach(self, bursts: DataFrame) -> set[str]:
        """Return the dates within ``max_gap`` of the bursts, plus the end dates of sessions overlapping those dates."""
        start = unix_seconds("first_at")
        end = unix_seconds("last_at")
        day_indices = sequence(
            period_index(start - self._max_gap, DAY),
            period_index(end + self._max_gap, DAY),
        )
        day_starts = transform(
            day_indices, lambda day_index: period_start(day_index, DAY)
        )
        nearby_days = self._table.partitions_of(
            bursts.select(explode(day_starts).alias("last_at"))
        )
        later_days = {
            day
            for day in self._table.partitions()
            if nearby_days and day > min(nearby_days)
        } - nearby_days
        if not later_days:
            return nearby_days
        session_days = sequence(utc_date(start), utc_date(end)).cast("array<string>")
        overlapping = self._table.read(later_days).filter(
            arrays_overlap(session_days, lit(sorted(nearby_days)))
        )
        return nearby_days | self._table.partitions_of(overlapping)
