"""Live tables with one row per post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, unix_seconds

from postlytics.functions.scores import mean_rating
from postlytics.functions.times import HOUR
from postlytics.operators.cleaning import clean_posts
from postlytics.operators.retweets import (
    first_hour_retweets,
    message_sightings,
    with_messages_of,
)
from postlytics.operators.scoring import TokenScoreAggregator, word_scores
from postlytics.plans.joins import fits_broadcast
from postlytics.plans.scratch import cached, materialize
from postlytics.plans.shapes import first_per_group
from postlytics.schemas import POST
from postlytics.sources.json_posts import parse_posts
from postlytics.sources.stored_table import StoredTable, by_day, by_id_range
from postlytics.streaming.live_table import LiveTable


class ScoredPosts(LiveTable):
    """Sentiment score of each cleaned post in a stream of feed lines, partitioned by ingestion date."""

    def __init__(self, spark: SparkSession, path: str, lexicon: DataFrame):
        super().__init__(path)
        self._score = TokenScoreAggregator(word_scores(lexicon))
        self._table = StoredTable(
            spark,
            f"{path}/scored_posts",
            "line_id bigint, received_at timestamp_ltz, id bigint, screen_name string, n_matches bigint, rating double",
            by_day(unix_seconds("received_at")),
            clustered=True,
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        scored = self._score(clean_posts(parse_posts(batch)))
        self._table.append(scored.withColumn("rating", mean_rating()), load_id)

    def read(self) -> DataFrame:
        return self._table.read()


class DistinctPosts(LiveTable):
    """Posts from a stream of feed lines, deduplicated by ID to keep the first delivery.

    Duplicates can arrive arbitrarily late, so tracking IDs in the state store would cause unbounded state.
    Existing IDs are read from the stored table instead, pruned to the batch's ID range partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._table = StoredTable(
            spark, f"{path}/posts", f"line_id bigint, {POST}", by_id_range()
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        posts = first_per_group(
            parse_posts(batch).filter(col("id").isNotNull()), ["id"], ["line_id"]
        )
        if not self._table.partitions():
            self._table.append(posts, load_id)
            return
        with cached(posts):
            incoming_ids = posts.select("id")
            existing_ids = self._table.read(
                self._table.partitions_of(incoming_ids), without_load=load_id
            ).select("id")
            if fits_broadcast(incoming_ids):
                existing_ids = existing_ids.join(
                    broadcast(incoming_ids), "id", "left_semi"
                )
            self._table.append(posts.join(existing_ids, "id", "left_anti"), load_id)

    def read(self) -> DataFrame:
        return self._table.read()


class FirstHourRetweets(LiveTable):
    """First-hour retweet counts for each original post in a stream, regardless of arrival order.

    A narrow projection of each post (a sighting) is stored partitioned by date, and for originals also by
    ID range. Each batch recomputes the originals that share a message and a date with one of its posts.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = "id bigint, created bigint, is_retweet boolean, message binary"
        self._sightings = StoredTable(
            spark, f"{path}/sightings", schema, by_day(col("created")), clustered=True
        )
        self._originals = StoredTable(
            spark, f"{path}/originals", schema, by_id_range(), clustered=True
        )
        self._table = StoredTable(
            spark,
            f"{path}/first_hours",
            "id bigint, n_retweets bigint, first_delay bigint",
            by_id_range(),
        )

    def update(self, batch: DataFrame, load_id: str) -> None:
        incoming = materialize(message_sightings(batch), "sightings")
        is_initial_load = not self._sightings.partitions()
        self._sightings.append(incoming, load_id)
        self._originals.append(incoming.filter(~col("is_retweet")), load_id)
        if is_initial_load:
            originals = incoming.filter(~col("is_retweet"))
            retweets = incoming.filter("is_retweet")
        else:
            originals = self._affected_originals(incoming)
            retweets = self._same_messages_near(originals, HOUR).filter("is_retweet")
        self._table.upsert(
            first_hour_retweets(originals, retweets), load_id, key=["id"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _affected_originals(self, incoming: DataFrame) -> DataFrame:
        """Return all sightings of the originals that ``incoming`` may affect, since an ID can recur on any date."""
        candidates = self._same_messages_near(incoming, -HOUR).filter(
            ~col("is_retweet")
        )
        affected_ids = materialize(candidates.select("id").distinct(), "ids")
        originals = self._originals.read(self._originals.partitions_of(affected_ids))
        return materialize(originals.join(affected_ids, "id", "left_semi"), "affected")

    def _same_messages_near(
        self, sightings: DataFrame, offset_seconds: int
    ) -> DataFrame:
        """Read sightings of the same messages from the partitions of ``created`` and ``created + offset_seconds``."""
        bounds = sightings.select(
            explode(array("created", col("created") + offset_seconds)).alias("created")
        )
        return with_messages_of(
            self._sightings.read(self._sightings.partitions_of(bounds)), sightings
        )
