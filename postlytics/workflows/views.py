"""Publish the analysis as a database of named tables and views for SQL users."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules
from postlytics.operators.scoring import explode_words
from postlytics.schemas import INPUT_TABLES
from postlytics.sources.json_posts import posts_query
from postlytics.sources.tables import (
    DEFAULT_DATABASE,
    create_database,
    drop_relation_if_exists,
    register_table,
    save_table,
)
from postlytics.sources.text_files import load_lexicon


@dataclass(frozen=True)
class RankingLengths:
    """The row limit for each published ranking."""

    top_hashtags: int = 10
    top_locations: int = 5
    top_authors: int = 10
    top_clients: int = 3
    most_followed: int = 10
    most_retweeted: int = 10


DEFAULT_LENGTHS = RankingLengths()

# The catalog stores views as SQL text, so these queries duplicate the operator logic. Tests verify that they match.
# {db} expands to the database prefix, including the dot, or to an empty string for temporary views.
_POST_VIEWS = {
    "flat_posts": "SELECT * EXCEPT (`user`, entities), `user`.*, entities.* FROM {db}raw_posts",
    "remove_spam": """
        SELECT * FROM {db}flat_posts
        WHERE statuses_count > {rules.min_statuses}
          AND try_divide(friends_count, followers_count) > {rules.min_ratio}
          AND char_length(text) > {rules.min_length}
          AND coalesce(array_size(hashtags) < {rules.max_hashtags}, true)""",
    "clean_posts": """
        SELECT *, retweeted_status.`user`.screen_name AS retweeted_screen_name,
               array_size(hashtags) AS n_hashtags, array_size(user_mentions) AS n_mentions
        FROM {db}remove_spam WHERE text RLIKE '[a-zA-Z0-9]' AND location RLIKE '[a-zA-Z0-9]'""",
    "split_words": "SELECT id, screen_name, split(text, ' ') AS words FROM {db}clean_posts",
    "extract_client": """
        SELECT id, screen_name, label AS source, substr(label, 2) AS client
        FROM (
            SELECT id, screen_name, substr(left(source, instr(source, '</a>') - 1), instr(source, '>')) AS label
            FROM {db}clean_posts)""",
    "top_hashtags": """
        SELECT ht, count(*) AS countht FROM (SELECT explode(hashtags.text) AS ht FROM {db}clean_posts)
        WHERE ht IS NOT NULL GROUP BY ALL ORDER BY countht DESC, ht LIMIT {lengths.top_hashtags}""",
    "top_locations": """
        SELECT location, count(*) AS cnt FROM {db}clean_posts
        GROUP BY ALL ORDER BY cnt DESC, location LIMIT {lengths.top_locations}""",
    "top_authors": """
        SELECT screen_name, count(id) AS cnt_id FROM {db}clean_posts
        WHERE screen_name IS NOT NULL GROUP BY ALL ORDER BY cnt_id DESC, screen_name LIMIT {lengths.top_authors}""",
    "top_clients": """
        SELECT source, count(*) AS cnt_source FROM {db}extract_client
        WHERE source IS NOT NULL GROUP BY ALL ORDER BY cnt_source DESC, source LIMIT {lengths.top_clients}""",
    "most_followed": """
        SELECT screen_name, followers_count FROM {db}clean_posts
        ORDER BY followers_count DESC, screen_name NULLS LAST LIMIT {lengths.most_followed}""",
    "most_retweeted": """
        SELECT screen_name, count(*) AS cnt_screen_name
        FROM (SELECT retweeted_status.`user`.screen_name FROM {db}clean_posts)
        WHERE screen_name IS NOT NULL
        GROUP BY ALL ORDER BY cnt_screen_name DESC, screen_name LIMIT {lengths.most_retweeted}""",
}

_WORD_VIEWS = {
    "rate_words": "SELECT id, screen_name, word, rating FROM {db}post_words JOIN {db}lexicon USING (word)",
    "author_sentiment": """
        SELECT screen_name, avg(rating) AS rating FROM {db}rate_words GROUP BY ALL ORDER BY rating DESC""",
    # Posts with a null author bypass the join. The REBALANCE hint lets AQE split partitions skewed by a hot author key.
    "location_sentiment": """
        WITH activity AS (SELECT screen_name, location, count(*) AS n_posts FROM {db}clean_posts GROUP BY ALL),
        authors AS (SELECT /*+ REBALANCE */ screen_name, avg(rating) AS rating FROM {db}rate_words GROUP BY ALL)
        SELECT location, sum(n_posts * rating) / sum(n_posts) FILTER (WHERE rating IS NOT NULL) AS rating
        FROM (
            SELECT * FROM activity LEFT JOIN authors USING (screen_name) WHERE screen_name IS NOT NULL
            UNION ALL SELECT *, NULL FROM activity WHERE screen_name IS NULL)
        GROUP BY ALL""",
    "polarity_counts": """
        SELECT count_if(rating > 0) AS positive, count_if(rating < 0) AS negative, count_if(rating = 0) AS neutral
        FROM {db}author_sentiment""",
}

PUBLISHED_NAMES = ("raw_posts", "lexicon", *_POST_VIEWS, "post_words", *_WORD_VIEWS)


def publish_views(
    spark: SparkSession,
    posts_path: str,
    lexicon_path: str,
    database: str,
    tables_dir: str,
    rules: SpamRules = DEFAULT_RULES,
    lengths: RankingLengths = DEFAULT_LENGTHS,
) -> None:
    """Publish every stage and report in ``database``, replacing earlier definitions.

    The Parquet posts and lexicon are registered as external tables. ``post_words`` is materialized in
    ``tables_dir`` as a snapshot at call time; everything else is a view.
    """
    create_database(spark, database, tables_dir)
    register_table(spark, database, "raw_posts", posts_path, INPUT_TABLES["posts"])
    register_table(spark, database, "lexicon", lexicon_path, INPUT_TABLES["lexicon"])
    _publish_stages(spark, database, tables_dir, rules, lengths)


def publish_landed_files(
    spark: SparkSession,
    landing_dir: str,
    word_list_file: str,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    rules: SpamRules = DEFAULT_RULES,
    lengths: RankingLengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Publish every stage and report over a landing directory of JSON lines, and return their row counts.

    ``raw_posts`` is a view over ``raw_lines``, an external table on the landing directory. Files that arrive later are
    therefore visible immediately to new sessions, and to running sessions after ``REFRESH TABLE raw_lines``.
    The lexicon and ``post_words`` are materialized in ``tables_dir`` as snapshots at call time.
    """
    load_lexicon(spark, word_list_file, database, tables_dir)
    register_table(
        spark,
        database,
        "raw_lines",
        landing_dir,
        "line string",
        "text",
        recursiveFileLookup="true",
    )
    spark.sql(
        f"CREATE VIEW {drop_relation_if_exists(spark, database, 'raw_posts')} AS {posts_query(f'`{database}`.raw_lines')}"
    )
    _publish_stages(spark, database, tables_dir, rules, lengths)
    return count_published_rows(spark, database)


def refresh_landed_tables(spark: SparkSession, database: str, tables_dir: str) -> None:
    """Refresh a database created by :func:`publish_landed_files` to pick up new files, without redefining views."""
    spark.catalog.refreshTable(f"`{database}`.raw_lines")
    _save_post_words(spark, database, tables_dir)


def _publish_stages(
    spark: SparkSession,
    database: str,
    tables_dir: str,
    rules: SpamRules,
    lengths: RankingLengths,
) -> None:
    _create_views(spark, _POST_VIEWS, rules, lengths, database)
    _save_post_words(spark, database, tables_dir)
    _create_views(spark, _WORD_VIEWS, rules, lengths, database)


def _save_post_words(spark: SparkSession, database: str, tables_dir: str) -> None:
    save_table(
        explode_words(spark.table(f"`{database}`.split_words")),
        database,
        "post_words",
        tables_dir,
    )


def publish_temporary_views(
    posts: DataFrame,
    lexicon: DataFrame,
    rules: SpamRules = DEFAULT_RULES,
    lengths: RankingLengths = DEFAULT_LENGTHS,
) -> None:
    """Publish every stage and report as a session-scoped temporary view, without writing any data."""
    spark = posts.sparkSession
    posts.createOrReplaceTempView("raw_posts")
    lexicon.createOrReplaceTempView("lexicon")
    _create_views(spark, _POST_VIEWS, rules, lengths)
    explode_words(spark.table("split_words")).createOrReplaceTempView("post_words")
    _create_views(spark, _WORD_VIEWS, rules, lengths)


def _create_views(
    spark: SparkSession,
    views: dict[str, str],
    rules: SpamRules,
    lengths: RankingLengths,
    database: str | None = None,
) -> None:
    view_type, db = ("VIEW", f"`{database}`.") if database else ("TEMPORARY VIEW", "")
    for name, query in views.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {db}{name} AS {query.format(db=db, rules=rules, lengths=lengths)}"
        )


def count_published_rows(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each published table and view."""
    queries = (
        f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM `{database}`.{name}"
        for name in PUBLISHED_NAMES
    )
    return spark.sql(" UNION ALL ".join(queries))


def read_published_reports(spark: SparkSession, database: str) -> DataFrame:
    """Query the eight reports and the raw post count, returning ``report``, ``label`` and ``value`` columns."""
    db = f"`{database}`."
    labelled_reports = [
        *(ranking.name for ranking in fields(RankingLengths)),
        "location_sentiment",
    ]
    unpivot_expr = (
        "stack(3, 'positive', positive, 'negative', negative, 'neutral', neutral)"
    )
    queries = [
        f"SELECT 'raw_posts' AS report, string(NULL) AS label, double(count(*)) AS value FROM {db}raw_posts",
        f"SELECT 'polarity_counts', {unpivot_expr} FROM {db}polarity_counts",
        *(f"SELECT '{name}', * FROM {db}{name}" for name in labelled_reports),
    ]
    return spark.sql(" UNION ALL ".join(queries))
