"""Builders for small test inputs. All accounts, locations and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlytics.operators.cleaning import clean_posts, flatten_posts
from postlytics.schemas import INPUT_TABLES

START_TIME = datetime(2025, 6, 24)


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def _to_structs(values, key: str):
    return None if values is None else [{key: value} for value in values]


def post(
    id=1,
    author="zed",
    text="plain words here",
    at=0,
    location="Midtown",
    tags=(),
    mentions=(),
    urls=(),
    retweet_of=None,
    original_text="the original text",
    source='<a href="x">App</a>',
    statuses=100,
    friends=50,
    followers=100,
    retweet_count=0,
) -> dict:
    """Build a nested post, clean by default. ``at`` is seconds after ``START_TIME``, or a raw ``created_at`` value."""
    original = {"text": original_text, "user": {"screen_name": retweet_of}}
    return {
        "id": id,
        "created_at": (
            timestamp_at(at).strftime("%a %b %d %H:%M:%S +0000 %Y")
            if isinstance(at, int)
            else at
        ),
        "source": source,
        "favorited": False,
        "retweet_count": retweet_count,
        "retweeted_status": None if retweet_of is None else original,
        "entities": {
            "urls": _to_structs(urls, "expanded_url"),
            "user_mentions": _to_structs(mentions, "screen_name"),
            "hashtags": _to_structs(tags, "text"),
        },
        "text": text,
        "user": {
            "screen_name": author,
            "name": author and author.title(),
            "friends_count": friends,
            "followers_count": followers,
            "statuses_count": statuses,
            "verified": False,
            "location": location,
        },
    }


def delete_notice(id) -> dict:
    """Build the feed message that reports a post as deleted."""
    return {"delete": {"status": {"id": id}}}


def make_feed_rows(lines, first_line_id: int = 1, spacing: float = 1) -> list[tuple]:
    """Build ``feed_lines`` rows from raw lines or posts, with arrival times ``spacing`` seconds apart."""
    return [
        (
            line_id,
            timestamp_at(line_id * spacing).replace(tzinfo=UTC),
            line if isinstance(line, str) else json.dumps(line),
        )
        for line_id, line in enumerate(lines, first_line_id)
    ]


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))

    def as_record(row) -> dict:
        if isinstance(row, dict):
            return row
        return dict(
            zip(
                arrow_schema.names,
                row if isinstance(row, tuple) else (row,),
                strict=True,
            )
        )

    return pa.Table.from_pylist([as_record(row) for row in rows], arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts, tuples or scalars. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_flat_posts_df(spark: SparkSession, posts) -> DataFrame:
    """Create a DataFrame of flattened posts."""
    return flatten_posts(make_df(spark, "posts", posts))


def make_clean_posts_df(spark: SparkSession, posts) -> DataFrame:
    """Create a DataFrame of the posts that pass the cleaning filters."""
    return clean_posts(make_df(spark, "posts", posts))


def add_file(data_dir: Path, table: str, rows) -> None:
    """Add one Parquet file to an input table."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(rows, table), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write the given input tables to ``data_dir`` and return its path. Omitted tables are created empty."""
    for name in INPUT_TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
