"""Profile the fields observed in the raw feed and compare them with the declared schema."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import ArrayType, DataType, StructType

from postlytics.schemas import POST

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_STATS_SCHEMA = "path string, json_type string, n_values long, n_lines long, first_seen long, last_seen long"


def profile_feed_schema(feed_df: DataFrame, schema: str = POST) -> DataFrame:
    """Return value counts, line counts and first and last seen times per ``path`` and ``json_type``, at any depth.

    Paths have the form ``entities.hashtags[].text`` and are ``declared`` if present in the DDL ``schema``. Lines that
    are not complete JSON objects are skipped, and duplicate keys use the last value. Arbitrary nesting requires
    recursion, so tasks traverse the documents in Python. Only per-batch aggregates are shuffled.
    """
    batch_stats_df = feed_df.select(
        "line", unix_micros("received_at").alias("seen")
    ).mapInArrow(_tally, _PATH_STATS_SCHEMA)
    is_declared = col("path").isin(
        [path[1:] for path in _declared_paths(StructType.fromDDL(schema))]
    )
    return batch_stats_df.groupBy(
        "path", "json_type", is_declared.alias("declared")
    ).agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_lines").alias("n_lines"),
        timestamp_micros(F.min("first_seen")).alias("first_seen"),
        timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )


def _declared_paths(data_type: DataType) -> list[str]:
    if isinstance(data_type, StructType):
        children = {f".{field.name}": field.dataType for field in data_type}
    else:
        children = (
            {"[]": data_type.elementType} if isinstance(data_type, ArrayType) else {}
        )
    return [
        prefix + suffix
        for prefix, child_type in children.items()
        for suffix in ["", *_declared_paths(child_type)]
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)


def _extract_path_types(line: str | None) -> tuple[tuple[str, type], ...]:
    """Return the path and type of every value in a JSON object, or an empty tuple for any other input."""
    try:
        document = _DECODER.decode(line or "")
    except (ValueError, RecursionError):
        return ()
    path_values = list(document.items()) if isinstance(document, dict) else []
    for path, value in path_values:
        if isinstance(value, dict):
            path_values += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            path_values += [(f"{path}[]", child) for child in value]
    return tuple((path, type(value)) for path, value in path_values)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute per-batch statistics for each path and JSON type.

    Most lines share one of a few structures, so lines are grouped by structure before aggregating by field.
    """
    aggregations = [
        ("n_values", "sum"),
        ("n_lines", "sum"),
        ("first_seen", "min"),
        ("last_seen", "max"),
    ]
    schema = pa.schema(
        {"path": pa.string(), "json_type": pa.string()}
        | {name: pa.int64() for name, _ in aggregations}
    )
    for batch in batches:
        timestamps_by_structure, rows = {}, []
        for line, timestamp in zip(
            batch["line"].to_pylist(), batch["seen"].to_pylist()
        ):
            timestamps_by_structure.setdefault(_extract_path_types(line), []).append(
                timestamp
            )
        for structure, timestamps in timestamps_by_structure.items():
            valid_timestamps = [
                timestamp for timestamp in timestamps if timestamp is not None
            ]
            line_stats = (
                len(timestamps),
                min(valid_timestamps, default=None),
                max(valid_timestamps, default=None),
            )
            # An escape in a key can decode to a lone surrogate, which cannot be encoded as UTF-8.
            rows += [
                (
                    path.encode(errors="replace"),
                    _JSON_TYPES[value_type],
                    count * len(timestamps),
                    *line_stats,
                )
                for (path, value_type), count in Counter(structure).items()
            ]
        if rows:
            by_field = pa.table(list(zip(*rows)), schema=schema).group_by(
                ["path", "json_type"], use_threads=False
            )
            yield from by_field.aggregate(aggregations).rename_columns(
                schema.names
            ).to_batches()
