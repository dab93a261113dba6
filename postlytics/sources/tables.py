"""Read Parquet input tables from a data directory and manage catalog tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlytics.schemas import INPUT_TABLES
from postlytics.sources.folders import Folder

DEFAULT_DATABASE = "postlytics"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so express a single file as a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create a catalog database at ``path`` unless one with that name already exists."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database is named by letters, digits and '_', not {database!r}"
        )
    location = Folder(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def drop_relation_if_exists(spark: SparkSession, database: str, name: str) -> str:
    """Drop a view or external table if it exists and return its quoted name. Data files are not deleted."""
    table = f"`{database}`.`{name}`"
    table_type = (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )
    if table_type == "MANAGED":
        raise ValueError(
            f"{table} is a managed table, and replacing it would delete its files"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")
    return table


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: str,
    source: str = "parquet",
    **options: str,
) -> None:
    """Register ``path`` as an external table, replacing any external table or view with the same name."""
    table = drop_relation_if_exists(spark, database, name)
    spark.catalog.createTable(
        table, Folder(spark, path).uri(), source, StructType.fromDDL(schema), **options
    )


def save_table(df: DataFrame, database: str, name: str, tables_dir: str) -> DataFrame:
    """Save ``df`` as a catalog table at ``tables_dir/name``, overwriting any existing one, and return the table."""
    spark = df.sparkSession
    create_database(spark, database, tables_dir)
    table = f"`{database}`.`{name}`"
    df.write.saveAsTable(
        table,
        format="parquet",
        mode="overwrite",
        path=Folder(spark, f"{tables_dir}/{name}").uri(),
    )
    return spark.table(table)
