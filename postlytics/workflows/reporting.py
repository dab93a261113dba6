"""Process exported report files: build chart data, aggregate by country and repair legacy exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, asc_nulls_last, col, lit, row_number

from postlytics.functions.scores import POLARITIES
from postlytics.operators.countries import country_sentiment
from postlytics.operators.rankings import client_share
from postlytics.operators.sentiment import polarity_share
from postlytics.plans.shapes import union_all
from postlytics.sources.reports import (
    read_csv,
    read_report,
    read_unquoted_reports,
    split_unquoted_lines,
    write_csv,
)
from postlytics.sources.text_files import load_countries

_BAR_CHARTS = ("top_hashtags", "top_authors", "most_followed", "most_retweeted")
CHARTED_REPORTS = (*_BAR_CHARTS, "top_clients", "polarity_counts", "location_sentiment")


def build_chart_series(
    spark: SparkSession, reports_dir: str, countries: DataFrame
) -> DataFrame:
    """Build numbered data points for the seven charts from the exported reports alone. Does not render the charts.

    Each series is bounded by the size of a top-k report or of the country list.
    """

    def load_report(name: str) -> DataFrame:
        return read_report(spark, reports_dir, name)

    def to_series(
        chart: str, df: DataFrame, value_col: str, order: Column
    ) -> DataFrame:
        columns = (lit(chart), df.columns[0], col(value_col).cast("double"), order)
        return df.select(*columns).toDF("chart", "label", "value", "order")

    polarity_order = array_position(lit(list(POLARITIES)), col("sentiment"))
    charts = [
        *(
            to_series(
                name, load_report(name).toDF("label", "n"), "n", -col("n").cast("long")
            )
            for name in _BAR_CHARTS
        ),
        to_series(
            "client_share",
            client_share(load_report("top_clients")),
            "pct",
            -col("cnt_source"),
        ),
        to_series(
            "polarity_share",
            polarity_share(load_report("polarity_counts")),
            "pct",
            polarity_order,
        ),
        to_series(
            "country_sentiment",
            country_sentiment(load_report("location_sentiment"), countries),
            "sentiment",
            lit(0),
        ),
    ]
    point_no = row_number().over(
        Window.partitionBy("chart").orderBy("order", asc_nulls_last("label"))
    )
    return union_all(charts).select("chart", point_no.alias("point"), "label", "value")


def chart_series_from_files(
    spark: SparkSession, reports_dir: str, country_file: str
) -> DataFrame:
    """Build the seven chart series from a directory of exported reports and a file of country names."""
    return build_chart_series(spark, reports_dir, load_countries(spark, country_file))


def country_report(
    spark: SparkSession, unquoted_reports_dir: str, country_file: str
) -> DataFrame:
    """Aggregate a directory of unquoted location reports by country. Malformed lines are skipped."""
    locations = split_unquoted_lines(
        read_unquoted_reports(spark, unquoted_reports_dir)
    ).filter("is_good")
    return country_sentiment(locations, load_countries(spark, country_file))


def repair_reports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Rewrite unquoted report lines as valid CSV in ``output_dir/repaired``, then read back and return the result.

    ``lines`` has columns ``file_name`` and ``line``. Malformed lines are written as is to ``output_dir/quarantine``.
    """
    parsed = split_unquoted_lines(lines)
    parsed.filter(~col("is_good")).select("file_name", "line").write.parquet(
        f"{output_dir}/quarantine", "overwrite"
    )
    write_csv(
        parsed.filter("is_good").select("file_name", "location", "rating"),
        f"{output_dir}/repaired",
    )
    return read_csv(
        lines.sparkSession,
        f"{output_dir}/repaired",
        "file_name string, location string, rating double",
    )
