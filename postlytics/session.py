"""SparkSession factory for the CLI and tests."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession whose time zone defaults to UTC.

    The library's results do not depend on the session time zone or ANSI mode, so an application
    that already has a session should use its own. If ``master`` is omitted, it is determined
    by ``spark-submit``.
    """
    builder = SparkSession.builder.appName("postlytics")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (conf or {})).getOrCreate()
