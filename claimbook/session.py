"""SparkSession creation and configuration helpers."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "claimbook") -> SparkSession:
    """Return a session for command-line runs. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions. If unset in local mode, default to one per core instead of 200."""
    config_key = "spark.sql.shuffle.partitions"
    if is_single_machine(spark):
        return int(
            spark.conf.get(config_key, str(spark.sparkContext.defaultParallelism))
        )
    return int(spark.conf.get(config_key))
