"""Report writers.

Each writer takes a DataFrame and a target folder and uses Spark's own
writers. ``mode`` follows Spark's save modes and defaults to
"errorifexists", so nothing at an existing folder is touched unless the
caller asks: "overwrite" replaces an earlier report there, "append" adds
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.common import Loaded


def keep_rejects(spark: SparkSession, loaded: Loaded, name: str, quarantine: str | None, mode: str) -> DataFrame:
    """Write what a reader rejected to ``quarantine`` (a fresh shared folder if none is named); return the rows it took."""
    loaded.rejects.write.mode(mode).parquet(quarantine or scratch_path(spark, f"{name}-quarantine"))
    return loaded.rows


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a one-string-column DataFrame as text lines."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode(mode).text(path)


def write_sorted_csv(df: DataFrame, path: str, order: list[str], mode: str = "errorifexists") -> None:
    """Write a small result as one headerless CSV file sorted by ``order``.

    The result is moved to one partition and sorted there, so the single
    file holds the rows in order (sorting before a shuffle would not keep it).
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode(mode).option("header", False).csv(path)


def write_cells(top: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ranked cells as headerless ``x,y,z`` lines in rank order, one file."""
    lines = top.select(
        "rank", F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string"), F.col("z").cast("string")).alias("value")
    )
    lines.repartition(1).sortWithinPartitions("rank").select("value").write.mode(mode).text(path)


def name_count_lines(spark: SparkSession, name: str, count: int) -> DataFrame:
    """The two-row report of a counting query: its name, then the count."""
    return spark.createDataFrame([(name,), (str(int(count)),)], "value string")


def write_name_count(spark: SparkSession, name: str, count: int, path: str, mode: str = "errorifexists") -> None:
    """Write the two-row name-and-count report as one text file (rows stay in order)."""
    name_count_lines(spark, name, count).coalesce(1).write.mode(mode).text(path)
