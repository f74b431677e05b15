"""Rating jobs: feed loading, fragment layouts and their queries, sort, join and table storage.

Layout jobs build the range and round-robin layouts of the ``ratings`` table
(N = 5 over [0, 5]) in fresh folders under the shared checkpoint folder, then
run their query against the stored layouts. Query reports go to the folder the
caller names, under Spark's save mode ``mode``; without one, to a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments, joins, ordering, quality
from tessera.session import scratch_path, stable
from tessera.sinks.reports import write_lines
from tessera.sources import ratings as feed_reader
from tessera.sources import tables

FRAGMENTS = 5
RANGE_QUERY = (1.5, 3.5)
POINT_QUERY = 4.5
EXTENT_COLUMN = "rating"


def _ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return tables.read(spark, table_dir, "ratings")


def _feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return tables.read(spark, table_dir, "rating_feed")


def build_layouts(spark: SparkSession, table_dir: str) -> tuple[str, str]:
    """Write both layouts of ``ratings`` to fresh folders; return (range_root, round_robin_root)."""
    ratings = _ratings(spark, table_dir)
    range_root = scratch_path(spark, "range-layout")
    rr_root = scratch_path(spark, "round-robin-layout")
    fragments.range_partition(ratings, range_root, FRAGMENTS)
    fragments.round_robin_partition(ratings, rr_root, FRAGMENTS)
    return range_root, rr_root


def load_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed ratings from the raw feed, written as a ratings table; unparsable lines are quarantined."""
    loaded = feed_reader.load_ratings(_feed(spark, table_dir))
    root = scratch_path(spark, "loaded-ratings")
    loaded.rows.write.mode("errorifexists").parquet(f"{root}/ratings")
    loaded.rejects.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/ratings")


def feed_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed rows per arrival batch by load outcome."""
    return quality.feed_quality(_feed(spark, table_dir))


def feed_batch_latency(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long the ratings of each feed batch took from their timestamp to their arrival."""
    return quality.feed_latency(_feed(spark, table_dir), tables.read(spark, table_dir, "feed_batches"))


def range_partition_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratings split into five equal-width rating ranges; returns the stored, fragment-labelled rows."""
    root = scratch_path(spark, "range-layout")
    fragments.range_partition(_ratings(spark, table_dir), root, FRAGMENTS)
    return fragments.layout_rows(spark, root)


def round_robin_partition_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratings dealt in turn into five fragments; returns the stored, fragment-labelled rows."""
    root = scratch_path(spark, "round-robin-layout")
    fragments.round_robin_partition(_ratings(spark, table_dir), root, FRAGMENTS)
    return fragments.layout_rows(spark, root)


def _accepted_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_reader.load_ratings(_feed(spark, table_dir)).rows


def range_insert_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed ratings routed into the range layout by its stored bounds; returns the appended rows."""
    range_root = scratch_path(spark, "range-layout")
    fragments.range_partition(_ratings(spark, table_dir), range_root, FRAGMENTS)
    return fragments.range_append(_accepted_feed(spark, table_dir), range_root)


def round_robin_insert_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed ratings dealt into the round-robin layout after its stored rows; returns the appended rows."""
    rr_root = scratch_path(spark, "round-robin-layout")
    fragments.round_robin_partition(_ratings(spark, table_dir), rr_root, FRAGMENTS)
    return fragments.round_robin_append(_accepted_feed(spark, table_dir), rr_root)


def _report(spark: SparkSession, matches: DataFrame, name: str, report: str | None, mode: str) -> DataFrame:
    fixed = stable(matches)
    write_lines(fragments.report_lines(fixed), report or scratch_path(spark, name), mode)
    return fixed


def fragment_range_query(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Ratings in [1.5, 3.5] from both layouts, reading only the range fragments that can match."""
    range_root, rr_root = build_layouts(spark, table_dir)
    matches = fragments.fragment_range_query(spark, range_root, rr_root, *RANGE_QUERY)
    return _report(spark, matches, "range-query", report, mode)


def fragment_point_query(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Ratings equal to 4.5 from both layouts, reading one range fragment."""
    range_root, rr_root = build_layouts(spark, table_dir)
    matches = fragments.fragment_point_query(spark, range_root, rr_root, POINT_QUERY)
    return _report(spark, matches, "point-query", report, mode)


def fragment_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every fragment of both layouts with its bounds and size, empty ones included."""
    return fragments.fragment_summary(spark, *build_layouts(spark, table_dir))


def layout_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Completeness, disjointness and placement of both layouts against ratings."""
    return fragments.layout_audit(_ratings(spark, table_dir), *build_layouts(spark, table_dir))


def reconstruct_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ratings relation rebuilt from each layout's stored rows."""
    return fragments.reconstruct(spark, *build_layouts(spark, table_dir))


def _new_table(spark: SparkSession, rows: DataFrame, table: str | None, name: str) -> DataFrame:
    """Store rows as the catalog table ``table``, which must not exist yet; without a name, in a fresh shared folder."""
    if table is None:
        return joins.store_table(rows, scratch_path(spark, name))
    rows.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return spark.table(table)


def parallel_sort_ratings(spark: SparkSession, table_dir: str, table: str | None = None) -> DataFrame:
    """Ratings sorted by rating (NULLs last, ties by the other columns) into a new table, with positions."""
    ratings = _ratings(spark, table_dir)
    cols = ["userid", "movieid", "rating", "timestamp"]
    tie = ["userid", "movieid", "timestamp"]
    ordered = ordering.global_sort(ratings.select(*cols), "rating", tie).select("position", *cols)
    return _new_table(spark, ordered, table, "sorted-ratings")


def parallel_join_ratings_movies(spark: SparkSession, table_dir: str, table: str | None = None) -> DataFrame:
    """Ratings joined with their movies into a new table, each matching pair once."""
    joined = joins.ratings_with_movies(_ratings(spark, table_dir), tables.read(spark, table_dir, "movies"))
    return _new_table(spark, joined, table, "rated-movies")


def movie_rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per catalogued movie: count, mean, extremes and time span of its in-range ratings."""
    return joins.movie_rating_summary(_ratings(spark, table_dir), tables.read(spark, table_dir, "movies"))


def movies_liked_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per movie, the ten others most often liked by the same users."""
    return joins.liked_together(_ratings(spark, table_dir), tables.read(spark, table_dir, "movies"))


def row_ordinal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratings numbered 0..n-1 in a total order over their columns (NULLs last)."""
    ratings = _ratings(spark, table_dir)
    order = [F.col(c).asc_nulls_last() for c in ("userid", "movieid", "rating", "timestamp")]
    return ordering.with_ordinal(ratings.select("userid", "movieid", "rating", "timestamp"), order, "ordinal")


def key_extent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least and greatest rating and the number of non-NULL ratings."""
    return ordering.key_extent(_ratings(spark, table_dir), EXTENT_COLUMN)


def store_relation_table(spark: SparkSession, table_dir: str, table: str | None = None) -> DataFrame:
    """Ratings stored as a new table and read back whole."""
    return _new_table(spark, _ratings(spark, table_dir), table, "stored-ratings")


def load_movies_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """The movie catalog written as '_'-separated lines and loaded back with a declared schema."""
    root = scratch_path(spark, "movies-text")
    feed_reader.write_movies_text(tables.read(spark, table_dir, "movies"), f"{root}/lines")
    loaded = feed_reader.read_movies_text(spark, f"{root}/lines")
    loaded.rejects.write.mode("errorifexists").parquet(f"{root}/rejected")
    return loaded.rows
