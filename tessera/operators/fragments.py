"""Range and round-robin fragment layouts of a ratings relation.

A *layout* is one Parquet dataset partitioned by ``fragment`` (so a query on
some fragments reads only their directories), plus small side folders:

- ``_layout``   JSON rows, append-only and versioned: scheme, N, bounds, rows;
- ``_rejects``  (range only) rows whose rating is NULL or outside [lo, hi];
- ``_applied``  JSON rows naming the feed batches already appended;
- ``_dealt``    (round-robin only) the rows of each append with their ordinals;
                folders of finished appends are no longer needed.

Range fragments use one stored bound list ``b_i = lo + (hi − lo)·i / N`` with
``b_N = hi``: fragment 0 holds ``[b_0, b_1]`` and fragment i > 0 holds
``(b_i, b_{i+1}]``. The same list drives partitioning, appends and pruning.

Round-robin fragments deal rows in a total order over their columns: the
k-th row goes to fragment ``k mod N``. The ordinal is computed with the
two-phase numbering of :mod:`tessera.operators.ordering` and stored with
the row, so appends continue the rotation and audits can check placement.

Appends are idempotent: rows carry their feed ``seq`` and ``batch``, and an
append skips every ``seq`` already stored, so a rerun, a restart or a feed
batch split across micro-batches appends each row exactly once. The
``_applied`` log records which batches each append touched.

Plain Parquet has no transactions, so one writer per layout is assumed, and an
append notes in ``_layout`` what it is about to do before it stores a row. For
round-robin layouts the note names a folder with the rows and their ordinals. The
next append first finishes what an interrupted one left undone, so the rotation
never restarts and no fragment gets ahead. Row counts are observed while writing;
an append never counts the layout again unless the one before it was interrupted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.operators.ordering import with_ordinal
from tessera.session import stable

RANGE = "range"
ROUND_ROBIN = "round_robin"
RATING_COLS = ["userid", "movieid", "rating", "timestamp"]

META_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("scheme", StringType()),
        StructField("n", IntegerType()),
        StructField("lo", DoubleType()),
        StructField("hi", DoubleType()),
        StructField("bounds", ArrayType(DoubleType())),
        StructField("rows", LongType()),
        StructField("pending", StringType()),
    ]
)
REJECTS_SCHEMA = StructType(
    [
        StructField("userid", LongType()),
        StructField("movieid", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("seq", LongType()),
        StructField("batch", LongType()),
    ]
)
LAYOUT_SCHEMA = StructType(
    REJECTS_SCHEMA.fields + [StructField("ordinal", LongType()), StructField("fragment", IntegerType())]
)
APPLIED_SCHEMA = StructType(
    [StructField("batch", LongType()), StructField("rows", LongType()), StructField("version", LongType())]
)


@dataclass(frozen=True)
class LayoutMeta:
    version: int
    scheme: str
    n: int
    lo: float | None
    hi: float | None
    bounds: list[float] | None
    rows: int
    pending: str | None = None  # what an append that has not finished is storing


def check_fragment_count(n) -> int:
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"the number of fragments must be a positive integer, not {n!r}")
    return n


def range_bounds(n: int, lo: float = 0.0, hi: float = 5.0) -> list[float]:
    """``N + 1`` bounds ``lo + (hi − lo)·i / N`` in double arithmetic, the last exactly ``hi``."""
    check_fragment_count(n)
    if not lo < hi:
        raise ValueError("lo must be below hi")
    return [lo + (hi - lo) * i / n for i in range(n)] + [float(hi)]


def range_fragment(value: Column, bounds: list[float]) -> Column:
    """Fragment of ``value`` under ``bounds``; NULL for NULL or out-of-range values.

    An arithmetic guess is corrected against the stored bounds, so the result
    agrees with the bound list exactly, whatever the rounding of the guess.
    """
    n = len(bounds) - 1
    lo, hi = bounds[0], bounds[-1]
    b = F.array(*[F.lit(float(x)) for x in bounds])
    guess = F.least(F.greatest(F.ceil((value - lo) / F.lit((hi - lo) / n)) - 1, F.lit(0)), F.lit(n - 1)).cast("int")

    def bound(i: Column) -> Column:
        return F.element_at(b, i + 1)

    up = F.when((guess < n - 1) & (value > bound(guess + 1)), guess + 1).otherwise(guess)
    down = F.when((up > 0) & (value <= bound(up)), up - 1).otherwise(up)
    return F.when(value.between(lo, hi), down)


def fragments_meeting(bounds: list[float], q_lo: float, q_hi: float) -> list[int]:
    """Range fragments whose bounds can hold a value in ``[q_lo, q_hi]``."""
    ids = []
    for i in range(len(bounds) - 1):
        lower_ok = q_hi >= bounds[i] if i == 0 else q_hi > bounds[i]
        if lower_ok and q_lo <= bounds[i + 1]:
            ids.append(i)
    return ids


def fragment_holding(bounds: list[float], value: float) -> int | None:
    """The one range fragment whose bounds hold ``value``, or None."""
    ids = fragments_meeting(bounds, value, value)
    return ids[0] if ids else None


# -- metadata --------------------------------------------------------------------------


def _write_meta(spark: SparkSession, root: str, meta: LayoutMeta) -> None:
    row = (meta.version, meta.scheme, meta.n, meta.lo, meta.hi, meta.bounds, meta.rows, meta.pending)
    spark.createDataFrame([row], META_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_layout")


def read_meta(spark: SparkSession, root: str) -> LayoutMeta:
    """Latest version of the layout's stored description."""
    rows = spark.read.schema(META_SCHEMA).json(f"{root}/_layout").orderBy(F.col("version").desc()).limit(1).collect()
    if not rows:
        raise FileNotFoundError(f"no layout description under {root}")
    r = rows[0]
    return LayoutMeta(r["version"], r["scheme"], r["n"], r["lo"], r["hi"],
                      list(r["bounds"]) if r["bounds"] is not None else None, r["rows"], r["pending"])


def read_fragments(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows of a layout, with their ``fragment``.

    Read with the declared layout schema, so a layout whose fragments are all
    empty reads as an empty DataFrame (``ordinal`` is NULL for range layouts).
    """
    return spark.read.schema(LAYOUT_SCHEMA).parquet(root)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rows a range layout rejected (NULL or out-of-range ratings)."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{root}/_rejects")


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(APPLIED_SCHEMA).json(f"{root}/_applied")


def _store_counted(rows: DataFrame, root: str, mode: str) -> int:
    """Write rows to their fragments and return how many there were."""
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).partitionBy("fragment").parquet(root)
    return seen.get["rows"]


# -- building layouts -------------------------------------------------------------------


def _with_feed_cols(df: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in RATING_COLS]
    seq = F.col("seq") if "seq" in df.columns else F.lit(None).cast("bigint")
    batch = F.col("batch") if "batch" in df.columns else F.lit(None).cast("bigint")
    return df.select(*cols, seq.cast("bigint").alias("seq"), batch.cast("bigint").alias("batch"))


def range_partition(ratings: DataFrame, root: str, n: int = 5, lo: float = 0.0, hi: float = 5.0) -> None:
    """Write ``ratings`` as a range layout at ``root`` (which must not exist yet).

    Rows with a NULL rating or one outside [lo, hi] go to ``_rejects``.
    """
    spark = ratings.sparkSession
    bounds = range_bounds(check_fragment_count(n), lo, hi)
    rows = _with_feed_cols(ratings).withColumn("fragment", range_fragment(F.col("rating"), bounds))
    stored = _store_counted(rows.where(F.col("fragment").isNotNull()), root, "errorifexists")
    rows.where(F.col("fragment").isNull()).drop("fragment").write.mode("errorifexists").parquet(f"{root}/_rejects")
    _start_log(spark, root)
    _write_meta(spark, root, LayoutMeta(1, RANGE, n, float(lo), float(hi), bounds, stored))


def round_robin_order(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in RATING_COLS]


def round_robin_partition(ratings: DataFrame, root: str, n: int = 5) -> None:
    """Write ``ratings`` as a round-robin layout at ``root`` (which must not exist yet)."""
    spark = ratings.sparkSession
    check_fragment_count(n)
    base = _with_feed_cols(ratings)
    numbered = with_ordinal(base, round_robin_order(base), "ordinal")
    rows = numbered.withColumn("fragment", (F.col("ordinal") % n).cast("int"))
    stored = _store_counted(rows, root, "errorifexists")
    _start_log(spark, root)
    _write_meta(spark, root, LayoutMeta(1, ROUND_ROBIN, n, None, None, None, stored))


def layout_rows(spark: SparkSession, root: str) -> DataFrame:
    """userid, movieid, rating, timestamp, fragment of every stored row."""
    return read_fragments(spark, root).select(*RATING_COLS, F.col("fragment").cast("int").alias("fragment"))


# -- appends ----------------------------------------------------------------------------


def _unapplied(spark: SparkSession, root: str, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop rows whose ``seq`` is already stored (``seq`` is unique per feed row).

    The check is per row, not per batch, so a feed batch split across two
    micro-batches is completed rather than skipped. Only stored rows with a
    ``seq`` at least the smallest incoming one are read, which Parquet
    statistics narrow to the recent files. Rows without a ``seq`` are always new.
    """
    first = rows.agg(F.min("seq")).first()[0]
    if first is None:
        return rows
    seen = stored.where(F.col("seq") >= first).select("seq")
    return rows.join(seen, "seq", "left_anti")


def _start_log(spark: SparkSession, root: str) -> None:
    spark.createDataFrame([], APPLIED_SCHEMA).write.mode("errorifexists").json(f"{root}/_applied")


def _log_batches(spark: SparkSession, root: str, appended: DataFrame, version: int) -> None:
    log = appended.groupBy("batch").agg(F.count(F.lit(1)).alias("rows")).withColumn("version", F.lit(version))
    log.select("batch", "rows", "version").coalesce(1).write.mode("append").json(f"{root}/_applied")


def range_append(rows: DataFrame, root: str) -> DataFrame:
    """Route feed rows (seq, batch, userid, movieid, rating, timestamp) into a range layout.

    In-range rows are appended to their fragments by the stored bounds; the
    rest are appended to the rejects. Returns the rows this call appended to
    fragments, with their fragment. Existing files are never rewritten.
    """
    spark = rows.sparkSession
    meta = read_meta(spark, root)
    before = meta.rows if meta.pending is None else read_fragments(spark, root).count()
    stored = read_fragments(spark, root).select("seq").unionByName(read_rejects(spark, root).select("seq"))
    new = _unapplied(spark, root, _with_feed_cols(rows), stored)
    new = stable(new.withColumn("fragment", range_fragment(F.col("rating"), meta.bounds)))
    under_way = replace(meta, version=meta.version + 1, rows=before, pending="rows")
    _write_meta(spark, root, under_way)
    added = _store_counted(new.where(F.col("fragment").isNotNull()), root, "append")
    new.where(F.col("fragment").isNull()).drop("fragment").write.mode("append").parquet(f"{root}/_rejects")
    _log_batches(spark, root, new.select("seq", "batch"), under_way.version)
    _write_meta(spark, root, replace(under_way, version=under_way.version + 1, rows=before + added, pending=None))
    return new.where(F.col("fragment").isNotNull()).select("seq", *RATING_COLS, "fragment")


def _finish_deal(spark: SparkSession, root: str, meta: LayoutMeta) -> tuple[LayoutMeta, DataFrame]:
    """Store the rows of the noted append that are not in their fragments yet; return them and the layout's new state."""
    dealt = spark.read.schema(LAYOUT_SCHEMA).parquet(f"{root}/_dealt/{meta.pending}")
    there = read_fragments(spark, root).where(F.col("ordinal") >= meta.rows).select("ordinal")
    missing = stable(dealt.join(there, "ordinal", "left_anti"))
    _store_counted(missing, root, "append")
    return _close_deal(spark, root, meta, dealt), missing


def _close_deal(spark: SparkSession, root: str, meta: LayoutMeta, dealt: DataFrame) -> LayoutMeta:
    if applied_batches(spark, root).where(F.col("version") == meta.version).isEmpty():
        _log_batches(spark, root, dealt.select("seq", "batch"), meta.version)
    done = replace(meta, version=meta.version + 1, rows=meta.rows + dealt.count(), pending=None)
    _write_meta(spark, root, done)
    return done


def _note_deal(rows: DataFrame, root: str, meta: LayoutMeta) -> LayoutMeta:
    """Keep rows with the ordinals that follow the C stored ones, then note that they are being appended."""
    numbered = with_ordinal(rows, [F.col("seq").asc_nulls_last()], "_j")
    placed = numbered.withColumn("ordinal", F.col("_j") + F.lit(meta.rows)).withColumn("fragment", (F.col("ordinal") % meta.n).cast("int"))
    noted = replace(meta, version=meta.version + 1, pending=uuid.uuid4().hex)
    placed.select(*LAYOUT_SCHEMA.names).write.parquet(f"{root}/_dealt/{noted.pending}")
    _write_meta(rows.sparkSession, root, noted)
    return noted


def round_robin_append(rows: DataFrame, root: str) -> DataFrame:
    """Deal feed rows, in ascending ``seq``, into a round-robin layout after its C stored rows.

    The j-th new row goes to fragment ``(C + j) mod N``; rows without a ``seq``
    come last. Rows stored before are skipped and change nothing, in whatever order
    parts of a feed arrive. Every row is appended whatever its rating. Returns the
    rows that this call stored, with those that it finished for an interrupted append.
    """
    spark = rows.sparkSession
    meta, left_over = read_meta(spark, root), None
    if meta.pending is not None:
        meta, left_over = _finish_deal(spark, root, meta)
    new = _unapplied(spark, root, _with_feed_cols(rows), read_fragments(spark, root).select("seq"))
    noted = _note_deal(new, root, meta)
    placed = spark.read.schema(LAYOUT_SCHEMA).parquet(f"{root}/_dealt/{noted.pending}")
    _store_counted(placed, root, "append")
    _close_deal(spark, root, noted, placed)
    added = placed if left_over is None else placed.unionByName(left_over)
    return added.select("seq", *RATING_COLS, "fragment")


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row appended from the feed so far: seq, the rating columns and fragment."""
    stored = read_fragments(spark, root).where(F.col("seq").isNotNull())
    return stored.select("seq", *RATING_COLS, F.col("fragment").cast("int").alias("fragment"))


# -- queries over the two layouts -------------------------------------------------------

RANGE_PREFIX = "RangeRatingsPart"
ROUND_ROBIN_PREFIX = "RoundRobinRatingsPart"


def _labelled(df: DataFrame, prefix: str) -> DataFrame:
    name = F.concat(F.lit(prefix), F.col("fragment").cast("string"))
    return df.select(name.alias("fragment_name"), "userid", "movieid", "rating")


def fragment_range_query(spark: SparkSession, range_root: str, rr_root: str, q_lo: float, q_hi: float) -> DataFrame:
    """Ratings with ``q_lo <= rating <= q_hi`` from both layouts, labelled by fragment name.

    Only range fragments whose bounds meet the interval are read (partition
    pruning on ``fragment``); every round-robin fragment is read.
    """
    meta = read_meta(spark, range_root)
    ids = fragments_meeting(meta.bounds, q_lo, q_hi)
    match = F.col("rating").between(q_lo, q_hi)
    rng = read_fragments(spark, range_root).where(F.col("fragment").isin(ids) & match)
    rr = read_fragments(spark, rr_root).where(match)
    return _labelled(rng, RANGE_PREFIX).unionByName(_labelled(rr, ROUND_ROBIN_PREFIX))


def fragment_point_query(spark: SparkSession, range_root: str, rr_root: str, value: float) -> DataFrame:
    """Ratings equal to ``value`` from both layouts; at most one range fragment is read."""
    meta = read_meta(spark, range_root)
    frag = fragment_holding(meta.bounds, value)
    ids = [frag] if frag is not None else []
    match = F.col("rating") == F.lit(float(value))
    rng = read_fragments(spark, range_root).where(F.col("fragment").isin(ids) & match)
    rr = read_fragments(spark, rr_root).where(match)
    return _labelled(rng, RANGE_PREFIX).unionByName(_labelled(rr, ROUND_ROBIN_PREFIX))


def report_lines(matches: DataFrame) -> DataFrame:
    """``fragment_name,userid,movieid,rating`` lines (a rating prints like 3.5 or 4.0)."""
    return matches.select(
        F.concat_ws(",", "fragment_name", F.col("userid").cast("string"), F.col("movieid").cast("string"),
                    F.col("rating").cast("string")).alias("value")
    )


def fragment_summary(spark: SparkSession, range_root: str, rr_root: str) -> DataFrame:
    """One row per fragment of both layouts, empty ones included: layout, fragment, lo, hi, rows."""
    out = []
    for layout, root in ((RANGE, range_root), (ROUND_ROBIN, rr_root)):
        meta = read_meta(spark, root)
        frames = [
            (layout, i,
             meta.bounds[i] if meta.bounds else None,
             meta.bounds[i + 1] if meta.bounds else None)
            for i in range(meta.n)
        ]
        listed = spark.createDataFrame(frames, "layout string, fragment int, lo double, hi double")
        sizes = read_fragments(spark, root).groupBy(F.col("fragment").cast("int").alias("fragment")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        out.append(
            listed.join(sizes, "fragment", "left").select(
                "layout", "fragment", "lo", "hi", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
            )
        )
    return out[0].unionByName(out[1])


def reconstruct(spark: SparkSession, range_root: str, rr_root: str) -> DataFrame:
    """Every stored row: source ('range' for fragments and rejects, 'round_robin'), then the four columns."""
    rng = read_fragments(spark, range_root).select(*RATING_COLS).unionByName(
        read_rejects(spark, range_root).select(*RATING_COLS)
    )
    rr = read_fragments(spark, rr_root).select(*RATING_COLS)
    return rng.select(F.lit(RANGE).alias("source"), *RATING_COLS).unionByName(
        rr.select(F.lit(ROUND_ROBIN).alias("source"), *RATING_COLS)
    )


def layout_audit(source: DataFrame, range_root: str, rr_root: str) -> DataFrame:
    """Completeness, disjointness and placement of both layouts against ``source``, as multisets.

    One row per layout: source_rows, stored_rows, rejected_rows, missing_rows,
    extra_rows, misplaced_rows and ok.

    Everything comes from one aggregation: the source rows, the range layout
    (fragments and rejects) and the round-robin layout are tagged and
    unioned, grouped by the four row values (grouping treats NULLs as equal),
    and the per-group copies are compared. Only the final numbers reach the
    driver-side result.
    """
    spark = source.sparkSession
    rmeta = read_meta(spark, range_root)
    qmeta = read_meta(spark, rr_root)
    zero = F.lit(0)
    one = F.lit(1)
    expected = F.coalesce(range_fragment(F.col("rating"), rmeta.bounds), F.lit(-1))

    def tagged(df: DataFrame, src=zero, rng=zero, rej=zero, rr=zero, rng_bad=zero, rr_bad=zero) -> DataFrame:
        return df.select(
            *RATING_COLS,
            src.alias("_src"), rng.alias("_rng"), rej.alias("_rej"), rr.alias("_rr"),
            rng_bad.cast("int").alias("_rng_bad"), rr_bad.cast("int").alias("_rr_bad"),
        )

    rstored = read_fragments(spark, range_root)
    qstored = read_fragments(spark, rr_root)
    union = (
        tagged(source, src=one)
        .unionByName(tagged(rstored, rng=one, rng_bad=F.col("fragment").cast("int") != expected))
        .unionByName(tagged(read_rejects(spark, range_root), rej=one))
        .unionByName(tagged(qstored, rr=one, rr_bad=F.col("fragment").cast("bigint") != F.col("ordinal") % qmeta.n))
    )
    groups = union.groupBy(*RATING_COLS).agg(
        *[F.sum(c).alias(c) for c in ("_src", "_rng", "_rej", "_rr", "_rng_bad", "_rr_bad")]
    )
    kept_range = F.col("_rng") + F.col("_rej")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    figures = groups.agg(
        total("_src").alias("source_rows"),
        total("_rng").alias("range_stored"),
        total("_rej").alias("range_rejected"),
        total(F.greatest(F.col("_src") - kept_range, zero)).alias("range_missing"),
        total(F.greatest(kept_range - F.col("_src"), zero)).alias("range_extra"),
        total("_rng_bad").alias("range_misplaced"),
        total("_rr").alias("rr_stored"),
        total(F.greatest(F.col("_src") - F.col("_rr"), zero)).alias("rr_missing"),
        total(F.greatest(F.col("_rr") - F.col("_src"), zero)).alias("rr_extra"),
        total("_rr_bad").alias("rr_misplaced"),
    )
    cols = "layout string, source_rows bigint, stored_rows bigint, rejected_rows bigint, " \
           "missing_rows bigint, extra_rows bigint, misplaced_rows bigint"
    per_layout = figures.select(
        F.explode(
            F.array(
                F.struct(F.lit(RANGE).alias("layout"), "source_rows", F.col("range_stored").alias("stored_rows"),
                         F.col("range_rejected").alias("rejected_rows"), F.col("range_missing").alias("missing_rows"),
                         F.col("range_extra").alias("extra_rows"), F.col("range_misplaced").alias("misplaced_rows")),
                F.struct(F.lit(ROUND_ROBIN).alias("layout"), "source_rows", F.col("rr_stored").alias("stored_rows"),
                         F.lit(0).cast("bigint").alias("rejected_rows"), F.col("rr_missing").alias("missing_rows"),
                         F.col("rr_extra").alias("extra_rows"), F.col("rr_misplaced").alias("misplaced_rows")),
            )
        ).alias("r")
    ).select("r.*")
    out = per_layout.select(*[F.col(c.split()[0]) for c in cols.split(", ")])
    ok = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & (F.col("misplaced_rows") == 0)
    return out.withColumn("ok", ok)
