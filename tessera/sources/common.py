"""Shared reader plumbing: typed rows plus a quarantine, or a failing strict mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERMISSIVE = "permissive"
STRICT = "strict"


@dataclass(frozen=True)
class Loaded:
    """Result of a reader: the rows that parsed and the quarantined rest.

    Both are lazy DataFrames over the same input; every input row lands in
    exactly one of them. ``rejects`` carries the raw text and a ``reason``.
    """

    rows: DataFrame
    rejects: DataFrame


def split_by_reason(
    parsed: DataFrame,
    reason: Column,
    row_cols: list,
    reject_cols: list,
    mode: str,
    what: str,
    key: Column,
) -> Loaded:
    """Split ``parsed`` on a NULL-when-valid ``reason`` column.

    In strict mode the first malformed row fails the job with its key and
    reason; the check sits in a filter so the optimizer cannot prune it.
    """
    if mode not in (PERMISSIVE, STRICT):
        raise ValueError(f"mode must be {PERMISSIVE!r} or {STRICT!r}, not {mode!r}")
    tagged = parsed.withColumn("reason", reason)
    if mode == STRICT:
        failure = F.raise_error(
            F.concat(F.lit(f"malformed {what} "), F.coalesce(key.cast("string"), F.lit("?")),
                     F.lit(": "), F.col("reason"))
        )
        checked = tagged.where(F.when(F.col("reason").isNotNull(), failure).otherwise(F.lit(True)))
        return Loaded(checked.select(*row_cols), tagged.where(F.lit(False)).select(*reject_cols))
    return Loaded(
        tagged.where(F.col("reason").isNull()).select(*row_cols),
        tagged.where(F.col("reason").isNotNull()).select(*reject_cols),
    )
