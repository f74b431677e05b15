"""Text-to-value parsing shared by every reader.

All parsing uses built-in Spark expressions (``split``, ``btrim``, ``rlike``,
``try_cast``), so it runs inside whole-stage code generation and never raises
on dirty input: a value that does not read is NULL. Readers turn NULLs into
quarantine rows or, in strict mode, into a job failure.

Multi-part values (points, rectangles, feed lines) are parsed in stages, one
projection per step, so every intermediate is computed once per row: Catalyst
does not inline an expensive expression into several consumers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent: 12, -3.5, .5, 7., 2e0, 1.5E-3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The only accepted timestamp layout, checked before the calendar check.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# White space trimmed from fields: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_MAX_DOUBLE = 1.7976931348623157e308


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, CR, LF, FF, VT)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def finite(v: Column) -> Column:
    """True when a double is finite (not NaN, not infinite)."""
    return v.between(-_MAX_DOUBLE, _MAX_DOUBLE)


def decimal_from_trimmed(t: Column) -> Column:
    """Already-trimmed text as a finite double; NULL unless a plain decimal number."""
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & finite(v), v)


def decimal_or_null(text: Column) -> Column:
    """Trimmed text as a finite double; NULL when it is not a plain decimal number."""
    return decimal_from_trimmed(strip_ws(text))


def long_from_trimmed(t: Column) -> Column:
    """Already-trimmed text as a 64-bit integer; NULL when not an integer or out of range."""
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def long_or_null(text: Column) -> Column:
    return long_from_trimmed(strip_ws(text))


def with_computed(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add (or replace) columns whose expressions are evaluated exactly once per row.

    The values are produced by a one-element ``inline``. Filters on them
    cannot be pushed below that generator, so the optimizer never copies an
    expensive parse expression into a filter or into several consumers.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[v.alias(k) for k, v in cols.items()]))))


def with_number_fields(
    df: DataFrame, text: Column, sep: str, names: list[str], kinds: list[str] | None = None
) -> DataFrame:
    """Split ``text`` on the literal ``sep`` and add one typed column per name.

    Each part is trimmed and read as ``kinds[i]`` ('double' for a finite
    decimal, 'long' for a 64-bit integer; 'double' by default). A column is
    NULL when the text is NULL, does not split into exactly ``len(names)``
    parts, or that part does not read. The result holds the input columns
    plus ``names``.
    """
    kinds = kinds or ["double"] * len(names)
    parts = f"_{names[0]}__parts"
    out = df.withColumn(parts, F.split(text, _regex_quote(sep), -1))
    trimmed = [f"_{n}__t" for n in names]
    out = out.withColumns({t: strip_ws(F.get(F.col(parts), i)) for i, t in enumerate(trimmed)})
    readers = {"double": decimal_from_trimmed, "long": long_from_trimmed}
    shape_ok = F.size(F.col(parts)) == len(names)
    out = with_computed(
        out, {n: F.when(shape_ok, readers[k](F.col(t))) for n, k, t in zip(names, kinds, trimmed)}
    )
    return out.drop(parts, *trimmed)


def all_present(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def with_timestamp(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: text ``YYYY-MM-DD HH:MM:SS`` (24-hour, real calendar date) as TIMESTAMP_NTZ.

    The layout is checked by pattern first; the calendar check (no 2019-04-31,
    no hour 24, no second 60) comes from building the value field by field.
    """
    t = f"_{name}__t"
    out = df.withColumn(t, strip_ws(text))
    tc = F.col(t)

    def part(pos: int, n: int) -> Column:
        return F.substring(tc, pos, n).try_cast("int")

    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    ok = tc.rlike(TIMESTAMP_PATTERN) & (part(18, 2) < 60)
    return with_computed(out, {name: F.when(ok, built)}).drop(t)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, whatever the session's time zone."""
    day = F.datediff(ts, F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
    seconds = (day * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def with_lenient_timestamp(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: text that begins like ``Y-M-D h:m:s``, too large fields rolled over into the next larger ones.

    So 2019-04-31 is 1 May. Fields may have one digit, what follows the seconds
    is ignored, and hour 12 is midnight, as on a 12-hour clock without a mark.
    """
    found = F.regexp_extract(strip_ws(text), r"^[0-9]{1,4}(-[0-9]{1,4}){2} +[0-9]{1,4}(:[0-9]{1,4}){2}", 0)
    out = df.withColumn(f"_{name}__p", F.split(found, "[-: ]+"))
    part = [F.get(F.col(f"_{name}__p"), i).try_cast("int") for i in range(6)]
    day = F.date_add(F.add_months(F.make_date(part[0], F.lit(1), F.lit(1)), part[1] - 1), part[2] - 1)
    time = F.make_dt_interval(F.lit(0), F.when(part[3] == 12, 0).otherwise(part[3]), part[4], part[5])
    return with_computed(out, {name: day.cast("timestamp_ntz") + time}).drop(f"_{name}__p")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)
