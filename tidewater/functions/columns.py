"""Column expressions shared by every layer.

Each helper maps Columns to a Column built only from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation and never calls into Python.
The helpers pin down the cleaning rules of the warehouse: which characters
count as padding, how fares round, how weekdays are named and how date
differences are counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space characters stripped from both ends of an ID: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000 (the full-width space).
# Tabs and line breaks are not padding and stay.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Passenger type codes: exact, case-sensitive labels; anything else is 99.
PASSENGER_TYPE_CODES = {"ADULT": "2", "CHILD": "1", "INFANT": "0"}
OTHER_PASSENGER_TYPE_CODE = "99"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WIDE_SPACES = [ch for ch in UNICODE_SPACES if ch != " "]
_WIDE_SET = ", ".join(f"'{ch}'" for ch in _WIDE_SPACES)
_ALL_SPACES = UNICODE_SPACES


def trim_key_sql(ref: str) -> str:
    """:func:`trim_key` as SQL text."""
    t = f"trim({ref})"
    return (f"CASE WHEN substring({t}, 1, 1) IN ({_WIDE_SET}) "
            f"OR substring({t}, -1, 1) IN ({_WIDE_SET}) "
            f"THEN btrim({t}, '{_ALL_SPACES}') ELSE {t} END")


def trim_key(c: Column | str) -> Column:
    """Strip Unicode spaces from both ends of a string; NULL stays NULL.

    Plain spaces are stripped first with the fast ASCII trim; the full
    Unicode trim runs only when an end character is still a wider space,
    which is rare. Both orders give the same result.
    """
    if isinstance(c, str):
        return F.expr(trim_key_sql("`" + c.replace("`", "``") + "`"))
    ascii_trimmed = F.trim(c)
    wide_end = (F.substring(ascii_trimmed, 1, 1).isin(*_WIDE_SPACES)
                | F.substring(ascii_trimmed, -1, 1).isin(*_WIDE_SPACES))
    return F.when(wide_end, F.btrim(ascii_trimmed, F.lit(UNICODE_SPACES))).otherwise(ascii_trimmed)


def to_date(c: Column | str) -> Column:
    """Calendar date of a date or zone-less datetime."""
    return _col(c).cast("date")


def to_datetime(c: Column | str) -> Column:
    """Zone-less wall-clock datetime."""
    return _col(c).cast("timestamp_ntz")


def day_of_week(c: Column | str) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'; NULL for NULL."""
    return F.date_format(_col(c).cast("date"), "EEEE")


def is_weekend_day(day_name: Column | str) -> Column:
    """True for a Saturday or Sunday weekday name."""
    return _col(day_name).isin("Saturday", "Sunday")


def fare_to_int(c: Column | str) -> Column:
    """Round a decimal fare to whole yen, halves away from zero."""
    return F.round(_col(c).cast("decimal(38,3)"), 0).cast("long")


def passenger_type_code(c: Column | str) -> Column:
    """Encode the passenger type: ADULT 2, CHILD 1, INFANT 0, else 99."""
    c = _col(c)
    expr = None
    for label, code in PASSENGER_TYPE_CODES.items():
        expr = (F.when(c == label, code) if expr is None
                else expr.when(c == label, code))
    return expr.otherwise(OTHER_PASSENGER_TYPE_CODE)


def member_flag(passenger_id: Column | str) -> Column:
    """A ticket is a member ticket when it carries any member number, even ''."""
    return _col(passenger_id).isNotNull()


def is_identified(passenger_id: Column | str) -> Column:
    """A member number that can follow a person: neither NULL nor ''."""
    c = _col(passenger_id)
    return c.isNotNull() & (c != "")


def sold_out_flag(remaining_rooms: Column | str) -> Column:
    """True exactly when zero rooms remain; NULL and negative give false."""
    return _col(remaining_rooms).eqNullSafe(F.lit(0))


def sold_quantity(total: Column | str, remaining: Column | str) -> Column:
    """Total minus remaining, unclamped; NULL when either side is NULL."""
    return _col(total) - _col(remaining)


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """Floating-point division that yields NULL for a zero denominator."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def round_rate(c: Column | str, places: int = 4) -> Column:
    """Round a floating-point rate to ``places`` decimals.

    Scaling by a power of ten before rounding rounds the double itself, so
    57/800 (stored as 0.071249999...) gives 0.0712, the way a columnar SQL
    engine rounds doubles; rounding its shortest decimal text would give 0.0713.
    """
    scale = float(10 ** places)
    return F.round(_col(c).cast("double") * scale) / scale


def rate(n: Column | str, d: Column | str, places: int = 4) -> Column:
    """``n / d`` rounded to ``places`` decimals; NULL for a zero denominator."""
    return round_rate(safe_divide(n, d), places)


def date_diff(end: Column | str, start: Column | str, unit: str = "day") -> Column:
    """Signed ``end - start`` after casting both to dates.

    Days and weeks count elapsed time (weeks truncate toward zero); months,
    quarters and years count the calendar boundaries crossed, so January 31
    to February 1 is one month.
    """
    e, s = _col(end).cast("date"), _col(start).cast("date")
    unit = unit.lower()
    if unit == "day":
        return F.datediff(e, s).cast("long")
    if unit == "week":
        days = F.datediff(e, s)
        return (F.signum(days) * F.floor(F.abs(days) / 7)).cast("long")
    if unit == "month":
        return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("long")
    if unit == "quarter":
        return ((F.year(e) * 4 + F.quarter(e)) - (F.year(s) * 4 + F.quarter(s))).cast("long")
    if unit == "year":
        return (F.year(e) - F.year(s)).cast("long")
    raise ValueError(f"unknown date part: {unit}")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c).cast("date"), "month")


def audit_timestamp(as_of=None) -> Column:
    """Build time stamped on every row of a published table."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def completed_years(birth: Column | str, as_of) -> Column:
    """Whole years from ``birth`` to the ``as_of`` date."""
    b = _col(birth)
    ref = F.lit(as_of).cast("date")
    years = F.year(ref) - F.year(b)
    before_birthday = (F.month(ref) < F.month(b)) | (
        (F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("long")


def age_band(birth: Column | str, as_of) -> Column:
    """Ten-year age band at ``as_of`` (37 years gives 30); NULL if unborn."""
    b = _col(birth)
    years = completed_years(b, as_of)
    return F.when(b <= F.lit(as_of).cast("date"),
                  (F.floor(years / 10) * 10).cast("long"))


def one_row_per_key(df, keys: list[str]):
    """Keep one row per key: the smallest by the other columns in order, NULLs first.

    A deterministic stand-in for "any row of the key", so that rebuilding a
    table from the same input gives the same contents. It is a min over a
    struct, a combinable aggregate, so repeated keys shrink map-side.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def spread(df, *keys: str):
    """Bring rows with equal ``keys`` together, in as many parts as the session has shuffle partitions.

    IDs compress so well that Spark would merge parts, judged by their stored size, into ones
    that take gigabytes in memory. Naming the number keeps them apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def literal_rows(spark, rows, schema):
    """A small DataFrame of literal ``rows`` built inside the JVM.

    ``createDataFrame`` from Python rows runs through a Python worker; for a
    handful of report or log rows an inline array of literal structs avoids
    starting one.
    """
    fields = schema.fields
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    if not structs:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in fields])
