"""Column expressions shared by the operators.

All helpers return ``Column`` objects built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions import vocab


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 hex of the pipe-joined values; NULL parts read as the empty string."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def date_key(c: str | Column) -> Column:
    """Integer yyyyMMdd of a date; NULL stays NULL."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(c: str | Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    d = col(c)
    return F.year(d) * 12 + F.month(d)


def months_between_whole(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``."""
    return (month_index(later) - month_index(earlier)).cast("int")


def cohort(c: str | Column, granularity: str = "quarter") -> Column:
    """First day of the quarter (or month) of a date."""
    if granularity not in ("quarter", "month"):
        raise ValueError(f"granularity must be 'quarter' or 'month', got {granularity!r}")
    return F.trunc(col(c), granularity)


def severity(bucket: str | Column) -> Column:
    """Rank of a delinquency bucket: current 0 ... default 4; unknown 0."""
    b = col(bucket)
    expr = F.lit(0)
    for rank, name in enumerate(vocab.BUCKETS):
        if rank:
            expr = F.when(b == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def bucket_name(rank: str | Column) -> Column:
    """Inverse of :func:`severity`."""
    r = col(rank)
    expr = F.lit(vocab.BUCKETS[0])
    for i, name in enumerate(vocab.BUCKETS):
        if i:
            expr = F.when(r == i, F.lit(name)).otherwise(expr)
    return expr


def score_band(score: str | Column) -> Column:
    """Score band of a credit score by the inclusive band ranges; NULL outside."""
    s = col(score)
    expr = F.lit(None).cast("string")
    for name, lo, hi in reversed(vocab.SCORE_BAND_RANGES):
        expr = F.when(s.between(lo, hi), F.lit(name)).otherwise(expr)
    return expr


def is_amortizing(product: str | Column) -> Column:
    return col(product).isin(*vocab.AMORTIZING_PRODUCTS)


def is_revolving(product: str | Column) -> Column:
    return col(product).isin(*vocab.REVOLVING_PRODUCTS)


def is_terminal_status(status: str | Column) -> Column:
    return col(status).isin(*vocab.TERMINAL_STATUSES)


def is_delinquent(bucket: str | Column) -> Column:
    return col(bucket).isin(*vocab.DELINQUENT_BUCKETS)


def round_half_up(x: str | Column, scale: int, precision: int = 18) -> Column:
    """Round a double half up to ``scale`` places as ``decimal(precision, scale)``.

    ``floor(x * 10^s + 0.5)`` is evaluated in doubles, then rescaled exactly in
    decimal arithmetic, so the result does not depend on how the engine casts
    doubles to decimals at ties.  Values that do not fit give NULL.
    """
    limit = 10.0 ** precision
    raised = col(x).cast("double") * F.lit(10.0 ** scale)
    units = F.floor(F.when(F.abs(raised) < F.lit(limit), raised) + F.lit(0.5))
    fits = F.abs(units) < F.lit(limit)
    scaled = units.cast(DecimalType(precision, 0)) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(fits, scaled.cast(DecimalType(precision, scale)))


def fits_decimal(x: str | Column, precision: int, scale: int) -> Column:
    """True when a double fits ``decimal(precision, scale)`` after rounding."""
    return F.abs(col(x)) < F.lit(10.0 ** (precision - scale))


def round_cents_half_even(amount_cents: str | Column) -> Column:
    """Round a double amount in cents half to even, giving whole cents (double)."""
    return F.rint(col(amount_cents))


def cents_to_money(cents: str | Column, precision: int = 12) -> Column:
    """Whole cents (double or integer) to ``decimal(precision, 2)`` currency units."""
    units = col(cents).cast(DecimalType(precision + 2, 0))
    return (units * F.lit(Decimal("0.01"))).cast(DecimalType(precision, 2))


def money_to_cents(amount: str | Column) -> Column:
    """Currency units as decimal to an exact integer number of cents."""
    return (col(amount) * F.lit(100)).cast("long")


def clamp(x: str | Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), col(x)))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def join_accounts(left: DataFrame, right: DataFrame, on: str | list[str] = "loan_id", how: str = "inner") -> DataFrame:
    """Join two tables that grow with the number of accounts or borrowers; both sides are dealt by key.

    Spark judges a stored table by its compressed size.  That can make millions of accounts look
    small enough to gather in the driver and copy to every task, which the hint prevents.
    """
    return left.join(right.hint("merge"), on, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating NULL as a value; key columns come from the left.

    Segments such as (product_type, score_band) keep a NULL score band as its
    own group, which a plain equi-join would drop.
    """
    r = right
    renamed = {}
    for k in keys:
        tmp = f"__rk_{k}"
        r = r.withColumnRenamed(k, tmp)
        renamed[k] = tmp
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(renamed[k])))
    return joined.drop(*renamed.values())


def array_literal_dates(dates) -> Column:
    """An array of date literals, for exploding bounded parameter lists."""
    return F.array(*[F.to_date(F.lit(str(d))) for d in dates])
