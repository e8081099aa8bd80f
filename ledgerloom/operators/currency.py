"""Currency conversion into CNY at the previous month's ringgit rate.

Entities that book in ringgit are read from the entity mapping.  The rate of a
month is the stored ringgit rate rounded half away from zero to 4 decimals.
A missing rate converts to NULL (never to the unconverted amount); two rates
for a month that a converted row needs stop the job.  Converted amounts are
exact: DECIMAL(20,4) x DECIMAL(16,4) = DECIMAL(37,8).

Modes of the non-ringgit rows:

* ``copy`` - the converted value is the original (daily refresh, close, restate);
* ``keep`` - the row keeps its previous converted value (closing one month of
  a table whose other rows are already converted).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import RINGGIT
from ledgerloom.functions.cache import per_application
from ledgerloom.functions.dates import as_date
from ledgerloom.functions.text import CONVERTED, RATE, norm_key
from ledgerloom.sources.tables import bounded_broadcast

# A rate table holds one row per month and currency: a few hundred rows over
# decades, so broadcasting it is always safe.
RATE_TABLE_MAX_ROWS = 10_000


def ringgit_entities(entity_map: DataFrame, currency: str = RINGGIT) -> DataFrame:
    """Distinct normalized names of entities booking in ``currency``."""
    return (
        entity_map.filter(F.col("book_currency") == currency)
        .select(norm_key("entity").alias("_entity_key"))
        .distinct()
        .withColumn("_foreign", F.lit(True))
    )


def month_rates(fx_rates: DataFrame, currency: str = RINGGIT) -> DataFrame:
    """Per rate month: how many rates exist and the rounded rate (any of them)."""
    return (
        fx_rates.filter(F.col("currency") == currency)
        .groupBy(F.col("rate_month").alias("_rate_month"))
        .agg(
            F.count(F.lit(1)).alias("_rate_rows"),
            F.max(F.round(F.col("rate"), 4).cast(RATE)).alias("_rate"),
        )
    )


def checked_rate(month: Column = None) -> Column:
    """The joined rate, failing the job if the month holds two or more rates."""
    msg = F.concat(F.lit("duplicate exchange rate for month "), F.col("_rate_month").cast("string"))
    return F.when(F.col("_rate_rows") > 1, F.raise_error(msg)).otherwise(F.col("_rate"))


def with_rates(df: DataFrame, entity_map: DataFrame, fx_rates: DataFrame, rate_month: Column) -> DataFrame:
    """Adds ``_foreign`` (books in ringgit) and the rate of ``rate_month`` to each row.

    Both lookups are small and broadcast after a size check; the fact side is
    never shuffled.
    """
    foreign = bounded_broadcast(ringgit_entities(entity_map), bound_by=entity_map)
    rates = bounded_broadcast(month_rates(fx_rates), RATE_TABLE_MAX_ROWS, bound_by=fx_rates)
    out = df.withColumn("_entity_key", norm_key("entity")).join(foreign, "_entity_key", "left")
    out = out.withColumn("_rate_month", rate_month).join(rates, "_rate_month", "left")
    return out.withColumn("_foreign", F.coalesce(F.col("_foreign"), F.lit(False)))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop("_entity_key", "_foreign", "_rate_month", "_rate_rows", "_rate")


def convert(
    df: DataFrame,
    entity_map: DataFrame,
    fx_rates: DataFrame,
    columns,
    rate_month: Column = None,
    scope: Column = None,
    others: str = "copy",
) -> DataFrame:
    """Sets ``<c>_converted`` for each column ``c``.

    ``rate_month`` gives the rate month per row (default: the month before the
    row's period).  Rows outside ``scope`` keep their existing converted value
    (NULL if the column does not exist yet).  In scope, ringgit rows are
    multiplied by the rate; other rows copy the original (``others='copy'``)
    or keep their converted value (``others='keep'``).
    """
    if others not in ("copy", "keep"):
        raise ValueError("others must be 'copy' or 'keep'")
    if rate_month is None:
        rate_month = _previous_month()
    out = with_rates(df, entity_map, fx_rates, rate_month)
    present = set(df.columns)
    existing = tuple(f"{c}_converted" in present for c in columns)
    if scope is None:
        updates = _updates(tuple(columns), others, existing)
    else:
        updates = _build_updates(tuple(columns), others, existing, scope)
    return _drop_helpers(out.withColumns(updates))


@per_application
def _previous_month():
    return F.add_months(F.col("period"), -1)


@per_application
def _updates(columns, others, existing):
    return _build_updates(columns, others, existing, None)


def _build_updates(columns, others, existing, scope):
    in_scope = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    updates = {}
    for c, has_previous in zip(columns, existing):
        target = f"{c}_converted"
        previous = F.col(target).cast(CONVERTED) if has_previous else F.lit(None).cast(CONVERTED)
        foreign_value = F.when(F.col(c).isNull(), F.lit(None).cast(CONVERTED)).otherwise(
            (F.col(c) * checked_rate()).cast(CONVERTED)
        )
        other_value = F.col(c).cast(CONVERTED) if others == "copy" else previous
        updates[target] = (
            F.when(~in_scope, previous)
            .when(F.col("_foreign"), foreign_value)
            .otherwise(other_value)
        )
    return updates


def convert_hot(df, entity_map, fx_rates, columns, as_of) -> DataFrame:
    """Hot tier (months M and M-1 of ``as_of``): ringgit rows at the rate of the month before, others copied."""
    from ledgerloom.functions.dates import shift_month

    hot = [shift_month(as_of, 0), shift_month(as_of, -1)]
    return convert(df.filter(F.col("period").isin(hot)), entity_map, fx_rates, columns, others="copy")


def convert_period(df, entity_map, fx_rates, columns, period, others="keep") -> DataFrame:
    """One closed month: ringgit rows at the rate of the month before it.

    ``others='keep'`` leaves other rows' converted values as they were (a
    fresh load has none); ``others='copy'`` copies their originals.
    """
    p = as_date(period)
    return convert(df.filter(F.col("period") == F.lit(p)), entity_map, fx_rates, columns, others=others)


def restate(df, entity_map, fx_rates, columns, rate_month, period) -> DataFrame:
    """Period ``period`` converted again at ``rate_month``; other periods keep their values."""
    rm, p = as_date(rate_month), as_date(period)
    return convert(
        df, entity_map, fx_rates, columns,
        rate_month=F.lit(rm), scope=F.col("period") == F.lit(p), others="copy",
    )


def restate_pairs(df, entity_map, fx_rates, columns, pairs) -> DataFrame:
    """Several periods restated at once, each at its own rate month.

    ``pairs`` is a list of (period, rate_month); it becomes a tiny broadcast
    lookup, so all periods convert in one pass.
    """
    spark = df.sparkSession
    lookup = spark.createDataFrame(
        [(as_date(p), as_date(r)) for p, r in pairs], "_p date, _rm date"
    )
    out = df.join(F.broadcast(lookup), F.col("period") == F.col("_p"), "left")
    out = convert(out, entity_map, fx_rates, columns, rate_month=F.col("_rm"), scope=F.col("_p").isNotNull())
    return out.drop("_p", "_rm")


def previous_month_rate(workbooks: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per loaded period: the month before it and that month's checked ringgit rate."""
    periods = workbooks.select("period").distinct()
    rates = bounded_broadcast(month_rates(fx_rates), RATE_TABLE_MAX_ROWS, bound_by=fx_rates)
    out = periods.withColumn("_rate_month", F.add_months("period", -1)).join(rates, "_rate_month", "left")
    return out.select(
        "period",
        F.col("_rate_month").alias("rate_month"),
        checked_rate().cast(RATE).alias("rate"),
    )
