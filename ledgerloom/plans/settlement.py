"""Settlement statements: what each entity earned per window of its own settlement cycle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF, HALF_MONTHLY, MONTHLY, PROFIT_MARKER, WEEKLY
from ledgerloom.functions.text import norm_key
from ledgerloom.plans.tiers import Tiers, cutoff_day
from ledgerloom.sources.tables import Inputs, join_dimension


def daily_profit(report: DataFrame) -> DataFrame:
    """Profit per entity and day: the first profit row of each report, and the leftmost column of each day.

    Days whose cells hold no number are left out.  ``unconverted`` tells that a profit of
    the day lacks its rate.
    """
    file = Window.partitionBy("file_path")
    first = report.filter(F.col("item") == PROFIT_MARKER).withColumn("_first", F.min("row_no").over(file)).filter("row_no = _first")
    cells = first.groupBy("file_path", "entity", "day").agg(F.min(F.struct("col_no", "amount", "amount_converted")).alias("c"))
    return cells.filter("c.amount IS NOT NULL").groupBy("entity", "day").agg(
        F.sum("c.amount").alias("profit"), F.sum("c.amount_converted").alias("converted"),
        F.some(F.col("c.amount_converted").isNull()).alias("unconverted"),
    )


def window_of(cycle, day) -> tuple:
    """First and last day of the settlement window that holds ``day``."""
    month, month_end = F.trunc(day, "month").cast("date"), F.last_day(day)
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    early = F.dayofmonth(day) <= 15
    start = (
        F.when(cycle == WEEKLY, sunday).when(cycle == MONTHLY, month)
        .when(cycle == HALF_MONTHLY, F.when(early, month).otherwise(F.date_add(month, 15)))
    )
    end = (
        F.when(cycle == WEEKLY, F.date_add(sunday, 6)).when(cycle == MONTHLY, month_end)
        .when(cycle == HALF_MONTHLY, F.when(early, F.date_add(month, 14)).otherwise(month_end))
    )
    return start, end


def settlement_statements(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profit per entity and settlement window, original and CNY, with the days still missing at ``as_of``.

    Weeks run from Sunday to Saturday, across months and years.  The CNY total is NULL if a
    profit lacks its rate.  A window is open until its last day is reported.
    """
    inputs = Inputs(spark, root)
    cycles = inputs.entity_map.filter(F.col("settle_cycle").isin(WEEKLY, HALF_MONTHLY, MONTHLY)).select(
        norm_key("entity").alias("_entity"), "settle_cycle"
    ).distinct()
    profit = daily_profit(Tiers(inputs, as_of).daily_report()).withColumn("_entity", norm_key("entity"))
    settled = join_dimension(profit, cycles, ["_entity"], bound_by=inputs.entity_map).filter(F.col("settle_cycle").isNotNull())
    start, end = window_of(F.col("settle_cycle"), F.col("day"))
    reported = F.lit(cutoff_day(as_of))
    totals = settled.groupBy("entity", "settle_cycle", start.alias("window_start"), end.alias("window_end")).agg(
        F.sum("profit").cast("decimal(38,4)").alias("profit_total"),
        F.when(~F.some("unconverted"), F.sum("converted")).cast("decimal(38,8)").alias("converted_total"),
        F.count_if(F.col("day") <= reported).alias("_known"),
    )
    due = F.greatest(F.datediff(F.least("window_end", reported), F.col("window_start")) + 1, F.lit(0))
    return totals.select(
        "entity", "settle_cycle", "window_start", "window_end", "profit_total", "converted_total",
        (due - F.col("_known")).cast("int").alias("missing_days"), (F.col("window_end") > reported).alias("is_open"),
    )
