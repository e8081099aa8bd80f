"""Table jobs: daily refresh, month-end close, backfill, reload, account refresh, publishing.

Each job converts before it writes, so a reader never sees unconverted rows,
and each write replaces whole tables or whole periods, so running a job
again (or after a stop) leaves the same tables as one uninterrupted run.

Warehouse layout under ``warehouse``::

    hot/<table>/{a,b}              months M and M-1, replaced whole
    closed/<table>/period=...      one partition per closed month
    accounts/{a,b}                 the account dimension, replaced whole
    load_errors/period=...         rejected rows and sheets per loaded month
    alerts/period=...              zero-profit alerts
    week_bounds/{hot,closed}       first and last report day per month and week number
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF
from ledgerloom.functions.dates import as_date, month_range, shift_month
from ledgerloom.functions.text import CONVERTED
from ledgerloom.operators.accounts import ACCOUNT_COLUMNS, current_accounts
from ledgerloom.operators.currency import convert, restate as restate_of, restate_pairs
from ledgerloom.operators.dimensions import merged_week_bounds, week_bounds
from ledgerloom.operators.ledger import ledger_errors
from ledgerloom.operators.report import report_errors, zero_profit_alerts as zero_profit_alerts_of
from ledgerloom.plans.conversion import KEYS, MEASURES, closed_table, hot_table, loaded, result_columns
from ledgerloom.plans.marts import MARTS
from ledgerloom.plans.tiers import Tiers, cutoff_day, hot_months
from ledgerloom.session import fresh_folder, shared_folder
from ledgerloom.sources.sinks import publish_folder, read_current, read_table, replace_periods, replace_table, run_all
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks, rows_of

FACT_TABLES = ("ledger", "balance", "daily_report", "operations")
SUMMARY_AMOUNT = {"ledger": "amount", "balance": "closing", "daily_report": "amount", "operations": "amount"}
SUMMARY_SCHEMA = (
    "table_name string, entity string, period date, rows bigint, "
    "amount_total decimal(38,4), converted_total decimal(38,8)"
)
ERROR_SCHEMA = "file_path string, sheet string, row_no int, reason string, detail string, period date"
ALERT_SCHEMA = "file_path string, entity string, day date, period date"


class Warehouse:
    """Paths of the job tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def hot(self, table):
        return f"{self.root}/hot/{table}"

    def closed(self, table):
        return f"{self.root}/closed/{table}"

    @property
    def accounts(self):
        return f"{self.root}/accounts"

    @property
    def load_errors(self):
        return f"{self.root}/load_errors"

    @property
    def alerts(self):
        return f"{self.root}/alerts"

    def week_bounds(self, tier):
        return f"{self.root}/week_bounds/{tier}"

    def read(self, path, schema) -> DataFrame:
        return read_table(self.spark, path, schema)


class StoredTiers:
    """The tier tables as the jobs stored them, in the form the marts take.

    Unlike :class:`~ledgerloom.plans.tiers.Tiers` it reads no sheet rows, so restated and
    backfilled months show the values that were written.
    """

    def __init__(self, inputs: Inputs, warehouse: str):
        self.inputs = inputs
        self.warehouse = Warehouse(inputs.spark, warehouse)

    def table(self, name: str) -> DataFrame:
        """Both tiers of a fact table, with ``tier``."""
        hot = read_current(self.inputs.spark, self.warehouse.hot(name))
        closed = self.warehouse.read(self.warehouse.closed(name), hot.schema)
        return hot.withColumn("tier", F.lit("hot")).unionByName(closed.withColumn("tier", F.lit("closed")))

    def ledger(self) -> DataFrame:
        return self.table("ledger")

    def balances(self) -> DataFrame:
        return self.table("balance")

    def operations(self) -> DataFrame:
        return self.table("operations")

    def daily_report(self) -> DataFrame:
        return self.table("daily_report")

    def week_bounds(self) -> DataFrame:
        """Merged from what was stored per month, so the report itself is not read for them."""
        hot = read_current(self.inputs.spark, self.warehouse.week_bounds("hot"))
        closed = self.warehouse.read(self.warehouse.week_bounds("closed"), hot.schema)
        return merged_week_bounds(hot.withColumn("tier", F.lit("hot")).unionByName(closed.withColumn("tier", F.lit("closed"))))

    def accounts(self) -> DataFrame:
        return read_current(self.inputs.spark, self.warehouse.accounts)


def table_summary(df: DataFrame, table: str, converted: bool = True) -> DataFrame:
    """Rows and totals per entity and period of a written table."""
    amount = SUMMARY_AMOUNT[table]
    conv = F.sum(f"{amount}_converted") if converted else F.lit(None)
    return df.groupBy("entity", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).cast("decimal(38,4)").alias("amount_total"),
        conv.cast("decimal(38,8)").alias("converted_total"),
    ).select(F.lit(table).alias("table_name"), "entity", "period", "rows", "amount_total", "converted_total")


def settled(frames) -> DataFrame:
    """Union of summary frames, materialized in a reliable checkpoint.

    A summary read lazily from the tables would break once a later run
    replaces them; the checkpoint keeps what this run wrote.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    shared_folder(out.sparkSession)
    return out.checkpoint(eager=True)


def store_hot(df: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Replace a hot table, with the week bounds if it is the daily report; the table read back."""
    replace_table(df, wh.hot(table))
    written = read_current(wh.spark, wh.hot(table))
    if table == "daily_report":
        replace_table(week_bounds(written, keys=("period",)), wh.week_bounds("hot"))
    return written


def store_closed(df: DataFrame, wh: Warehouse, table: str, periods) -> DataFrame:
    """Replace months of a closed table, with their week bounds if it is the daily report; those months read back."""
    replace_periods(df, wh.closed(table), periods)
    written = wh.read(wh.closed(table), df.schema).filter(F.col("period").isin(list(periods)))
    if table == "daily_report":
        replace_periods(week_bounds(written, keys=("period",)), wh.week_bounds("closed"), periods)
    return written


def period_errors(inputs: Inputs, periods, trim="between") -> DataFrame:
    wb = discover_workbooks(inputs.workbook_files, periods)
    ledger, report = inputs.ledger_rows, inputs.report_rows
    if periods is not None:
        ledger, report = rows_of(ledger, wb), rows_of(report, wb)
    # One row per rejected row or sheet and reason, even when a row was copied.
    return ledger_errors(ledger, wb).unionByName(report_errors(report, wb, trim)).distinct()


def dimension_accounts(inputs: Inputs, as_of) -> DataFrame:
    wb = discover_workbooks(inputs.workbook_files, hot_months(as_of))
    return current_accounts(rows_of(inputs.account_rows, wb), wb, as_of).select(*ACCOUNT_COLUMNS)


def month_alerts(inputs: Inputs, as_of) -> tuple:
    """The zero-profit alerts at ``as_of``, and the month they are about."""
    month = cutoff_day(as_of).replace(day=1)
    wb = discover_workbooks(inputs.workbook_files, [month])
    return zero_profit_alerts_of(rows_of(inputs.report_rows, wb), wb, as_of).select("file_path", "entity", "day", "period"), month


def refresh_hot_tables(spark: SparkSession, inputs: Inputs, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily refresh: rebuild the hot tier and the account dimension.

    Writes the four converted hot tables and the accounts whole, the
    zero-profit alerts and the load errors of months M and M-1, and returns
    rows and totals per table, entity and period, read back from the tables.
    """
    wh = Warehouse(spark, warehouse)
    months = hot_months(as_of)

    def fact(table):
        def step():
            return table_summary(store_hot(hot_table(inputs, table, as_of), wh, table), table)

        return step

    def account_step():
        replace_table(dimension_accounts(inputs, as_of), wh.accounts)
        acc = read_current(spark, wh.accounts).groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))
        return acc.select(
            F.lit("accounts").alias("table_name"), "entity", F.lit(None).cast("date").alias("period"), "rows",
            F.lit(None).cast("decimal(38,4)").alias("amount_total"),
            F.lit(None).cast("decimal(38,8)").alias("converted_total"),
        )

    def alert_step():
        alerts, month = month_alerts(inputs, as_of)
        replace_periods(alerts, wh.alerts, [month])

    def error_step():
        replace_periods(period_errors(inputs, months), wh.load_errors, months)

    results = run_all(spark, [fact(t) for t in FACT_TABLES] + [account_step, alert_step, error_step])
    return settled(results[: len(FACT_TABLES) + 1])


def close_period_tables(spark: SparkSession, inputs: Inputs, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-end close: load month M-2 into the closed tier, converted.

    Ringgit rows use the rate of the month before; other rows copy the
    original.  The month's partition is replaced, never appended twice.
    """
    wh = Warehouse(spark, warehouse)
    period = shift_month(as_of, -2)

    def fact(table):
        def step():
            return table_summary(store_closed(closed_table(inputs, table, period, others="copy"), wh, table, [period]), table)

        return step

    def error_step():
        replace_periods(period_errors(inputs, [period]), wh.load_errors, [period])

    results = run_all(spark, [fact(t) for t in FACT_TABLES] + [error_step])
    return settled(results[: len(FACT_TABLES)])


def store_missing_months(spark: SparkSession, inputs: Inputs, warehouse: str, as_of=DEFAULT_AS_OF) -> None:
    """Close every month before the hot tier that is not stored yet, then rebuild the hot tier.

    Months already closed stay as they are.  Closing comes first, so a run stopped half-way
    loses no month and can be repeated.  Works on an empty warehouse too.
    """
    wh = Warehouse(spark, warehouse)
    first_hot = min(hot_months(as_of))
    periods = discover_workbooks(inputs.workbook_files).select("period").filter(F.col("period") < F.lit(first_hot)).distinct()
    periods = sorted(r[0] for r in periods.collect())

    def fact(table):
        def step():
            known = wh.read(wh.closed(table), _schema(spark, "period date")).distinct().collect()
            missing = sorted(set(periods) - {r[0] for r in known})
            if missing:
                df = convert(loaded(inputs, table, missing), inputs.entity_map, inputs.fx_rates, MEASURES[table])
                store_closed(df, wh, table, missing)
            return missing

        return step

    closed = sorted({p for missing in run_all(spark, [fact(t) for t in FACT_TABLES]) for p in missing})
    if closed:
        replace_periods(period_errors(inputs, closed), wh.load_errors, closed)
    refresh_hot_tables(spark, inputs, warehouse, as_of)


def catch_up_tables(spark: SparkSession, inputs: Inputs, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring the warehouse up to date as :func:`store_missing_months` does; rows and totals per table, tier and period."""
    store_missing_months(spark, inputs, warehouse, as_of)
    stored = StoredTiers(inputs, warehouse)
    return settled([_tier_totals(stored.table(t), t) for t in FACT_TABLES])


def _tier_totals(df: DataFrame, table: str) -> DataFrame:
    amount = SUMMARY_AMOUNT[table]
    return df.groupBy("tier", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).cast("decimal(38,4)").alias("amount_total"),
        F.sum(f"{amount}_converted").cast("decimal(38,8)").alias("converted_total"),
    ).select(F.lit(table).alias("table_name"), "tier", "period", "rows", "amount_total", "converted_total")


def _load_periods(spark, inputs, warehouse, periods, pairs=None) -> DataFrame:
    """Reload ledger, balance and daily report for ``periods`` (from-marker trim).

    With ``pairs`` (period, rate month) each period is restated at its rate
    month; without, converted columns stay NULL.
    """
    wh = Warehouse(spark, warehouse)
    tables = ("ledger", "balance", "daily_report")

    def fact(table):
        def step():
            df = loaded(inputs, table, periods, trim="from")
            if pairs is not None:
                df = restate_pairs(df, inputs.entity_map, inputs.fx_rates, MEASURES[table], pairs)
            else:
                df = df.withColumns({f"{c}_converted": F.lit(None).cast(CONVERTED) for c in MEASURES[table]})
            return table_summary(store_closed(df, wh, table, periods), table, converted=pairs is not None)

        return step

    def error_step():
        replace_periods(period_errors(inputs, periods, trim="from"), wh.load_errors, periods)

    results = run_all(spark, [fact(t) for t in tables] + [error_step])
    return settled(results[: len(tables)])


def backfill_tables(
    spark: SparkSession, inputs: Inputs, warehouse: str, start="2021-07", end="2023-04", rate_months=None
) -> DataFrame:
    """Historical backfill of a month range, restated at paired rate months.

    ``rate_months`` pairs with the periods by position; by default each
    period uses the month before it.  All periods load in one pass per table.
    """
    periods = month_range(start, end)
    if rate_months is None:
        rates = [shift_month(p, -1) for p in periods]
    else:
        rates = [as_date(r) for r in rate_months]
        if len(rates) != len(periods):
            raise ValueError("rate_months must pair with the periods one to one")
    return _load_periods(spark, inputs, warehouse, periods, list(zip(periods, rates)))


def reload_tables(spark: SparkSession, inputs: Inputs, warehouse: str, periods=("2023-03", "2023-04")) -> DataFrame:
    """Delete and reload listed closed periods without currency conversion."""
    return _load_periods(spark, inputs, warehouse, [as_date(p) for p in periods], None)


def refresh_account_table(spark: SparkSession, inputs: Inputs, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild only the account dimension; returns the table read back."""
    wh = Warehouse(spark, warehouse)
    replace_table(dimension_accounts(inputs, as_of), wh.accounts)
    return read_current(spark, wh.accounts).select(*ACCOUNT_COLUMNS)


def restate_table(spark, inputs: Inputs, warehouse: str, table: str, rate_month, period) -> DataFrame:
    """Restate one closed period of a table at ``rate_month``.

    The period is read from the closed table, converted again from the
    original amounts, staged in a reliable checkpoint (the job reads and
    writes the same table) and written back over its partition only.
    """
    wh = Warehouse(spark, warehouse)
    p = as_date(period)
    current = spark.read.parquet(wh.closed(table)).filter(F.col("period") == F.lit(p))
    restated = restate_of(current, inputs.entity_map, inputs.fx_rates, MEASURES[table], rate_month, p)
    shared_folder(spark)
    staged = restated.checkpoint(eager=True)
    replace_periods(staged, wh.closed(table), [p])
    return spark.read.parquet(wh.closed(table))


def write_load_errors(spark: SparkSession, inputs: Inputs, warehouse: str) -> DataFrame:
    """Write the load errors of all discovered workbooks; returns the table read back."""
    wh = Warehouse(spark, warehouse)
    periods = [r[0] for r in discover_workbooks(inputs.workbook_files).select("period").distinct().collect()]
    replace_periods(period_errors(inputs, None), wh.load_errors, periods)
    return wh.read(wh.load_errors, _schema(spark, ERROR_SCHEMA))


def write_alerts(spark: SparkSession, inputs: Inputs, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the zero-profit alerts at ``as_of``; returns the table read back."""
    wh = Warehouse(spark, warehouse)
    alerts, month = month_alerts(inputs, as_of)
    replace_periods(alerts, wh.alerts, [month])
    return wh.read(wh.alerts, _schema(spark, ALERT_SCHEMA))


def publish_mart_datasets(spark: SparkSession, inputs: Inputs, dest: str, as_of=DEFAULT_AS_OF, warehouse=None) -> DataFrame:
    """Overwrite the four analyst datasets under ``dest``; rows written per dataset and tier.

    With ``warehouse`` they are built from the tables stored there, whatever ``as_of``;
    without, from the sheet rows.
    """
    t = Tiers(inputs, as_of) if warehouse is None else StoredTiers(inputs, warehouse)

    def publish(name, build):
        def step():
            path = f"{dest.rstrip('/')}/{name}"
            publish_folder(build(t), path)
            return (
                spark.read.parquet(path).groupBy("tier").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("dataset"), "tier", "rows")
            )

        return step

    shared_folder(spark)
    return settled(run_all(spark, [publish(name, build) for name, build in MARTS.items()]))


def _schema(spark, ddl):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


# Entry points over an input folder; each writes into a new folder under the
# cluster's shared folder (``spark.checkpoint.dir``).


def refresh_hot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily refresh of the hot tier; rows and totals per table, entity and period."""
    return refresh_hot_tables(spark, Inputs(spark, root), fresh_folder(spark, "refresh_hot"), as_of)


def close_period(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-end close of month M-2; rows and totals per table, entity and period."""
    return close_period_tables(spark, Inputs(spark, root), fresh_folder(spark, "close_period"), as_of)


def backfill_periods(spark: SparkSession, root: str, start="2021-07", end="2023-04", rate_months=None) -> DataFrame:
    """Backfill of a range of closed months, restated at paired rate months."""
    return backfill_tables(spark, Inputs(spark, root), fresh_folder(spark, "backfill"), start, end, rate_months)


def reload_periods(spark: SparkSession, root: str, periods=("2023-03", "2023-04")) -> DataFrame:
    """Reload of listed closed months without conversion."""
    return reload_tables(spark, Inputs(spark, root), fresh_folder(spark, "reload"), periods)


def refresh_accounts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild of the account dimension; the table read back."""
    return refresh_account_table(spark, Inputs(spark, root), fresh_folder(spark, "accounts"), as_of)


def load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sheets that loading rejects, with a reason; written, then read back."""
    out = write_load_errors(spark, Inputs(spark, root), fresh_folder(spark, "load_errors"))
    return out.select("file_path", "sheet", "row_no", "reason", "detail")


def zero_profit_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Zero-profit alerts of the current period; written, then read back."""
    out = write_alerts(spark, Inputs(spark, root), fresh_folder(spark, "alerts"), as_of)
    return out.select("file_path", "entity", "period", "day")


def publish_marts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, dest=None) -> DataFrame:
    """Publish the four marts as datasets Daily, ThirdParty, log and Operation."""
    dest = dest or fresh_folder(spark, "marts")
    return publish_mart_datasets(spark, Inputs(spark, root), dest, as_of)


def catch_up_warehouse(spark: SparkSession, root: str, last_run="2023-03-20", as_of=DEFAULT_AS_OF) -> DataFrame:
    """A warehouse as ``last_run`` left it, brought up to date at ``as_of``."""
    inputs, warehouse = Inputs(spark, root), fresh_folder(spark, "catch_up")
    store_missing_months(spark, inputs, warehouse, last_run)
    return catch_up_tables(spark, inputs, warehouse, as_of)


def publish_after_restatement(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, period="2023-03", rate_month="2023-01"
) -> DataFrame:
    """Restate a closed month in the warehouse and publish the marts from it; totals per dataset, tier and period."""
    inputs, folder = Inputs(spark, root), fresh_folder(spark, "restated")
    warehouse, dest = f"{folder}/warehouse", f"{folder}/marts"
    store_missing_months(spark, inputs, warehouse, as_of)
    for table in FACT_TABLES:
        restate_table(spark, inputs, warehouse, table, rate_month, period)
    publish_mart_datasets(spark, inputs, dest, as_of, warehouse)
    totals = []
    for name in MARTS:
        converted = "closing" if name == "ThirdParty" else "amount_converted"
        totals.append(spark.read.parquet(f"{dest}/{name}").groupBy("tier", "period").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(converted).cast("decimal(38,8)").alias("converted_total")
        ).select(F.lit(name).alias("dataset"), "tier", "period", "rows", "converted_total"))
    return settled(totals)


def _restate(spark, root, table, rate_month, period, before="2023-05"):
    """Closed tier of all months before ``before`` as the close loads them, then one month restated."""
    inputs = Inputs(spark, root)
    warehouse = fresh_folder(spark, f"restate_{table}")
    wh = Warehouse(spark, warehouse)
    periods = [r[0] for r in discover_workbooks(inputs.workbook_files).select("period").distinct().collect()]
    periods = sorted(p for p in periods if p is not None and p < as_date(before))
    closed = convert(loaded(inputs, table, periods), inputs.entity_map, inputs.fx_rates, MEASURES[table])
    replace_periods(closed, wh.closed(table), periods)
    out = restate_table(spark, inputs, warehouse, table, rate_month, period)
    return out.select(*result_columns(table))


def restate_report(spark: SparkSession, root: str, rate_month="2023-01", period="2023-03") -> DataFrame:
    """One closed month of the daily report restated at a chosen rate month."""
    return _restate(spark, root, "daily_report", rate_month, period)


def restate_ledger(spark: SparkSession, root: str, rate_month="2023-01", period="2023-03") -> DataFrame:
    """One closed month of the ledger restated at a chosen rate month."""
    return _restate(spark, root, "ledger", rate_month, period)


def restate_operations(spark: SparkSession, root: str, rate_month="2023-01", period="2023-03") -> DataFrame:
    """One closed month of the operations restated at a chosen rate month."""
    return _restate(spark, root, "operations", rate_month, period)


def restate_balances(spark: SparkSession, root: str, rate_month="2023-01", period="2023-03") -> DataFrame:
    """One closed month of the balances restated at a chosen rate month."""
    return _restate(spark, root, "balance", rate_month, period)
