"""Data-quality checks over the share listing, the sheet rows and the mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF, PROFIT_MARKER, REPORT_MARKERS
from ledgerloom.functions.dates import months_between_periods, shift_month
from ledgerloom.functions.text import is_numeric_text, norm_key
from ledgerloom.operators.balances import clean_balances
from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.operators.operations import clean_operations
from ledgerloom.operators.report import marker_positions, reshape_daily_report
from ledgerloom.plans.tiers import Tiers
from ledgerloom.sources.tables import Inputs, bounded_broadcast
from ledgerloom.sources.workbooks import discover_workbooks, ignored_files as ignored_files_of


def _clean(spark, root):
    inputs = Inputs(spark, root)
    return inputs, discover_workbooks(inputs.workbook_files)


def edited_after_close(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Workbooks of closed months modified on or after the month their close runs."""
    inputs, wb = _clean(spark, root)
    files = inputs.workbook_files.select("file_path", "modified_at")
    close_start = F.add_months("period", 2)
    out = wb.join(files, "file_path", "inner").filter(
        (F.col("period") <= F.lit(shift_month(as_of, -2)))
        & (F.col("modified_at") >= close_start.cast("timestamp_ntz"))
    )
    return out.select(
        "file_path", "entity", "period", "modified_at",
        F.datediff(F.to_date("modified_at"), close_start).cast("int").alias("days_late"),
    )


LEDGER_ROW_FIELDS = (
    "serial_no", "txn_date", "subject_l1", "subject_l2", "subject_l3", "account_alias",
    "provider_name", "amount", "txn_count", "user_count", "own_card", "other_card",
    "txn_type", "handler", "memo",
)


def duplicate_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines typed more than once in the same sheet of the same workbook.

    Two phases keep the shuffle small: first only (workbook, sheet, 64-bit
    hash of the line) is shuffled to find candidate groups; then the lines of
    candidate groups alone are grouped by their actual values, so hash
    collisions can never merge different lines.
    """
    inputs, wb = _clean(spark, root)
    rows = inputs.ledger_rows.filter(is_numeric_text("amount")).join(
        bounded_broadcast(wb.select("file_path"), bound_by=wb), "file_path", "left_semi"
    )
    hashed = rows.withColumn("_h", F.xxhash64(*LEDGER_ROW_FIELDS))
    candidates = (
        hashed.groupBy("file_path", "sheet", "_h").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2).select("file_path", "sheet", "_h")
    )
    suspects = hashed.join(bounded_broadcast(candidates), ["file_path", "sheet", "_h"], "left_semi")
    groups = suspects.groupBy("file_path", "sheet", *LEDGER_ROW_FIELDS).agg(
        F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select("file_path", "sheet", "first_row_no", "copies")


def late_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines dated outside the month of the workbook they were entered in."""
    inputs, wb = _clean(spark, root)
    led = clean_ledger(inputs.ledger_rows, wb).filter(
        F.col("txn_date").isNotNull() & (F.trunc("txn_date", "month") != F.col("period"))
    )
    return led.select(
        "file_path", "sheet", "row_no", "entity", "period", "txn_date",
        months_between_periods("txn_date", "period").alias("months_off"),
    )


def unmatched_dimension_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose entity, item, provider or account has no mapping row, per key."""
    inputs, wb = _clean(spark, root)

    def unmatched(facts, fact_key, dim, dim_key, name):
        keys = dim.select(dim_key.alias("_k")).distinct()
        missing = facts.withColumn("_k", fact_key).join(bounded_broadcast(keys, bound_by=dim), "_k", "left_anti")
        return missing.groupBy(F.col("_k").alias("key_value")).agg(
            F.count(F.lit(1)).alias("fact_rows")
        ).select(F.lit(name).alias("dimension"), "key_value", "fact_rows")

    accounts = Tiers(inputs, as_of).accounts()
    entity = unmatched(wb, norm_key("entity"), inputs.entity_map, norm_key("entity"), "entity")
    report = reshape_daily_report(inputs.report_rows, wb, "between")
    subject = unmatched(report, norm_key("item"), inputs.subject_map, norm_key("item"), "subject")
    provider = unmatched(
        accounts, norm_key("provider_name"), inputs.provider_map, norm_key("provider_name"), "provider"
    )
    account_key = F.concat(norm_key("account_alias"), F.lit("|"), norm_key("entity"))
    account = unmatched(clean_ledger(inputs.ledger_rows, wb), account_key, accounts, account_key, "account")
    return entity.unionByName(subject).unionByName(provider).unionByName(account)


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Mapping keys held by two or more rows, which multiply enriched fact rows."""
    inputs = Inputs(spark, root)

    def repeated(df, key, name):
        return (
            df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(name).alias("dimension"), "key_value", "rows")
        )

    rate_key = F.concat(F.date_format("rate_month", "yyyy-MM-dd"), F.lit("|"), F.col("currency"))
    return (
        repeated(inputs.entity_map, norm_key("entity"), "entity")
        .unionByName(repeated(inputs.provider_map, norm_key("provider_name"), "provider"))
        .unionByName(repeated(inputs.subject_map, norm_key("item"), "subject"))
        .unionByName(repeated(inputs.fx_rates, rate_key, "rate"))
    )


def rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and needed rate month: how many rates exist ('missing', 'ok', 'duplicate').

    Needed months are the months before loaded periods.  Rates are counted per
    month with one column per currency, equi-joined to the needed months and
    turned back into rows, so no pairing of unrelated rows is ever built.
    """
    inputs, wb = _clean(spark, root)
    needed = wb.select(F.add_months("period", -1).alias("rate_month")).distinct()
    currencies = [r[0] for r in inputs.fx_rates.select("currency").distinct().collect()]
    if not currencies:
        return spark.createDataFrame([], "currency string, rate_month date, rows bigint, status string")
    counts = inputs.fx_rates.groupBy("rate_month").pivot("currency", currencies).count()
    wide = needed.join(bounded_broadcast(counts, 100_000, bound_by=inputs.fx_rates), "rate_month", "left")
    aliases = [f"c{i}" for i in range(len(currencies))]
    wide = wide.select("rate_month", *[F.col(f"`{c}`").alias(a) for c, a in zip(currencies, aliases)])
    long = wide.unpivot("rate_month", aliases, "_c", "rows")
    names = F.create_map(*[x for a, c in zip(aliases, currencies) for x in (F.lit(a), F.lit(c))])
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return long.select(
        names[F.col("_c")].alias("currency"),
        "rate_month",
        rows.alias("rows"),
        F.when(rows == 0, "missing").when(rows == 1, "ok").otherwise("duplicate").alias("status"),
    )


def workbook_sheet_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: ledger sheets present and raw row counts of each sheet kind."""
    inputs, wb = _clean(spark, root)

    def lines(df, name):
        return df.groupBy("file_path").agg(F.count(F.lit(1)).alias(name))

    ledger = inputs.ledger_rows.groupBy("file_path").agg(
        F.count_distinct("sheet").cast("int").alias("ledger_sheets"), F.count(F.lit(1)).alias("ledger_lines")
    )
    out = wb.select("file_path", "entity", "period")
    for df in (
        ledger,
        lines(inputs.balance_rows, "balance_lines"),
        lines(inputs.report_rows, "report_lines"),
        lines(inputs.operation_rows, "operation_lines"),
        lines(inputs.account_rows, "account_lines"),
    ):
        out = out.join(df, "file_path", "left")
    counts = ["ledger_lines", "balance_lines", "report_lines", "operation_lines", "account_lines"]
    return out.select(
        "file_path", "entity", "period",
        F.coalesce("ledger_sheets", F.lit(0)).cast("int").alias("ledger_sheets"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Balance lines whose closing does not follow from opening and the day's movements."""
    inputs, wb = _clean(spark, root)
    bal = clean_balances(inputs.balance_rows, wb).filter(
        F.col("opening").isNotNull() & F.col("closing").isNotNull()
    )

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    gap = (
        F.col("closing") - F.col("opening") - z("income") + z("income_fee")
        + z("outgo") + z("outgo_fee") - z("balance_diff")
    ).cast("decimal(26,4)")
    return bal.select(
        "file_path", "sheet", "row_no", "entity", "balance_date", "account_alias", gap.alias("gap")
    ).filter(F.col("gap") != 0)


def balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Balance lines whose opening differs from the previous line's closing of the account.

    The window is partitioned by workbook, sheet and account, so a partition
    never exceeds one account's lines in one sheet.
    """
    inputs, wb = _clean(spark, root)
    bal = clean_balances(inputs.balance_rows, wb).withColumn("_ak", norm_key("account_alias"))
    bal = bal.filter(F.col("_ak").isNotNull())
    w = Window.partitionBy("file_path", "sheet", "_ak").orderBy("row_no")
    out = bal.withColumn("prev_closing", F.lag("closing").over(w))
    return out.filter(
        F.col("opening").isNotNull() & F.col("prev_closing").isNotNull() & (F.col("opening") != F.col("prev_closing"))
    ).select("file_path", "sheet", "row_no", "account_alias", "balance_date", "prev_closing", "opening")


def marker_position(spark: SparkSession, root: str) -> DataFrame:
    """Per report sheet and marker item, the row number of its first occurrence."""
    inputs, wb = _clean(spark, root)
    rows = inputs.report_rows.join(bounded_broadcast(wb.select("file_path"), bound_by=wb), "file_path", "left_semi")
    out = marker_positions(rows)
    return out.filter(F.col("marker").isin(*REPORT_MARKERS))


def ignored_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the share that are not read as workbooks, with the reason."""
    inputs = Inputs(spark, root)
    return ignored_files_of(
        inputs.workbook_files, inputs.ledger_rows, inputs.balance_rows, inputs.report_rows,
        inputs.operation_rows, inputs.account_rows,
    )


def workbook_month_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per discovered workbook: its tier, cleaned line counts, load errors, alert and late edit.

    One row per workbook from per-file aggregates, each computed with a
    partial aggregation and joined on the workbook path, so a month's state
    (what loaded, what was rejected, what needs a reload) reads at a glance.
    """
    from ledgerloom.operators.ledger import ledger_errors
    from ledgerloom.operators.report import report_errors, zero_profit_alerts
    from ledgerloom.plans.tiers import hot_months

    inputs, wb = _clean(spark, root)
    hot = hot_months(as_of)

    def per_file(df, name):
        return df.groupBy("file_path").agg(F.count(F.lit(1)).alias(name))

    ledger = per_file(clean_ledger(inputs.ledger_rows, wb), "ledger_lines")
    balance = per_file(clean_balances(inputs.balance_rows, wb), "balance_lines")
    report = per_file(reshape_daily_report(inputs.report_rows, wb, "between"), "report_cells")
    errors = per_file(ledger_errors(inputs.ledger_rows, wb).unionByName(report_errors(inputs.report_rows, wb)),
                      "load_errors")
    alerts = zero_profit_alerts(inputs.report_rows, wb, as_of).select("file_path", F.lit(True).alias("_alert"))
    files = inputs.workbook_files.select("file_path", "modified_at")
    out = wb.join(files, "file_path", "left")
    for df in (ledger, balance, report, errors, alerts):
        out = out.join(df, "file_path", "left")
    m = shift_month(as_of, 0)
    tier = (F.when(F.col("period") > F.lit(m), "future").when(F.col("period").isin(hot), "hot")
            .otherwise("closed"))
    late = (F.col("period") <= F.lit(shift_month(as_of, -2))) & (
        F.col("modified_at") >= F.add_months("period", 2).cast("timestamp_ntz"))
    return out.select(
        "file_path", "entity", "period", tier.alias("tier"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("ledger_lines", "balance_lines", "report_cells", "load_errors")],
        F.coalesce("_alert", F.lit(False)).alias("zero_profit_alert"),
        F.coalesce(late, F.lit(False)).alias("edited_after_close"),
    )


def operations_profit_check(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and day: the operations sheets' amount next to the daily report's profit.

    Only the first profit line of a report counts, and the leftmost of several columns
    with the same day.  Both sides are summed per entity and day before they meet.
    """
    inputs, wb = _clean(spark, root)
    money = "decimal(38,4)"
    operations = clean_operations(inputs.operation_rows, wb).filter(F.col("op_date").isNotNull()).select(
        "entity", F.col("op_date").alias("day"), F.col("amount").alias("operations_amount"), F.lit(None).cast("decimal(20,4)").alias("profit")
    )
    lines = reshape_daily_report(inputs.report_rows, wb, "between").filter(F.col("item") == PROFIT_MARKER)
    days = lines.groupBy("file_path", "entity", "day").agg(F.min(F.struct("row_no", "col_no", "amount")).alias("first"))
    # At most one row per day and report is left for the window.
    first_line = F.min("first.row_no").over(Window.partitionBy("file_path"))
    profits = days.withColumn("line", first_line).filter(F.col("first.row_no") == F.col("line")).select(
        "entity", "day", F.lit(None).cast("decimal(20,4)").alias("operations_amount"), F.col("first.amount").alias("profit")
    )
    both = operations.union(profits).groupBy("entity", "day").agg(*(F.sum(c).cast(money).alias(c) for c in ("operations_amount", "profit")))
    difference = (F.col("operations_amount") - F.col("profit")).cast(money)
    status = (
        F.when(F.col("operations_amount").isNull(), "no_operations").when(F.col("profit").isNull(), "no_profit")
        .when(difference == 0, "equal").otherwise("different")
    )
    return both.filter("operations_amount IS NOT NULL OR profit IS NOT NULL").withColumn("difference", difference).withColumn("status", status)
