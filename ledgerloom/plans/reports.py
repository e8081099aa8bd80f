"""Reporting aggregates over the converted tiers and the cleaned tables.

All aggregations are hash aggregations with a partial (map-side) step, so a
hot entity or subject is pre-aggregated in every task before the shuffle and
never gathered whole into one task.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF, DEPOSIT_SHEET, EXPENSE_CUTOVER, FUND_SHEETS, NUMBER_WHITESPACE
from ledgerloom.functions.dates import shift_month, us_week_no
from ledgerloom.functions.text import norm_key
from ledgerloom.operators.accounts import clean_accounts
from ledgerloom.operators.dimensions import join_subjects
from ledgerloom.operators.ledger import clean_ledger, parse_expenses
from ledgerloom.operators.operations import clean_operations
from ledgerloom.plans.tiers import Tiers
from ledgerloom.sources.tables import Inputs, bounded_broadcast
from ledgerloom.sources.workbooks import discover_workbooks

MONEY_TOTAL = "decimal(38,4)"
CONVERTED_TOTAL = "decimal(38,8)"


def _tiers(spark, root, as_of) -> Tiers:
    return Tiers(Inputs(spark, root), as_of)


def _clean(spark, root):
    inputs = Inputs(spark, root)
    return inputs, discover_workbooks(inputs.workbook_files)


def ledger_subject_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly ledger lines and totals per entity and three-level subject, original and CNY."""
    return (
        _tiers(spark, root, as_of).ledger()
        .groupBy("entity", "period", "subject_l1", "subject_l2", "subject_l3")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
            F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("converted_total"),
        )
    )


def _report_month_totals(report: DataFrame) -> DataFrame:
    return report.groupBy("entity", "period", "item").agg(
        F.count("amount").alias("days"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("converted_total"),
    )


def report_item_month_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly totals of each daily report item per entity, original and CNY."""
    return _report_month_totals(_tiers(spark, root, as_of).daily_report())


def weekly_report_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly CNY totals of each report item per entity, by calendar year and US week."""
    report = _tiers(spark, root, as_of).daily_report()
    return (
        report.groupBy("entity", "item", F.year("day").alias("year"), us_week_no("day").alias("week_no"))
        .agg(
            F.count("amount_converted").alias("days"),
            F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("converted_total"),
        )
    )


def month_over_month_items(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly CNY total per entity and report item next to the previous month's total.

    The monthly totals are joined to themselves shifted by one month, so a gap
    month gives a NULL previous total instead of skipping back further.
    """
    report = _tiers(spark, root, as_of).daily_report()
    totals = report.groupBy("entity", "item", "period").agg(
        F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("total")
    )
    prev = totals.select(
        F.col("entity").alias("p_entity"),
        F.col("item").alias("p_item"),
        F.add_months("period", 1).alias("p_next"),
        F.col("total").alias("prev_total"),
    )
    cond = (
        F.col("entity").eqNullSafe(F.col("p_entity"))
        & F.col("item").eqNullSafe(F.col("p_item"))
        & (F.col("period") == F.col("p_next"))
    )
    return totals.join(prev, cond, "left").select(
        "entity", "item", "period", "total", "prev_total",
        (F.col("total") - F.col("prev_total")).cast(CONVERTED_TOTAL).alias("change"),
    )


def subject_period_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly CNY totals of the daily report rolled up to the chart of accounts."""
    t = _tiers(spark, root, as_of)
    joined = join_subjects(t.daily_report(), t.inputs.subject_map)
    return joined.groupBy("period", "subject_l1", "subject_l2", "subject_l3").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("converted_total"),
    )


def daily_cash_position(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per entity and day: accounts, balance lines and total closing balance in CNY."""
    bal = _tiers(spark, root, as_of).balances()
    return bal.groupBy("entity", "balance_date").agg(
        F.count_distinct(norm_key("account_alias")).alias("accounts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("closing_converted").cast(CONVERTED_TOTAL).alias("closing_total"),
    )


def provider_volume(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly deposit and withdrawal volume in CNY per provider or bank, all entities."""
    led = _tiers(spark, root, as_of).ledger().filter(F.col("sheet") == DEPOSIT_SHEET)
    return led.groupBy("period", norm_key("provider_name").alias("provider"), "subject_l2").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("converted_total"),
        F.sum("txn_count").cast("bigint").alias("txn_total"),
    )


def expense_by_counterparty(spark: SparkSession, root: str) -> DataFrame:
    """Monthly structured expense spending and quantities per counterparty."""
    inputs, wb = _clean(spark, root)
    exp = parse_expenses(inputs.ledger_rows, wb).filter(F.col("txn_date") >= F.lit(EXPENSE_CUTOVER))
    return exp.groupBy("period", "counterparty").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        F.sum("quantity").cast(MONEY_TOTAL).alias("quantity_total"),
    )


def prepaid_package_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and amount of expenses flagged prepaid or package, per entity."""
    inputs, wb = _clean(spark, root)
    exp = parse_expenses(inputs.ledger_rows, wb)
    flagged = exp.select(
        "entity", "period", "amount",
        F.explode(F.array_compact(F.array(
            F.when(F.col("prepaid") == "Y", F.lit("prepaid")),
            F.when(F.col("package") == "Y", F.lit("package")),
        ))).alias("flag"),
    )
    return flagged.groupBy("entity", "period", "flag").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
    )


def foreign_expense_check(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-currency expenses next to their memo's foreign amount times memo rate.

    The rate's whole and fractional parts are multiplied apart, so that the product keeps
    all its decimals.  A product beyond DECIMAL(37,12) is NULL, and so is its difference.
    """
    inputs, wb = _clean(spark, root)
    exp = parse_expenses(inputs.ledger_rows, wb).filter(
        F.col("foreign_amount").isNotNull() & F.col("memo_rate").isNotNull()
    )
    whole = F.floor("memo_rate").cast("decimal(13,0)")
    parts = [F.col("foreign_amount").cast("decimal(20,4)") * x for x in (whole, (F.col("memo_rate") - whole).cast("decimal(9,8)"))]
    implied = F.try_add(*(x.try_cast("decimal(37,12)") for x in parts)).try_cast("decimal(37,12)")
    return exp.select(
        "file_path", "row_no", "entity", "period", "currency", "foreign_amount", "memo_rate", "amount",
        implied.cast("decimal(38,12)").alias("implied_amount"),
        (F.col("amount").cast("decimal(28,12)") - implied).cast("decimal(38,12)").alias("difference"),
    )


def operations_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, stake, amount and margin per entity, across channels and workbooks."""
    inputs, wb = _clean(spark, root)
    ops = clean_operations(inputs.operation_rows, wb).filter(F.col("op_date").isNotNull())
    agg = ops.groupBy("entity", "op_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("order_count").cast(MONEY_TOTAL).alias("order_count"),
        F.sum("stake").cast(MONEY_TOTAL).alias("stake"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
    )
    margin = F.when(F.col("stake") != 0, F.col("amount").cast("double") / F.col("stake").cast("double"))
    return agg.withColumn("margin", margin)


def approx_distinct_cards(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counterparty cards per entity and month (HLL sketch).

    A DataSketches HLL sketch per group merges across tasks in constant
    memory; below a few hundred distinct values it still holds the exact
    list of hashed coupons, so small groups come out exact.
    """
    inputs, wb = _clean(spark, root)
    led = clean_ledger(inputs.ledger_rows, wb).filter(F.col("other_card").isNotNull())
    card = F.translate("other_card", NUMBER_WHITESPACE, "")
    return led.groupBy("entity", "period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(card, 14)).cast("double").alias("distinct_cards")
    )


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of ledger amounts per level-3 subject.

    Amounts are counted in buckets whose ends differ by 1%, and the largest amount of the
    bucket that holds the quantile stands for it.  Tasks send counts of at most a few
    thousand buckets per subject, however many lines it has.
    """
    inputs, wb = _clean(spark, root)
    amount = F.col("amount").cast("double")
    # Above 0.0001, the smallest amount, the logarithm plus the offset is positive, so the sign can be put back.
    bucket = F.when(amount == 0, 0).otherwise(F.signum(amount) * (F.floor(F.log(F.abs(amount)) / math.log(1.01)) + 1000))
    counted = clean_ledger(inputs.ledger_rows, wb).groupBy("subject_l3", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("amount").alias("n"), F.max(amount).alias("most")
    )
    subject = Window.partitionBy("subject_l3")
    placed = counted.withColumn("upto", F.sum("n").over(subject.orderBy("bucket"))).withColumn("total", F.sum("n").over(subject))
    return placed.groupBy("subject_l3").agg(
        F.sum("lines").alias("lines"),
        *(F.min(F.when(100 * F.col("upto") >= percent * F.col("total"), F.col("most"))).alias(f"p{percent}") for percent in (50, 95)),
    )


def account_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ledger lines and amount of each current account over the hot months (0 when none)."""
    inputs, wb = _clean(spark, root)
    t = Tiers(inputs, as_of)
    accounts = t.accounts()
    hot = [shift_month(as_of, 0), shift_month(as_of, -1)]
    led = clean_ledger(inputs.ledger_rows, wb.filter(F.col("period").isin(hot)))
    per_key = led.groupBy(norm_key("account_alias").alias("_ak"), norm_key("entity").alias("_ek")).agg(
        F.count(F.lit(1)).alias("ledger_lines"), F.sum("amount").alias("amount_total")
    )
    keyed = accounts.select(
        "file_path", "row_no", "entity", "account_alias",
        norm_key("account_alias").alias("_ak"), norm_key("entity").alias("_ek"),
    )
    return keyed.join(bounded_broadcast(per_key), ["_ak", "_ek"], "left").select(
        "file_path", "row_no", "entity", "account_alias",
        F.coalesce("ledger_lines", F.lit(0)).cast("bigint").alias("ledger_lines"),
        F.coalesce("amount_total", F.lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
    )


def account_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts added to or removed from each entity's list between M-1 and M."""
    inputs, wb = _clean(spark, root)
    m, prev = shift_month(as_of, 0), shift_month(as_of, -1)
    lineage = bounded_broadcast(
        wb.filter(F.col("period").isin([m, prev])).select("file_path", "entity", "period"), bound_by=wb
    )
    rows = inputs.account_rows.filter(F.col("account_alias").isNotNull()).join(lineage, "file_path", "inner")
    keyed = rows.groupBy(norm_key("entity").alias("entity"), norm_key("account_alias").alias("account_alias")).agg(
        F.max((F.col("period") == F.lit(m)).cast("int")).alias("_now"),
        F.max((F.col("period") == F.lit(prev)).cast("int")).alias("_before"),
    )
    return keyed.filter(F.col("_now") != F.col("_before")).select(
        "entity", "account_alias",
        F.when(F.col("_now") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def fx_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ringgit-booking entity and month: the rate applied and ledger totals before and after.

    An audit of the conversion: which rate month and rate each loaded month
    used, how many ledger lines it converted and whether any stayed
    unconverted because the rate was missing.
    """
    from ledgerloom.operators.currency import month_rates, ringgit_entities

    t = _tiers(spark, root, as_of)
    foreign = bounded_broadcast(ringgit_entities(t.inputs.entity_map), bound_by=t.inputs.entity_map)
    rates = bounded_broadcast(month_rates(t.inputs.fx_rates), bound_by=t.inputs.fx_rates)
    led = t.ledger().withColumn("_entity_key", norm_key("entity")).join(foreign, "_entity_key", "left_semi")
    totals = led.groupBy("entity", "period", "tier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        F.sum("amount_converted").cast(CONVERTED_TOTAL).alias("converted_total"),
        F.count(F.when(F.col("amount").isNotNull() & F.col("amount_converted").isNull(), 1)).alias("unconverted_lines"),
    )
    out = totals.withColumn("_rate_month", F.add_months("period", -1)).join(rates, "_rate_month", "left")
    return out.select(
        "entity", "period", "tier", F.col("_rate_month").alias("rate_month"),
        F.when(F.col("_rate_rows") == 1, F.col("_rate")).alias("rate"),
        "lines", "amount_total", "converted_total", "unconverted_lines",
    )


def ledger_balance_tieout(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, account and day: ledger deposits and withdrawals next to balance income and outgo.

    Both sides are aggregated to (entity, account, day) first, with map-side
    combining, and only the aggregates meet in a full outer join.  The gaps
    are balance minus ledger, with a missing side counted as 0.
    """
    from ledgerloom.constants import DEPOSIT_SUBJECT, WITHDRAWAL_SUBJECT
    from ledgerloom.operators.balances import clean_balances

    inputs, wb = _clean(spark, root)
    led = clean_ledger(inputs.ledger_rows, wb).filter(
        (F.col("sheet") == DEPOSIT_SHEET) & F.col("txn_date").isNotNull() & F.col("account_alias").isNotNull()
    )
    ledger_side = led.groupBy(
        F.col("entity"), norm_key("account_alias").alias("account_alias"), F.col("txn_date").alias("day")
    ).agg(
        F.sum(F.when(F.col("subject_l2") == DEPOSIT_SUBJECT, F.col("amount"))).alias("deposits"),
        F.sum(F.when(F.col("subject_l2") == WITHDRAWAL_SUBJECT, F.col("amount"))).alias("withdrawals"),
    )
    bal = clean_balances(inputs.balance_rows, wb).filter(F.col("account_alias").isNotNull())
    balance_side = bal.groupBy(
        F.col("entity"), norm_key("account_alias").alias("account_alias"), F.col("balance_date").alias("day")
    ).agg(F.sum("income").alias("income"), F.sum("outgo").alias("outgo"))
    both = ledger_side.join(balance_side, ["entity", "account_alias", "day"], "full")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return both.select(
        "entity", "account_alias", "day",
        *[F.col(c).cast(MONEY_TOTAL).alias(c) for c in ("deposits", "withdrawals", "income", "outgo")],
        (z("income") - z("deposits")).cast(MONEY_TOTAL).alias("deposit_gap"),
        (z("outgo") - z("withdrawals")).cast(MONEY_TOTAL).alias("withdrawal_gap"),
    )


def provider_fee_rates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly fees per provider or bank as a share of its income and outgo, in CNY.

    An amount counts only next to a readable fee (and the other way round), so that a
    bad cell does not shift the rate.
    """
    balances = _tiers(spark, root, as_of).balances()
    totals = []
    for side in ("income", "outgo"):
        both = F.col(f"{side}_converted").isNotNull() & F.col(f"{side}_fee_converted").isNotNull()
        totals += [F.sum(F.when(both, F.col(f"{c}_converted"))).cast(CONVERTED_TOTAL).alias(f"{c}_total") for c in (side, f"{side}_fee")]
    out = balances.groupBy("period", norm_key("provider_name").alias("provider")).agg(F.count(F.lit(1)).alias("lines"), *totals)

    def rate(fee, base):
        return F.when(base != 0, fee.cast("double") / base.cast("double"))

    income, income_fee, outgo, outgo_fee = (F.col(f"{c}_total") for c in ("income", "income_fee", "outgo", "outgo_fee"))
    zero = F.lit(0).cast(CONVERTED_TOTAL)
    return out.withColumns({
        "income_fee_rate": rate(income_fee, income),
        "outgo_fee_rate": rate(outgo_fee, outgo),
        "fee_rate": rate(F.coalesce(income_fee, zero) + F.coalesce(outgo_fee, zero), F.coalesce(income, zero) + F.coalesce(outgo, zero)),
    })


def outstanding_funds(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balance of frozen funds and loans per entity, sheet and subject.

    A balance is carried through months without entries up to the latest month of any
    workbook; releases and repayments are negative amounts and lower it.
    """
    inputs, wb = _clean(spark, root)
    position = ["entity", "sheet", "subject_l2"]
    lines = clean_ledger(inputs.ledger_rows, wb).filter(F.col("sheet").isin(*FUND_SHEETS))
    entered = lines.groupBy(*position, "period").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY_TOTAL).alias("movement"))
    latest = F.lit(wb.agg(F.max("period")).first()[0]).cast("date")
    months = F.explode(F.sequence(F.min("period"), latest, F.expr("interval 1 month"))).alias("period")
    empty = entered.groupBy(*position).agg(months).select(*position, "period", F.lit(0).cast("long"), F.lit(0).cast(MONEY_TOTAL))
    monthly = entered.union(empty).groupBy(*position, "period").agg(
        F.sum("lines").alias("lines"), F.sum("movement").cast(MONEY_TOTAL).alias("movement")
    )
    so_far = Window.partitionBy(*position).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("outstanding", F.sum("movement").over(so_far).cast(MONEY_TOTAL))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Each account's provider and status over time: one row per run of months with the same state.

    A month in which the account is not listed ends a run.  Of several rows of an account
    in a month, the first by file and row counts.
    """
    inputs, wb = _clean(spark, root)
    periods = bounded_broadcast(wb.select("file_path", "period"), bound_by=wb)
    listed = clean_accounts(inputs.account_rows, wb).filter(F.col("account_alias").isNotNull()).join(periods, "file_path")
    states = listed.groupBy(norm_key("entity").alias("entity"), norm_key("account_alias").alias("account_alias"), "period").agg(
        F.min(F.struct("file_path", "row_no", norm_key("provider_name").alias("provider_name"), norm_key("status").alias("status"))).alias("s")
    ).select("entity", "account_alias", "period", "s.provider_name", "s.status")
    by_month = Window.partitionBy("entity", "account_alias").orderBy("period")
    same = F.lag("period").over(by_month) == F.add_months("period", -1)
    for c in ("provider_name", "status"):
        same &= F.lag(c).over(by_month).eqNullSafe(F.col(c))
    runs = states.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_month))
    return runs.groupBy("entity", "account_alias", "run", "provider_name", "status").agg(
        F.min("period").alias("valid_from"), F.max("period").alias("valid_to")
    ).select("entity", "account_alias", "valid_from", "valid_to", "provider_name", "status")
