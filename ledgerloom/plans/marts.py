"""Analyst marts: both tiers of each fact table joined to the mappings.

* daily report - entity attributes, chart-of-accounts levels and week bounds;
* balances - account, provider and entity attributes, money in CNY;
* ledger - parsed expense fields, original and CNY amounts, attributes;
* operations - both tiers, original and converted, no mapping.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF
from ledgerloom.functions.dates import us_week_no
from ledgerloom.operators.balances import BALANCE_MONEY
from ledgerloom.operators.dimensions import (
    join_accounts,
    join_entities,
    join_subjects,
)
from ledgerloom.plans.tiers import Tiers
from ledgerloom.sources.tables import Inputs

DAILY_REPORT_MART = [
    "tier", "item", "day", "amount", "entity", "period", "amount_converted",
    "division_no", "office_no", "subject_l1", "subject_l2", "subject_l3",
    "subject_code", "settle_cycle", "group_no", "region", "company",
    "week_no", "week_start", "week_end",
]


def daily_report_mart_of(t: Tiers) -> DataFrame:
    report = t.daily_report()
    # At most 2 tiers x 54 weeks: a proven bound, so broadcasting is safe.
    bounds = F.broadcast(t.week_bounds())
    out = join_subjects(join_entities(report, t.inputs.entity_map), t.inputs.subject_map)
    out = out.withColumn("week_no", us_week_no("day")).join(bounds, ["tier", "week_no"], "left")
    return out.select(*DAILY_REPORT_MART)


def balance_mart_of(t: Tiers) -> DataFrame:
    accounts = join_accounts(t.balances(), t.accounts(), t.inputs.provider_map)
    out = join_entities(accounts, t.inputs.entity_map)
    money = {c: F.col(f"{c}_converted").alias(c) for c in BALANCE_MONEY}
    return out.select(
        "tier",
        F.upper("acc_alias").alias("account_alias"),
        "entity",
        F.upper("acc_provider").alias("provider_name"),
        "sheet", "period", "balance_date",
        money["balance_diff"], money["backoffice_income"],
        F.upper("memo").alias("memo"),
        money["order_adjustment"], money["outgo_fee"], "outgo_count", money["outgo"],
        money["income_fee"], "income_count", money["income"], money["opening"], money["closing"],
        "purpose",
        F.upper("acc_memo").alias("account_memo"),
        "group_name", "provider_code", "bank_tier", "division_no", "entity_code",
        "group_no", "settle_time", "settle_cycle",
        F.col("acc_card_bank").alias("card_bank"),
        "company",
    )


def ledger_mart_of(t: Tiers) -> DataFrame:
    accounts = join_accounts(t.ledger(), t.accounts(), t.inputs.provider_map)
    out = join_entities(accounts, t.inputs.entity_map)
    return out.select(
        "tier", "subject_l1", "subject_l2", "subject_l3",
        F.upper("subject_l4").alias("subject_l4"),
        "txn_date", "period", "amount", "entity", "txn_count",
        F.upper("account_alias").alias("account_alias"),
        F.upper("acc_provider").alias("provider_name"),
        F.upper("memo").alias("memo"),
        "handler", "txn_type", "own_card", "other_card", "counterparty",
        F.upper("acc_memo").alias("account_memo"),
        "group_name", "provider_code", "bank_tier", "division_no", "settle_time",
        "settle_cycle", "entity_code", "group_no", "serial_no", "user_count",
        "quantity", "unit_price", "duration", "note", "prepaid", "package",
        "currency", "foreign_amount", "memo_rate", "amount_converted", "company",
    )


def operations_mart_of(t: Tiers) -> DataFrame:
    return t.operations().select(
        "tier", "entity", "period", "file_path", "row_no", "op_date", "channel",
        "order_count", "stake", "amount", "note", "stake_converted", "amount_converted",
    )


def daily_report_mart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily report amounts of both tiers with attributes, subjects and week bounds."""
    return daily_report_mart_of(Tiers(Inputs(spark, root), as_of))


def balance_mart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily balances of both tiers in CNY with account, provider and entity attributes."""
    return balance_mart_of(Tiers(Inputs(spark, root), as_of))


def ledger_mart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ledger lines of both tiers with parsed expenses, CNY amounts and attributes."""
    return ledger_mart_of(Tiers(Inputs(spark, root), as_of))


def operations_mart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Operations of both tiers, original and converted."""
    return operations_mart_of(Tiers(Inputs(spark, root), as_of))


MARTS = {
    "Daily": daily_report_mart_of,
    "ThirdParty": balance_mart_of,
    "log": ledger_mart_of,
    "Operation": operations_mart_of,
}
