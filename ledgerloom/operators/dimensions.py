"""Left joins of fact rows to the hand-kept mappings.

Mappings are not de-duplicated: a key present twice multiplies the fact rows,
exactly as an analyst would see it.  Keys compare upper-cased with trailing
spaces removed, and NULL keys never match.  Every mapping is small next to
the facts and is broadcast after a size check, so facts never shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cache import per_application
from ledgerloom.functions.dates import us_week_no
from ledgerloom.functions.text import norm_key
from ledgerloom.sources.tables import bounded_broadcast, join_dimension

ENTITY_ATTRS = (
    "division_no", "office_no", "entity_code", "group_no", "settle_time",
    "settle_cycle", "region", "company", "group_name",
)


def join_entities(df: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Adds the entity attributes (NULL when the entity is not mapped)."""
    dim = entity_map.select(norm_key("entity").alias("_ek"), *ENTITY_ATTRS)
    return (
        df.withColumn("_ek", norm_key("entity"))
        .join(bounded_broadcast(dim, bound_by=entity_map), "_ek", "left")
        .drop("_ek")
    )


def join_subjects(df: DataFrame, subject_map: DataFrame) -> DataFrame:
    """Adds the three chart-of-accounts levels and the subject code of each item."""
    dim = subject_map.select(
        norm_key("item").alias("_sk"), "subject_l1", "subject_l2", "subject_l3", "subject_code"
    )
    return (
        df.withColumn("_sk", norm_key("item"))
        .join(bounded_broadcast(dim, bound_by=subject_map), "_sk", "left")
        .drop("_sk")
    )


@per_application
def _account_join_columns():
    acc = [
        norm_key("account_alias").alias("_ak"),
        norm_key("entity").alias("_aek"),
        F.col("account_alias").alias("acc_alias"),
        F.col("provider_name").alias("acc_provider"),
        F.col("memo").alias("acc_memo"),
        F.col("card_bank").alias("acc_card_bank"),
        # The key to the provider is made here, once per account instead of once per fact row.
        norm_key("provider_name").alias("_pk"),
    ]
    providers = [norm_key("provider_name").alias("_pk"), F.col("provider_code"), F.col("bank_tier")]
    fact_keys = [norm_key("account_alias").alias("_ak"), norm_key("entity").alias("_aek")]
    return acc, providers, fact_keys


def join_accounts(df: DataFrame, accounts: DataFrame, provider_map: DataFrame) -> DataFrame:
    """Left join on (alias, entity) to the account dimension, then to its provider's attributes.

    Adds ``acc_alias``, ``acc_provider``, ``acc_memo``, ``acc_card_bank``,
    ``provider_code`` and ``bank_tier``.  The provider is the one the matched
    account names, not the fact's own.  Both mappings are broadcast if their bounds
    allow it.  The account list grows with the entities; beyond the bound, facts shuffle
    in salted parts, so that neither a busy account nor facts without one fill a task.
    """
    acc_cols, provider_cols, fact_keys = _account_join_columns()
    acc = accounts.select(*acc_cols)
    providers = provider_map.select(*provider_cols)
    keyed = df.select("*", *fact_keys)
    out = join_dimension(keyed, acc, ["_ak", "_aek"], bound_by=accounts).drop("_ak", "_aek")
    return out.join(bounded_broadcast(providers, bound_by=provider_map), "_pk", "left").drop("_pk")


def week_bounds(days: DataFrame, keys=("tier",), by_year: bool = False) -> DataFrame:
    """Earliest and latest observed day per week number (and per ``keys``).

    Without ``by_year`` the calendar year is not part of the key, so week 11
    of two years shares one pair of bounds.
    """
    week = days.select(*keys, "day", us_week_no("day").alias("week_no"))
    group = list(keys) + (["year"] if by_year else []) + ["week_no"]
    if by_year:
        week = week.withColumn("year", F.year("day"))
    return week.groupBy(*group).agg(F.min("day").alias("week_start"), F.max("day").alias("week_end"))


def merged_week_bounds(bounds: DataFrame, keys=("tier",)) -> DataFrame:
    """Bounds of several months, each as :func:`week_bounds` gives them, as one per week number and ``keys``."""
    return bounds.groupBy(*keys, "week_no").agg(F.min("week_start").alias("week_start"), F.max("week_end").alias("week_end"))
