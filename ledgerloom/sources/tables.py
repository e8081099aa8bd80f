"""Input tables of a bookkeeping share, read from one folder of Parquet files.

The decoded sheet tables (``ledger_rows``, ``balance_rows``, ``report_rows``,
``operation_rows``, ``account_rows``), the share listing ``workbook_files`` and
the hand-kept mappings (``entity_map``, ``provider_map``, ``subject_map``,
``fx_rates``) each live in ``<root>/<name>.parquet``.
"""

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
# Beyond it the join falls back to a shuffle join (and adaptive execution may
# still convert it at run time from measured sizes).
BROADCAST_MAX_ROWS = 500_000


_ROWS = weakref.WeakKeyDictionary()
_SOURCE = weakref.WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """Row count of a base table, counted once per DataFrame object."""
    if df not in _ROWS:
        _ROWS[df] = df.count()
    return _ROWS[df]


def derived_from(df: DataFrame, source: DataFrame) -> DataFrame:
    """Record that ``df`` has at most as many rows as ``source``.

    True for filters, projections, distinct and grouping of ``source``, and
    for joins to a table with a unique key.  The bound of ``df`` is then the
    row count of ``source`` (or of what ``source`` itself derives from).
    """
    if df is not source:
        _SOURCE[df] = source
    return df


def _base(df: DataFrame) -> DataFrame:
    while df in _SOURCE:
        df = _SOURCE[df]
    return df


def row_bound(df: DataFrame, max_rows: int, bound_by: DataFrame = None) -> int:
    """A proven upper bound of the rows of ``df`` (capped at ``max_rows + 1``)."""
    if bound_by is not None or df in _SOURCE:
        return row_count(_base(bound_by if bound_by is not None else df))
    return df.limit(max_rows + 1).count()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most ``max_rows``.

    The bound is the row count of the base table ``df`` derives from
    (``bound_by`` or a recorded :func:`derived_from`), counted once; without
    one, ``df`` itself is counted, reading at most ``max_rows + 1`` rows.
    Beyond the bound the join is left to a shuffle join, which adaptive
    execution may still turn into a broadcast from measured sizes.
    """
    n = row_bound(df, max_rows, bound_by)
    return F.broadcast(df) if n <= max_rows else df


# Parts that the rows of one key are dealt to where a join can't broadcast.
SALTS = 16


def join_dimension(df: DataFrame, dim: DataFrame, keys: list, bound_by: DataFrame) -> DataFrame:
    """Left join of fact rows to a mapping that may be too large to broadcast.

    Beyond the bound, both sides shuffle on the keys and a salt: the rows of a hot key,
    and those whose key is NULL and matches nothing, go to ``SALTS`` tasks each instead of one.
    """
    if row_bound(dim, BROADCAST_MAX_ROWS, bound_by) <= BROADCAST_MAX_ROWS:
        return df.join(F.broadcast(dim), keys, "left")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int"))
    copies = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A sheet table stored as one large row group scans in a single task;
    spreading it round-robin lets every core work on it.  Inputs split into
    at least as many partitions as there are cores (any large table) are
    returned unchanged, so no shuffle is added at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)


class Inputs:
    """Lazy access to the input tables under ``root``."""

    NAMES = (
        "workbook_files",
        "ledger_rows",
        "balance_rows",
        "report_rows",
        "operation_rows",
        "account_rows",
        "entity_map",
        "provider_map",
        "subject_map",
        "fx_rates",
    )

    def __init__(self, spark: SparkSession, root: str, tables: dict = None):
        """``tables`` supplies some tables as DataFrames instead of files under ``root``.

        For example a mapping kept in a database, read with ``spark.read.jdbc``.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self._given = dict(tables or {})
        self._bases = {}
        self._frames = {}

    # Decoded sheet tables; the rest are small listings and mappings.
    SHEET_TABLES = ("ledger_rows", "balance_rows", "report_rows", "operation_rows", "account_rows")

    def _base(self, name: str) -> DataFrame:
        if name not in self._bases:
            df = self._given.get(name)
            if df is None:
                df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
            self._bases[name] = df
        return self._bases[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._base(name)
            if name in Inputs.SHEET_TABLES and name not in self._given:
                df = derived_from(spread(df), df)
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in Inputs.NAMES:
            return self.table(name)
        raise AttributeError(name)
