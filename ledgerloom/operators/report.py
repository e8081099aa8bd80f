"""Daily report reshaping: an item-by-day matrix per workbook into long rows.

Each report row carries its cells as ``ARRAY<STRUCT<col_no, header, value>>``,
so headers may differ from file to file.  Row order carries meaning (marker
items cut the sheet), so positions come from ``row_no``, never from storage
order.  Marker positions are found with one aggregation per file rather than
a window, so rows are never shuffled to find them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import (
    BAD_DEBT_MARKER,
    BALANCE_MARKER,
    CASH_MARKER,
    PROFIT_MARKER,
    REPORT_MARKERS,
    REPORT_SHEET,
)
from ledgerloom.functions.dates import as_date, day_header_text, is_day_header, parse_day_header
from ledgerloom.functions.text import numeric_text
from ledgerloom.sources.tables import bounded_broadcast, derived_from

MARKER_COLUMNS = {
    PROFIT_MARKER: "profit_row",
    CASH_MARKER: "cash_row",
    BALANCE_MARKER: "balance_row",
    BAD_DEBT_MARKER: "bad_debt_row",
}

TRIMS = ("between", "from", None)


def marker_rows(report_rows: DataFrame) -> DataFrame:
    """Per file: the lowest row_no of each marker item (NULL when absent).

    A partial aggregation per task, then one small row per file.
    """
    return report_rows.groupBy("file_path").agg(
        *[
            F.min(F.when(F.col("item") == marker, F.col("row_no"))).alias(name)
            for marker, name in MARKER_COLUMNS.items()
        ]
    )


def marker_positions(report_rows: DataFrame) -> DataFrame:
    """Long form of :func:`marker_rows`: one row per file and marker."""
    wide = marker_rows(report_rows)
    pairs = ", ".join(f"'{m}', {MARKER_COLUMNS[m]}" for m in REPORT_MARKERS)
    return wide.select("file_path", F.expr(f"stack({len(REPORT_MARKERS)}, {pairs}) as (marker, row_no)"))


def sheet_frame(report_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per discovered workbook with a report: entity, period and marker rows.

    Joining the markers to the listing first keeps a single join against the
    (much larger) report rows.
    """
    markers = marker_rows(report_rows)
    out = workbooks.select("file_path", "entity", "period").join(markers, "file_path", "inner")
    return derived_from(out, workbooks)


def keep_rows(trim) -> F.Column:
    """Row filter of a trim mode over the marker columns of :func:`sheet_frame`."""
    r = F.col("row_no")
    if trim == "between":
        a, b = F.col("cash_row"), F.col("bad_debt_row")
        return a.isNotNull() & b.isNotNull() & ~((r > a) & (r < b))
    if trim == "from":
        m = F.col("balance_row")
        return m.isNotNull() & (r < m)
    if trim is None:
        return F.lit(True)
    raise ValueError(f"unknown trim {trim!r}; use 'between', 'from' or None")


def cut_cells(cells, cutoff) -> F.Column:
    """Cells up to the column whose header is the cutoff day; all cells when none matches."""
    if cutoff is None:
        return cells
    header = day_header_text(cutoff)
    stop = F.array_min(F.transform(F.filter(cells, lambda c: c["header"] == F.lit(header)), lambda c: c["col_no"]))
    return F.when(stop.isNull(), cells).otherwise(F.filter(cells, lambda c: c["col_no"] <= stop))


def trimmed_rows(report_rows: DataFrame, workbooks: DataFrame, trim="between") -> DataFrame:
    """Report rows of discovered workbooks after the marker trim, with entity and period."""
    sheets = bounded_broadcast(sheet_frame(report_rows, workbooks))
    return report_rows.join(sheets, "file_path", "inner").filter(keep_rows(trim))


def cells_long(rows: DataFrame) -> DataFrame:
    """One row per cell: the item-by-day matrix unpivoted, NULL values kept."""
    return rows.select("*", F.inline("cells")).drop("cells")


def reshape_daily_report(
    report_rows: DataFrame,
    workbooks: DataFrame,
    trim="between",
    cutoff=None,
    cutoff_periods=None,
) -> DataFrame:
    """Long rows (file_path, row_no, col_no, entity, period, item, day, amount).

    ``trim`` is 'between' (drop rows strictly between the distributable-cash and
    bad-debt markers) or 'from' (drop the balance-sheet marker and all below);
    a sheet lacking a needed marker is skipped whole.  ``cutoff`` drops the
    columns right of that day's header; ``cutoff_periods`` limits the cutoff to
    rows of those periods.  Cells under headers that are not days are left out.
    """
    rows = trimmed_rows(report_rows, workbooks, trim).filter(F.col("item").isNotNull())
    if cutoff is not None:
        cut = cut_cells(F.col("cells"), cutoff)
        if cutoff_periods is not None:
            cut = F.when(F.col("period").isin([as_date(p) for p in cutoff_periods]), cut).otherwise(F.col("cells"))
        rows = rows.withColumn("cells", cut)
    long = cells_long(rows)
    return long.select(
        "file_path",
        "row_no",
        "col_no",
        "entity",
        "period",
        "item",
        parse_day_header("header").alias("day"),
        numeric_text("value").alias("amount"),
    ).filter(F.col("day").isNotNull())


def cutoff_days(report_rows: DataFrame, workbooks: DataFrame, cutoff) -> DataFrame:
    """Cells kept by the cutoff, per report row of discovered workbooks (no trim)."""
    rows = report_rows.join(bounded_broadcast(workbooks.select("file_path"), bound_by=workbooks), "file_path", "inner")
    rows = rows.withColumn("cells", cut_cells(F.col("cells"), cutoff))
    return cells_long(rows).select("file_path", "row_no", "col_no", "header")


def unpivot_days(report_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Every cell of every report row, header unchecked, value as typed and parsed."""
    rows = report_rows.join(bounded_broadcast(workbooks.select("file_path"), bound_by=workbooks), "file_path", "inner")
    return cells_long(rows).select(
        "file_path", "row_no", "col_no", "item", "header", "value",
        numeric_text("value").alias("amount"),
    )


def drop_between_markers(report_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    return trimmed_rows(report_rows, workbooks, "between").select("file_path", "row_no", "item")


def drop_from_marker(report_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    return trimmed_rows(report_rows, workbooks, "from").select("file_path", "row_no", "item")


def zero_profit_alerts(report_rows: DataFrame, workbooks: DataFrame, as_of) -> DataFrame:
    """'Funds not received' alerts: first profit line exactly 0 on the cutoff day.

    The cutoff day is ``as_of`` minus 2 days; only workbooks of its month are
    checked.  One aggregation per file picks the first profit row's cell on
    that day: the minimum of (row_no, not-that-day, amount).
    """
    import datetime as _dt

    day = as_date(as_of) - _dt.timedelta(days=2)
    period = day.replace(day=1)
    current = derived_from(workbooks.filter(F.col("period") == F.lit(period)), workbooks)
    long = reshape_daily_report(report_rows, current, "between", cutoff=day)
    profit = long.filter(F.col("item") == PROFIT_MARKER)
    first = profit.groupBy("file_path", "entity", "period").agg(
        F.min(F.struct(F.col("row_no"), (F.col("day") != F.lit(day)).alias("other_day"), F.col("amount"))).alias("first")
    )
    return first.filter(~F.col("first.other_day") & (F.col("first.amount") == 0)).select(
        "file_path", "entity", "period", F.lit(day).alias("day")
    )


def report_errors(report_rows: DataFrame, workbooks: DataFrame, trim="between") -> DataFrame:
    """Load errors of report sheets: missing trim markers and non-date day headers.

    The markers checked are those the trim mode needs: distributable cash and
    bad debt for 'between', the balance-sheet marker for 'from'.
    """
    sheets = sheet_frame(report_rows, workbooks)
    needed = {"between": [(CASH_MARKER, "cash_row"), (BAD_DEBT_MARKER, "bad_debt_row")],
              "from": [(BALANCE_MARKER, "balance_row")], None: []}[trim]
    checks = [F.when(F.col(col).isNull(), F.lit(marker)) for marker, col in needed] or [F.lit(None).cast("string")]
    missing = sheets.select(
        "file_path",
        "period",
        F.explode(F.array_compact(F.array(*checks))).alias("detail"),
    ).select(
        "file_path", F.lit(REPORT_SHEET).alias("sheet"), F.lit(None).cast("int").alias("row_no"),
        F.lit("missing_marker").alias("reason"), "detail", "period",
    )
    lineage = bounded_broadcast(workbooks.select("file_path", "period"), bound_by=workbooks)
    headers = (
        report_rows.select("file_path", F.explode("cells").alias("c"))
        .filter((F.col("c.col_no") >= 2) & (
            ~is_day_header(F.col("c.header")) | (is_day_header(F.col("c.header")) & parse_day_header(F.col("c.header")).isNull())
        ))
        .select("file_path", F.col("c.header").alias("detail"))
        .distinct()
        .join(lineage, "file_path", "inner")
        .select(
            "file_path", F.lit(REPORT_SHEET).alias("sheet"), F.lit(None).cast("int").alias("row_no"),
            F.lit("bad_day_header").alias("reason"), "detail", "period",
        )
    )
    return missing.unionByName(headers)
