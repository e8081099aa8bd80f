"""The share listing: which files are monthly workbooks, and of which entity and period.

A workbook is ``<share>/<Y-M>/<entity>[.suffix].xlsx``.  Lock files (``~$``),
CSV exports, notes and stale upper-case ``.XLSX`` copies are not read.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, shift_month, period_of_folder
from ledgerloom.sources.tables import bounded_broadcast, derived_from

LOCK_MARK = "~$"
# More folders than this are not worth naming in a filter.
MAX_FOLDERS = 60


def is_workbook(file_name) -> F.Column:
    return file_name.endswith("xlsx") & ~file_name.contains(LOCK_MARK)


def discover_workbooks(files: DataFrame, periods=None) -> DataFrame:
    """One row per workbook: file_path, file_name, entity, period.

    ``periods`` (month starts) limits the listing; ``None`` keeps all.  The
    entity is the file name up to its first dot, case and spaces kept.
    """
    out = files.filter(is_workbook(F.col("file_name"))).select(
        "file_path",
        "file_name",
        F.substring_index("file_name", ".", 1).alias("entity"),
        period_of_folder("folder").alias("period"),
    )
    if periods is not None:
        wanted = [as_date(p) for p in periods]
        out = out.filter(F.col("period").isin(wanted))
    return derived_from(out, files)


def ignored_files(files: DataFrame, *sheet_tables: DataFrame) -> DataFrame:
    """Files that are not read as workbooks, with the reason and whether rows exist.

    ``sheet_tables`` are decoded sheet tables; their distinct paths are
    aggregated before the join so a large sheet table never shuffles whole.
    """
    ignored = files.filter(~is_workbook(F.col("file_name"))).select(
        "file_path",
        "folder",
        "file_name",
        F.when(F.col("file_name").contains(LOCK_MARK), "lock_file").otherwise("not_xlsx").alias("reason"),
    )
    paths = None
    for t in sheet_tables:
        p = t.select("file_path")
        paths = p if paths is None else paths.unionByName(p)
    seen = paths.distinct().withColumn("has_sheet_rows", F.lit(True))
    return (
        ignored.join(seen, "file_path", "left")
        .select(
            "file_path", "folder", "file_name", "reason",
            F.coalesce("has_sheet_rows", F.lit(False)).alias("has_sheet_rows"),
        )
    )


def latest_account_files(workbooks: DataFrame, as_of) -> DataFrame:
    """Workbooks that supply the account dimension at ``as_of``.

    All workbooks of the run month M, plus those of M-1 whose file name does
    not occur in M.  Precedence is by exact file name, not by entity.
    """
    m, prev = shift_month(as_of, 0), shift_month(as_of, -1)
    current = workbooks.filter(F.col("period") == F.lit(m))
    previous = workbooks.filter(F.col("period") == F.lit(prev))
    names_now = bounded_broadcast(current.select("file_name").distinct(), bound_by=workbooks)
    kept_previous = previous.join(names_now, "file_name", "left_anti")
    out = current.withColumn("source", F.lit("current")).unionByName(
        kept_previous.withColumn("source", F.lit("previous"))
    ).select("file_path", "file_name", "entity", "period", "source")
    return derived_from(out, workbooks)


def attach_workbooks(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Keep sheet rows of discovered workbooks and add their entity and period.

    The workbook listing has one short row per file; it is broadcast when its
    size is checked to be small, otherwise both sides shuffle on file_path.
    """
    lineage = bounded_broadcast(workbooks.select("file_path", "entity", "period"), bound_by=workbooks)
    return rows.join(lineage, "file_path", "inner")


def rows_of(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Sheet rows in the folders of ``workbooks``, a listing limited to some months.

    The folders become a filter on the start of ``file_path``, which the Parquet scan
    checks against the value range of each row group, so other months are not read.
    Rows of other files in those folders stay in; joining the listing drops them.
    """
    folder = F.regexp_replace("file_path", "[^/]*$", "")
    folders = sorted(r[0] for r in workbooks.select(folder).distinct().limit(MAX_FOLDERS + 1).collect())
    if len(folders) > MAX_FOLDERS:
        return rows
    inside = reduce(lambda a, b: a | b, [F.col("file_path").startswith(f) for f in folders], F.lit(False))
    return derived_from(rows.filter(inside), rows)
