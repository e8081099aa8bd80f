"""Adding workbook files to a stored warehouse."""

import datetime as dt

from pyspark.sql import functions as F

from oracle import data_dir
from ledgerloom.plans.inbox import add_workbooks, merge_periods
from ledgerloom.plans.jobs import StoredTiers, catch_up_tables
from ledgerloom.plans.share import load_share_tables
from ledgerloom.plans.tiers import Tiers
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks

AS_OF = dt.date(2023, 6, 15)


def test_workbooks_take_the_place_of_their_entity_and_month(spark, scratch):
    root = data_dir("sf0.001")
    inputs, warehouse = Inputs(spark, root), f"{scratch}/warehouse"
    files = spark.read.parquet(f"{root}/workbook_contents.parquet").select("file_path", "folder", "file_name", "content")
    catch_up_tables(spark, inputs, warehouse, AS_OF)
    # Two entities of the warehouse send a closed month again; the second file is cut off for the test.
    known = sorted({r.entity for r in discover_workbooks(inputs.workbook_files, ["2023-03"]).collect()})[:2]
    statuses = load_share_tables(files, f"{scratch}/share").groupBy("file_path").agg(F.every(F.col("status") == "loaded").alias("whole"))
    content = files.join(statuses.filter("whole"), "file_path").orderBy("file_path").first().content
    again = [(f"/share/inbox/2023-3/{e}.xlsx", "2023-3", f"{e}.xlsx", c) for e, c in zip(known, [content, content[:999]])]
    files = files.union(spark.createDataFrame(again, files.schema))

    before = {r.entity: r["count"] for r in StoredTiers(inputs, warehouse).ledger().filter("period = '2023-03-01'").groupBy("entity").count().collect()}
    got = add_workbooks(inputs, files, warehouse, f"{scratch}/marts", AS_OF).collect()
    march = StoredTiers(inputs, warehouse).ledger().filter("period = '2023-03-01'")
    assert {r[0] for r in march.filter(F.col("entity") == known[0]).select("file_path").distinct().collect()} == {again[0][0]}
    assert march.filter(F.col("entity") == known[1]).count() == before[known[1]]

    # The same rows come from one input folder that holds both the share's sheets and the added ones.
    share = Inputs(spark, f"{scratch}/all")
    load_share_tables(files, share.root)
    dropped = (F.col("entity") == known[0]) & (F.col("period") == "2023-03-01")
    kept = discover_workbooks(inputs.workbook_files).filter(~dropped).select("file_path")
    tables = {t: inputs.table(t).unionByName(share.table(t)) for t in Inputs.SHEET_TABLES}
    listing = inputs.workbook_files.join(kept, "file_path", "left_semi").unionByName(share.workbook_files)
    expected = Tiers(Inputs(spark, root, tables | {"workbook_files": listing}), AS_OF).ledger().groupBy("tier", "period").agg(
        F.count("*"), F.count_if(F.col("file_path").startswith("/share/inbox/")), F.sum("amount"), F.sum("amount_converted"))
    assert sorted(tuple(r)[1:] for r in got if r.table_name == "ledger") == sorted(map(tuple, expected.collect()))

    errors = spark.read.parquet(f"{warehouse}/load_errors")
    assert errors.filter((F.col("file_path") == again[1][0]) & (F.col("reason") == "unreadable_workbook")).count() == 1
    count = errors.count()
    assert sorted(add_workbooks(inputs, files, warehouse, f"{scratch}/marts", AS_OF).collect()) == sorted(got)
    assert spark.read.parquet(f"{warehouse}/load_errors").count() == count


def test_a_stopped_merge_is_finished_by_the_next(spark, scratch):
    rows = spark.createDataFrame([(1, dt.date(2023, 1, 1))], "n int, period date")
    done = []

    def stop(merged, periods):
        raise RuntimeError("stopped")

    def store(merged, periods):
        done.append(([r.n for r in merged.collect()], periods))

    try:
        merge_periods(spark, f"{scratch}/log", [dt.date(2023, 1, 1)], lambda: rows, stop)
    except RuntimeError:
        pass
    merge_periods(spark, f"{scratch}/log", [], None, store)
    assert done == [([1], [dt.date(2023, 1, 1)])]
