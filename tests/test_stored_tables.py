"""CSV loads with missing-value texts, and checks of a stored warehouse that was damaged."""

import contextlib
import glob
import io
import os
import re

import pytest

from margincraft.operators import quality
from margincraft.operators.star import Warehouse
from margincraft.plans import jobs
from margincraft.plans.csv_load import load_csv_extracts_to
from margincraft.plans.stored_checks import check_stored_warehouse, table_counts, validate_stored_warehouse
from margincraft.plans.stored_views import StoredViews, store_views
from margincraft.sources import storage
from margincraft.sources.csv import SourceLoadError, write_csv
from margincraft.sources.specs import SOURCES, WAREHOUSE_TABLES
from tests.fixtures import LINES, raw_tables


def test_csv_load_reads_markers_as_missing(spark, scratch):
    for name, df in raw_tables(spark).items():
        write_csv(df, f"{scratch}/in/{SOURCES[name].table}")
    # made-up extract: a region without a name, one whose name only looks missing, and one without an id
    regions = [("NA", "R7", "None"), ("X", "R8", " NA"), ("X", "n/a", "East")]
    write_csv(spark.createDataFrame(regions, "country string, region_id string, region_name string"), f"{scratch}/in/retail_regions")
    rows = {r["source"]: tuple(r)[1:] for r in load_csv_extracts_to(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert rows["regions"] == (3, 3, 1, 2)
    staged = spark.read.parquet(f"{storage.current_snapshot(spark, f'{scratch}/out')}/stg_regions").collect()
    assert [(r["region_id"], r["region_name"]) for r in staged] == [("R8", " NA")]


def test_csv_load_names_every_missing_extract(spark, scratch):
    with pytest.raises(SourceLoadError, match="retail_regions.*retail_order_lines"):
        load_csv_extracts_to(spark, scratch, f"{scratch}/out")


def test_stored_warehouse_is_checked_as_found(spark, scratch):
    jobs.refresh_warehouse_to(spark, raw_tables(spark), f"{scratch}/w")
    whole = storage.current_snapshot(spark, f"{scratch}/w")
    assert check_stored_warehouse(spark, whole).count() == 43
    damaged = f"{scratch}/d/{storage.new_snapshot_name()}"
    for name in WAREHOUSE_TABLES:
        df = spark.read.parquet(f"{whole}/{name}")
        if name != "dim_region":
            (df.union(df) if name == "fact_sales" else df).write.parquet(f"{damaged}/{name}")
    storage.commit(spark, damaged)
    assert validate_stored_warehouse(spark, f"{scratch}/d", f"{scratch}/report") == 1
    found = {r["check_name"]: (r["observed"], r["passed"]) for r in spark.read.parquet(f"{scratch}/report").collect()}
    lines = spark.read.parquet(f"{whole}/fact_sales").count()
    assert len(found) == 43 and found["duplicate_keys:fact_sales"] == (lines, False)
    assert found["row_count:dim_region"] == (0, False) and found["fk:fact.region_key"] == (None, False)
    assert found["fk:fact.product_key"] == (0, True)
    assert found["overall"][0] == sum(not passed for name, (_, passed) in found.items() if name != "overall")


def test_a_damaged_file_fails_only_its_own_checks(spark, scratch):
    jobs.refresh_warehouse_to(spark, raw_tables(spark), f"{scratch}/w")
    folder = storage.current_snapshot(spark, f"{scratch}/w")
    expected = {r["check_name"]: tuple(r)[1:] for r in check_stored_warehouse(spark, folder).collect()}
    for path in glob.glob(f"{folder}/dim_customer/*.parquet"):  # deliberately damaged for the test
        with open(path, "wb") as damaged:
            damaged.write(b"not a table")
    for path in glob.glob(f"{folder}/dim_customer/.*.crc"):
        os.remove(path)
    found = {r["check_name"]: tuple(r)[1:] for r in check_stored_warehouse(spark, folder).collect()}
    changed = {"row_count:dim_customer": (0, False), "fk:fact.customer_key": (None, False), "overall": (expected["overall"][0] + 2, False)}
    assert found == expected | changed
    tables = {name: spark.read.schema("a int" if name == "dim_customer" else spark.read.parquet(f"{folder}/{name}").schema).parquet(f"{folder}/{name}") for name in WAREHOUSE_TABLES}
    counts = {r["check_name"]: tuple(r)[1:] for r in quality.table_row_counts(tables).collect()}
    assert counts == {name: found[name] for name in counts} and len(counts) == 10


def test_checks_of_the_fact_move_only_ids(spark, scratch):
    jobs.refresh_warehouse_to(spark, raw_tables(spark), scratch)
    links = [(check, key, parent) for check, child, key, parent in quality.LINKS if child == "fact_sales"]
    names, counts = table_counts(spark, storage.current_snapshot(spark, scratch), "fact_sales", links)
    assert len(names) == len(counts.first())
    with contextlib.redirect_stdout(io.StringIO()) as out:
        counts.explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", out.getvalue())
    assert moved and not any("net_revenue" in columns or "quantity" in columns for columns in moved)


def test_another_session_sees_a_reload(spark, scratch):
    raw = raw_tables(spark)
    jobs.refresh_warehouse_to(spark, raw_tables(spark, order_lines=LINES[:2]), f"{scratch}/w")
    store_views(spark, f"{scratch}/views", f"{scratch}/w")
    reader = StoredViews(spark.newSession(), f"{scratch}/views")
    assert reader.table("vw_metric_sales_monthly").count() == 1
    jobs.refresh_warehouse_to(spark, raw, f"{scratch}/w")
    for view, expected in jobs.mart_frames(Warehouse(raw=raw)).items():
        name = next(n for n, report in jobs.VIEW_NAMES.items() if report == view)
        assert sorted(map(str, reader.table(name).collect())) == sorted(map(str, expected.collect()))
    assert reader.sql("SELECT count(*) AS n FROM mart_monthly_trends").first()["n"] == 4
