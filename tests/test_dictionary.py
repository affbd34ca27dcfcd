"""The data dictionary describes every column of the dimensions and facts
with counts measured from the stored tables."""

import datetime as dt

from martcube.plans.build import build
from martcube.plans.dictionary import build_data_dictionary
from martcube.schema import WAREHOUSE
from tests.fixtures import write_extract


def test_dictionary_counts_match_the_tables(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path / "extract"))
    b = build(spark, folder, root=str(tmp_path / "wh"), loaded_at=dt.datetime(2025, 1, 1), stages=("merge", "load"))
    rows = build_data_dictionary(b.wh).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {
        (name, c.name) for name, spec in WAREHOUSE.items() for c in spec.columns
    }
    by_key = {(r.table_name, r.column_name): r for r in rows}
    for name in WAREHOUSE:
        assert {r.row_count for r in rows if r.table_name == name} == {b.wh.table(name).count()}
    storeless = b.wh.fact_sales.where("store_key IS NULL").count()
    assert by_key[("fact_sales", "store_key")].null_count == storeless == 1
    assert by_key[("dim_city", "state")].null_count == 2  # Beta and the placeholder city
    assert by_key[("fact_sales", "fact_order_id")].is_primary_key
    assert by_key[("fact_sales", "customer_key")].is_foreign_key
    assert {r.table_type for r in rows if r.table_name.startswith("dim_")} == {"dim"}
    assert b.store.exists("metadata_tables") and b.store.exists("metadata_columns")
