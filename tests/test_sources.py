"""Reading sources: declared schemas for Parquet extracts."""

from martcube.schema import RAW
from martcube.sources import scan_source
from tests.fixtures import write_extract


def test_parquet_extract_keeps_declared_schema(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path))
    for name, spec in RAW.items():
        df = scan_source(spark, folder, spec)
        assert df.schema == spec.schema, name
