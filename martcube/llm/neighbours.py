"""Compare neighbouring rows of a globally sorted table.

The table is range partitioned on a key that no two rows share, so a group of
equal prefixes of any size is spread over tasks.  The rows on both sides of a
partition border are compared in a second, tiny pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martcube.llm.tables import stored

Compare = Callable[[pa.Table], pa.RecordBatch]


def compare_sorted(rows: DataFrame, compare: Compare, found: str, label: str) -> DataFrame:
    """Sort ``rows`` by all columns and return what ``compare`` finds between neighbours.

    ``compare`` gets consecutive sorted rows and returns a batch with the
    columns of ``found`` (a DDL schema).  Consecutive calls overlap by
    one row, so each neighbouring pair is seen together.
    """
    columns, schema = rows.columns, rows.schema.fields
    row_type = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema) + ">"
    found_type = "struct<" + ",".join(c.strip().replace(" ", ":", 1) for c in found.split(",")) + ">"
    ranged = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if last is None:
                yield _tagged(table.slice(0, 1).to_struct_array(), None)
            else:
                table = pa.concat_tables([last, table])
            hits = compare(table.combine_chunks())
            if hits.num_rows:
                yield _tagged(None, hits.to_struct_array())
            last = table.slice(table.num_rows - 1)
        if last is not None:
            yield _tagged(last.to_struct_array(), None)

    def _tagged(edge, hit) -> pa.RecordBatch:
        edge = edge.combine_chunks() if isinstance(edge, pa.ChunkedArray) else edge
        n = len(edge if edge is not None else hit)
        edge = edge if edge is not None else pa.nulls(n, edge_arrow)
        hit = hit if hit is not None else pa.nulls(n, hit_arrow)
        return pa.RecordBatch.from_arrays([edge.cast(edge_arrow), hit.cast(hit_arrow)], ["edge", "hit"])

    output = f"edge {row_type}, hit {found_type}"
    edge_arrow, hit_arrow = (f.type for f in to_arrow_schema(StructType.fromDDL(output)))
    first = stored(ranged.mapInArrow(scan, output), label)
    # Two rows for each partition, and one of them may be the same row twice.
    borders = first.where("edge is not null").select("edge.*").distinct()
    across = borders.repartition(1).sortWithinPartitions(*columns).mapInArrow(scan, output)
    hits = first.select("hit").unionByName(across.select("hit")).where("hit is not null")
    return hits.select("hit.*")

