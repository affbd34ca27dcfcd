"""Sorting and pagination of results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def paginate(
    df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 100
) -> DataFrame:
    """One page of ``df`` in ``order`` with position, total_rows and total_pages.

    total_pages = ceiling(total_rows / page_size), at least 1; a page past the
    end becomes the last page.  Only one count and one top-N (with offset) run;
    the page itself is at most ``page_size`` rows.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    total = df.count()
    pages = max(1, math.ceil(total / page_size))
    effective = min(page, pages)
    start = (effective - 1) * page_size
    rows = df.orderBy(*order).offset(start).limit(page_size)
    w = Window.orderBy(*order)
    return rows.select(
        (F.row_number().over(w) + F.lit(start)).cast("long").alias("position"),
        *df.columns,
        F.lit(total).cast("long").alias("total_rows"),
        F.lit(pages).cast("long").alias("total_pages"),
    )
