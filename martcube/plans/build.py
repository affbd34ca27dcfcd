"""The batch chain from raw sources to aggregates, and a per-session shared build.

``build`` runs integrate -> load -> refresh into one table folder.  Most
questions read the same warehouse, so ``shared_build`` runs that chain once
per Spark application and source folder and hands every job the stored
tables; nothing stored by an earlier application is reused.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martcube.plans.aggregates import refresh_aggregates
from martcube.plans.integrate import read_integration, run_integration
from martcube.plans.warehouse import Warehouse, load_warehouse
from martcube.session import scratch_path
from martcube.sources import TableStore, read_sources

# Load time stamped on rows whose source has no write time, for shared builds.
SHARED_LOAD_TIME = dt.datetime(2025, 1, 1)


@dataclass
class Build:
    source_dir: str | dict[str, DataFrame]
    store: TableStore
    raw: dict[str, DataFrame]

    @property
    def wh(self) -> Warehouse:
        return Warehouse(self.store)

    @property
    def integrated(self) -> dict[str, DataFrame]:
        return read_integration(self.store)

    @property
    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine")


def build(
    spark: SparkSession,
    source_dir: str | dict[str, DataFrame],
    root: str | None = None,
    loaded_at: dt.datetime | None = None,
    stages=("merge", "load", "cubes"),
) -> Build:
    """Run the selected stages of the chain into ``root`` (a new folder by default).

    The source is a folder of extracts or the nine tables as DataFrames.
    """
    store = TableStore(spark, root or scratch_path(spark, "warehouse"))
    raw = read_sources(spark, source_dir)
    if "merge" in stages:
        run_integration(store, raw, loaded_at)
    if "load" in stages:
        load_warehouse(store, read_integration(store))
    if "cubes" in stages:
        refresh_aggregates(Warehouse(store))
    return Build(source_dir, store, raw)


_LOCK = threading.Lock()
_SHARED: dict[tuple[str, str], Build] = {}


def shared_build(spark: SparkSession, source_dir: str) -> Build:
    """The full chain for ``source_dir``, built once per Spark application."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _LOCK:
        if key not in _SHARED:
            _SHARED[key] = build(spark, source_dir, loaded_at=SHARED_LOAD_TIME)
        return _SHARED[key]
