"""Continuous loads of order lines and stock counts with Structured Streaming.

The source files are read as a stream with their declared schema.  Each
micro-batch is validated with the integration rules against the stored
integrated layer (orders, products, stores), rejected rows go to the
quarantine, and accepted rows go to the facts.  Progress lives in the
stream's checkpoint; every sink write is a commit that records the batch id,
so a batch replayed after a restart is recognised and not applied twice.

Order lines may arrive in any order.  A pair (order, product) keeps its
earliest-recorded version: a later version is quarantined as
``duplicate_key``; an earlier version arriving after the pair was loaded
replaces it (the replaced version is quarantined once).  Of a pair without an
order or product, too, only the earliest version is an ``orphan``.  Lines
recorded long after their order date are loaded like any other.

Of several counts of one day the latest stays, whichever arrived first.

A store remembers how far each stream has come, so keep a stream's checkpoint
as long as its store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martcube.functions import date_key, date_parts, key_day, key_month, key_year, line_total
from martcube.operators import ranked_versions, small_side, split_by_parent, upsert, with_copies
from martcube.plans.integrate import expand_copies, normalized, quarantine_rows, read_integration, rejection_reason
from martcube.plans.warehouse import INVENTORY_NATURAL_KEY, SALES_NATURAL_KEY, Warehouse, order_stores
from martcube.schema import AGG_SALES_CITY_DAY, DIM_DATE, FACT_INVENTORY, FACT_SALES, QUARANTINE, RAW, TableSpec
from martcube.sources import TableStore

PAIR = ["order_code", "product_code"]


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a raw table arriving under ``path`` (a folder or a glob), as a stream."""
    reader = spark.readStream.schema(RAW[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _done(store: TableStore, table: str, stream: str, batch_id: int) -> bool:
    return store.meta(table).get("streams", {}).get(stream, -1) >= batch_id


def _mark(stream: str, batch_id: int) -> dict:
    return {"streams": {stream: batch_id}}


def _append_quarantine(store: TableStore, rows: DataFrame, stream: str, batch_id: int) -> None:
    if not _done(store, "quarantine", stream, batch_id):
        store.write_spec(QUARANTINE, expand_copies(rows), "append", _mark(stream, batch_id))


def _quarantine_lines(store: TableStore, rows: DataFrame, orphans: DataFrame, stream: str, batch_id: int) -> None:
    """Quarantine ``rows``, and ``orphans`` as such unless an earlier version of the pair is known.

    Orphans of former batches that turn out to be later versions get the reason ``duplicate_key``.
    """
    if _done(store, "quarantine", stream, batch_id):
        return
    field = lambda name, dtype: F.get_json_object("payload", f"$.{name}").cast(dtype)
    version = F.struct("recorded_at", field("quantity", "int"), field("unit_price", "decimal(18,2)"))
    is_orphan = (F.col("table_name") == "order_line") & (F.col("reason") == "orphan")
    reason = F.when(is_orphan & (version > F.col("_first")), "duplicate_key").otherwise(F.col("reason"))

    held = store.read("quarantine", with_folder=True).where(is_orphan)
    held = held.join(orphans.select("row_key").distinct(), "row_key", "left_semi")
    versions = held.select("row_key", version.alias("_v")).union(orphans.select("row_key", version.alias("_v")))
    first = versions.groupBy("row_key").agg(F.min("_v").alias("_first"))
    later = held.join(first, "row_key").where(version > F.col("_first"))
    touched = [r[0] for r in later.select("_folder").distinct().collect()]  # names of folders

    new = expand_copies(rows.unionByName(orphans.join(first, "row_key").withColumn("reason", reason).drop("_first")))
    if touched:
        corrected = store.read("quarantine", touched).join(first, "row_key", "left").withColumn("reason", reason)
        new = new.unionByName(corrected.drop("_first"))
    store.write_spec(QUARANTINE, new, "append", _mark(stream, batch_id), touched)


def _highest_id(store: TableStore, table: str, id: str) -> int:
    """The highest row id; after a batch only that batch's data is read for it."""
    meta = store.meta(table)
    before = meta.get("highest_before")
    recent = store.read(table, None if before is None else meta["added"])
    return max(recent.agg(F.max(id)).first()[0] or 0, before or 0)


def _put_rows(
    store: TableStore, spec: TableSpec, keys: list[str], rows: DataFrame, replaced: DataFrame, stream: str, batch_id: int
) -> None:
    """Add ``rows`` to a fact; the stored rows with the keys and in the ``_folder`` of ``replaced`` make way.

    Only the data folders (one for each load and year) that hold such rows are rewritten.
    """
    id = spec.key[0]
    highest = _highest_id(store, spec.name, id)
    new = rows.withColumn(id, F.monotonically_increasing_id() + F.lit(highest + 1)).select(*spec.names)
    touched = [r[0] for r in replaced.select("_folder").distinct().collect()]  # names of folders
    if touched:
        # Few rows are replaced as a rule; the stored ones then stay where they are.
        gone = small_side(replaced.select(*keys))
        new = store.read(spec.name, touched).join(gone, keys, "left_anti").select(*spec.names).unionByName(new)
    store.write_spec(spec, new, "append", {**_mark(stream, batch_id), "highest_before": highest}, touched)


def _flagged(batch: DataFrame, table: str) -> DataFrame:
    """The batch's rows, codes normalised, with the ``_reason`` for which a row breaks a rule."""
    return normalized(batch, RAW[table]).withColumn("_reason", rejection_reason(RAW[table]))


def _validated(batch: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(passing distinct rows with copies, quarantine rows for rule breaks)."""
    flagged = with_copies(_flagged(batch, table))
    bad = quarantine_rows(table, flagged.where("_reason IS NOT NULL"), F.col("_reason"))
    return flagged.where("_reason IS NULL").drop("_reason"), bad


class OrderLineBatches:
    """foreachBatch handler loading order lines into fact_sales."""

    name = "order_lines"

    def __init__(self, store: TableStore, update_city_day: bool = False):
        self.store = store
        self.update_city_day = update_city_day

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        wh = Warehouse(store)
        integrated = read_integration(store)
        flagged = _flagged(batch, "order_line")
        broken = flagged.where("_reason IS NOT NULL").withColumn("_copies", F.lit(1).cast("long"))
        bad = quarantine_rows("order_line", broken, F.col("_reason"))
        # Dealt out by order once, the lines are counted, ranked and joined with their orders in place.
        passing = with_copies(flagged.where("_reason IS NULL").drop("_reason").repartition("order_code"))
        lines = ranked_versions(passing, PAIR, ["recorded_at", "quantity", "unit_price"]).drop("_copy").cache()
        # Narrowed to the batch's orders first, the order table is read but not shuffled.
        orders = integrated["sales_order"].join(lines.select("order_code").distinct(), "order_code", "left_semi")
        placed = (
            order_stores(orders, wh.dim_customer, wh.dim_store, "left")
            .select("order_code", "order_date", "customer_key", "store_key", F.lit(True).alias("_has_order"))
            .cache()
        )
        products = integrated["product"].select("product_code", F.lit(True).alias("_has_product")).join(
            wh.dim_product.select("product_code", "product_key"), "product_code", "left"
        )
        has_parents = F.col("_has_order").isNotNull() & F.col("_has_product").isNotNull()
        has_keys = F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
        judged = (
            lines.join(placed, "order_code", "left")
            .join(small_side(products), "product_code", "left")
            .select(
                *lines.columns,
                has_parents.alias("_has_parents"),
                ((F.col("_version") == 1) & has_parents & has_keys).alias("_loads"),
                date_key("order_date").alias("date_key"),
                "customer_key",
                "product_key",
                "store_key",
                line_total("quantity", "unit_price").alias("line_total"),
                F.year("order_date").alias("year"),
            )
        )
        years = [r[0] for r in placed.select(F.year("order_date")).distinct().collect()]  # a handful of years
        # The loaded version comes along with its folder, so the fact is read and moved once.
        version = F.struct("recorded_at", "quantity", "unit_price")
        loaded = store.read("fact_sales", with_folder=True).where(F.col("year").isin(years))
        loaded = loaded.select(*SALES_NATURAL_KEY, version.alias("_cur"), "_folder")
        judged = judged.join(loaded, SALES_NATURAL_KEY, "left").cache()
        try:
            self._apply(judged, bad, batch_id)
            if self.update_city_day:
                self._update_city_day(Warehouse(store), judged.where("_loads"), batch_id)
        finally:
            for held in (judged, placed, lines):
                held.unpersist()

    def _apply(self, judged: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        """Put the lines that load into the fact, and the others and ``rejected`` into the quarantine."""
        store = self.store
        version = F.struct("recorded_at", "quantity", "unit_price")
        candidates = judged.where("_loads")
        replaces = candidates.where(version < F.col("_cur"))
        replaced = replaces.select("order_code", "product_code", "_cur.*", F.lit(1).cast("long").alias("_copies"))
        later = judged.where((F.col("_version") > 1) | (F.col("_loads") & (version > F.col("_cur"))))
        for rows in (later, replaced):
            rows = rows.select(*RAW["order_line"].names, "_copies")
            rejected = rejected.unionByName(quarantine_rows("order_line", rows, "duplicate_key"))
        orphans = quarantine_rows("order_line", judged.where("_version = 1 AND NOT _has_parents"), "orphan")
        _quarantine_lines(store, rejected, orphans, self.name, batch_id)
        if not _done(store, "fact_sales", self.name, batch_id):
            new = candidates.where(F.col("_cur").isNull() | (version < F.col("_cur")))
            _put_rows(store, FACT_SALES, SALES_NATURAL_KEY, new, replaces, self.name, batch_id)

    def _update_city_day(self, wh: Warehouse, candidates: DataFrame, batch_id: int) -> None:
        """Recompute, from the fact, every city-day cell the batch touched."""
        if _done(self.store, "agg_sales_city_day", self.name, batch_id):
            return
        stores = wh.dim_store.select("store_key", "city_key")
        spec = AGG_SALES_CITY_DAY
        touched = (
            candidates.where(F.col("store_key").isNotNull())
            .select("store_key", "date_key", "year")
            .distinct()
            .join(stores, "store_key")
            .select("city_key", "date_key", "year")
            .distinct()
        ).cache()
        years = [r[0] for r in touched.select("year").distinct().collect()]
        # There are few cities and days, so the lines stay where they are until they are summed.
        lines = (
            wh.fact_sales.where(F.col("year").isin(years) & F.col("store_key").isNotNull())
            .join(stores, "store_key")
            .join(small_side(touched.select("city_key", "date_key")), ["city_key", "date_key"], "left_semi")
        )
        cells = lines.groupBy(
            "city_key",
            key_year("date_key").alias("year"),
            key_month("date_key").alias("month"),
            key_day("date_key").alias("day"),
        ).agg(
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
            F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales"),
        )
        cells = cells.select(*spec.names).cache()
        try:
            new = cells
            if self.store.exists(spec.name):
                new = upsert(self.store.read(spec.name).select(*spec.names), cells, spec.key)
            self.store.write_spec(spec, new, meta=_mark(self.name, batch_id))
        finally:
            cells.unpersist()
            touched.unpersist()


class StockBatches:
    """foreachBatch handler loading stock counts into fact_inventory."""

    name = "stock"

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        wh = Warehouse(store)
        integrated = read_integration(store)
        passing, bad = _validated(batch, "stock")
        passing, no_store = split_by_parent(passing, integrated["store"], "store_code")
        passing, no_product = split_by_parent(passing, integrated["product"], "product_code")
        orphans = quarantine_rows("stock", no_store.unionByName(no_product), "orphan")
        _append_quarantine(store, bad.unionByName(orphans), self.name, batch_id)
        if _done(store, "fact_inventory", self.name, batch_id):
            return
        counts = (
            passing.withColumn("snapshot_date", F.to_date("recorded_at"))
            .join(wh.dim_store.select("store_code", "store_key"), "store_code")
            .join(wh.dim_product.select("product_code", "product_key"), "product_code")
            .select(
                date_key("snapshot_date").alias("date_key"),
                "store_key",
                "product_key",
                "quantity",
                F.year("snapshot_date").alias("year"),
                "recorded_at",
            )
        )
        _add_missing_dates(store, passing.select(F.to_date("recorded_at").alias("d")), batch_id)
        keys = INVENTORY_NATURAL_KEY
        version = F.struct("recorded_at", "quantity")
        latest = counts.groupBy(*keys).agg(F.max(version).alias("_v")).select(*keys, "_v.*")
        years = [r[0] for r in latest.select("year").distinct().collect()]  # a handful of years
        current = store.read("fact_inventory", with_folder=True).where(F.col("year").isin(years))
        joined = latest.join(current.select(*keys, version.alias("_cur"), "_folder"), keys, "left").cache()
        replaces = joined.where(version > F.col("_cur"))
        new = joined.where(F.col("_cur").isNull() | (version > F.col("_cur")))
        try:
            _put_rows(store, FACT_INVENTORY, keys, new, replaces, self.name, batch_id)
        finally:
            joined.unpersist()


def _add_missing_dates(store: TableStore, days: DataFrame, batch_id: int) -> None:
    """Append snapshot dates the calendar does not have yet."""
    if _done(store, "dim_date", StockBatches.name, batch_id):
        return
    rows = days.distinct().select(*date_parts("d"))
    missing = rows.join(store.read("dim_date").select("date_key"), "date_key", "left_anti")
    store.write_spec(DIM_DATE, missing, mode="append", meta=_mark(StockBatches.name, batch_id))


def run_stream(
    stream: DataFrame, handler, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start ``stream`` into ``handler``; with ``available_now`` it processes
    what has arrived and stops (resuming from ``checkpoint`` next time)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
