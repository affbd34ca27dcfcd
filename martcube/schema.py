"""Declared table layouts for every layer of the warehouse.

Each table is a :class:`TableSpec`: a Spark ``StructType`` plus the keys,
references and column notes that the loaders, the quality checks and the data
dictionary read.  Nothing here touches data.

Layers
------
* raw sources - the nine operational tables as extracted (``RAW``)
* integrated  - the same nine tables, cleaned, with unified names (``INTEGRATED``)
* warehouse   - five dimensions and two facts (``WAREHOUSE``)
* aggregates  - five stored group-by tables (``AGGREGATES``)
* dictionary  - ``metadata_tables`` and ``metadata_columns`` (``DICTIONARY``)
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
WEIGHT = T.DecimalType(10, 2)
LINE_TOTAL = T.DecimalType(29, 2)
SUM_MONEY = T.DecimalType(38, 2)

PLACEHOLDER_ADDRESS = "chua_cap_nhat"  # "not yet updated": address of an inferred city


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    description: str = ""
    max_length: int | None = None
    is_code: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Schema and rules of one table."""

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    table_type: str = ""
    description: str = ""
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def code_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.is_code]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _code(name: str, description: str = "", nullable: bool = False) -> Column:
    return Column(name, STRING, nullable, description, max_length=20, is_code=True)


# --------------------------------------------------------------------------
# Raw operational sources, as extracted.  Codes may be lower case or carry
# trailing spaces here; the integration step normalises them.
# --------------------------------------------------------------------------
RAW_OFFICE = TableSpec(
    "office",
    (
        _code("city_code", "City served by the representative office"),
        Column("city_name", STRING, False, "City name", 200),
        Column("office_address", STRING, False, "Office address", 300),
        Column("state", STRING, True, "State or region", 100),
        Column("recorded_at", TS, False, "Source write time"),
    ),
    key=("city_code",),
)
RAW_STORE = TableSpec(
    "store",
    (
        _code("store_code", "Store code"),
        _code("city_code", "City the store is in"),
        Column("phone", STRING, True, "Phone number", 30),
        Column("recorded_at", TS, False, "Source write time"),
    ),
    key=("store_code",),
    references={"city_code": ("office", "city_code")},
)
RAW_PRODUCT = TableSpec(
    "product",
    (
        _code("item_code", "Product code"),
        Column("description", STRING, False, "Product description", 300),
        Column("item_size", STRING, True, "Size", 50),
        Column("weight", WEIGHT, True, "Weight"),
        Column("list_price", MONEY, False, "Catalogue price"),
        Column("recorded_at", TS, False, "Source write time"),
    ),
    key=("item_code",),
)
RAW_STOCK = TableSpec(
    "stock",
    (
        _code("store_code", "Store holding the stock"),
        _code("product_code", "Product counted"),
        Column("quantity", INT, False, "Units counted"),
        Column("recorded_at", TS, False, "Count time; its date is the snapshot date"),
    ),
    key=("store_code", "product_code", "recorded_at"),
    references={"store_code": ("store", "store_code"), "product_code": ("product", "item_code")},
)
RAW_CUSTOMER = TableSpec(
    "customer_master",
    (
        _code("cust_code", "Customer code"),
        Column("customer_name", STRING, False, "Customer name", 200),
        _code("city_code", "Home city"),
        Column("first_order_date", DATE, False, "First order date as kept by the source"),
    ),
    key=("cust_code",),
    references={"city_code": ("office", "city_code")},
)
RAW_TRAVEL = TableSpec(
    "travel_customer",
    (
        _code("cust_code", "Customer code"),
        Column("tour_guide", STRING, False, "Tour guide", 200),
        Column("recorded_at", TS, False, "Source write time"),
    ),
    key=("cust_code",),
    references={"cust_code": ("customer_master", "cust_code")},
)
RAW_POSTAL = TableSpec(
    "postal_customer",
    (
        _code("cust_code", "Customer code"),
        Column("postal_address", STRING, False, "Mailing address", 300),
        Column("recorded_at", TS, False, "Source write time"),
    ),
    key=("cust_code",),
    references={"cust_code": ("customer_master", "cust_code")},
)
RAW_ORDER = TableSpec(
    "sales_order",
    (
        _code("order_code", "Order code"),
        Column("order_date", DATE, False, "Order date"),
        _code("customer_code", "Ordering customer"),
    ),
    key=("order_code",),
    references={"customer_code": ("customer_master", "cust_code")},
)
RAW_ORDER_LINE = TableSpec(
    "order_line",
    (
        _code("order_code", "Order"),
        _code("product_code", "Product ordered"),
        Column("quantity", INT, False, "Units ordered"),
        Column("unit_price", MONEY, False, "Price charged per unit"),
        Column("recorded_at", TS, False, "Source write time"),
    ),
    key=("order_code", "product_code"),
    references={"order_code": ("sales_order", "order_code"), "product_code": ("product", "item_code")},
)

RAW: dict[str, TableSpec] = {
    s.name: s
    for s in (
        RAW_OFFICE,
        RAW_STORE,
        RAW_PRODUCT,
        RAW_STOCK,
        RAW_CUSTOMER,
        RAW_TRAVEL,
        RAW_POSTAL,
        RAW_ORDER,
        RAW_ORDER_LINE,
    )
}
STORE_LISTING = TableSpec(
    "store_listing",
    (
        _code("store_code", "Store code"),
        _code("city_code", "City the store was in"),
        Column("listed_on", DATE, False, "Day the directory was written"),
    ),
    key=("store_code", "listed_on"),
    description="The offices' own directory of stores, written out in full now and then",
)
SALES_SOURCE = ("office", "store", "product", "stock", "sales_order", "order_line")
CUSTOMER_SOURCE = ("customer_master", "travel_customer", "postal_customer")

# --------------------------------------------------------------------------
# Integrated layer: one cleaned table per source table, unified column names,
# normalised codes and a created_at on every row.
# --------------------------------------------------------------------------
_CREATED = Column("created_at", TS, False, "Time the row was written by its source, or the load time")

INTEGRATED: dict[str, TableSpec] = {
    "office": TableSpec(
        "office",
        (
            _code("city_code"),
            Column("city_name", STRING),
            Column("office_address", STRING),
            Column("state", STRING, True),
            _CREATED,
        ),
        key=("city_code",),
    ),
    "store": TableSpec(
        "store",
        (_code("store_code"), _code("city_code"), Column("phone", STRING, True), _CREATED),
        key=("store_code",),
    ),
    "product": TableSpec(
        "product",
        (
            _code("product_code"),
            Column("description", STRING),
            Column("size", STRING, True),
            Column("weight", WEIGHT, True),
            Column("list_price", MONEY),
            _CREATED,
        ),
        key=("product_code",),
    ),
    "stock": TableSpec(
        "stock",
        (
            _code("store_code"),
            _code("product_code"),
            Column("snapshot_date", DATE),
            Column("quantity", INT),
            _CREATED,
        ),
        key=("store_code", "product_code", "snapshot_date"),
    ),
    "customer": TableSpec(
        "customer",
        (
            _code("customer_code"),
            Column("customer_name", STRING),
            _code("city_code"),
            Column("first_order_date", DATE),
            _CREATED,
        ),
        key=("customer_code",),
    ),
    "travel_customer": TableSpec(
        "travel_customer",
        (_code("customer_code"), Column("tour_guide", STRING), _CREATED),
        key=("customer_code",),
    ),
    "postal_customer": TableSpec(
        "postal_customer",
        (_code("customer_code"), Column("postal_address", STRING), _CREATED),
        key=("customer_code",),
    ),
    "sales_order": TableSpec(
        "sales_order",
        (_code("order_code"), Column("order_date", DATE), _code("customer_code"), _CREATED),
        key=("order_code",),
    ),
    "order_line": TableSpec(
        "order_line",
        (
            _code("order_code"),
            _code("product_code"),
            Column("quantity", INT),
            Column("unit_price", MONEY),
            Column("order_date", DATE, True, "Date of the line's order"),
            _code("customer_code", "Customer of the line's order"),
            _CREATED,
        ),
        key=("order_code", "product_code"),
    ),
}

# Raw table name -> integrated table name.
INTEGRATED_NAME = {
    "office": "office",
    "store": "store",
    "product": "product",
    "stock": "stock",
    "customer_master": "customer",
    "travel_customer": "travel_customer",
    "postal_customer": "postal_customer",
    "sales_order": "sales_order",
    "order_line": "order_line",
}

QUARANTINE = TableSpec(
    "quarantine",
    (
        Column("table_name", STRING, False, "Raw table the row came from"),
        Column("row_key", STRING, False, "Normalised key codes joined by '|'"),
        Column("reason", STRING, False, "too_long, missing_value, bad_value, orphan or duplicate_key"),
        Column("recorded_at", TS, True, "The raw row's recorded_at"),
        Column("payload", STRING, False, "The raw row as JSON"),
    ),
    partition_by=("table_name",),
)

# --------------------------------------------------------------------------
# Warehouse: star schema.
# --------------------------------------------------------------------------
DIM_DATE = TableSpec(
    "dim_date",
    (
        Column("date_key", INT, False, "Date as yyyymmdd"),
        Column("full_date", DATE, False, "Calendar date"),
        Column("day", INT, False, "Day of month"),
        Column("month", INT, False, "Month"),
        Column("quarter", INT, False, "Quarter, 1 to 4"),
        Column("year", INT, False, "Year"),
        Column("day_of_week", INT, False, "Day of week, Sunday = 1 to Saturday = 7"),
        Column("is_weekend", BOOL, False, "Saturday or Sunday"),
    ),
    key=("date_key",),
    table_type="dim",
    description="Calendar days seen on orders or stock snapshots",
)
DIM_CITY = TableSpec(
    "dim_city",
    (
        Column("city_key", LONG, False, "Surrogate key"),
        _code("city_code", "City code"),
        Column("city_name", STRING, False, "City name"),
        Column("state", STRING, True, "State; null for placeholder cities"),
        Column("office_address", STRING, False, "Representative office address"),
    ),
    key=("city_key",),
    table_type="dim",
    description="Cities with a representative office, plus placeholders for customer cities without one",
)
DIM_STORE = TableSpec(
    "dim_store",
    (
        Column("store_key", LONG, False, "Surrogate key"),
        _code("store_code", "Store code"),
        Column("phone", STRING, True, "Phone number"),
        Column("city_key", LONG, False, "Current city of the store"),
    ),
    key=("store_key",),
    references={"city_key": ("dim_city", "city_key")},
    table_type="dim",
    description="Stores with their current city and phone",
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Column("product_key", LONG, False, "Surrogate key"),
        _code("product_code", "Product code"),
        Column("description", STRING, False, "Product description"),
        Column("size", STRING, True, "Size"),
        Column("weight", WEIGHT, True, "Weight"),
        Column("list_price", MONEY, False, "Catalogue price"),
    ),
    key=("product_key",),
    table_type="dim",
    description="Products, latest catalogue version",
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Column("customer_key", LONG, False, "Surrogate key"),
        _code("customer_code", "Customer code"),
        Column("customer_name", STRING, False, "Customer name as given by the source"),
        Column("city_key", LONG, False, "Home city"),
        Column("first_order_date", DATE, False, "First order date from the source"),
        Column("customer_type", STRING, False, "travel, postal, both or regular"),
    ),
    key=("customer_key",),
    references={"city_key": ("dim_city", "city_key")},
    table_type="dim",
    description="Customers with home city and subtype",
)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        Column("fact_order_id", LONG, False, "Row identifier"),
        Column("date_key", INT, False, "Order date"),
        Column("customer_key", LONG, False, "Ordering customer"),
        Column("product_key", LONG, False, "Product ordered"),
        Column("store_key", LONG, True, "Fulfilling store; null when the customer's city has none"),
        _code("order_code", "Order code (degenerate dimension)"),
        Column("quantity", INT, False, "Units ordered"),
        Column("unit_price", MONEY, False, "Price charged per unit"),
        Column("line_total", LINE_TOTAL, False, "quantity x unit_price"),
        Column("recorded_at", TS, True, "When the source recorded the line"),
        Column("year", INT, False, "Year of the order date (partition column)"),
    ),
    key=("fact_order_id",),
    references={
        "date_key": ("dim_date", "date_key"),
        "customer_key": ("dim_customer", "customer_key"),
        "product_key": ("dim_product", "product_key"),
        "store_key": ("dim_store", "store_key"),
    },
    table_type="fact",
    description="One row per order line",
    partition_by=("year",),
)
FACT_INVENTORY = TableSpec(
    "fact_inventory",
    (
        Column("fact_inventory_id", LONG, False, "Row identifier"),
        Column("date_key", INT, False, "Snapshot date"),
        Column("store_key", LONG, False, "Store"),
        Column("product_key", LONG, False, "Product"),
        Column("quantity", INT, False, "Units counted"),
        Column("recorded_at", TS, True, "When the source recorded the count"),
        Column("year", INT, False, "Year of the snapshot date (partition column)"),
    ),
    key=("fact_inventory_id",),
    references={
        "date_key": ("dim_date", "date_key"),
        "store_key": ("dim_store", "store_key"),
        "product_key": ("dim_product", "product_key"),
    },
    table_type="fact",
    description="One row per snapshot date, store and product",
    partition_by=("year",),
)
WAREHOUSE: dict[str, TableSpec] = {
    s.name: s for s in (DIM_DATE, DIM_CITY, DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER, FACT_SALES, FACT_INVENTORY)
}

_SALES_MEASURES = (
    Column("total_quantity", LONG, False, "Sum of quantity"),
    Column("total_sales", SUM_MONEY, False, "Sum of line totals"),
)
AGG_SALES_CITY_MONTH = TableSpec(
    "agg_sales_city_month",
    (Column("city_key", LONG), Column("year", INT), Column("month", INT), *_SALES_MEASURES),
    key=("city_key", "year", "month"),
    table_type="aggregate",
    partition_by=("year",),
)
AGG_SALES_CITY_DAY = TableSpec(
    "agg_sales_city_day",
    (Column("city_key", LONG), Column("year", INT), Column("month", INT), Column("day", INT), *_SALES_MEASURES),
    key=("city_key", "year", "month", "day"),
    table_type="aggregate",
    partition_by=("year",),
)
AGG_SALES_PRODUCT_MONTH = TableSpec(
    "agg_sales_product_month",
    (Column("product_key", LONG), Column("year", INT), Column("month", INT), *_SALES_MEASURES),
    key=("product_key", "year", "month"),
    table_type="aggregate",
    partition_by=("year",),
)
SALES_STORE_DAY = TableSpec(
    "sales_store_day",
    (Column("store_key", LONG), Column("year", INT), Column("month", INT), Column("day", INT), *_SALES_MEASURES),
    key=("store_key", "year", "month", "day"),
    table_type="aggregate",
    description="Sales of each store and day, from which the city tables are rolled up after a load",
    partition_by=("year",),
)
CUBE_SALES = TableSpec(
    "cube_sales",
    (
        Column("time_level", STRING, False, "all, year, month or day"),
        Column("year", INT, True),
        Column("month", INT, True),
        Column("day", INT, True),
        Column("all_cities", BOOL, False, "The cell spans every city, storeless lines included"),
        Column("city_key", LONG, True, "Null for storeless lines and where the cell spans all cities"),
        Column("all_products", BOOL, False, "The cell spans every product"),
        Column("product_key", LONG, True),
        *_SALES_MEASURES,
        Column("order_count", LONG, False, "Distinct orders"),
    ),
    key=("time_level", "year", "month", "day", "all_cities", "city_key", "all_products", "product_key"),
    table_type="aggregate",
    partition_by=("time_level",),
)
AGG_INVENTORY_CITY_PRODUCT = TableSpec(
    "agg_inventory_city_product",
    (Column("city_key", LONG), Column("product_key", LONG), Column("total_inventory", LONG)),
    key=("city_key", "product_key"),
    table_type="aggregate",
)
AGG_INVENTORY_STORE_PRODUCT = TableSpec(
    "agg_inventory_store_product",
    (Column("store_key", LONG), Column("product_key", LONG), Column("total_inventory", LONG)),
    key=("store_key", "product_key"),
    table_type="aggregate",
)
AGGREGATES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        AGG_SALES_CITY_MONTH,
        AGG_SALES_CITY_DAY,
        AGG_SALES_PRODUCT_MONTH,
        AGG_INVENTORY_CITY_PRODUCT,
        AGG_INVENTORY_STORE_PRODUCT,
    )
}

METADATA_TABLES = TableSpec(
    "metadata_tables",
    (
        Column("id", LONG),
        Column("table_name", STRING),
        Column("table_type", STRING),
        Column("description", STRING, True),
        Column("row_count", LONG),
    ),
    key=("id",),
    table_type="dictionary",
)
METADATA_COLUMNS = TableSpec(
    "metadata_columns",
    (
        Column("id", LONG),
        Column("table_id", LONG),
        Column("column_name", STRING),
        Column("is_primary_key", BOOL),
        Column("is_foreign_key", BOOL),
        Column("description", STRING, True),
        Column("null_count", LONG),
    ),
    key=("id",),
    table_type="dictionary",
)
DICTIONARY: dict[str, TableSpec] = {s.name: s for s in (METADATA_TABLES, METADATA_COLUMNS)}

ALL_TABLES: dict[str, TableSpec] = {**WAREHOUSE, **AGGREGATES, **DICTIONARY}
