"""The sales star schema: tables, column types and foreign keys.

Loads, joins and audits are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
# Use decimals for monetary values so that sums do not depend on row order.
MONEY = DecimalType(18, 4)


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its stored `name`, the `dataset` name of its CSV files and its schema."""

    name: str
    dataset: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in the `left` table, expected to reference one row of the `right` table."""

    left: TableSpec
    left_key: str
    right: TableSpec
    right_key: str


def _build_table_spec(name: str, dataset: str, **columns: DataType) -> TableSpec:
    fields = [StructField(column, data_type) for column, data_type in columns.items()]
    return TableSpec(name, dataset, StructType(fields))


SALES = _build_table_spec(
    "fact_internet_sales",
    "FactInternetSales",
    sales_order_number=BIGINT,
    sales_order_line_number=INT,
    revision_number=INT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date_key=BIGINT,
    sales_territory_key=BIGINT,
    order_quantity=INT,
    unit_price=MONEY,
    sales_amount=MONEY,
    total_product_cost=MONEY,
    tax_amt=MONEY,
    freight=MONEY,
    order_date=TIMESTAMP,
    loaded_at=TIMESTAMP,
)
PRODUCTS = _build_table_spec(
    "dim_product",
    "DimProduct",
    product_key=BIGINT,
    product_subcategory_key=BIGINT,
    english_product_name=TEXT,
    color=TEXT,
    standard_cost=MONEY,
    list_price=MONEY,
    english_description=TEXT,
)
SUBCATEGORIES = _build_table_spec(
    "dim_product_subcategory",
    "DimProductSubcategory",
    product_subcategory_key=BIGINT,
    product_subcategory_alternate_key=BIGINT,
    english_product_subcategory_name=TEXT,
    product_category_key=BIGINT,
)
CATEGORIES = _build_table_spec(
    "dim_product_category",
    "DimProductCategory",
    product_category_key=BIGINT,
    english_product_category_name=TEXT,
)
CUSTOMERS = _build_table_spec(
    "dim_customer",
    "DimCustomer",
    customer_key=BIGINT,
    customer_name=TEXT,
    email_address=TEXT,
    yearly_income=INT,
    english_occupation=TEXT,
)
TERRITORIES = _build_table_spec(
    "dim_sales_territory",
    "DimSalesTerritory",
    sales_territory_key=BIGINT,
    sales_territory_alternate_key=BIGINT,
    sales_territory_region=TEXT,
    sales_territory_country=TEXT,
    sales_territory_group=TEXT,
)
DATES = _build_table_spec(
    "dim_date",
    "DimDate",
    date_key=BIGINT,
    full_date=DATE,
    calendar_year=INT,
    calendar_quarter=INT,
    month_number=INT,
)
TARGETS = _build_table_spec(
    "fact_sales_targets",
    "FactSalesTargets",
    target_row=BIGINT,
    sales_territory_key=BIGINT,
    sales_territory_region=TEXT,
    sales_territory_group=TEXT,
    sales_territory_country=TEXT,
    calendar_year=INT,
    date_key=TEXT,
    sales_amount_quote=BIGINT,
)

STAR_TABLES = (
    SALES,
    PRODUCTS,
    SUBCATEGORIES,
    CATEGORIES,
    CUSTOMERS,
    TERRITORIES,
    DATES,
)

SALES_FOREIGN_KEYS = (
    ForeignKey(SALES, "product_key", PRODUCTS, "product_key"),
    ForeignKey(SALES, "customer_key", CUSTOMERS, "customer_key"),
    ForeignKey(SALES, "order_date_key", DATES, "date_key"),
    ForeignKey(SALES, "sales_territory_key", TERRITORIES, "sales_territory_key"),
)
HIERARCHY_FOREIGN_KEYS = (
    ForeignKey(
        PRODUCTS, "product_subcategory_key", SUBCATEGORIES, "product_subcategory_key"
    ),
    ForeignKey(
        SUBCATEGORIES, "product_category_key", CATEGORIES, "product_category_key"
    ),
)
# Listed in join order: each left table is the sales table or one joined by an earlier foreign key.
FOREIGN_KEYS = SALES_FOREIGN_KEYS + HIERARCHY_FOREIGN_KEYS

ORDER_LINE_KEY = ("sales_order_number", "sales_order_line_number")
# Stored sales rows with the same values in these columns are exact duplicates.
LINE_REVISION_KEY = (*ORDER_LINE_KEY, "revision_number")
SALES_KEYS = tuple(fk.left_key for fk in SALES_FOREIGN_KEYS)
# A sales row is incomplete if any of these columns is null.
REQUIRED_COLUMNS = (*SALES_KEYS, "sales_amount")
PROFILED_MEASURES = (
    "order_quantity",
    "unit_price",
    "sales_amount",
    "tax_amt",
    "freight",
)

PRODUCT_NAME = "english_product_name"
SUBCATEGORY_NAME = "english_product_subcategory_name"
CATEGORY_NAME = "english_product_category_name"
TERRITORY_GROUP = "sales_territory_group"
INCOME = "yearly_income"
OCCUPATION = "english_occupation"


def get_join_keys(table: TableSpec) -> list[str]:
    """Return the columns of `table` used on either side of a foreign key relationship."""
    keys = {fk.left_key for fk in FOREIGN_KEYS if fk.left == table}
    keys |= {fk.right_key for fk in FOREIGN_KEYS if fk.right == table}
    return [column for column in table.columns if column in keys]


def get_merge_keys(table: TableSpec) -> list[str]:
    """Return the upsert keys: the order line key for sales, or the primary key for a dimension."""
    if table == SALES:
        return list(ORDER_LINE_KEY)
    return [fk.right_key for fk in FOREIGN_KEYS if fk.right == table]
