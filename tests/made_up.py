"""Synthetic test data: all names, addresses and malformed lines are fictitious."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart import schema
from salesmart.schema import TableSpec

SALES_HEADER = (
    "SalesOrderNumber,SalesOrderLineNumber,RevisionNumber,ProductKey,CustomerKey,OrderDateKey,"
    "SalesTerritoryKey,OrderQuantity,UnitPrice,SalesAmount,TotalProductCost,TaxAmt,Freight,"
    "OrderDate"
)
CUSTOMER_HEADER = "CustomerKey,CustomerName,EmailAddress,YearlyIncome,EnglishOccupation"

_LINES_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "line_number": pa.int64(),
        "dataset_name": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "line_text": pa.string(),
    }
)


def sale(order: int, line: int = 1, revision: int = 1, **changes) -> dict:
    """Build a valid sales row for the tiny dataset, overriding columns with `changes`."""
    return {
        "sales_order_number": order,
        "sales_order_line_number": line,
        "revision_number": revision,
        "product_key": 1,
        "customer_key": 100,
        "order_date_key": 20200101,
        "sales_territory_key": 1,
        "order_quantity": 1,
        "unit_price": 100,
        "sales_amount": 100,
        "total_product_cost": 60,
        "tax_amt": 8,
        "freight": 2,
        "order_date": datetime(2020, 1, 1, 12),
        "loaded_at": datetime(2020, 1, 1, 13),
        **changes,
    }


TINY_SALES = [
    sale(1),
    sale(2, product_key=2, customer_key=101, sales_amount=200, total_product_cost=150),
    *[
        sale(
            3,
            product_key=3,
            sales_territory_key=2,
            sales_amount=10,
            total_product_cost=4,
        )
    ]
    * 3,
    sale(4, product_key=4, customer_key=101, sales_amount=20, total_product_cost=None),
    sale(
        5,
        product_key=99,
        customer_key=None,
        order_date_key=20200102,
        sales_amount=50,
        total_product_cost=30,
    ),
    sale(6, sales_amount=None),
]
TINY_DIMENSIONS = {
    schema.PRODUCTS: [
        (1, 10, "Alpha Black"),
        (2, 10, "Alpha Silver"),
        (3, 20, "Beta Cap"),
        (4, None, "Loose Part"),
    ],
    schema.SUBCATEGORIES: [(10, 1, "Trail", 1), (20, 2, "Hats", 2)],
    schema.CATEGORIES: [(1, "Cycles"), (2, "Apparel")],
    schema.CUSTOMERS: [
        (100, "A", None, 40000, "Engineer"),
        (101, "B", None, 70000, "Clerk"),
    ],
    schema.TERRITORIES: [(1, 1, "Coast", "Land", "West"), (2, 2, "NA", "NA", "NA")],
    schema.DATES: [(20200101, date(2020, 1, 1), 2020, 1, 1)],
    schema.TARGETS: [],
}


def write_rows(
    path: Path, table: TableSpec, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write rows (mappings or leading column values) to Parquet with the table's schema."""
    money_cols = [
        field.name for field in table.schema if field.dataType == schema.MONEY
    ]
    records = []
    for row in rows:
        record = _row_to_dict(table, row)
        decimals = {
            c: Decimal(str(record[c])) for c in money_cols if record.get(c) is not None
        }
        records.append(record | decimals)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_test_warehouse(
    output_dir: Path,
    sales: Iterable[Mapping] = (),
    dimensions: Mapping[TableSpec, Iterable] | None = None,
    lines: Iterable[tuple] = (),
) -> str:
    """Write star schema tables and raw extract lines; dimensions default to `TINY_DIMENSIONS`."""
    for table, rows in {
        **TINY_DIMENSIONS,
        **(dimensions or {}),
        schema.SALES: sales,
    }.items():
        write_rows(output_dir / f"{table.name}.parquet", table, rows)
    records = [dict(zip(_LINES_ARROW_SCHEMA.names, line)) for line in lines]
    pq.write_table(
        pa.Table.from_pylist(records, _LINES_ARROW_SCHEMA),
        output_dir / "extract_lines.parquet",
    )
    return str(output_dir)


def make_csv_lines(
    file_id: int, dataset: str, *texts: str, day: int = 1, first: int = 1
) -> list[tuple]:
    """Build the `extract_lines` rows for one CSV file, numbering lines from `first`."""
    delivered_at = datetime(2025, 1, day)
    return [
        (file_id, n, dataset, delivered_at, text)
        for n, text in enumerate(texts, start=first)
    ]


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write a dataset of schema-valid edge cases: nulls, ties, duplicates and skewed keys."""
    rng = random.Random(7)
    # The last two sort one way by code point and the other way in UTF-16.
    names = [None, "", " Tent", "tent", "Tent", "Café", "Café", "Ａ", "\U0001f3d5"]
    names += [
        "Mountain-200 Black",
        "Mountain-200 Silver, L",
        " Mountain-200 Black",
        'A "B", C',
    ]
    days = [date(2021, 1, 1) + timedelta(days=23 * n) for n in range(50) if n % 9]
    customers = [
        (
            key,
            "N",
            None,
            rng.choice([None, 0, 10000, 20000, 35000]),
            rng.choice(names[:5]),
        )
        for key in [*range(1, 60), *range(1, 12), 1, None, None]
    ]
    dimensions = {
        schema.CATEGORIES: [
            (1, "Ａ"),
            (2, "\U0001f3d5"),
            (3, "Kit"),
            (4, "Kit"),
            (5, None),
        ],
        schema.SUBCATEGORIES: [
            (key, key, rng.choice(names[:5]), category)
            for key, category in enumerate([1, 1, 2, 2, 3, 4, 5, None, 77], start=1)
        ],
        schema.PRODUCTS: [
            (
                key,
                rng.choice([None, 99, *range(1, 10)]),
                names[key % len(names)],
                None,
                1,
                2,
            )
            for key in range(1, 60)
        ],
        schema.CUSTOMERS: customers + customers[:4] + customers[20:23],
        schema.TERRITORIES: [
            (1, 1, "Lakes", "Land", "North"),
            (2, 2, "Lakes", "Isle", "North"),
            (3, 3, "NA", "NA", "NA"),
            (4, 4, None, None, None),
            (5, 5, "Ice", "Pole", "Unsold"),
        ],
        schema.DATES: [
            (_to_date_key(d), d, d.year, (d.month + 2) // 3, d.month) for d in days
        ],
        schema.TARGETS: [
            {
                "target_row": row,
                "sales_territory_key": rng.choice([None, 1, 2, 3, 5, 42]),
                "calendar_year": rng.choice([None, 2021, 2022, 2030]),
                "sales_amount_quote": rng.choice([None, 0, -700, 3000, 7001]),
            }
            for row in rng.sample(range(100), 40)
        ],
    }
    return write_test_warehouse(
        output_dir,
        _generate_edge_case_sales(rng, days),
        dimensions,
        _generate_edge_case_lines(rng),
    )


def write_learnable_dataset(output_dir: Path) -> str:
    """Write a dataset where amount and freight predict category and customers have preferences.

    Includes some invalid rows. The CSV extracts hold the same tables, with one duplicate product.
    """
    rng = random.Random(11)
    category_medians = {"Cycles": (900, 20), "Apparel": (30, 3), "Gadgets": (120, 0.8)}
    days = [date(year, 6, day) for year in (2021, 2022, 2023) for day in (1, 2, 3)]
    sales = []
    for order in range(1, 701):
        customer = 1 if rng.random() < 0.3 else rng.randint(2, 80)
        category = customer % 3 if rng.random() < 0.8 else rng.randrange(3)
        medians = list(category_medians.values())[category]
        amount, freight = (
            round(value * rng.lognormvariate(0, 0.5), 2) for value in medians
        )
        day = rng.choice(days)
        values = {
            "product_key": 3 * rng.randint(1, 8) + category,
            "customer_key": customer,
            "order_date_key": _to_date_key(day),
            "order_date": datetime.combine(day, datetime.min.time()),
            "order_quantity": rng.randint(1, 3),
            "sales_amount": amount,
            "freight": freight,
        }
        anomalies = [{name: None} for name in values]
        anomalies += [
            {"sales_amount": -amount},
            {"sales_amount": 0},
            {"product_key": -1},
        ]
        overrides = rng.choice(anomalies) if rng.random() < 0.12 else {}
        sales += [sale(order, **values | overrides)] * rng.choice([1] * 15 + [3])
        if rng.random() < 0.05:
            sales.append(sale(order, revision=2, **values))

    dimensions = {
        **TINY_DIMENSIONS,
        schema.CATEGORIES: [*enumerate(category_medians), (3, "Unsold")],
        schema.SUBCATEGORIES: [
            (category, category, None, category) for category in range(4)
        ],
        schema.PRODUCTS: [
            (
                key,
                key % 3 if key < 25 else None,
                f"Mountain-200 Black, {key}" if key < 6 else None,
            )
            for key in range(3, 30)
        ],
        schema.CUSTOMERS: [
            (
                key,
                "N",
                None,
                rng.choice([None, 0, 30000, 90000]),
                rng.choice([None, "Clerk"]),
            )
            for key in [*range(1, 75), 1, 2, None]
        ],
        schema.DATES: [(_to_date_key(day), day, day.year, 2, 6) for day in days],
    }
    extracts = {**dimensions, schema.SALES: sales}
    extracts[schema.PRODUCTS] = [
        *dimensions[schema.PRODUCTS],
        dimensions[schema.PRODUCTS][0],
    ]
    lines = [
        line
        for file_id, table in enumerate(schema.STAR_TABLES)
        for line in make_csv_lines(
            file_id, table.dataset, *_to_csv_lines(table, extracts[table]), '"cut off'
        )
    ]
    return write_test_warehouse(output_dir, sales, dimensions, lines)


def _to_csv_lines(table: TableSpec, rows: Iterable[Mapping | Sequence]) -> list[str]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, table.columns)
    writer.writerow({name: name.title().replace("_", "") for name in table.columns})
    writer.writerows(_row_to_dict(table, row) for row in rows)
    return buffer.getvalue().splitlines()


def _row_to_dict(table: TableSpec, row: Mapping | Sequence) -> dict:
    return dict(row if isinstance(row, Mapping) else zip(table.columns, row))


def _to_date_key(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _generate_edge_case_sales(rng: random.Random, days: list[date]) -> list[dict]:
    def sample_skewed_key(hot_key: int, max_key: int) -> int:
        return hot_key if rng.random() < 0.35 else rng.randint(-1, max_key)

    sales = []
    for order in range(1, 700):
        day = rng.choice(days)
        customer = sample_skewed_key(1, 70)
        ordered_at = datetime.combine(day, datetime.min.time()) + timedelta(
            hours=rng.choice([2, 23])
        )
        for line in range(1, rng.choice([2, 2, 3, 4])):
            for revision in rng.sample([1, 2, 3], rng.choice([1, 1, 1, 2, 3])):
                values = {
                    "product_key": sample_skewed_key(9, 64),
                    "customer_key": customer,
                    "order_date_key": rng.choice([_to_date_key(day)] * 20 + [19000101]),
                    "sales_territory_key": rng.choice([1, 1, 2, 3, 4, 99]),
                    "order_quantity": rng.choice([-1, 0, 1, 1, 2, 3]),
                    "unit_price": rng.choice([5, 49.99]),
                    "sales_amount": rng.choice(
                        [-50, -0.01, 0, 50, 50, 99.9999] * 12 + [9000]
                    ),
                    "total_product_cost": rng.choice([0, 50, 60.5]),
                    "tax_amt": rng.choice([0, 4]),
                    "freight": rng.choice([-2, 0, 1.25, 3, 40]),
                    "order_date": ordered_at,
                }
                values = {
                    k: None if rng.random() < 0.06 else v for k, v in values.items()
                }
                loaded_at = ordered_at + timedelta(
                    hours=rng.choice([-3, 1, 24, 25, 9000])
                )
                row = sale(order, line, revision, **values, loaded_at=loaded_at)
                sales += [row] * rng.choice([1] * 12 + [2, 3])
    sales += [sale(9000, customer_key=2, order_date_key=_to_date_key(days[0]))] * (
        len(sales) // 2
    )
    rng.shuffle(sales)
    return sales


def _generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    integers = ["7", "+7", "-0", "007", '"12"'] * 25
    integers += ["", '""', "NA", " 7", "7.0", "1e2", "2147483648", "9" * 20, "٧"]
    amounts = ["5", ".75", "2.5E+01", "-1.00005", "0.00004", '"3.5"'] * 25
    amounts += ["", "$5", "1e14", "NaN", "Infinity", "5 ", '"1,5"', "1e", "."]
    timestamps = [
        "2025-01-02 03:04:05",
        "2024-03-10 02:30:00",
        '"2024-02-29 23:59:59"',
    ] * 15
    timestamps += [
        "",
        "2025-01-02",
        "2025-02-30 00:00:00",
        "2025-01-02T03:04:05",
        "2025-1-2 3:04:05",
    ]

    def generate_sales_fields() -> list[str]:
        order = rng.choice([*map(str, range(690, 720)), ""])
        revision_key = [order, rng.choice("12"), rng.choice("1234")]
        numeric_fields = [*rng.choices(integers, k=5), *rng.choices(amounts, k=5)]
        return [*revision_key, *numeric_fields, rng.choice(timestamps)]

    def generate_sales_lines(n: int, transform=list) -> list[str]:
        return [",".join(transform(generate_sales_fields())) for _ in range(n)]

    def reverse_and_prepend(fields: list[str], extra_field: str = "x") -> list[str]:
        return [extra_field, *reversed(fields)]

    sales_dataset = schema.SALES.dataset
    valid = "701,1,1,1,1,1,1,1,1,1,1,1,1,2025-01-02 03:04:05"
    edge_cases = [
        "",
        " ",
        valid[:20],
        valid + ",",
        f'"{valid}',
        valid.replace("701", '7"01'),
        valid,
        valid,
    ]
    edge_cases += [valid.replace("701", '"7"01'), "," * 13]
    reordered_header = ",".join(
        reverse_and_prepend(SALES_HEADER.split(","), "PromotionID")
    )
    misnamed_header = SALES_HEADER.replace("SalesTerritoryKey", "SalesTerritoryID")
    long_text = '"' + 'a ""quoted"", long text ' * 2000 + '"'
    files = [
        make_csv_lines(
            1,
            sales_dataset,
            SALES_HEADER,
            *generate_sales_lines(200),
            *edge_cases,
            day=3,
        ),
        make_csv_lines(
            2,
            sales_dataset,
            reordered_header,
            *generate_sales_lines(200, reverse_and_prepend),
            day=2,
        ),
        make_csv_lines(
            3, sales_dataset, misnamed_header, *generate_sales_lines(50), day=2
        ),
        make_csv_lines(4, sales_dataset, *generate_sales_lines(3), first=2),
        make_csv_lines(5, sales_dataset, SALES_HEADER),
        make_csv_lines(6, sales_dataset, '"' + SALES_HEADER, valid),
        make_csv_lines(7, sales_dataset, "", valid),
        make_csv_lines(
            8,
            "DimCustomer",
            CUSTOMER_HEADER,
            '1,"Ann ""Q"", Jr",ann@example.invalid,10, Clerk ',
            "2,Early,,20,",
            "500,First,,,",
            "500,Second,,,",
            ",No Key,,1,",
            "NA,Bad Key,,1.5,",
            day=2,
        ),
        make_csv_lines(
            9, "DimCustomer", '"CustomerName","CustomerKey"', '"Older",2', '"",3'
        ),
        make_csv_lines(
            10, "DimProduct", "ProductKey,EnglishDescription", f"3000000000,{long_text}"
        ),
        make_csv_lines(
            11, "DimDate", "DateKey,FullDate", "1.5,2025-01-01", "2,2025-13-01"
        ),
        make_csv_lines(12, "DimProductCategory", "ProductCategoryKey", "2025-01-01"),
        make_csv_lines(
            13, "DimProductSubcategory", "ProductCategoryKey, ProductSubcategoryKey"
        ),
        make_csv_lines(
            14,
            "../Odd *Name",
            'ÉtéÀParis,reason,Reason,,"A.b `c""",Day,Moment,Nothing',
            "1,a,1,z,-3,2025-01-01,2025-01-01,",
            '3000000000,b,2,z,1e-3,2024-02-29,2025-01-01 10:00:00,""',
        ),
        make_csv_lines(15, "Headless", "1,2", first=5),
        make_csv_lines(16, "DimDate", "DateKey,dateKey", "1,twice", "twice,1"),
    ]
    lines = [line for file in files for line in file]
    rng.shuffle(lines)
    return lines
