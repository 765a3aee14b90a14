"""SQL equivalents of the cleaning, upsert and refresh jobs."""

from salesmart.plans.loading_sql import build_parsed_lines_query
from salesmart.plans.questions_sql import PROFIT, REVENUE
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY
from salesmart.schema import (
    CATEGORIES,
    CUSTOMERS,
    DATES,
    PRODUCTS,
    SALES,
    SUBCATEGORIES,
    TERRITORIES,
    TableSpec,
)

CURRENT_SALES = """
SELECT *
FROM fact_internet_sales
QUALIFY row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number
                           ORDER BY revision_number DESC) = 1
"""

_SALES_COLUMNS = """
sales_order_number, sales_order_line_number, revision_number, product_key, customer_key,
order_date_key, sales_territory_key, order_quantity, unit_price::DOUBLE AS unit_price,
sales_amount::DOUBLE AS sales_amount, total_product_cost::DOUBLE AS total_product_cost,
tax_amt::DOUBLE AS tax_amt, freight::DOUBLE AS freight
"""

CLEAN_SALES = f"""
SELECT {_SALES_COLUMNS}
FROM ({CURRENT_SALES})
WHERE sales_amount IS NOT NULL
  AND product_key IN (SELECT product_key FROM dim_product)
  AND customer_key IN (SELECT customer_key FROM dim_customer)
  AND order_date_key IN (SELECT date_key FROM dim_date)
  AND sales_territory_key IN (SELECT sales_territory_key FROM dim_sales_territory)
"""

_MERGED_SALES = f"""
WITH versions AS (
    SELECT *, true AS is_stored FROM ({CURRENT_SALES})
    UNION ALL BY NAME
    SELECT *, false AS is_stored
    FROM ({build_parsed_lines_query(SALES)})
    WHERE reason IS NULL AND sales_order_number IS NOT NULL
      AND sales_order_line_number IS NOT NULL AND revision_number IS NOT NULL
)
SELECT *,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER order_line THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
WINDOW order_line AS (PARTITION BY sales_order_number, sales_order_line_number)
QUALIFY row_number() OVER (
    order_line ORDER BY revision_number DESC, is_stored DESC, delivered_at, file_id, line_number
) = 1
"""

SALES_UPSERT = f"SELECT {_SALES_COLUMNS}, order_date, action FROM ({_MERGED_SALES})"


def _merged(dimension: TableSpec) -> str:
    key = dimension.columns[0]
    return f"""
    WITH winners AS (
        SELECT {", ".join(dimension.columns)}
        FROM ({build_parsed_lines_query(dimension)})
        WHERE reason IS NULL AND {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}
                                   ORDER BY delivered_at DESC, file_id DESC, line_number DESC) = 1
    )
    SELECT *, 'kept' AS action FROM {dimension.name} ANTI JOIN winners USING ({key})
    UNION ALL
    SELECT *, 'updated' FROM winners SEMI JOIN {dimension.name} USING ({key})
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN {dimension.name} USING ({key})
    """


CUSTOMER_UPSERT = _merged(CUSTOMERS)

STAR_REFRESH = f"""
SELECT calendar_year, english_product_category_name, sales_territory_group, english_occupation,
       count(*) AS n_rows, {REVENUE}, {PROFIT}
FROM ({_MERGED_SALES})
LEFT JOIN ({_merged(PRODUCTS)}) USING (product_key)
LEFT JOIN ({_merged(SUBCATEGORIES)}) USING (product_subcategory_key)
LEFT JOIN ({_merged(CATEGORIES)}) USING (product_category_key)
LEFT JOIN ({_merged(CUSTOMERS)}) USING (customer_key)
LEFT JOIN ({_merged(TERRITORIES)}) USING (sales_territory_key)
LEFT JOIN ({_merged(DATES)}) ON order_date_key = date_key
GROUP BY ALL
"""

MONTHLY_SUMMARY_REFRESH = f"""
SELECT calendar_year, month_number, english_product_category_name, count(*) AS n_rows,
       {REVENUE}, {PROFIT}
FROM ({SALES_WITH_HIERARCHY}) LEFT JOIN dim_date ON order_date_key = date_key
GROUP BY ALL
"""
