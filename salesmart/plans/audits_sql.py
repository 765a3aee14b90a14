"""The audits in SQL. Unlike the jobs, these statements build every join that they examine."""

from salesmart.plans.wide_tables_sql import WIDE_SALES
from salesmart.schema import (
    FOREIGN_KEYS,
    PROFILED_MEASURES,
    SALES_FOREIGN_KEYS,
    STAR_TABLES,
    get_join_keys,
)

KEY_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{key}' AS column_name, count(*) AS n_rows,
           count(*) - count({key}) AS null_count
    FROM {table.name}
    """ for table in STAR_TABLES for key in get_join_keys(table))

ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{link.left.name}' AS table_name, '{link.left_key}' AS column_name,
           l.{link.left_key} AS key_value, count(*) AS n_rows
    FROM {link.left.name} l
    ANTI JOIN {link.right.name} r ON l.{link.left_key} = r.{link.right_key}
    WHERE l.{link.left_key} IS NOT NULL
    GROUP BY l.{link.left_key}
    """ for link in FOREIGN_KEYS)


def _build_join_clause(n_joins: int) -> str:
    joins = (
        f"LEFT JOIN {link.right.name} ON f.{link.left_key} = {link.right.name}.{link.right_key}"
        for link in SALES_FOREIGN_KEYS[:n_joins]
    )
    return f"fact_internet_sales f {' '.join(joins)}"


JOIN_ROW_CHECK = " UNION ALL ".join(f"""
    SELECT *, rows_before = rows_after AS preserved
    FROM (SELECT {step} AS step, '{link.right.name}' AS table_name,
                 (SELECT count(*) FROM {_build_join_clause(step - 1)}) AS rows_before,
                 count(*) AS rows_after,
                 count(*) - count({link.right.name}.{link.right_key}) AS unmatched_rows
          FROM {_build_join_clause(step)})
    """ for step, link in enumerate(SALES_FOREIGN_KEYS, start=1))

STAR_QUALITY_AUDIT = f"""
WITH wide AS ({WIDE_SALES}),
copies AS (SELECT *, count(*) AS n FROM wide GROUP BY ALL)
SELECT (SELECT count(*) FROM fact_internet_sales) AS rows_before,
       count(*) AS rows_after,
       count(*) = (SELECT count(*) FROM fact_internet_sales) AS preserved,
       (SELECT count(*) FROM copies WHERE n > 1) AS duplicate_groups,
       count(*) - (SELECT count(*) FROM copies) AS extra_rows,
       count(*) - count(product_key) AS null_product_key,
       count(*) - count(customer_key) AS null_customer_key,
       count(*) - count(order_date_key) AS null_order_date_key,
       count(*) - count(sales_territory_key) AS null_sales_territory_key,
       count(*) - count(sales_amount) AS null_sales_amount
FROM wide
"""

JOINED_NULL_COUNTS = f"""
SELECT column_name, n_rows, n_rows - n_values AS null_count
FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({WIDE_SALES}))
      ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_values)
"""

DUPLICATE_ROWS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) FILTER (n > 1) AS duplicate_groups,
           coalesce(sum(n - 1), 0)::BIGINT AS extra_rows
    FROM (SELECT *, count(*) AS n FROM {table.name} GROUP BY ALL)
    """ for table in STAR_TABLES)

REPEATED_SALES_ROWS = """
SELECT sales_order_number, sales_order_line_number, revision_number, product_key, customer_key,
       sales_amount::DOUBLE AS sales_amount, n_copies,
       ((n_copies - 1) * sales_amount)::DOUBLE AS extra_sales
FROM (SELECT *, count(*) AS n_copies FROM fact_internet_sales GROUP BY ALL)
WHERE n_copies > 1
"""

REPEATED_CUSTOMER_KEYS = """
WITH repeated AS (
    SELECT customer_key, count(*) AS n_rows, count(DISTINCT dim_customer) AS n_versions
    FROM dim_customer
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
    HAVING count(*) > 1
)
SELECT customer_key, n_rows, n_versions, count(sales_order_number) AS n_sales,
       (n_rows - 1) * count(sales_order_number) AS extra_rows,
       ((n_rows - 1) * sum(sales_amount))::DOUBLE AS extra_sales
FROM repeated LEFT JOIN fact_internet_sales USING (customer_key)
GROUP BY customer_key, n_rows, n_versions
"""

INCOMPLETE_SALES = """
SELECT sales_order_number, sales_order_line_number, revision_number, product_key, customer_key,
       order_date_key, sales_territory_key, sales_amount::DOUBLE AS sales_amount,
       concat_ws(',', if(product_key IS NULL, 'product_key', NULL),
                      if(customer_key IS NULL, 'customer_key', NULL),
                      if(order_date_key IS NULL, 'order_date_key', NULL),
                      if(sales_territory_key IS NULL, 'sales_territory_key', NULL),
                      if(sales_amount IS NULL, 'sales_amount', NULL)) AS missing_columns
FROM fact_internet_sales
WHERE missing_columns <> ''
"""

DESCRIBE_MEASURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n, avg({name}) AS mean,
           stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min, max({name})::DOUBLE AS max
    FROM fact_internet_sales
    """ for name in PROFILED_MEASURES)

SALES_AMOUNT_OUTLIERS = """
SELECT sales_order_number, sales_order_line_number, revision_number, product_key,
       product_subcategory_key, sales_amount::DOUBLE AS sales_amount,
       (sales_amount - avg(sales_amount) OVER peers)
           / nullif(stddev_samp(sales_amount) OVER peers, 0) AS z_score
FROM fact_internet_sales JOIN dim_product USING (product_key)
WHERE sales_amount IS NOT NULL AND product_subcategory_key IS NOT NULL
WINDOW peers AS (PARTITION BY product_subcategory_key)
QUALIFY abs(z_score) > 3
"""
