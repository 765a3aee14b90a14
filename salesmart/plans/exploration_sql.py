"""SQL implementations of the exploratory sales queries."""

from salesmart.plans.questions_sql import IN_TOP_FAMILY, PROFIT, REVENUE
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY
from salesmart.schema import STAR_TABLES

_LINE_REVISION_KEY = "sales_order_number, sales_order_line_number, revision_number"

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS n_rows FROM {table.name}"
    for table in STAR_TABLES
)

CONTROL_TOTALS = """
SELECT sum(order_quantity)::BIGINT AS order_quantity, sum(sales_amount)::DOUBLE AS sales_amount,
       sum(total_product_cost)::DOUBLE AS total_product_cost, sum(tax_amt)::DOUBLE AS tax_amt,
       sum(freight)::DOUBLE AS freight
FROM fact_internet_sales
"""

BOOKED_AMOUNTS = f"""
SELECT {_LINE_REVISION_KEY}, order_quantity, sales_amount::DOUBLE AS sales_amount,
       total_product_cost::DOUBLE AS total_product_cost, tax_amt::DOUBLE AS tax_amt,
       freight::DOUBLE AS freight
FROM fact_internet_sales
"""

SALES_WITHOUT_COST = f"""
SELECT {_LINE_REVISION_KEY}, product_key, sales_amount::DOUBLE AS sales_amount
FROM fact_internet_sales
WHERE total_product_cost IS NULL
"""

LINE_PROFITS = f"""
SELECT {_LINE_REVISION_KEY}, sales_amount::DOUBLE AS sales_amount,
       (sales_amount - total_product_cost)::DOUBLE AS line_profit
FROM fact_internet_sales
"""

FAMILY_PRODUCTS = f"""
SELECT product_key, english_product_name, list_price::DOUBLE AS list_price
FROM dim_product
WHERE {IN_TOP_FAMILY}
"""

REVISED_ORDER_LINES = """
SELECT sales_order_number, sales_order_line_number, count(*) AS n_rows,
       min(revision_number) AS first_revision, max(revision_number) AS last_revision
FROM fact_internet_sales
GROUP BY ALL
HAVING count(DISTINCT revision_number) > 1
"""

COPY_FREQUENCIES = """
SELECT n_copies, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n_copies FROM fact_internet_sales GROUP BY ALL)
GROUP BY ALL
"""

SALES_WITH_CUSTOMERS = f"""
SELECT {_LINE_REVISION_KEY}, customer_key, yearly_income, english_occupation,
       sales_amount::DOUBLE AS sales_amount
FROM fact_internet_sales LEFT JOIN dim_customer USING (customer_key)
"""

SALES_WITH_DATES = f"""
SELECT {_LINE_REVISION_KEY}, order_date_key, full_date, calendar_year, calendar_quarter,
       sales_amount::DOUBLE AS sales_amount
FROM fact_internet_sales LEFT JOIN dim_date ON order_date_key = date_key
"""

DAILY_SALES = f"""
SELECT full_date, {REVENUE}
FROM fact_internet_sales LEFT JOIN dim_date ON order_date_key = date_key
GROUP BY ALL
"""

YEARLY_PERFORMANCE = f"""
SELECT calendar_year, {REVENUE}, {PROFIT}
FROM fact_internet_sales LEFT JOIN dim_date ON order_date_key = date_key
GROUP BY ALL
"""

COLOR_SALES = f"""
SELECT color, {REVENUE}
FROM fact_internet_sales LEFT JOIN dim_product USING (product_key)
GROUP BY ALL
"""

REGION_RANKING = f"""
SELECT sales_territory_country, sales_territory_region, {REVENUE}
FROM fact_internet_sales LEFT JOIN dim_sales_territory USING (sales_territory_key)
GROUP BY ALL
"""

COUNTRY_SHARES = f"""
SELECT sales_territory_country, {REVENUE},
       round(100 * sum(sales_amount) / nullif(sum(sum(sales_amount)) OVER (), 0), 2) AS share_pct
FROM fact_internet_sales LEFT JOIN dim_sales_territory USING (sales_territory_key)
GROUP BY sales_territory_country
"""

TERRITORY_CATEGORY_SALES = f"""
SELECT sales_territory_group, english_product_category_name, {REVENUE}
FROM ({SALES_WITH_HIERARCHY}) LEFT JOIN dim_sales_territory USING (sales_territory_key)
GROUP BY ALL
"""

LARGEST_ORDERS = f"""
SELECT row_number() OVER (ORDER BY sum(sales_amount) DESC NULLS LAST, sales_order_number)::INTEGER
           AS sales_rank,
       sales_order_number, {REVENUE}, {PROFIT}
FROM fact_internet_sales
GROUP BY sales_order_number
QUALIFY sales_rank <= 10
"""
