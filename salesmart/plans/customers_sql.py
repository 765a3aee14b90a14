"""SQL implementations of the customer analytics queries."""

from salesmart.plans.questions_sql import PROFIT, REVENUE
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY

CUSTOMER_REVENUE_CONCENTRATION = """
SELECT customer_key, revenue::DOUBLE AS total_sales, row_number() OVER leading_ones AS sales_rank,
       (sum(revenue) OVER leading_ones)::DOUBLE AS cumulative_sales,
       100 * sum(revenue) OVER leading_ones / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM (SELECT customer_key, coalesce(sum(sales_amount), 0) AS revenue
      FROM fact_internet_sales
      WHERE customer_key IS NOT NULL
      GROUP BY ALL)
WINDOW leading_ones AS (ORDER BY revenue DESC, customer_key)
"""

INCOME_CATEGORY_PREFERENCE = f"""
WITH cells AS (
    SELECT yearly_income, english_product_category_name, sum(sales_amount) AS revenue
    FROM ({SALES_WITH_HIERARCHY}) JOIN dim_customer USING (customer_key)
    WHERE sales_amount IS NOT NULL
      AND yearly_income IS NOT NULL
      AND english_product_category_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, share_pct / nullif(overall_pct, 0) AS lift
FROM (SELECT yearly_income, english_product_category_name, revenue::DOUBLE AS total_sales,
             100 * revenue / nullif(sum(revenue) OVER (PARTITION BY yearly_income), 0) AS share_pct,
             100 * sum(revenue) OVER (PARTITION BY english_product_category_name)
                 / nullif(sum(revenue) OVER (), 0) AS overall_pct
      FROM cells)
"""

INCOME_SPEND_PER_CUSTOMER = """
SELECT yearly_income, count(*) AS n_customers, count(*) FILTER (n_sales > 0) AS n_buyers,
       avg(spend) AS mean_spend, median(spend::DOUBLE) AS median_spend
FROM (SELECT yearly_income, customer_key, count(sales_order_number) AS n_sales,
             coalesce(sum(sales_amount), 0) AS spend
      FROM (SELECT DISTINCT customer_key, yearly_income FROM dim_customer)
      LEFT JOIN fact_internet_sales USING (customer_key)
      WHERE customer_key IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
"""

SEGMENT_CUBE = f"""
SELECT grouping(sales_territory_group, english_occupation, english_product_category_name)::INTEGER
           AS rolled_up,
       sales_territory_group, english_occupation, english_product_category_name,
       count(*) AS n_rows, count(DISTINCT customer_key) AS n_customers, {REVENUE}
FROM ({SALES_WITH_HIERARCHY})
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_sales_territory USING (sales_territory_key)
GROUP BY CUBE (sales_territory_group, english_occupation, english_product_category_name)
HAVING count(*) > 0
"""

CUSTOMER_PURCHASE_PROFILE = f"""
WITH favourites AS (
    SELECT customer_key, english_product_category_name AS favourite_category
    FROM ({SALES_WITH_HIERARCHY})
    WHERE sales_amount IS NOT NULL AND english_product_category_name IS NOT NULL
    GROUP BY customer_key, english_product_category_name
    QUALIFY row_number() OVER (PARTITION BY customer_key
                               ORDER BY sum(sales_amount) DESC, english_product_category_name) = 1
)
SELECT customer_key, count(DISTINCT sales_order_number) AS n_orders,
       count(DISTINCT product_key) AS n_products, {REVENUE}, {PROFIT},
       min(order_date) AS first_order, max(order_date) AS last_order, favourite_category
FROM fact_internet_sales LEFT JOIN favourites USING (customer_key)
WHERE customer_key IS NOT NULL
GROUP BY ALL
"""

CATEGORY_TRANSITIONS = f"""
WITH parts AS (
    SELECT customer_key, sales_order_number, english_product_category_name AS category,
           min(order_date) AS placed, sum(sales_amount) AS revenue
    FROM ({SALES_WITH_HIERARCHY})
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL
      AND english_product_category_name IS NOT NULL
    GROUP BY ALL
),
orders AS (
    SELECT customer_key, sales_order_number, min(placed) AS placed,
           first(category ORDER BY revenue DESC, category) AS to_category
    FROM parts
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(to_category) OVER (PARTITION BY customer_key ORDER BY placed, sales_order_number)
                  AS from_category
    FROM orders
)
SELECT from_category, to_category, count(*) AS n_transitions,
       count(DISTINCT customer_key) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM steps
WHERE from_category IS NOT NULL
GROUP BY from_category, to_category
"""
