"""The sales reports in SQL."""

from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY

REVENUE = "sum(sales_amount)::DOUBLE AS total_sales"
PROFIT = "sum(sales_amount - total_product_cost)::DOUBLE AS profit_margin"
IN_TOP_FAMILY = """(english_product_name LIKE 'Mountain-200 Black%'
                        OR english_product_name LIKE 'Mountain-200 Silver%')"""

PRODUCT_PERFORMANCE = f"""
SELECT english_product_name, {REVENUE}, {PROFIT}
FROM fact_internet_sales LEFT JOIN dim_product USING (product_key)
GROUP BY ALL
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, english_product_name NULLS FIRST)
           ::INTEGER AS sales_rank, *
FROM ({PRODUCT_PERFORMANCE})
QUALIFY sales_rank <= 10
"""

REVENUE_SHARE = f"""
SELECT *, round(100 * matched_sales / nullif(total_sales, 0), 2) AS share_pct
FROM (SELECT (sum(sales_amount) FILTER {IN_TOP_FAMILY})::DOUBLE AS matched_sales, {REVENUE}
      FROM fact_internet_sales LEFT JOIN dim_product USING (product_key))
"""

CATEGORY_PERFORMANCE = f"""
SELECT english_product_category_name, {REVENUE}, {PROFIT}
FROM fact_internet_sales
JOIN dim_product USING (product_key)
JOIN dim_product_subcategory USING (product_subcategory_key)
JOIN dim_product_category USING (product_category_key)
GROUP BY ALL
"""

SUBCATEGORY_PERFORMANCE = f"""
SELECT english_product_subcategory_name, {REVENUE}, {PROFIT}
FROM fact_internet_sales
JOIN dim_product USING (product_key)
JOIN dim_product_subcategory USING (product_subcategory_key)
GROUP BY ALL
"""

TERRITORY_SALES = f"""
SELECT sales_territory_group, {REVENUE}
FROM fact_internet_sales LEFT JOIN dim_sales_territory USING (sales_territory_key)
GROUP BY ALL
"""

INCOME_SALES = f"""
SELECT yearly_income, {REVENUE}
FROM fact_internet_sales LEFT JOIN dim_customer USING (customer_key)
GROUP BY ALL
"""

OCCUPATION_SALES = f"""
SELECT english_occupation, {REVENUE}
FROM fact_internet_sales LEFT JOIN dim_customer USING (customer_key)
GROUP BY ALL
"""

INCOME_CATEGORY_SALES = f"""
SELECT yearly_income, english_product_category_name, {REVENUE}
FROM ({SALES_WITH_HIERARCHY}) LEFT JOIN dim_customer USING (customer_key)
GROUP BY ALL
"""

INCOME_CATEGORY_SALES_FANOUT = f"""
SELECT yearly_income, english_product_category_name, {REVENUE},
       (sum(sales_amount) FILTER (peer.product_key IS NULL OR peer.product_key = s.product_key))
           ::DOUBLE AS true_sales
FROM ({SALES_WITH_HIERARCHY}) s
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product peer USING (product_subcategory_key)
GROUP BY ALL
"""

SALES_QUESTIONS_REPORT = f"""
SELECT 'product' AS report, english_product_name AS group_name, NULL::VARCHAR AS category_name,
       total_sales, profit_margin
FROM ({PRODUCT_PERFORMANCE})
UNION ALL
SELECT 'category', english_product_category_name, NULL, total_sales, profit_margin
FROM ({CATEGORY_PERFORMANCE})
UNION ALL
SELECT 'subcategory', english_product_subcategory_name, NULL, total_sales, profit_margin
FROM ({SUBCATEGORY_PERFORMANCE})
UNION ALL
SELECT 'territory', sales_territory_group, NULL, total_sales, NULL FROM ({TERRITORY_SALES})
UNION ALL
SELECT 'income', yearly_income::VARCHAR, NULL, total_sales, NULL FROM ({INCOME_SALES})
UNION ALL
SELECT 'occupation', english_occupation, NULL, total_sales, NULL FROM ({OCCUPATION_SALES})
UNION ALL
SELECT 'income_category', yearly_income::VARCHAR, english_product_category_name, total_sales, NULL
FROM ({INCOME_CATEGORY_SALES})
"""
