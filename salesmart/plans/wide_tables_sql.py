"""The denormalised tables in SQL."""

WIDE_SALES = """
SELECT *
FROM fact_internet_sales
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN (SELECT * RENAME (date_key AS order_date_key) FROM dim_date) USING (order_date_key)
LEFT JOIN dim_sales_territory USING (sales_territory_key)
"""

SALES_WITH_HIERARCHY = """
SELECT *, sales_amount - total_product_cost AS profit
FROM fact_internet_sales
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_product_subcategory USING (product_subcategory_key)
LEFT JOIN dim_product_category USING (product_category_key)
"""

STAR_JOIN = f"""
SELECT sales_order_number, sales_order_line_number, revision_number,
       product_key, customer_key, order_date_key, sales_territory_key, order_quantity,
       sales_amount::DOUBLE AS sales_amount, total_product_cost::DOUBLE AS total_product_cost,
       product_subcategory_key, english_product_name, yearly_income, english_occupation,
       full_date, calendar_year, sales_territory_region, sales_territory_group
FROM ({WIDE_SALES})
"""

PRODUCT_HIERARCHY = """
SELECT product_key, english_product_name, product_subcategory_key,
       english_product_subcategory_name, product_category_key, english_product_category_name
FROM dim_product
LEFT JOIN dim_product_subcategory USING (product_subcategory_key)
LEFT JOIN dim_product_category USING (product_category_key)
"""

INNER_HIERARCHY_JOIN = """
SELECT sales_order_number, sales_order_line_number, revision_number, product_key,
       english_product_name, english_product_subcategory_name, english_product_category_name,
       sales_amount::DOUBLE AS sales_amount,
       (sales_amount - total_product_cost)::DOUBLE AS line_profit
FROM fact_internet_sales
JOIN dim_product USING (product_key)
JOIN dim_product_subcategory USING (product_subcategory_key)
JOIN dim_product_category USING (product_category_key)
"""
