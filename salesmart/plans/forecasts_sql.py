"""SQL for the actuals and prior-year baseline used in the forecast backtest."""

from salesmart.plans.maintenance_sql import CURRENT_SALES

HELD_OUT_MONTHS = f"""
WITH lines AS (
    SELECT *, max(calendar_year) OVER () AS latest
    FROM ({CURRENT_SALES})
    JOIN dim_date ON order_date_key = date_key
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_product_subcategory USING (product_subcategory_key)
    LEFT JOIN dim_product_category USING (product_category_key)
    LEFT JOIN dim_sales_territory USING (sales_territory_key)
)
SELECT sales_territory_group, english_product_category_name, latest AS calendar_year,
       m::INTEGER AS month_number,
       coalesce(sum(sales_amount) FILTER (l.calendar_year = latest AND l.month_number = m), 0)
           ::DOUBLE AS total_sales,
       coalesce(sum(sales_amount) FILTER (l.calendar_year = latest - 1 AND l.month_number = m), 0)
           ::DOUBLE AS last_year_sales
FROM lines l, range(1, 13) months(m)
GROUP BY sales_territory_group, english_product_category_name, latest, m
HAVING min(l.calendar_year) < latest
"""
