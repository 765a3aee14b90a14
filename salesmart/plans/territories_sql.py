"""The territory analyses in SQL."""

TERRITORY_MONTHLY_TREND = """
WITH months AS (
    SELECT sales_territory_group AS territory, calendar_year AS y, month_number AS m,
           sum(sales_amount) AS revenue
    FROM fact_internet_sales
    JOIN dim_date ON order_date_key = date_key
    LEFT JOIN dim_sales_territory USING (sales_territory_key)
    GROUP BY ALL
),
compared AS (
    SELECT this.territory AS sales_territory_group, this.y AS calendar_year,
           this.m AS month_number, this.revenue::DOUBLE AS total_sales,
           (sum(other.revenue) FILTER (12 * other.y + other.m = 12 * this.y + this.m - 1))::DOUBLE
               AS previous_month_sales,
           (sum(other.revenue) FILTER (other.y = this.y - 1 AND other.m = this.m))::DOUBLE
               AS last_year_sales,
           (sum(other.revenue) FILTER (other.y = this.y AND other.m <= this.m))::DOUBLE
               AS year_to_date_sales
    FROM months this JOIN months other ON this.territory IS NOT DISTINCT FROM other.territory
    GROUP BY ALL
)
SELECT *,
       if(last_year_sales > 0, 100 * (total_sales - last_year_sales) / last_year_sales, NULL)
           AS growth_pct
FROM compared
"""

TERRITORY_TARGET_ATTAINMENT = """
WITH revenue AS (
    SELECT sales_territory_key, calendar_year, sum(sales_amount) AS sold
    FROM fact_internet_sales JOIN dim_date ON order_date_key = date_key
    GROUP BY ALL
),
targets AS (
    SELECT sales_territory_key, calendar_year, sales_amount_quote AS target_sales
    FROM fact_sales_targets
    QUALIFY target_row = max(target_row) OVER (PARTITION BY sales_territory_key, calendar_year)
)
SELECT sales_territory_key, calendar_year, sales_territory_region, target_sales,
       coalesce(sold, 0)::DOUBLE AS total_sales,
       round(100 * coalesce(sold, 0) / nullif(target_sales, 0), 2) AS attainment_pct
FROM (SELECT * FROM revenue FULL JOIN targets USING (sales_territory_key, calendar_year))
LEFT JOIN dim_sales_territory USING (sales_territory_key)
WHERE sales_territory_key IS NOT NULL AND calendar_year IS NOT NULL
"""
