"""The product analyses in SQL."""

from salesmart.plans.maintenance_sql import CURRENT_SALES
from salesmart.plans.questions_sql import IN_TOP_FAMILY, PROFIT, REVENUE
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY

HIERARCHY_ROLLUP = f"""
WITH nodes AS (
    SELECT level::INTEGER AS level,
           if(level >= 1, english_product_category_name, NULL) AS category,
           if(level >= 2, english_product_subcategory_name, NULL) AS subcategory,
           if(level >= 3, english_product_name, NULL) AS product,
           {REVENUE}, {PROFIT}
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM ({SALES_WITH_HIERARCHY}))
    GROUP BY 1, 2, 3, 4
)
SELECT child.*, 100 * child.total_sales / nullif(parent.total_sales, 0) AS share_pct
FROM nodes child
LEFT JOIN nodes parent
  ON parent.level = child.level - 1
 AND parent.category IS NOT DISTINCT FROM if(child.level >= 2, child.category, NULL)
 AND parent.subcategory IS NOT DISTINCT FROM if(child.level >= 3, child.subcategory, NULL)
"""

TOP_PROFIT_PRODUCTS_PER_CATEGORY = f"""
SELECT english_product_category_name,
       row_number() OVER (PARTITION BY english_product_category_name
                          ORDER BY sum(profit) DESC, english_product_name)::INTEGER AS profit_rank,
       english_product_name, {REVENUE}, {PROFIT},
       round(100 * sum(profit) / nullif(sum(sales_amount), 0), 2) AS margin_pct
FROM ({SALES_WITH_HIERARCHY})
WHERE profit IS NOT NULL
  AND english_product_name IS NOT NULL
  AND english_product_category_name IS NOT NULL
GROUP BY english_product_category_name, english_product_name
QUALIFY profit_rank <= 10
"""

SUBCATEGORY_PEER_SALES = """
SELECT *, 100 * own_sales / nullif(peer_sales, 0) AS share_pct
FROM (SELECT own.product_key, product_subcategory_key,
             count(DISTINCT peer.product_key) AS n_peers,
             count(sales_order_number) AS peer_rows,
             sum(sales_amount)::DOUBLE AS peer_sales,
             (sum(sales_amount) FILTER (peer.product_key = own.product_key))::DOUBLE AS own_sales
      FROM dim_product own
      JOIN dim_product peer USING (product_subcategory_key)
      LEFT JOIN fact_internet_sales sale ON sale.product_key = peer.product_key
      GROUP BY ALL)
"""

SUBCATEGORY_FANOUT = f"""
SELECT product_subcategory_key, count(*) AS n_products, max(peer_rows) AS n_sales,
       sum(peer_rows)::DOUBLE AS joined_rows, max(peer_sales) AS true_sales,
       sum(peer_sales) AS joined_sales
FROM ({SUBCATEGORY_PEER_SALES})
GROUP BY ALL
"""

PRODUCT_FAMILY_SALES = f"""
SELECT sales_order_number, sales_order_line_number, revision_number, product_key,
       english_product_name, customer_key, order_quantity, sales_amount::DOUBLE AS sales_amount
FROM fact_internet_sales JOIN dim_product USING (product_key)
WHERE {IN_TOP_FAMILY}
"""

SALES_PROFIT_POINTS = f"""
SELECT english_product_category_name AS category, floor(sales_amount / 50)::BIGINT AS sales_bin,
       floor(profit / 50)::BIGINT AS profit_bin, count(*) AS n_rows,
       sum(order_quantity)::BIGINT AS order_quantity
FROM ({SALES_WITH_HIERARCHY})
WHERE profit IS NOT NULL
GROUP BY 1, 2, 3
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH baskets AS (
    SELECT DISTINCT sales_order_number, product_key
    FROM ({CURRENT_SALES}) SEMI JOIN dim_product USING (product_key)
    WHERE order_quantity > 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS n FROM baskets)
SELECT a.product_key, b.product_key AS other_product_key, count(*) AS n_together,
       a.n AS n_product, b.n AS n_other, count(*) / a.n AS confidence,
       count(*) / a.n * (SELECT count(DISTINCT sales_order_number) FROM baskets) / b.n AS lift
FROM counted a JOIN counted b USING (sales_order_number)
WHERE a.product_key <> b.product_key
GROUP BY a.product_key, b.product_key, a.n, b.n
HAVING count(*) >= 2
"""
