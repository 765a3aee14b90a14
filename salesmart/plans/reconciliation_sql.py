"""The reconciliation reports in SQL, splitting sales into clean, failed and extra rows."""

_FLAGGED_SALES = """
SELECT *,
       CASE WHEN row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number
                                    ORDER BY revision_number DESC) > 1 THEN 'extra'
            WHEN sales_amount IS NOT NULL
             AND product_key IN (SELECT product_key FROM dim_product)
             AND customer_key IN (SELECT customer_key FROM dim_customer)
             AND order_date_key IN (SELECT date_key FROM dim_date)
             AND sales_territory_key IN (SELECT sales_territory_key FROM dim_sales_territory)
            THEN 'clean' ELSE 'failed' END AS status
FROM fact_internet_sales
"""

_PROFIT = "sales_amount - total_product_cost"
_SUBCATEGORY_JOIN = """JOIN dim_product USING (product_key)
                  JOIN dim_product_subcategory USING (product_subcategory_key)"""
_CATEGORY_JOIN = (
    f"{_SUBCATEGORY_JOIN} JOIN dim_product_category USING (product_category_key)"
)
_PRODUCT_JOIN = "LEFT JOIN dim_product USING (product_key)"
_TERRITORY_JOIN = "LEFT JOIN dim_sales_territory USING (sales_territory_key)"
_CUSTOMER_JOIN = "LEFT JOIN dim_customer USING (customer_key)"
_CUSTOMER_CATEGORY_JOIN = (
    f"{_CUSTOMER_JOIN} {_CATEGORY_JOIN.replace('JOIN', 'LEFT JOIN')}"
)


def _build_report_query(
    name: str,
    group_column: str,
    joins: str,
    profit_expr: str = "NULL",
    category_expr: str = "NULL",
) -> str:
    return f"""
    SELECT '{name}' AS report, {group_column}::VARCHAR AS group_name, {category_expr}::VARCHAR AS category_name,
           sum(sales_amount)::DOUBLE AS total_sales,
           (sum(sales_amount) FILTER (status = 'clean'))::DOUBLE AS clean_sales,
           (sum(sales_amount) FILTER (status = 'failed'))::DOUBLE AS failed_sales,
           (sum(sales_amount) FILTER (status = 'extra'))::DOUBLE AS extra_sales,
           sum({profit_expr})::DOUBLE AS profit_margin,
           (sum({profit_expr}) FILTER (status = 'clean'))::DOUBLE AS clean_profit
    FROM ({_FLAGGED_SALES}) {joins}
    GROUP BY group_name, category_name
    """


CLEAN_SALES_QUESTIONS = " UNION ALL ".join(
    [
        _build_report_query("product", "english_product_name", _PRODUCT_JOIN, _PROFIT),
        _build_report_query(
            "category", "english_product_category_name", _CATEGORY_JOIN, _PROFIT
        ),
        _build_report_query(
            "subcategory",
            "english_product_subcategory_name",
            _SUBCATEGORY_JOIN,
            _PROFIT,
        ),
        _build_report_query("territory", "sales_territory_group", _TERRITORY_JOIN),
        _build_report_query("income", "yearly_income", _CUSTOMER_JOIN),
        _build_report_query("occupation", "english_occupation", _CUSTOMER_JOIN),
        _build_report_query(
            "income_category",
            "yearly_income",
            _CUSTOMER_CATEGORY_JOIN,
            "NULL",
            "english_product_category_name",
        ),
    ]
)
