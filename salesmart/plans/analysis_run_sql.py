"""Reference SQL for the summary metrics of an analysis run, excluding model accuracy."""

from salesmart.plans.features_sql import USABLE_EXAMPLES
from salesmart.plans.loading_sql import build_parsed_lines_query
from salesmart.plans.questions_sql import IN_TOP_FAMILY, PROFIT, REVENUE
from salesmart.plans.wide_tables_sql import WIDE_SALES
from salesmart.schema import STAR_TABLES
from salesmart.sources.delivery import delivered_columns

_DELIVERED_TABLE_CTES = ", ".join(f"""
    {table.name} AS MATERIALIZED (
        SELECT {", ".join(delivered_columns(table))}
        FROM ({build_parsed_lines_query(table)})
        WHERE reason IS NULL
    )
    """ for table in STAR_TABLES)

SUMMARY_METRICS = f"""
WITH {_DELIVERED_TABLE_CTES}
SELECT (SELECT count(*) FROM fact_internet_sales) AS n_sales, count(*) AS n_star_rows,
       {REVENUE}, {PROFIT},
       round(100 * sum(sales_amount) FILTER {IN_TOP_FAMILY} / nullif(sum(sales_amount), 0), 2)
           AS share_pct,
       (SELECT count(*) FROM ({USABLE_EXAMPLES})) AS n_examples
FROM ({WIDE_SALES})
"""
