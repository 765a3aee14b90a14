"""SQL equivalents of example selection, label indexing and the train/test split."""

from salesmart.ml.examples import FEATURES
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY

IS_USABLE = "order_quantity >= 0 AND sales_amount >= 0 AND freight >= 0"

USABLE_EXAMPLES = f"""
SELECT *, english_product_category_name AS category,
       ('0x' || md5(concat_ws('|', 42, sales_order_number, sales_order_line_number))[1:8])::BIGINT
           % 100 >= 80 AS held_out
FROM ({SALES_WITH_HIERARCHY})
WHERE english_product_category_name IS NOT NULL AND {IS_USABLE}
"""

LABELED_EXAMPLES = f"""
SELECT customer_key, sales_territory_group, order_quantity, sales_amount::DOUBLE AS sales_amount,
       freight::DOUBLE AS freight, english_product_category_name
FROM ({SALES_WITH_HIERARCHY}) LEFT JOIN dim_sales_territory USING (sales_territory_key)
WHERE product_key IN (SELECT product_key FROM dim_product)
"""

LABEL_INDEX = f"""
SELECT english_product_category_name,
       (row_number() OVER (ORDER BY count(*) DESC, english_product_category_name) - 1)::DOUBLE
           AS label,
       count(*) AS n_examples
FROM ({USABLE_EXAMPLES})
GROUP BY english_product_category_name
"""

ASSEMBLE_FEATURES = f"""
SELECT sales_order_number, sales_order_line_number, revision_number, label,
       order_quantity::DOUBLE AS feature_0, sales_amount::DOUBLE AS feature_1,
       freight::DOUBLE AS feature_2
FROM ({USABLE_EXAMPLES}) JOIN ({LABEL_INDEX}) USING (english_product_category_name)
"""

TRAIN_TEST_SPLIT = f"""
SELECT sales_order_number, sales_order_line_number, revision_number, category,
       if(held_out, 'test', 'train') AS split
FROM ({USABLE_EXAMPLES})
"""

DESCRIBE_EXAMPLES = " UNION ALL ".join(f"""
    SELECT category, '{name}' AS feature, count(*) AS n, avg({name}) AS mean,
           stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min, max({name})::DOUBLE AS max
    FROM ({USABLE_EXAMPLES})
    GROUP BY ROLLUP (category)
    """ for name in FEATURES)
