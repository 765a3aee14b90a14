"""SQL implementation of naive Bayes and its metrics. No other classifier here has a closed form."""

from salesmart.plans.features_sql import IS_USABLE, USABLE_EXAMPLES
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY

PREDICTION_PER_FEATURES = f"""
WITH sums AS (
    SELECT category, count(*) AS n, sum(order_quantity)::DOUBLE AS s1,
           sum(sales_amount)::DOUBLE AS s2, sum(freight)::DOUBLE AS s3
    FROM ({USABLE_EXAMPLES})
    WHERE NOT held_out
    GROUP BY category
),
model AS (
    SELECT category, ln((n + 1) / sum(n + 1) OVER ()) AS log_prior,
           ln((s1 + 1) / (s1 + s2 + s3 + 3)) AS w1,
           ln((s2 + 1) / (s1 + s2 + s3 + 3)) AS w2,
           ln((s3 + 1) / (s1 + s2 + s3 + 3)) AS w3
    FROM sums
),
scores AS (
    SELECT order_quantity, sales_amount, freight, m.category,
           m.log_prior + order_quantity * m.w1 + sales_amount * m.w2 + freight * m.w3 AS score
    FROM (SELECT *, unnest((SELECT list(model) FROM model)) AS m
          FROM (SELECT DISTINCT order_quantity, sales_amount, freight
                FROM fact_internet_sales
                WHERE {IS_USABLE}))
)
SELECT order_quantity, sales_amount, freight, arg_max(category, score) AS predicted_category,
       1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY order_quantity, sales_amount, freight) AS best
      FROM scores)
GROUP BY ALL
"""

SCORED_SALES = f"""
SELECT *
FROM ({SALES_WITH_HIERARCHY})
LEFT JOIN ({PREDICTION_PER_FEATURES}) USING (order_quantity, sales_amount, freight)
"""

BATCH_SCORE = f"""
SELECT sales_order_number, sales_order_line_number, revision_number, predicted_category
FROM ({SCORED_SALES})
"""

NAIVE_BAYES = f"""
SELECT sales_order_number, sales_order_line_number, revision_number, category, predicted_category,
       probability
FROM ({USABLE_EXAMPLES})
JOIN ({PREDICTION_PER_FEATURES}) USING (order_quantity, sales_amount, freight)
WHERE held_out
"""

CONFUSION_MATRIX = f"""
WITH counts AS (
    SELECT category AS actual_category, predicted_category, count(*) AS n
    FROM ({NAIVE_BAYES})
    GROUP BY ALL
),
classes AS (SELECT actual_category FROM counts UNION SELECT predicted_category FROM counts)
SELECT actual_category, predicted_category, coalesce(n, 0) AS n
FROM (SELECT *, unnest((SELECT list(actual_category) FROM classes)) AS predicted_category
      FROM classes)
LEFT JOIN counts USING (actual_category, predicted_category)
"""

CATEGORY_METRICS = f"""
WITH predictions AS ({NAIVE_BAYES}),
counts AS (
    SELECT category, coalesce(n_actual, 0) AS n_actual, coalesce(n_predicted, 0) AS n_predicted,
           coalesce(n_correct, 0) AS n_correct
    FROM (SELECT category, count(*) AS n_actual,
                 count(*) FILTER (category = predicted_category) AS n_correct
          FROM predictions GROUP BY 1)
    FULL JOIN (SELECT predicted_category AS category, count(*) AS n_predicted
               FROM predictions GROUP BY 1) USING (category)
)
SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
             coalesce(n_correct / nullif(n_actual, 0), 0) AS recall
      FROM counts)
"""

WEIGHTED_METRICS = f"""
SELECT coalesce(sum(n_actual), 0)::BIGINT AS n_test,
       sum(n_correct) / sum(n_actual) AS accuracy,
       sum(f1 * n_actual) / sum(n_actual) AS f1,
       sum("precision" * n_actual) / sum(n_actual) AS weighted_precision,
       sum(recall * n_actual) / sum(n_actual) AS weighted_recall
FROM ({CATEGORY_METRICS})
"""

HELD_OUT_ACCURACY = f"""
SELECT count(*) AS n_test, avg((category = predicted_category)::INTEGER) AS accuracy,
       max(n_alike) / count(*) AS majority_share
FROM (SELECT *, count(*) OVER (PARTITION BY category) AS n_alike FROM ({NAIVE_BAYES}))
"""
