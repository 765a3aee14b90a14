"""SQL equivalents of the delivery ingestion and validation jobs."""

from salesmart.schema import (
    FOREIGN_KEYS,
    SALES,
    SALES_FOREIGN_KEYS,
    STAR_TABLES,
    TableSpec,
    get_join_keys,
)
from salesmart.sources.delivery import delivered_columns

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}"
_FORMATS = {
    "int": (_INTEGER_PATTERN, "INTEGER"),
    "bigint": (_INTEGER_PATTERN, "BIGINT"),
    "double": (_NUMBER_PATTERN, "DOUBLE"),
    "decimal(18,4)": (_NUMBER_PATTERN, "DECIMAL(18,4)"),
    "date": (_DATE_PATTERN, "DATE"),
    "timestamp_ntz": (_TIMESTAMP_PATTERN, "TIMESTAMP"),
    "string": ("(?s).*", "VARCHAR"),
}


def _cast_field_sql(type_name: str) -> str:
    pattern, sql_type = _FORMATS[type_name]
    value = f"TRY_CAST(field AS {sql_type})"
    is_finite = f"isfinite({value})" if type_name == "double" else "true"
    return f"CASE WHEN regexp_full_match(field, '{pattern}') AND {is_finite} THEN {value} END"


def _all_castable_sql(*type_names: str) -> str:
    return (
        " + ".join(f"count({_cast_field_sql(name)})" for name in type_names)
        + " = count(field)"
    )


_DELIVERY_CTES = r"""
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*')
           THEN [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                 FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
           END AS fields
    FROM extract_lines
    WHERE line_text <> ''
),
headers AS (SELECT dataset_name, file_id, fields AS names FROM split WHERE line_number = 1),
header_names AS (
    SELECT *,
           lower(original_name[1] || regexp_replace(original_name[2:], '(\p{Lu})', '_\1', 'g'))
               AS column_name
    FROM (SELECT dataset_name, file_id, unnest(names) AS original_name,
                 generate_subscripts(names, 1) AS ordinal
          FROM headers)
    WHERE original_name IS NOT NULL
),
file_columns AS (
    SELECT dataset_name, file_id, column_name, min(ordinal) AS ordinal
    FROM header_names
    GROUP BY ALL
),
data_lines AS (
    SELECT split.*, coalesce(len(fields) = len(names), false) AS well_formed
    FROM split LEFT JOIN headers USING (dataset_name, file_id)
    WHERE line_number <> 1
),
cells AS (
    SELECT dataset_name, file_id, line_number, column_name, ordinal, fields[ordinal] AS field
    FROM file_columns
    LEFT JOIN (SELECT * FROM data_lines WHERE well_formed) USING (dataset_name, file_id)
)
"""


def build_parsed_lines_query(table: TableSpec) -> str:
    """Build a query that parses a table's data lines into typed values and a rejection reason."""
    types = {
        name: table.schema[name].dataType.simpleString()
        for name in delivered_columns(table)
    }
    typed_columns = ", ".join(
        f"max({_cast_field_sql(type_name)}) FILTER (column_name = '{name}') AS {name}"
        for name, type_name in types.items()
    )
    cast_failed = " OR ".join(
        f"column_name = '{name}' AND {_cast_field_sql(type_name)} IS NULL"
        for name, type_name in types.items()
    )
    return f"""
    WITH {_DELIVERY_CTES},
    typed AS (
        SELECT file_id, line_number, {typed_columns},
               arg_min(column_name, ordinal) FILTER (field IS NOT NULL AND ({cast_failed})) AS unfit
        FROM cells
        WHERE dataset_name = '{table.dataset}'
        GROUP BY file_id, line_number
    )
    SELECT *,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN unfit IS NOT NULL THEN 'bad_value' END
               AS reason
    FROM data_lines LEFT JOIN typed USING (file_id, line_number)
    WHERE dataset_name = '{table.dataset}'
    """


CSV_SCAN = f"""
SELECT file_id, line_number, sales_order_number, sales_order_line_number, revision_number,
       product_key, customer_key, order_date_key, sales_territory_key, order_quantity,
       unit_price::DOUBLE AS unit_price, sales_amount::DOUBLE AS sales_amount,
       total_product_cost::DOUBLE AS total_product_cost, tax_amt::DOUBLE AS tax_amt,
       freight::DOUBLE AS freight, order_date
FROM ({build_parsed_lines_query(SALES)})
WHERE reason IS NULL
"""

CSV_REJECTS = " UNION ALL ".join(f"""
    SELECT file_id, line_number, dataset_name, reason, unfit AS column_name, line_text
    FROM ({build_parsed_lines_query(table)})
    WHERE reason IS NOT NULL
    """ for table in STAR_TABLES)

LOAD_CATALOG = f"""
WITH {_DELIVERY_CTES}
SELECT dataset_name, n_files,
       (SELECT count(DISTINCT column_name) FROM file_columns c
        WHERE c.dataset_name = d.dataset_name)::INTEGER AS n_columns,
       (SELECT count(*) FROM data_lines l
        WHERE l.dataset_name = d.dataset_name AND well_formed) AS n_rows,
       (SELECT count(*) FROM data_lines l
        WHERE l.dataset_name = d.dataset_name AND NOT well_formed) AS n_malformed
FROM (SELECT dataset_name, count(DISTINCT file_id) AS n_files FROM extract_lines GROUP BY ALL) d
"""

SNAKE_CASE_COLUMNS = f"""
WITH {_DELIVERY_CTES}
SELECT dataset_name, original_name, column_name, count(DISTINCT file_id) AS n_files,
       count(*) OVER (PARTITION BY dataset_name, column_name) > 1 AS collides
FROM header_names
GROUP BY dataset_name, original_name, column_name
"""

SCHEMA_REPORT = f"""
WITH {_DELIVERY_CTES}
SELECT dataset_name, column_name, min(ordinal)::INTEGER AS ordinal,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN {_all_castable_sql("int")} THEN 'int'
            WHEN {_all_castable_sql("bigint")} THEN 'bigint'
            WHEN {_all_castable_sql("double")} THEN 'double'
            WHEN {_all_castable_sql("date")} THEN 'date'
            WHEN {_all_castable_sql("date", "timestamp_ntz")} THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(field) AS n_values
FROM cells
GROUP BY dataset_name, column_name
"""

_DECLARED_KEYS = ", ".join(
    f"('{table.dataset}', '{key}')"
    for table in STAR_TABLES
    for key in get_join_keys(table)
)

KEY_PRESENCE = f"""
WITH {_DELIVERY_CTES},
files AS (
    SELECT dataset_name, file_id, count(*) FILTER (line_number <> 1 AND line_text <> '') AS n_lines
    FROM extract_lines
    GROUP BY ALL
)
SELECT dataset_name, file_id, column_name, ordinal IS NOT NULL AS present, n_lines
FROM files
JOIN (VALUES {_DECLARED_KEYS}) declared(dataset_name, column_name) USING (dataset_name)
LEFT JOIN file_columns USING (dataset_name, file_id, column_name)
"""

_DECLARED_LINKS = ", ".join(
    f"('{fk.left.dataset}', '{fk.left_key}', '{fk.right.dataset}', '{fk.right_key}')"
    for fk in FOREIGN_KEYS
)

KEY_TYPES = f"""
WITH types AS (
    SELECT dataset_name, column_name,
           CASE WHEN data_type IN ('date', 'timestamp') THEN 'string' ELSE data_type END AS key_type
    FROM ({SCHEMA_REPORT})
)
SELECT left_dataset, right_dataset, l.key_type AS left_type, r.key_type AS right_type,
       coalesce(l.key_type = r.key_type, false) AS same_type
FROM (VALUES {_DECLARED_LINKS}) links(left_dataset, left_key, right_dataset, right_key)
LEFT JOIN types l ON l.dataset_name = left_dataset AND l.column_name = left_key
LEFT JOIN types r ON r.dataset_name = right_dataset AND r.column_name = right_key
"""

DELIVERY_ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{fk.left_key}' AS column_name, s.{fk.left_key} AS key_value, count(*) AS n_rows,
           count(DISTINCT s.file_id) AS n_files
    FROM ({build_parsed_lines_query(SALES)}) s
    ANTI JOIN {fk.right.name} stored_row ON stored_row.{fk.right_key} = s.{fk.left_key}
    ANTI JOIN (FROM ({build_parsed_lines_query(fk.right)}) WHERE reason IS NULL) delivered
        ON delivered.{fk.right_key} = s.{fk.left_key}
    WHERE s.reason IS NULL AND s.{fk.left_key} IS NOT NULL
    GROUP BY s.{fk.left_key}
    """ for fk in SALES_FOREIGN_KEYS)
