import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesmart.functions import csv_fields
from salesmart.functions.measures import bin_number, percent, profit, rounded_percent
from salesmart.functions.text import (
    like_any,
    concat_matching_names,
    snake_case,
    snake_case_name,
)
from salesmart.operators.frames import create_small_df
from salesmart.schema import BIGINT, DATE, INT, MONEY, TEXT, TIMESTAMP

large_example_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, rows, schema="x string") -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, cases: dict, schema="x string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_profit_and_percent_are_null_where_undefined(spark):
    pairs = [(5, 4), (None, 4), (5, None), (5, 0)]
    assert evaluate(spark, profit("a", "b"), pairs, "a int, b int") == [
        1,
        None,
        None,
        5,
    ]
    assert evaluate(spark, percent("a", "b"), pairs, "a int, b int") == [
        125,
        None,
        None,
        None,
    ]


def test_rounded_percent_rounds_once_and_away_from_zero(spark):
    cases = {
        (Decimal(1), Decimal(800)): 0.13,
        (Decimal(-1), Decimal(800)): -0.13,
        (Decimal(-1), Decimal(-800)): 0.13,
        (Decimal("1.005"), Decimal(100)): 1.01,
        (Decimal("124999999.9999"), Decimal(10**11)): 0.12,
        (Decimal(1), Decimal(0)): None,
        (None, Decimal(1)): None,
    }
    assert_maps(
        spark, rounded_percent("a", "b"), cases, "a decimal(38,4), b decimal(38,4)"
    )


_AMOUNTS = st.decimals(-(10**9), 10**9, places=4)


@large_example_settings
@given(st.lists(st.tuples(_AMOUNTS, _AMOUNTS.filter(bool)), min_size=40, max_size=80))
def test_rounded_percent_matches_exact_arithmetic(spark, pairs):
    with localcontext() as context:
        context.prec = 60
        expected = [
            float((100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    actual = evaluate(
        spark, rounded_percent("a", "b"), pairs, "a decimal(38,4), b decimal(38,4)"
    )
    assert actual == pytest.approx(expected, rel=1e-15)


def test_bin_number_rounds_down(spark):
    cases = {
        Decimal(50): 1,
        Decimal("49.9999"): 0,
        Decimal("-0.0001"): -1,
        Decimal(-50): -1,
    }
    assert_maps(spark, bin_number("x", 50), cases, "x decimal(18,4)")
    with pytest.raises(ValueError):
        bin_number("x", 0)


def test_like_any_is_anchored_and_case_sensitive(spark):
    cases = {
        "Alpha": True,
        "Alpha 2": True,
        "B": True,
        " Alpha": False,
        "alpha": False,
        None: None,
    }
    assert_maps(spark, like_any("x", ["Alpha%", "_"]), cases)
    assert_maps(spark, like_any("x", []), {"Alpha": False})


def test_concat_matching_names_preserves_order(spark):
    names = concat_matching_names({"b": F.isnull("b"), "a": F.isnull("a")})
    assert_maps(
        spark, names, {(None, None): "b,a", (None, 1): "a", (1, 1): ""}, "a int, b int"
    )


SNAKE_CASES = {
    "SalesAmount": "sales_amount",
    "PromotionID": "promotion_i_d",
    "sales_amount": "sales_amount",
    " Key 2X": " _key 2_x",
    "ÉtéÀParis": "été_à_paris",
    "οδοΣ": "οδο_σ",
    "X": "x",
}


def test_snake_case_is_consistent_for_values_and_column_names(spark):
    assert_maps(spark, snake_case(F.col("x")), SNAKE_CASES)
    assert_maps(
        spark, snake_case(F.col("x")), {name: name for name in SNAKE_CASES.values()}
    )
    assert {name: snake_case_name(name) for name in SNAKE_CASES} == SNAKE_CASES


def test_snake_case_can_keep_acronyms():
    names = ["PromotionID", "VATRate", "Line2Text"]
    actual = [snake_case_name(name, keep_acronyms=True) for name in names]
    assert actual == ["promotion_id", "vat_rate", "line2_text"]


@large_example_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\u2028', max_size=6), min_size=2, max_size=5),
        min_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_records(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    actual = evaluate(
        spark, csv_fields.split_header("x"), buffer.getvalue().split("\n")[:-1]
    )
    assert actual == [[field or None for field in record] for record in records]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # These lines are intentionally malformed.
    malformed_lines = [
        '"a',
        'a"',
        'a,"b',
        '"a"b',
        '"a" ,b',
        ' "a"',
        '"a""',
        'a""b',
        '"',
    ]
    assert_maps(spark, csv_fields.split_fields("x"), dict.fromkeys(malformed_lines))


def test_very_long_lines_are_not_truncated(spark):
    lines = ['"' + 'x"",' * 200_000 + '"', '"a",' * 200_000]
    long_field, many_fields = evaluate(spark, csv_fields.split_header("x"), lines)
    assert long_field == ['x",' * 200_000]
    assert many_fields == ["a"] * 200_000 + [None]


@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        (
            INT,
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 7", "7.0", "7\n"],
        ),
        (BIGINT, {"2147483648": 2**31}, ["NA", "9" * 19, "1e3", "٧"]),
        (
            MONEY,
            {
                ".75": Decimal("0.75"),
                "2.5E+01": 25,
                "-1.00005": Decimal("-1.0001"),
                "1e-300": 0,
            },
            ["$5", "1e14", "NaN", ".", "1,5"],
        ),
        (
            MONEY,
            {
                "1E-1000": 0,
                "0E+1000": 0,
                "-1E-99999999999": 0,
                f"25{'0' * 1000}E-1001": 2.5,
            },
            ["1E+1000", "1E+99999999999"],
        ),
        (
            DoubleType(),
            {"1e-3": 0.001, "1E-1000": 0},
            ["Infinity", "1d", "0x1p3", "1E+1000"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025-01-01 00:00"],
        ),
        (
            TIMESTAMP,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2025-01-01", "2025-01-01 24:00:00", "2025-01-01T00:00:00"],
        ),
        (TEXT, {"NA": "NA", " a ": " a ", 'a""b': 'a"b'}, []),
    ],
)
def test_parse_field_accepts_only_valid_values(spark, data_type, fit, unfit):
    assert_maps(
        spark, csv_fields.parse_field("x", data_type), fit | dict.fromkeys([*unfit, ""])
    )


def test_infers_narrowest_type_compatible_with_all_values(spark):
    cases = {
        ("1", "", "-2"): "int",
        ("1", "3000000000"): "bigint",
        ("1", ".75"): "double",
        ("9" * 25,): "double",
        ("1E-1000", "0E+1000"): "double",
        ("2025-01-01",): "date",
        ("2025-01-01", "2025-01-01 10:00:00"): "timestamp",
        ("1", "2025-01-01"): "string",
        ("1", "NA"): "string",
        ("",): "string",
    }
    rows = [
        (case_id, value) for case_id, values in enumerate(cases) for value in values
    ]
    type_expr = csv_fields.narrowest_type(
        F.bit_and(csv_fields.compatible_type_mask("x"))
    )
    actual = (
        create_small_df(spark, rows, "id int, x string")
        .groupBy("id")
        .agg(type_expr)
        .collect()
    )
    assert [type_name for _, type_name in sorted(actual)] == list(cases.values())
