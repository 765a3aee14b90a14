"""Test the segment cube on a sales table much larger than the target size per task."""

from salesmart.operators.frames import estimated_bytes
from salesmart.plans import customers
from salesmart.plans.customers_sql import SEGMENT_CUBE
from salesmart.sources.warehouse import load_star_schema
from tests.compare import assert_matches_sql, get_physical_plan


def test_cube_partition_count_scales_with_input_size(spark, awkward_shop, monkeypatch):
    sales_bytes = estimated_bytes(load_star_schema(spark, awkward_shop).sales)
    monkeypatch.setattr(customers, "_SALES_PER_CUBE_TASK", sales_bytes // 100)
    cube_df = customers.segment_cube(spark, awkward_shop)
    assert (
        f", {sales_bytes // (sales_bytes // 100)}), REPARTITION_BY_NUM"
        in get_physical_plan(cube_df)
    )
    assert_matches_sql(cube_df, SEGMENT_CUBE, awkward_shop)
