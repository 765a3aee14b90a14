"""Incremental streaming aggregations: rankings, daily revenue, revised revenue and data quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.aggregates import totals
from salesmart.operators.frames import cast_decimals_to_double, materialize
from salesmart.operators.ranking import top_k
from salesmart.schema import (
    CATEGORY_NAME,
    CUSTOMERS,
    LINE_REVISION_KEY,
    ORDER_LINE_KEY,
    PRODUCT_NAME,
    PRODUCTS,
    REQUIRED_COLUMNS,
    TERRITORY_GROUP,
)
from salesmart.sources.tables import AppendTable, SnapshotTable, TotalsTable
from salesmart.star import (
    REVENUE_AND_PROFIT,
    StarSchema,
    revenue_sort_order,
    revenue_and_profit,
)
from salesmart.streaming.job import (
    StatefulStreamJob,
    StreamJob,
    deduplicate_stream,
    build_version_changelog,
)

LATENESS_THRESHOLD = timedelta(hours=24)

_TERRITORY_PRODUCT_KEYS = (TERRITORY_GROUP, PRODUCT_NAME)


class TopProducts(StreamJob):
    """Publish the top `k` product names by revenue for each territory group after every batch.

    Each batch updates only a shortlist: exact totals for each group's top `k` + `reserve` names,
    plus one row with `listed` false that holds an upper bound on any other name's revenue. The
    top `k` is exact as long as no upper bound ranks within it. Otherwise (e.g. after a large
    return), the ranking is fully recomputed from `batch_totals`. `reserve` affects how often that
    happens, not the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        star: StarSchema,
        k: int = 10,
        reserve: int = 1000,
    ):
        super().__init__(spark, output_dir)
        self.star = star
        self.k = k
        self.reserve = reserve
        self.batch_totals = AppendTable(spark, f"{output_dir}/batch_totals")
        self.shortlists = AppendTable(spark, f"{output_dir}/shortlists")
        self.ranking = SnapshotTable(spark, f"{output_dir}/top_products")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        key_totals_df = totals(
            batch_df, ["product_key", "sales_territory_key"], revenue_and_profit()
        )
        enriched_df = self.star.attach(key_totals_df, *_TERRITORY_PRODUCT_KEYS)
        batch_totals_df = self.batch_totals.append(
            batch_id,
            lambda: totals(enriched_df, _TERRITORY_PRODUCT_KEYS, REVENUE_AND_PROFIT),
        )
        top_df = self._leaders(
            self.shortlists.append(batch_id, lambda: self._shortlist(batch_totals_df))
        )
        self.ranking.replace(
            top_df.select(
                TERRITORY_GROUP, "sales_rank", PRODUCT_NAME, *REVENUE_AND_PROFIT
            )
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.ranking.read())

    def _leaders(self, shortlist_df: DataFrame) -> DataFrame:
        by_revenue, by_name = revenue_sort_order()
        sort_order = [by_revenue, "listed", by_name]
        return top_k(shortlist_df, sort_order, self.k, "sales_rank", [TERRITORY_GROUP])

    def _shortlist(self, batch_totals_df: DataFrame) -> DataFrame:
        if self.shortlists.exists():
            updated_df = materialize(
                _update_shortlist(self.shortlists.last_batch(), batch_totals_df)
            )
            if self._leaders(updated_df).where("NOT listed").isEmpty():
                return updated_df
        shortlist_size = self.k + self.reserve
        totals_df = totals(
            self.batch_totals.read(), _TERRITORY_PRODUCT_KEYS, REVENUE_AND_PROFIT
        )
        ranked_df = top_k(
            totals_df,
            revenue_sort_order(),
            shortlist_size + 1,
            "place",
            [TERRITORY_GROUP],
        )
        is_listed = F.col("place") <= shortlist_size
        revenue = F.when(is_listed, F.col("total_sales")).otherwise(
            _clamp_non_negative("total_sales")
        )
        return ranked_df.withColumns(
            {"listed": is_listed, "total_sales": revenue}
        ).drop("place")


def _update_shortlist(shortlist_df: DataFrame, batch_totals_df: DataFrame) -> DataFrame:
    """Add a batch to the listed totals and raise each upper bound by the largest unlisted gain."""
    totals_df = (
        shortlist_df.where("listed")
        .unionByName(batch_totals_df.withColumn("listed", F.lit(False)))
        .groupBy(*_TERRITORY_PRODUCT_KEYS)
        .agg(
            F.max("listed").alias("listed"),
            *(F.sum(m).alias(m) for m in REVENUE_AND_PROFIT),
        )
    )
    keys = [TERRITORY_GROUP, "listed"]
    max_gains_df = (
        totals_df.where("NOT listed")
        .groupBy(*keys)
        .agg(F.max(_clamp_non_negative("total_sales")))
    )
    bounds_and_gains_df = (
        shortlist_df.where("NOT listed")
        .select(*keys, "total_sales")
        .union(max_gains_df)
    )
    upper_bounds_df = totals(bounds_and_gains_df, keys, ["total_sales"])
    return totals_df.where("listed").unionByName(
        upper_bounds_df, allowMissingColumns=True
    )


def _clamp_non_negative(revenue_col: str) -> Column:
    """Clamp revenue at zero so that the upper bound also holds for products with no sales yet."""
    return F.greatest(revenue_col, F.lit(0))


class TerritoryDailySales(StreamJob):
    """Incrementally aggregate revenue by order date and territory group.

    `n_late` counts the sales loaded more than a day after they were ordered.
    """

    def __init__(self, spark: SparkSession, output_dir: str, star: StarSchema):
        super().__init__(spark, output_dir)
        self.star = star
        self.days = TotalsTable(
            spark, f"{output_dir}/daily_sales", ["order_day", TERRITORY_GROUP]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("loaded_at") > F.col("order_date") + F.lit(LATENESS_THRESHOLD)
        order_day = F.col("order_date").cast("date").alias("order_day")
        daily_totals_df = batch_df.groupBy(order_day, "sales_territory_key").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_late).alias("n_late"),
            F.sum("sales_amount").alias("total_sales"),
        )
        enriched_df = self.star.attach(daily_totals_df, TERRITORY_GROUP).drop(
            "sales_territory_key"
        )
        self.days.add(batch_id, lambda: enriched_df)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.days.read())


class RevisedCategorySales(StatefulStreamJob):
    """Aggregate sales by category using the highest revision seen so far for each order line.

    Spark's state store holds the revisions of each order line, and a batch looks up only its own
    keys. New revisions are added and superseded ones retracted, so historical data is never
    rescanned or reaggregated. A product's category must not change while the job runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str, star: StarSchema):
        super().__init__(spark, output_dir)
        self.star = star
        self.categories = TotalsTable(
            spark, f"{output_dir}/category_sales", [CATEGORY_NAME]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines_df = stream_df.withColumns(revenue_and_profit())
        lines_df = lines_df.select(
            *LINE_REVISION_KEY, "product_key", *REVENUE_AND_PROFIT
        )
        return build_version_changelog(lines_df, ORDER_LINE_KEY, "revision_number")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Track non-null counts to distinguish a sum over no values (null) from a sum of 0.
        sign = F.col("sign")
        measures = {"n_lines": sign}
        for name in REVENUE_AND_PROFIT:
            measures[name] = F.when(sign > 0, F.col(name)).otherwise(-F.col(name))
            measures[f"n_{name}"] = F.when(F.isnotnull(name), sign).otherwise(0)
        deltas_df = self.star.attach(
            totals(batch_df, ["product_key"], measures), CATEGORY_NAME
        )
        self.categories.add(
            batch_id, lambda: deltas_df.select(CATEGORY_NAME, *measures)
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(
            self.categories.read()
            .where(F.col("n_lines") > 0)
            .select(
                CATEGORY_NAME,
                "n_lines",
                *(
                    F.when(F.col(f"n_{m}") > 0, F.col(m)).alias(m)
                    for m in REVENUE_AND_PROFIT
                ),
            )
        )


class QualityMonitor(StatefulStreamJob):
    """Count incomplete sales, unmatched product and customer keys, and duplicates per load date."""

    def __init__(self, spark: SparkSession, output_dir: str, star: StarSchema):
        super().__init__(spark, output_dir)
        self.dimensions = {
            "product_key": star[PRODUCTS],
            "customer_key": star[CUSTOMERS],
        }
        self.days = TotalsTable(spark, f"{output_dir}/daily_quality", ["load_day"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return all sales, plus an `is_first` marker row for each first occurrence."""
        sales_df = stream_df.withColumn("load_day", F.col("loaded_at").cast("date"))
        deduplicated_df = deduplicate_stream(
            sales_df.select(*LINE_REVISION_KEY, "load_day")
        )
        all_sales_df = sales_df.select(
            "load_day", *REQUIRED_COLUMNS, F.lit(False).alias("is_first")
        )
        return all_sales_df.unionByName(
            deduplicated_df.select("load_day", F.lit(True).alias("is_first")),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.add(batch_id, lambda: self._findings(batch_df))

    def result(self) -> DataFrame:
        return self.days.read()

    def _findings(self, batch_df: DataFrame) -> DataFrame:
        def count_unmatched(key: str) -> Column:
            return F.count_if(F.isnotnull(key) & quality.match_count(key).isNull())

        is_sale = ~F.col("is_first")
        return (
            quality.count_matches(batch_df.where(is_sale), self.dimensions)
            .unionByName(batch_df.where(~is_sale), allowMissingColumns=True)
            .groupBy("load_day")
            .agg(
                F.count_if(is_sale).alias("n_rows"),
                F.count_if(is_sale & quality.any_null(REQUIRED_COLUMNS)).alias(
                    "n_incomplete"
                ),
                count_unmatched("product_key").alias("n_unknown_product"),
                count_unmatched("customer_key").alias("n_unknown_customer"),
                (F.count_if(is_sale) - F.count_if("is_first")).alias("n_copies"),
            )
        )
