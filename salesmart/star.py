"""The sales star schema and joins on its declared foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import profit
from salesmart.operators.aggregates import count_rows, max_row_per_key, totals
from salesmart.operators.frames import repartition_to_cores
from salesmart.operators.joins import HotKeys, balanced_lookup, is_broadcastable, lookup
from salesmart.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    ORDER_LINE_KEY,
    PRODUCT_NAME,
    SALES,
    SALES_KEYS,
    SALES_FOREIGN_KEYS,
    ForeignKey,
    TableSpec,
)

REVENUE_AND_PROFIT = ("total_sales", "profit_margin")

_FLAGS_PER_WORD = 63


def revenue_and_profit() -> dict[str, Column]:
    """Return per-sale revenue and profit expressions. `profit_margin` is an amount, not a ratio."""
    return {"total_sales": F.col("sales_amount"), "profit_margin": profit()}


def revenue_sort_order(name_column: str = PRODUCT_NAME) -> list[Column]:
    """Return sort expressions for descending revenue, breaking ties by name."""
    return [F.desc_nulls_last("total_sales"), F.asc_nulls_first(name_column)]


class StarSchema:
    """A sales fact table and its dimensions.

    `load_table` is called once per table, on first access. Its files are listed at that point, so
    all queries on one `StarSchema` see the same snapshot of the table. Hot keys in the sales table
    are also detected once, when a join first needs them.
    """

    def __init__(self, load_table: Callable[[TableSpec], DataFrame]):
        self._load = cache(load_table)
        self._hot_keys = cache(lambda: HotKeys(self.sales))

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return self._load(table)

    @property
    def sales(self) -> DataFrame:
        return self[SALES]

    def with_sales(self, sales: DataFrame) -> StarSchema:
        """Return a copy with the same dimensions and a new fact table, such as a micro-batch."""
        return StarSchema(lambda table: sales if table == SALES else self[table])

    def where(self, condition: Column) -> StarSchema:
        """Return a copy with the sales filtered by `condition`."""
        filtered = self.with_sales(self.sales.where(condition))
        # Filtering cannot increase a key's row count, so the hot key statistics can be reused.
        filtered._hot_keys = self._hot_keys
        return filtered

    def having(self, *columns: str) -> StarSchema:
        """Return a copy without the sales that have a null in any of `columns`."""
        star = self
        for column in columns:
            star = star.where(F.isnotnull(column))
        return star

    def current(self, *columns: str) -> StarSchema:
        """Return a copy with the sales deduplicated to the latest revision of each order line.

        Pass the required `columns` to prune the others before the shuffle.
        """
        selected_columns = (
            [*ORDER_LINE_KEY, "revision_number", *columns]
            if columns
            else self.sales.columns
        )
        sales = self.sales.select(*selected_columns)
        deduplicated = self.with_sales(
            max_row_per_key(sales, ORDER_LINE_KEY, ["revision_number"])
        )
        deduplicated._hot_keys = self._hot_keys
        return deduplicated

    def dimension(self, fk: ForeignKey) -> DataFrame:
        """Return the table referenced by `fk`, with its key renamed to the foreign key column."""
        return self[fk.right].withColumnRenamed(fk.right_key, fk.left_key)

    def sales_dimensions(self) -> dict[str, DataFrame]:
        """Return the four dimensions referenced by the sales table, keyed by foreign key column."""
        return {fk.left_key: self.dimension(fk) for fk in SALES_FOREIGN_KEYS}

    def sales_with(
        self, *columns: str, how: str = "left", crowded: bool = True
    ) -> DataFrame:
        """Enrich the sales with dimension `columns`, joining only the tables needed to reach them.

        With `how="inner"`, sales with a null or unmatched join key are dropped. Pass the result of
        `is_crowded` as `crowded` so the joins can skip their own dimension skew detection.
        """
        df = self.sales
        for fk, dimension in self._route(df, columns):
            df = self._join(df, dimension, fk.left_key, how, crowded)
        return df

    def is_crowded(self, *columns: str) -> bool:
        """Return whether any non-broadcastable dimension on the path to `columns` is skewed."""
        return any(
            HotKeys(dimension).salts(fk.left_key)
            for fk, dimension in self._route(self.sales, columns)
            if not is_broadcastable(dimension)
        )

    def totals(self, *keys: str) -> DataFrame:
        """Sum revenue and profit, grouped by the given sales or dimension columns."""
        return totals(self.sales_with(*keys), keys, revenue_and_profit())

    def attach(self, df: DataFrame, *columns: str, how: str = "left") -> DataFrame:
        """Like `sales_with`, for rows already aggregated by key, which need no skew handling."""
        for fk, dimension in self._route(df, columns):
            df = lookup(df, dimension, fk.left_key, how)
        return df

    def attach_customers(
        self,
        df: DataFrame,
        *columns: str,
        measures: Sequence[str] = ("total_sales",),
        single_sales: bool = False,
    ) -> DataFrame:
        """Join customer columns to per-customer totals, counting each total once per customer row.

        Customer keys are not unique. Rows with the same key and `columns` are deduplicated, and
        `measures` are multiplied by their count to avoid join fan-out. Set `single_sales` if `df`
        holds unaggregated sales from this schema, so that hot customer keys are spread over tasks.
        """
        customers = count_rows(
            self[CUSTOMERS], ["customer_key", *columns], "n_customer_rows"
        )
        multiplier = F.coalesce("n_customer_rows", F.lit(1))
        join_fn = self._join if single_sales else lookup
        return (
            join_fn(df, customers, "customer_key")
            .withColumns({measure: F.col(measure) * multiplier for measure in measures})
            .drop("n_customer_rows")
        )

    def wide(self) -> DataFrame:
        """Denormalize the sales with all product, customer, date and territory columns.

        Left joins preserve every sale, and duplicate dimension keys produce one row per match.
        """
        df = repartition_to_cores(self.sales)
        dimensions = self.sales_dimensions()
        # Only the first two joins may shuffle. This order avoids shuffling sales with long strings.
        for key in (
            "customer_key",
            "product_key",
            "order_date_key",
            "sales_territory_key",
        ):
            df = self._join(df, dimensions[key], key)
        dimension_columns = [
            name
            for key, table in dimensions.items()
            for name in table.columns
            if name != key
        ]
        return df.select(*self.sales.columns, *dimension_columns)

    def wide_presence(self) -> DataFrame:
        """Return `wide` with non-null values replaced by true. Joins carry one bit per column."""
        join_keys = {fk.right: [fk.right_key] for fk in SALES_FOREIGN_KEYS}
        output_columns = {
            table: self[table].drop(*key).columns for table, key in join_keys.items()
        }
        output_columns = {SALES: self.sales.columns, **output_columns}
        join_keys[SALES] = ["sales_order_number", *SALES_KEYS]
        packed_tables, flags = {}, []
        for table, names in output_columns.items():
            bitmasks = {}
            for position, name in enumerate(names):
                mask_index, bit = divmod(position, _FLAGS_PER_WORD)
                mask_name = f"{table.name}_filled_{mask_index}"
                bitmasks[mask_name] = bitmasks.get(mask_name, 0) + F.shiftleft(
                    F.isnotnull(name).cast("long"), bit
                )
                flags.append(
                    F.when(F.getbit(mask_name, F.lit(bit)) == 1, True).alias(name)
                )
            packed_tables[table] = (
                self[table].withColumns(bitmasks).select(*join_keys[table], *bitmasks)
            )
        return StarSchema(packed_tables.get).wide().select(*flags)

    def _join(
        self,
        df: DataFrame,
        dimension: DataFrame,
        join_key: str,
        how: str = "left",
        keys_repeat: bool = True,
    ) -> DataFrame:
        probe = self._hot_keys() if join_key in self.sales.columns else df
        salt_columns = [name for name in df.columns if name == "sales_order_number"]
        return balanced_lookup(
            df, dimension, join_key, how, probe, keys_repeat, spread_by=salt_columns
        )

    def _route(
        self, df: DataFrame, columns: Sequence[str]
    ) -> list[tuple[ForeignKey, DataFrame]]:
        """Return the join path from `df` to `columns` as (foreign key, pruned dimension) pairs."""
        missing = set(columns) - set(df.columns)
        join_path = []
        for fk in reversed(FOREIGN_KEYS):
            dimension_columns = [
                c for c in fk.right.columns if c in missing and c != fk.right_key
            ]
            if dimension_columns:
                join_path.insert(
                    0, (fk, self.dimension(fk).select(fk.left_key, *dimension_columns))
                )
                missing = (missing | {fk.left_key}) - {*dimension_columns, *df.columns}
        if missing:
            raise ValueError(f"no link leads from {df.columns} to {sorted(missing)}")
        return join_path
