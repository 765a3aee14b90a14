"""Tests for each streaming job using synthetic micro-batches and simulated mid-stream crashes."""

import os
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.operators.joins import HotKeys
from salesmart.operators.quarantine import accepted, quarantined
from salesmart.plans.classification import train_and_save_naive_bayes
from salesmart.schema import CATEGORY_NAME, LINE_REVISION_KEY, PRODUCTS, SALES
from salesmart.sources.csv_files import stream_csv_text
from salesmart.sources.warehouse import load_star_schema
from salesmart.streaming.ingestion import CsvIngest, SalesEnrichment, SalesScoring
from salesmart.streaming.job import STATE_SETTINGS, stream_sales
from salesmart.streaming.totals import (
    QualityMonitor,
    RevisedCategorySales,
    TerritoryDailySales,
    TopProducts,
)
from tests.compare import to_sorted_rows
from tests.made_up import sale, write_rows, write_test_warehouse

DAY = date(2020, 1, 1)


@pytest.fixture
def star(spark, tiny_shop):
    return load_star_schema(spark, tiny_shop)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stream_of(spark, tmp_path):
    def create_stream(*batches):
        for batch_number, sales in enumerate(batches, start=1):
            path = tmp_path / "landing" / f"{batch_number}.parquet"
            write_rows(path, SALES, sales)
            os.utime(path, (batch_number, batch_number))
        return stream_sales(spark, str(tmp_path / "landing"), maxFilesPerTrigger="1")

    return create_stream


def crash_in_second_batch(
    job, stream, target=None, method_name: str = "process"
) -> None:
    """Fail after `method_name` completes for the second batch, before Spark commits the batch."""
    target = target or job
    original_method = getattr(target, method_name)
    results = []

    def crash_after_second_call(*args):
        results.append(original_method(*args))
        if len(results) == 2:
            raise RuntimeError("power cut")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, crash_after_second_call)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(stream)


def test_csv_files_are_loaded_exactly_once(spark, tmp_path, output):
    # Synthetic files, two of which contain a malformed line.
    contents = [
        "SalesAmount,ProductKey\n1.5,1\n$5,1\n\n1.5,1\n",
        "ProductKey,SalesAmount\n2,7\n2\n",
        "SalesAmount\n",
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_number, text in enumerate(contents, start=1):
        path = landing_dir / f"{file_number}.csv"
        path.write_text(text)
        os.utime(path, (file_number, file_number))
    stream = stream_csv_text(
        spark, str(landing_dir), SALES.dataset, maxFilesPerTrigger="1"
    )

    job = CsvIngest(spark, output)
    crash_in_second_batch(job, stream, job.lines, "append")
    file_stats = to_sorted_rows(job.catch_up(stream))
    assert [
        (os.path.basename(file_id), *counts) for file_id, *counts in file_stats
    ] == [
        ("1.csv", 2, 1, 3),
        ("2.csv", 1, 1, 7),
        ("3.csv", 0, 0, None),
    ]
    lines_df = job.lines.read()
    assert to_sorted_rows(accepted(lines_df).select("product_key")) == [
        (1,),
        (1,),
        (2,),
    ]
    assert to_sorted_rows(quarantined(lines_df).select("line_number", "line_text")) == [
        (3, "$5,1"),
        (3, "2"),
    ]


def test_enrichment_deduplicates_across_batches_and_restarts(
    spark, star, stream_of, output
):
    unmatched = sale(2, product_key=99, order_date_key=None, sales_territory_key=None)
    revised = sale(1, revision=2, product_key=3, loaded_at=datetime(2001, 1, 1))
    stream = stream_of(
        [sale(1), sale(1)], [sale(1), unmatched], [unmatched, revised], [revised]
    )
    job = SalesEnrichment(spark, output, star)
    crash_in_second_batch(job, stream)
    assert to_sorted_rows(job.catch_up(stream)) == [
        (1, 1, 1, 100, 100, "Alpha Black", "Cycles", "West", DAY),
        (1, 1, 2, 100, 100, "Beta Cap", "Apparel", "West", DAY),
        (2, 1, 1, 100, 100, None, None, None, None),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_no_data_loss_on_crash_between_state_commit_and_sink_write(
    spark, star, stream_of, output
):
    stream = stream_of([sale(1)], [sale(1), sale(2)], [sale(2), sale(3)])
    job = SalesEnrichment(spark, output, star)
    crash_in_second_batch(job, stream, star, "with_sales")
    assert to_sorted_rows(job.result().select("sales_order_number")) == [(1,)]
    assert to_sorted_rows(job.catch_up(stream).select("sales_order_number")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_stream_measures_key_skew_once_per_dimension(
    spark, star, stream_of, output, no_broadcast, monkeypatch
):
    original_measure = HotKeys._measure
    n_scans = Counter()

    def spy_measure(hot_keys, key):
        if "sales_amount" not in hot_keys.rows.columns:
            n_scans[key] += 1
        return original_measure(hot_keys, key)

    monkeypatch.setattr(HotKeys, "_measure", spy_measure)
    stream = stream_of([sale(1)], [sale(1), sale(2, product_key=None)])
    assert to_sorted_rows(SalesEnrichment(spark, output, star).catch_up(stream)) == [
        (1, 1, 1, 100, 100, "Alpha Black", "Cycles", "West", DAY),
        (2, 1, 1, 100, 100, None, None, "West", DAY),
    ]
    assert list(n_scans.values()) == [1] * 5


@pytest.mark.parametrize("n_rows", [2, 2000])
def test_duplicate_product_key_fans_out_incoming_sales(
    spark, stream_of, output, tmp_path, settings, n_rows
):
    # Only the product dimension exceeds the broadcast threshold.
    settings("spark.sql.autoBroadcastJoinThreshold", "4k")
    keys = [None, *[1] * n_rows, *range(2, 3000)]
    products = {PRODUCTS: [(key, 10, f"P{n}") for n, key in enumerate(keys)]}
    star = load_star_schema(
        spark, write_test_warehouse(tmp_path / "in", dimensions=products)
    )
    stream = stream_of([], [sale(1), sale(1), sale(2, product_key=None)])
    enriched_df = SalesEnrichment(spark, output, star).catch_up(stream)
    row_counts = Counter(
        to_sorted_rows(enriched_df.select("sales_order_number", CATEGORY_NAME))
    )
    assert row_counts == {(1, "Cycles"): n_rows, (2, None): 1}
    assert star.is_crowded(CATEGORY_NAME) == (n_rows > 2)


def test_sales_return_promotes_lower_ranked_product_into_top_k(
    spark, star, stream_of, output
):
    stream = stream_of(
        [sale(1), sale(2, product_key=2, sales_amount=90)],
        [
            sale(3),
            sale(4, product_key=None, sales_territory_key=None, sales_amount=None),
        ],
        [sale(5, sales_amount=-150, total_product_cost=-90)],
    )
    job = TopProducts(spark, output, star, k=1)
    crash_in_second_batch(job, stream)
    unmatched_row = (None, 1, None, None, None)
    assert to_sorted_rows(job.result()) == [
        unmatched_row,
        ("West", 1, "Alpha Black", 200, 80),
    ]
    assert to_sorted_rows(job.catch_up(stream)) == [
        unmatched_row,
        ("West", 1, "Alpha Silver", 90, 30),
    ]


def test_small_updates_do_not_rescan_ranking_history(
    spark, stream_of, output, tmp_path
):
    products = {PRODUCTS: [(key, None, f"P{key:02d}") for key in range(20)]}
    star = load_star_schema(
        spark, write_test_warehouse(tmp_path / "in", dimensions=products)
    )
    rng = random.Random(1)
    revenue_deltas = [{key: 100 * key for key in range(20)}]
    revenue_deltas += [{rng.randrange(20): rng.randint(-9, 9)} for _ in range(7)]
    revenue_deltas += [{19: -5000, 18: -5000}, {0: 9000}]
    batches = [
        [sale(1, product_key=k, sales_amount=v) for k, v in delta.items()]
        for delta in revenue_deltas
    ]

    job = TopProducts(spark, output, star, k=2, reserve=1)
    original_process = job.process
    original_read = job.batch_totals.read
    rankings = []
    rescan_batch_ids = []

    def spy_read():
        rescan_batch_ids.append(len(rankings))
        return original_read()

    def spy_process(batch_df, batch_id):
        original_process(batch_df, batch_id)
        rankings.append([row[2:4] for row in to_sorted_rows(job.result())])

    job.process, job.batch_totals.read = spy_process, spy_read
    job.catch_up(stream_of(*batches))
    revenue = Counter()
    for delta, top_products in zip(revenue_deltas, rankings, strict=True):
        revenue.update(delta)
        assert top_products == [
            (f"P{key:02d}", total) for key, total in revenue.most_common(2)
        ]
    assert rescan_batch_ids == [0, 8, 9]


def test_late_arriving_sales_update_order_date_totals(spark, star, stream_of, output):
    stream = stream_of(
        [
            sale(1),
            sale(2, order_date=datetime(2021, 5, 5, 23, 30), sales_territory_key=2),
        ],
        [
            sale(3, loaded_at=datetime(2020, 1, 2, 12)),
            sale(4, order_date=None, sales_amount=None),
        ],
        [sale(5, loaded_at=datetime(2020, 1, 2, 12, 0, 0, 1))],
    )
    job = TerritoryDailySales(spark, output, star)
    crash_in_second_batch(job, stream)
    assert to_sorted_rows(job.catch_up(stream)) == [
        (None, "West", 1, 0, None),
        (DAY, "West", 3, 1, 300),
        (date(2021, 5, 5), "NA", 1, 0, 100),
    ]


def test_higher_revision_retracts_previous_revision(spark, star, stream_of, output):
    large_key = 50_000_000
    stream = stream_of(
        [sale(1), sale(large_key, revision=3, product_key=3), sale(3, product_key=99)],
        [
            sale(1, revision=2, sales_amount=70),
            sale(large_key, revision=2),
            sale(3, product_key=99),
        ],
        [
            sale(1, revision=3, sales_amount=None),
            sale(3, revision=2, product_key=3),
            sale(1),
        ],
    )
    job = RevisedCategorySales(spark, output, star)
    crash_in_second_batch(job, stream, star, "attach")
    assert to_sorted_rows(job.result()) == [
        (name, 1, 100, 40) for name in (None, "Apparel", "Cycles")
    ]
    assert to_sorted_rows(job.catch_up(stream)) == [
        ("Apparel", 2, 200, 80),
        ("Cycles", 1, None, None),
    ]


def test_revision_batch_updates_state_only_for_affected_keys(
    spark, star, stream_of, output, settings
):
    settings("spark.sql.shuffle.partitions", "2")
    revisions = [[sale(7 * n % 3, revision=n, sales_amount=n)] for n in range(2, 11)]
    job = RevisedCategorySales(spark, output, star)
    query = job.start(stream_of(map(sale, range(500)), *revisions), availableNow=True)
    query.awaitTermination()
    state_update_counts = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    assert state_update_counts == [500] + [1] * 9
    assert to_sorted_rows(job.result())[0][:3] == (
        "Cycles",
        500,
        497 * 100 + 8 + 9 + 10,
    )


def test_quality_monitor_counts_duplicates_across_batches(
    spark, star, stream_of, output
):
    invalid_sale = sale(2, product_key=99, customer_key=99, sales_amount=None)
    next_day_sale = sale(3, product_key=None, loaded_at=datetime(2020, 1, 2))
    stream = stream_of(
        [sale(1), sale(1)], [sale(1), invalid_sale], [invalid_sale, next_day_sale]
    )
    job = QualityMonitor(spark, output, star)
    crash_in_second_batch(job, stream)
    assert to_sorted_rows(job.catch_up(stream)) == [
        (DAY, 5, 2, 2, 2, 3),
        (date(2020, 1, 2), 1, 1, 0, 0, 0),
    ]


def test_incoming_sales_are_scored_exactly_once(
    spark, star, stream_of, output, tmp_path
):
    apparel_fields = {"product_key": 3, "order_quantity": 50, "sales_amount": 5}
    train_sales = [sale(n) for n in range(30)] + [
        sale(n, **apparel_fields) for n in range(30, 60)
    ]
    model = train_and_save_naive_bayes(
        load_star_schema(spark, write_test_warehouse(tmp_path / "in", train_sales)),
        f"{output}/m",
    )
    stream = stream_of(
        [sale(1), sale(2, freight=-1)],
        [sale(3, product_key=3), sale(4, product_key=None)],
        [sale(5, **apparel_fields, loaded_at=datetime(2020, 2, 1))],
    )
    job = SalesScoring(spark, output, star, model)
    crash_in_second_batch(job, stream, job.predictions, "append")
    assert to_sorted_rows(job.catch_up(stream)) == [
        ("2020-01", None, 1, 1, 0),
        ("2020-01", "Cycles", 3, 2, 1),
        ("2020-02", "Apparel", 1, 1, 1),
    ]
    scored_df = job.predictions.read().select(*LINE_REVISION_KEY)
    assert to_sorted_rows(scored_df) == [(n, 1, 1) for n in range(1, 6)]
