import itertools
import random
from collections import Counter

from salesmart.operators.baskets import find_frequent_pairs
from salesmart.operators.frames import create_small_df
from tests.compare import to_sorted_rows


def test_pair_counts_are_exact_with_oversized_basket(spark):
    rng = random.Random(1)
    baskets = [
        sorted(rng.sample(range(-20, 20), rng.randint(1, 6))) for _ in range(150)
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    pair_counts.update([pair for pair in pair_counts if min(pair) >= 0])

    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    oversized_basket = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    basket_items = create_small_df(spark, rows, "basket long, item long").union(
        oversized_basket
    )
    actual = find_frequent_pairs(basket_items).select("item", "other", "n_together")
    assert to_sorted_rows(actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )
