import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.builders import make_df
from tillroll.operators.item_sets import find_frequent_itemsets


def mine_item_sets(spark, baskets, min_baskets, min_support=Fraction(0), more_rows=()):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = make_df(spark, "basket bigint, item bigint", [*rows, *more_rows])
    itemset_rows = find_frequent_itemsets(
        basket_items_df, "basket", "item", min_baskets, min_support
    ).collect()
    support_counts = {tuple(row["items"]): row.baskets for row in itemset_rows}
    assert len(support_counts) == len(itemset_rows)
    return support_counts


def test_matches_brute_force_subset_counts(spark, either_size):
    rng = random.Random(3)
    items = [-4, 0, 2, 10, 11, 12, 13, 14, 2**40, 2**63 - 1]
    baskets = [
        rng.choices(items, range(1, 11), k=rng.randint(1, 12)) for _ in range(300)
    ]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 11)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = {subset: count for subset, count in subset_counts.items() if count >= 5}
    assert max(map(len, expected)) >= 6
    assert (
        mine_item_sets(
            spark, baskets, 5, more_rows=[(None, 2), (1, None), (None, None)] * 9
        )
        == expected
    )


def test_min_support_comparison_is_exact(spark):
    baskets = [[1, 2]] * 7 + [[3]] * 93
    assert (1, 2) in mine_item_sets(spark, baskets, 1, Fraction(7, 100))
    assert mine_item_sets(spark, [*baskets, [3]], 1, Fraction(7, 100)) == {(3,): 94}


def test_basket_containing_all_frequent_items_contributes_to_support(spark):
    pairs = [[item, item + 1] for item in range(0, 1500, 2)]
    support_counts = mine_item_sets(spark, [*pairs * 4, list(range(20_000))], 5)
    assert support_counts == {(item,): 5 for item in range(1500)} | {
        tuple(pair): 5 for pair in pairs
    }


def test_counts_identical_baskets_but_deduplicates_items_within_basket(spark):
    assert mine_item_sets(spark, [[1, 2]] * 500 + [[1, *[3] * 9]], 5) == {
        (1,): 501,
        (2,): 500,
        (1, 2): 500,
    }
