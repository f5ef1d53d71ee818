"""Tests for association rule mining against brute-force counts of every itemset."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from stallwise.operators.baskets import mine_association_rules
from stallwise.operators.relational import create_small_table
from tests.comparing import assert_rows

ORDER_LINE_SCHEMA = "order_id int, name string"


@pytest.mark.parametrize(
    ("share", "needed"), [(Fraction(1, 1000), 5), (Fraction(7, 100), 21)]
)
def test_rules_match_brute_force_for_all_itemset_sizes(
    spark, as_if_large, share, needed
):
    rng = random.Random(3)
    items = ["a", "B", "é", "～", "😐", "", "a ", "z"]
    baskets = [
        rng.choices(items, range(8, 0, -1), k=rng.randint(1, 6)) for _ in range(295)
    ]
    baskets += [items] * 5
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = []
    for itemset, count in counts.items():
        for consequent in itemset if count >= needed and len(itemset) > 1 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = count / counts[antecedent]
            lift = confidence * 300 / counts[consequent,]
            expected.append(
                (list(antecedent), consequent, count, count / 300, confidence, lift)
            )

    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    lines = create_small_table(
        spark, [*rows, (0, None), (999, None), (None, "a")], ORDER_LINE_SCHEMA
    )
    assert_rows(mine_association_rules(lines, "name", min_share=share), expected)


def test_large_basket_subsets_are_not_enumerated(spark):
    rows = [
        (order_id, str(item))
        for order_id in range(5)
        for item in range(200 if order_id else 2)
    ]
    rules = mine_association_rules(
        create_small_table(spark, rows, ORDER_LINE_SCHEMA), "name"
    )
    assert_rows(rules, [(["0"], "1", 5, 1.0, 1.0, 1.0), (["1"], "0", 5, 1.0, 1.0, 1.0)])
