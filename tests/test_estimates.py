"""Tests that sketch-based jobs stay within their error bounds of the exact results."""

import random
from collections import Counter, defaultdict

import numpy as np

from stallwise.operators import words
from stallwise.plans import cleaning, insights, reviews
from stallwise.plans.sql import render_query, load_query
from stallwise.schemas import REVIEW_MESSAGE, PRODUCT_MEASURES
from tests.comparing import rows_of, run_sql
from tests.made_up import make_marketplace


def assert_near_quantile(estimate, values, probability, rank_error):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def assert_frequent_words(estimates: list[tuple], exact_counts: dict[int, Counter]):
    assert estimates
    for score, word, estimate, total in estimates:
        assert total == exact_counts[score].total()
        assert exact_counts[score][word] >= 0.004 * total
        assert abs(estimate - exact_counts[score][word]) <= 0.001 * total
    frequent_words = {
        (score, word)
        for score, word_counts in exact_counts.items()
        for word, count in word_counts.most_common(200)
        if count >= 0.005 * word_counts.total()
    }
    assert frequent_words <= {row[:2] for row in estimates}


def test_product_medians(spark, data_dir):
    products = run_sql(render_query("FROM typed_products"), data_dir)
    estimates = rows_of(cleaning.approx_product_medians(spark, data_dir))
    assert [name for name, _, _ in estimates] == list(PRODUCT_MEASURES)
    for name, count, median in estimates:
        values = products[name].drop_null().to_pylist()
        assert count == len(values)
        if values:
            assert_near_quantile(median, values, 0.5, 0.001)
        else:
            assert median is None


def test_delivery_quantiles(spark, data_dir):
    query = """
        SELECT category,
               date_diff('second', order_purchase_timestamp, order_delivered_customer_date)
        FROM fact
    """
    durations = defaultdict(list)
    for category, seconds in rows_of(run_sql(render_query(query), data_dir)):
        if category is not None and seconds is not None:
            durations[category].append(seconds)
    estimates = rows_of(insights.approx_delivery_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(durations)
    for category, count, *quantiles in estimates:
        assert count == len(durations[category])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert_near_quantile(estimate, durations[category], probability, 0.005)


def test_distinct_buyers(spark, data_dir):
    exact = sorted(rows_of(run_sql(load_query("distinct_buyers"), data_dir)))
    estimated = sorted(rows_of(insights.approx_distinct_buyers(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_frequent_words(spark, data_dir):
    counts = defaultdict(Counter)
    for score, word, count, _ in rows_of(
        run_sql(load_query("word_counts_by_score"), data_dir)
    ):
        counts[score][word] = count
    assert_frequent_words(
        rows_of(reviews.approx_frequent_words(spark, data_dir)), counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    tokens = [f"rare{i}" for i in range(150_000)]
    tokens += [f"usual{count}" for count in range(500, 1500, 25) for _ in range(count)]
    random.Random(1).shuffle(tokens)
    comments = [
        " ".join(tokens[start : start + 50]) for start in range(0, len(tokens), 50)
    ]
    market = make_marketplace(
        spark,
        order_reviews=[
            {"review_score": "5", REVIEW_MESSAGE: text} for text in comments
        ],
    )
    result = words.approx_frequent_words(
        market.reviews.repartition(6), market.stop_words
    )
    assert_frequent_words(rows_of(result), {5: Counter(tokens)})
