"""Tokenization and word frequencies for review comments.

Comments are tokenized by removing ASCII punctuation, lowercasing, splitting on whitespace and
dropping stop words. ``stop_words`` is a DataFrame with a ``word`` column, and defaults to a
built-in Portuguese list. Every occurrence is counted, including repeats within a comment and in
duplicate rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.text import tokenize_comment, remove_stopwords
from stallwise.operators.cleaning import NO_COMMENT
from stallwise.operators.facts import join_category
from stallwise.operators.ranking import rank_all, top_rows_per_group
from stallwise.operators.reports import TOP_N
from stallwise.schemas import REVIEW_MESSAGE
from stallwise.session import checkpoint_dataframe
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.stop_words import load_default_stop_words

POSITIVE_SCORES = (5, 4)
NEGATIVE_SCORES = (1,)
REPORTED_SCORES = (*POSITIVE_SCORES, *NEGATIVE_SCORES)

# Stop word lists up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_STOP_WORDS = 5_000

# Pre-merge sketches in this many groups, so no single task merges a sketch from every scan task.
_SKETCH_MERGE_GROUPS = 64


def filter_commented_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews whose message is neither null nor the placeholder added by cleaning."""
    return reviews.filter(F.col(REVIEW_MESSAGE) != NO_COMMENT)


def filter_reviews_by_score(
    reviews: DataFrame, scores: Sequence[float] = REPORTED_SCORES
) -> DataFrame:
    """Keep the reviews whose score is in ``scores``. Expects typed input."""
    return reviews.filter(F.col("review_score").isin(list(scores)))


def tokenize_reviews(
    reviews: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return the reviews that have a comment, with its words in order as a ``tokens`` array."""
    tokenized_df = filter_commented_reviews(reviews).withColumn(
        "tokens", tokenize_comment(F.col(REVIEW_MESSAGE))
    )
    stop_words = stop_words or load_default_stop_words(reviews.sparkSession)
    return remove_stop_words(tokenized_df, "tokens", stop_words)


def remove_stop_words(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from an array column. Shuffles only if the list exceeds ``max_inline``."""
    stop_word_rows = stop_words.select("word").dropna().limit(max_inline + 1).collect()
    if len(stop_word_rows) <= max_inline:
        return df.withColumn(
            column,
            remove_stopwords(F.col(column), [row.word for row in stop_word_rows]),
        )

    indexed_df = checkpoint_dataframe(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    filtered_df = (
        indexed_df.select("_row", F.posexplode(column).alias("place", "word"))
        .join(stop_words, "word", "left_anti")
        .groupBy("_row")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "_kept"
            )
        )
    )
    words = F.when(F.isnotnull(column), F.coalesce("_kept", F.array()))
    return (
        indexed_df.join(filtered_df, "_row", "left")
        .withColumn(column, words)
        .drop("_row", "_kept")
    )


def explode_words(
    reviews: DataFrame, stop_words: DataFrame | None, *columns: Column | str
) -> DataFrame:
    """Return one row per ``word`` occurrence, with the given ``columns``. Supports streaming."""
    words = F.explode(tokenize_comment(F.col(REVIEW_MESSAGE))).alias("word")
    stop_words = stop_words or load_default_stop_words(reviews.sparkSession)
    return (
        filter_commented_reviews(reviews)
        .select(*columns, words)
        .join(stop_words, "word", "left_anti")
    )


def build_vocabulary(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return every distinct ``word`` with its ``word_count``, ``review_count`` and ``is_stop_word``."""
    word = F.col("word")
    words = F.sort_array(tokenize_comment(F.col(REVIEW_MESSAGE)))
    # Tokens are sorted, so a word's first occurrence in a review differs from the previous token.
    previous_words = F.array_prepend("words", "").alias("before")
    stop_word_flags = stop_words.select(
        "word", F.lit(True).alias("is_stop_word")
    ).distinct()
    return (
        filter_commented_reviews(reviews)
        .select(words.alias("words"))
        .select(F.inline(F.arrays_zip("words", previous_words)).alias("word", "before"))
        .filter(word.isNotNull())
        .groupBy(word)
        .agg(
            F.count("*").alias("word_count"),
            F.count_if(word != F.col("before")).alias("review_count"),
        )
        .join(stop_word_flags, "word", "left")
        .na.fill({"is_stop_word": False})
    )


def count_words(
    reviews: DataFrame,
    stop_words: DataFrame | None = None,
    scores: Sequence[int] = REPORTED_SCORES,
) -> DataFrame:
    """Compute ``word_count`` per integer ``review_score`` and ``word``. Supports streaming."""
    words = _explode_words_with_score(reviews, stop_words, scores)
    return words.groupBy("review_score", "word").agg(F.count("*").alias("word_count"))


def word_counts_by_score(
    reviews: DataFrame,
    stop_words: DataFrame | None = None,
    scores: Sequence[int] = REPORTED_SCORES,
) -> DataFrame:
    """Return all rows of :func:`count_words`, with each word's ``rank_no`` within its score."""
    counts = count_words(reviews, stop_words, scores)
    return rank_all(counts, "word_count", "word", ["review_score"])


def approx_frequent_words(
    reviews: DataFrame,
    stop_words: DataFrame | None = None,
    scores: Sequence[int] = REPORTED_SCORES,
    support: float = 0.005,
) -> DataFrame:
    """Find words that make up at least ``support`` of a score's ``token_total``, in fixed memory.

    Only frequent-items sketches are shuffled, never the vocabulary. The count error is at most 10%
    of the threshold, so no word above the threshold is missed and none below 80% of it is reported.
    """
    max_error = support / 10
    # The sketch's error bound is 3.5 times the total count divided by the number of items tracked.
    max_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (support - 2 * max_error))
    sketches = (
        _explode_words_with_score(reviews, stop_words, scores)
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("review_score", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            F.count("*").alias("tokens"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        sketches.groupBy("review_score")
        .agg(F.expr(top_k_expr).alias("frequent"), F.sum("tokens").alias("token_total"))
        .select(
            "review_score",
            F.inline("frequent").alias("word", "word_count"),
            "token_total",
        )
        .filter(F.col("word_count") >= F.col("token_total") * (support - max_error))
    )


def word_polarity(reviews: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """Return each word's counts in positive and negative reviews, and its ``lift``.

    Lift is the word's relative frequency in positive reviews divided by that in negative reviews,
    with add-one smoothing to avoid zero counts.
    """
    is_positive = F.col("review_score").isin(list(POSITIVE_SCORES))
    counts = checkpoint_dataframe(
        _explode_words_with_score(reviews, stop_words, REPORTED_SCORES)
        .groupBy("word")
        .agg(
            F.count_if(is_positive).alias("good_count"),
            F.count_if(~is_positive).alias("bad_count"),
        )
    )
    positive = F.col("good_count") + 1
    negative = F.col("bad_count") + 1
    totals = counts.agg(
        F.struct(F.sum(positive).alias("good"), F.sum(negative).alias("bad"))
    ).scalar()
    return counts.withColumn(
        "lift", (positive / totals["good"]) / (negative / totals["bad"])
    )


def category_complaint_words(market: Marketplace, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` most frequent words in one-star comments per category.

    A review counts once for each distinct category in its order, regardless of the item count.
    """
    complaints = filter_commented_reviews(
        filter_reviews_by_score(market.reviews, NEGATIVE_SCORES)
    )
    items = market.items.join(complaints, "order_id", "left_semi")
    order_categories = (
        join_category(items, market).select("order_id", "category").distinct()
    )
    counts = (
        explode_words(
            complaints.join(order_categories, "order_id"), market.stop_words, "category"
        )
        .groupBy("category", "word")
        .agg(F.count("*").alias("word_count"))
    )
    return top_rows_per_group(counts, "category", "word_count", "word", n)


def _explode_words_with_score(
    reviews: DataFrame, stop_words: DataFrame | None, scores: Sequence[int]
) -> DataFrame:
    filtered_df = filter_reviews_by_score(reviews, scores)
    int_score_df = filtered_df.withColumn(
        "review_score", F.col("review_score").cast("int")
    )
    return explode_words(int_score_df, stop_words, "review_score")
