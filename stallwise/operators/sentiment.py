"""Predict a review's satisfaction class from its comment text.

The model is naive Bayes on word presence. It is stored as a DataFrame with one row per word, so
training is an aggregation, prediction is a join, and the vocabulary size is not limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import label_at
from stallwise.functions.scores import REVIEW_CLASSES, classify_review
from stallwise.session import checkpoint_dataframe

HOLDOUT_START = "2019-03-01 00:00:00"

# Real tokens are never empty. This one is added to every comment, so its row holds the class priors.
_BIAS_TOKEN = ""
# Log probabilities are stored as fixed-point integers, so their sums don't depend on row order.
_WEIGHT_SCALE = 1e9
_CLASS_INDICES = range(len(REVIEW_CLASSES))


def label_reviews(reviews: DataFrame, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Add the ``review_class`` label (null if there is no score) and the ``is_held_out`` flag.

    The most recent reviews form the holdout set, since the model must generalize to future reviews.
    """
    score = F.col("review_score")
    is_held_out = F.col("review_creation_date") >= F.lit(holdout_start).cast(
        "timestamp_ntz"
    )
    return reviews.withColumns(
        {
            "review_class": F.when(score.isNotNull(), classify_review(score)),
            "is_held_out": F.coalesce(is_held_out, F.lit(False)),
        }
    )


def fit_sentiment(labelled_df: DataFrame) -> DataFrame:
    """Train the model on the ``tokens`` of reviews that have a label and are not held out.

    Returns every ``word`` with its ``weights`` for the three classes. Rare words are not pruned.
    """
    smoothed_counts = F.array(
        *(F.count_if(F.col("review_class") == name) + 1 for name in REVIEW_CLASSES)
    )
    counts = checkpoint_dataframe(
        labelled_df.filter(F.isnotnull("review_class") & ~F.col("is_held_out"))
        .select("review_class", _explode_tokens())
        .groupBy("word")
        .agg(smoothed_counts.alias("counts"))
    )
    is_prior = F.col("word") == _BIAS_TOKEN
    class_counts = F.col("counts")
    totals = (
        counts.filter(~is_prior)
        .agg(*(F.sum(class_counts[i]) for i in _CLASS_INDICES))
        .first()
    )
    likelihoods = (
        class_counts[i] / F.when(is_prior, 1).otherwise(totals[i])
        for i in _CLASS_INDICES
    )
    weights = F.array(
        *(F.floor(F.log(likelihood) * _WEIGHT_SCALE) for likelihood in likelihoods)
    )
    return counts.select("word", weights.alias("weights"))


def predict_sentiment(model: DataFrame, tokenized_df: DataFrame) -> DataFrame:
    """Add a ``predicted_class`` from each row's ``tokens``. Ties go to the more positive class."""
    indexed_df = checkpoint_dataframe(
        tokenized_df.withColumn("_row", F.monotonically_increasing_id())
    )
    class_scores = F.array(*(F.sum(F.col("weights")[i]) for i in _CLASS_INDICES))
    predictions = (
        indexed_df.select("_row", _explode_tokens())
        .join(model, "word")
        .groupBy("_row")
        .agg(
            (F.array_position(class_scores, F.array_max(class_scores)) - 1)
            .cast("int")
            .alias("_winner")
        )
    )
    predicted_class = label_at(F.zeroifnull("_winner"), REVIEW_CLASSES).alias(
        "predicted_class"
    )
    return indexed_df.join(predictions, "_row", "left").select(
        *tokenized_df.columns, predicted_class
    )


def _explode_tokens() -> Column:
    return F.explode(F.array_union("tokens", F.lit([_BIAS_TOKEN]))).alias("word")
