"""Text analysis jobs for customer reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions import scores, text
from stallwise.operators import sentiment, words
from stallwise.schemas import REVIEW_MESSAGE
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.stop_words import load_default_stop_words
from stallwise.sources.store import Warehouse

_REVIEW_COLUMNS = ("review_id", "order_id", "review_score")


def classify_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review with its satisfaction class."""
    review_class = scores.classify_review(F.col("review_score")).alias("review_class")
    return Marketplace.from_folder(spark, data_dir).reviews.select(
        *_REVIEW_COLUMNS, review_class
    )


def reviews_with_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-, four- and one-star reviews used for word counts."""
    return words.filter_reviews_by_score(
        Marketplace.from_folder(spark, data_dir).reviews
    )


def commented_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that have a comment, with punctuation stripped."""
    commented = words.filter_commented_reviews(
        Marketplace.from_folder(spark, data_dir).reviews
    )
    return commented.select(
        *_REVIEW_COLUMNS, text.strip_punctuation(F.col(REVIEW_MESSAGE)).alias("message")
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each review's title and message. Missing values are null."""
    return Marketplace.from_folder(spark, data_dir).reviews.select(
        "review_id",
        "order_id",
        text.strip_punctuation(F.col("review_comment_title")).alias("title"),
        text.strip_punctuation(F.col(REVIEW_MESSAGE)).alias("message"),
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment into lowercase tokens, removing punctuation and stop words."""
    market = Marketplace.from_folder(spark, data_dir)
    return words.tokenize_reviews(market.reviews, market.stop_words).select(
        *_REVIEW_COLUMNS, "tokens"
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment as space-separated tokens with stop words removed."""
    message = F.array_join("tokens", " ").alias("message")
    return tokenize_reviews(spark, data_dir).select(*_REVIEW_COLUMNS, message)


def word_counts_by_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ranked word counts for five-, four- and one-star comments, partitioned by score."""
    market = Marketplace.from_folder(spark, data_dir)
    counts = words.word_counts_by_score(market.reviews, market.stop_words)
    return Warehouse(spark, output_dir).store(
        "word_counts_by_score", counts, ["review_score"]
    )


def review_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the comment vocabulary, flagging words in the default stop word list."""
    reviews = Marketplace.from_folder(spark, data_dir).reviews
    vocabulary = words.build_vocabulary(reviews, load_default_stop_words(spark))
    return Warehouse(spark, output_dir).store("review_vocabulary", vocabulary)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words above 0.5% frequency for each score, without counting the full vocabulary."""
    market = Marketplace.from_folder(spark, data_dir)
    return words.approx_frequent_words(market.reviews, market.stop_words)


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly each word is associated with positive or negative reviews."""
    market = Marketplace.from_folder(spark, data_dir)
    return words.word_polarity(market.reviews, market.stop_words)


def category_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in one-star comments per product category."""
    return words.category_complaint_words(Marketplace.from_folder(spark, data_dir))


def review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a sentiment model, then classify every review that has a comment.

    Reviews from March 2019 onward are held out for evaluation. Comments are tokenized once and
    written to a staging table used for both training and prediction.
    """
    market = Marketplace.from_folder(spark, data_dir)
    labelled = sentiment.label_reviews(
        words.tokenize_reviews(market.reviews, market.stop_words)
    )
    examples = Warehouse(spark).store(
        "examples",
        labelled.select(
            "review_id", "order_id", "review_class", "is_held_out", "tokens"
        ),
    )
    model = Warehouse(spark, output_dir).store(
        "sentiment_model", sentiment.fit_sentiment(examples)
    )
    return sentiment.predict_sentiment(model, examples).drop("tokens")


def load_sentiment_model(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the latest model saved by :func:`review_sentiment`."""
    return Warehouse(spark, output_dir).read("sentiment_model")
