"""Default stop words for marketplaces that do not supply their own."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.relational import create_label_table


def load_default_stop_words(
    spark: SparkSession, language: str = "portuguese"
) -> DataFrame:
    """Return Spark's built-in stop words in a ``word`` column. No download is required."""
    return create_label_table(
        spark, "word", sorted(set(StopWordsRemover.loadDefaultStopWords(language)))
    )
