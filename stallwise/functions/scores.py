"""Map review scores to satisfaction classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels, from best to worst, spelled as they appear in the reports.
REVIEW_CLASSES = ("Excelente!", "Buena", "Mala")


def classify_review(score: Column) -> Column:
    """Classify a score as excellent (>= 4), good (exactly 3) or bad (the rest, including null)."""
    excellent, good, bad = REVIEW_CLASSES
    # Spark treats NaN as greater than any number, so it would otherwise be classified as excellent.
    return (
        F.when((score >= 4) & ~F.isnan(score), excellent)
        .when(score == 3, good)
        .otherwise(bad)
    )
