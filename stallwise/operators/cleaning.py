"""Idempotent cleaning rules for missing values in orders, products and reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallwise.operators.fill import fill_constants, fill_median, forward_fill
from stallwise.schemas import REVIEW_MESSAGE, ORDER_DETAIL_COLUMNS, PRODUCT_MEASURES

# Defaults for a missing review title, review message and product category.
NO_TITLE = "None"
NO_COMMENT = "No Comment"
DEFAULT_CATEGORY = "otros"


def clean_orders(
    orders: DataFrame, columns: Sequence[str] = ORDER_DETAIL_COLUMNS
) -> DataFrame:
    """Forward-fill nulls in typed orders, following the row order of the export.

    This assumes that an order with nulls was placed together with the previous one. Values carry
    across customers, so an undelivered order may inherit a delivery that precedes its purchase;
    :func:`stallwise.operators.audits.fill_audit` measures how often.
    """
    return forward_fill(orders, columns, "file_row")


def with_default_category(products: DataFrame) -> DataFrame:
    """Fill missing product categories with the default category."""
    return fill_constants(products, {"product_category_name": DEFAULT_CATEGORY})


def clean_products(products: DataFrame) -> DataFrame:
    """Fill nulls in typed products with the default category and each measure's overall median."""
    return fill_median(with_default_category(products), PRODUCT_MEASURES)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Fill missing review titles and messages with placeholder text."""
    return fill_constants(
        reviews, {"review_comment_title": NO_TITLE, REVIEW_MESSAGE: NO_COMMENT}
    )
