"""Jobs that clean orders, products and reviews, and previews of the individual imputation steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators import cleaning, fill, quantiles
from stallwise.schemas import PRODUCT_MEASURES, PURCHASED_AT
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse

PARCEL_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders with timestamps parsed and nulls forward-filled from the previous order."""
    orders = cleaning.clean_orders(Marketplace.from_folder(spark, data_dir).orders)
    return Warehouse(spark, output_dir).store("clean_orders", orders)


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the products, filling missing categories with a default and measures with medians."""
    products = cleaning.clean_products(
        Marketplace.from_folder(spark, data_dir).products
    )
    return Warehouse(spark, output_dir).store("clean_products", products)


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed reviews with placeholders for missing titles and messages."""
    reviews = cleaning.clean_reviews(Marketplace.from_folder(spark, data_dir).reviews)
    return Warehouse(spark, output_dir).store("clean_reviews", reviews)


def approx_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median used to impute each product measure, in one scan and without sorting."""
    products = Marketplace.from_folder(spark, data_dir).products
    return quantiles.approx_column_medians(products, PRODUCT_MEASURES)


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category, with ``is_filled`` marking where the default was used."""
    products = Marketplace.from_folder(spark, data_dir).products
    was_missing = F.isnull("product_category_name").alias("is_filled")
    flagged_df = products.select("product_id", "product_category_name", was_missing)
    return cleaning.with_default_category(flagged_df)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute parcel weight and dimensions with medians, and count the imputed values per product."""
    products = Marketplace.from_folder(spark, data_dir).products
    null_count = sum(F.isnull(name).cast("int") for name in PARCEL_MEASURES).alias(
        "filled_count"
    )
    return fill.fill_median(
        products.select("product_id", *PARCEL_MEASURES, null_count), PARCEL_MEASURES
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill order status and purchase timestamp within each customer account.

    This is more conservative than :func:`clean_orders`, which fills across customers. Orders with
    a null ``customer_id`` form one group.
    """
    columns = ["order_status", PURCHASED_AT]
    orders = Marketplace.from_folder(spark, data_dir).orders
    filled_df = fill.forward_fill(
        orders, columns, "file_row", partition_by=["customer_id"]
    )
    return filled_df.select("order_id", "customer_id", *columns)
