"""Product coordinates in the scaled feature space."""

from pyspark.sql import DataFrame

AXES = ("price_normalized", "category_code_encoded", "brand_encoded")


def product_points(features: DataFrame) -> DataFrame:
    """Return distinct products and their coordinates from a feature or encoded product table."""
    return features.select("product_id", *AXES).dropna(subset="product_id").distinct()
