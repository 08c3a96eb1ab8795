"""Enrich deliveries with the publisher's region."""

from pyspark.sql import DataFrame

UNKNOWN_REGION = "unknown"


def with_region(deliveries_df: DataFrame, publishers_df: DataFrame) -> DataFrame:
    """Add the publisher's `region_name`, or `unknown` for a null region or unregistered publisher.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small enough, and
    otherwise uses a shuffle join and splits the skewed partitions of high-volume publishers.
    """
    regions_df = publishers_df.select("publisher_id", "region_name")
    return deliveries_df.join(regions_df, "publisher_id", "left").fillna(
        {"region_name": UNKNOWN_REGION}
    )
