"""Coverage checks for the tracked company list against the name lookup and the access log."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, translate, when

from footfall.operators.joins import semi_join_companies
from footfall.sources.dataset import Dataset


def list_coverage(
    companies_df: DataFrame, names_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return each tracked company's name match status, request count and last request time.

    The dashboard never shows a company that is `unnamed` or has no requests.
    """
    traffic_df = (
        semi_join_companies(requests_df, companies_df)
        .groupBy("cik")
        .agg(count("*").alias("requests"), F.max("request_time").alias("last_request"))
    )
    name_status = (
        when(col("lookup_name").isNull(), "unnamed")
        .when(_ascii_upper("listed_name") == _ascii_upper("lookup_name"), "same")
        .otherwise("different")
    )
    return (
        companies_df.select("cik", col("company_name").alias("listed_name"))
        .join(names_df.withColumnRenamed("company_name", "lookup_name"), "cik", "left")
        .withColumn("name_status", name_status)
        .join(traffic_df, "cik", "left")
        .fillna(0, ["requests"])
    )


def tracked_list_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which tracked companies the dashboard omits or shows under a different name."""
    dataset = Dataset(spark, sf_dir)
    return list_coverage(
        dataset.tracked_companies(), dataset.names(), dataset.requests()
    )


def _ascii_upper(col_name: str) -> Column:
    # Unlike `upper`, this leaves accented letters unchanged.
    return translate(col_name, ascii_lowercase, ascii_uppercase)
