"""Readers for the raw logs and the landing area.

Tables are Parquet; the readers only name columns, so Catalyst prunes the scan to the
columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def movie_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw movie snapshot log: id, tmdb_id, source_endpoint, page_number, raw_payload, pulled_at."""
    return read_table(spark, folder, "movie_raw")


def genre_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw genre-list documents: id, raw_payload, pulled_at."""
    return read_table(spark, folder, "genre_raw")


def page_response(spark: SparkSession, folder: str) -> DataFrame:
    """Landed API responses: response_id, endpoint, page, fetched_at, landed_at, status, body."""
    return read_table(spark, folder, "page_response")


def movie_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of a second collector that wait to be loaded; columns as in the raw movie log."""
    return read_table(spark, folder, "movie_backlog")
