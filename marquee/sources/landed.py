"""Turning landed API responses into raw-log rows.

A landed response is one fetched page of the popular-movies list or one genre-list
document. Files delivered twice are exact copies and count once. A response is loaded
when its status is 200 and its body is a JSON object; other responses are listed in the
quarantine with the reason.

Each listed movie becomes one raw row whose payload is the element's JSON text (unknown
fields kept). New load ids continue after the greatest id already in the log. They leave each
response room for as many elements as the longest one has, so an id follows from the response's
own id and the element's position alone, and no task has to number all responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import GENRE_ENDPOINT, POPULAR_ENDPOINT

_INTEGER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def distinct_responses(page_response: DataFrame) -> DataFrame:
    """One row per response_id (repeated deliveries are exact copies)."""
    return page_response.dropDuplicates(["response_id"])


def _body(page_response: DataFrame) -> DataFrame:
    return page_response.withColumn("_doc", F.try_parse_json("body"))


def _is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def _results_is_array(doc: Column) -> Column:
    results = F.variant_get(doc, "$.results", "variant")
    return F.coalesce(F.schema_of_variant(results).startswith("ARRAY"), F.lit(False))


def classified(page_response: DataFrame) -> DataFrame:
    """Distinct responses with ``problem``: 'status', 'unparseable', 'no_results' or null."""
    docs = _body(distinct_responses(page_response))
    problem = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~_is_object(F.col("_doc")), F.lit("unparseable"))
        .when((F.col("endpoint") == POPULAR_ENDPOINT) & ~_results_is_array(F.col("_doc")), F.lit("no_results"))
    )
    return docs.withColumn("problem", problem)


def landed_quarantine(page_response: DataFrame) -> DataFrame:
    """Responses that yield no raw rows, with the reason."""
    return classified(page_response).filter(F.col("problem").isNotNull()).select(
        "response_id", "endpoint", "page", "fetched_at", "status", "problem"
    )


def _last_id(log: DataFrame) -> Column:
    return F.coalesce(log.agg(F.max("id")).scalar(), F.lit(0)).cast("bigint")


def landed_movie_rows(page_response: DataFrame, movie_raw: DataFrame) -> DataFrame:
    """Raw movie rows for every element of every loadable popular-list response.

    The rows keep their ``response_id`` (the load ledger key) beside the raw-log columns.
    Fails (raises) when a counted element has no integer id.
    """
    good = classified(page_response).filter(
        F.col("problem").isNull() & (F.col("endpoint") == POPULAR_ENDPOINT)
    )
    results = F.from_json("body", "results array<string>")["results"]
    elements = good.select("response_id", "endpoint", "page", "fetched_at", F.posexplode(results).alias("pos", "raw_payload"))
    room = good.agg(F.struct(F.min("response_id").alias("first"), F.max(F.size(results)).alias("longest"))).scalar()
    base = _last_id(movie_raw) + (F.col("response_id") - room["first"]) * room["longest"]
    element_id = F.variant_get(F.try_parse_json("raw_payload"), "$.id", "variant")
    integral = F.coalesce(F.schema_of_variant(element_id).rlike(_INTEGER_KINDS), F.lit(False))
    tmdb_id = F.when(integral, F.variant_get(element_id, "$", "bigint")).otherwise(
        F.raise_error(F.lit("a listed movie has no integer id; the batch is not loaded")).cast("bigint")
    )
    return elements.select(
        (base + F.col("pos") + 1).alias("id"),
        tmdb_id.alias("tmdb_id"),
        F.col("endpoint").alias("source_endpoint"),
        F.col("page").alias("page_number"),
        "raw_payload",
        F.col("fetched_at").alias("pulled_at"),
        "response_id",
    )


def landed_genre_rows(page_response: DataFrame, genre_raw: DataFrame) -> DataFrame:
    """Raw genre rows, one per loadable genre-list response, ids in fetch order."""
    good = classified(page_response).filter(
        F.col("problem").isNull() & (F.col("endpoint") == GENRE_ENDPOINT)
    )
    # Numbered within each day of fetching; the running sum over days has one row per day.
    dated = good.withColumn("_day", F.to_date("fetched_at"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("_day").agg(F.count(F.lit(1)).alias("_size"))
    days = days.select("_day", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_day").orderBy("fetched_at", "response_id"))
    return dated.withColumn("_number", number).join(days, "_day").select(
        (_last_id(genre_raw) + F.col("_before") + F.col("_number")).alias("id"),
        F.col("body").alias("raw_payload"),
        F.col("fetched_at").alias("pulled_at"),
        "response_id",
    )
