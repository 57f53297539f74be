"""Column expressions that read raw API payloads.

Payloads stay JSON text in the raw log. These expressions parse only the fields a job
needs (``from_json`` with a narrow schema skips the rest of the document), keep strings
exactly as sent, and read metrics as exact decimals. Metrics are captured as variants so
a JSON number can be told apart from a quoted string or a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import (
    GENRE_DOCUMENT_SCHEMA,
    MOVIE_ATTRIBUTE_SCHEMA,
    MOVIE_GENRE_SCHEMA,
    MOVIE_METRIC_SCHEMA,
)

METRIC_DECIMAL = "decimal(18,6)"
DATE_PATTERN = "yyyy-MM-dd"

# Variant type names that denote a JSON number.
_NUMBER_KINDS = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def movie_attributes(payload: Column) -> Column:
    """Struct of the six descriptive fields; a missing field or JSON null gives null."""
    return F.from_json(payload, MOVIE_ATTRIBUTE_SCHEMA)


def movie_genre_ids(payload: Column) -> Column:
    """The payload's ``genre_ids`` array (null when missing or JSON null)."""
    return F.from_json(payload, MOVIE_GENRE_SCHEMA)["genre_ids"]


def movie_metrics(payload: Column) -> Column:
    """Struct of the three metrics as variants (null when missing)."""
    return F.from_json(payload, MOVIE_METRIC_SCHEMA)


def genre_list(document: Column) -> Column:
    """The ``genres`` array of a genre-list document (null when absent or not a list)."""
    return F.from_json(document, GENRE_DOCUMENT_SCHEMA)["genres"]


def is_absent(value: Column) -> Column:
    """True when a variant field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_json_number(value: Column) -> Column:
    """True when a present variant field holds a JSON number."""
    return F.schema_of_variant(value).rlike(_NUMBER_KINDS)


def metric_decimal(value: Column) -> Column:
    """The exact decimal value of a variant number, or null when absent or not a number."""
    return F.when(is_json_number(value), F.variant_get(value, "$", METRIC_DECIMAL))


def has_fraction(number: Column) -> Column:
    return number != F.floor(number)


def is_bad_metric(value: Column, integral: bool = False) -> Column:
    """True when a metric is present but is not a number (or, if integral, has a fraction)."""
    present = ~is_absent(value)
    bad = present & ~is_json_number(value)
    if integral:
        bad = bad | (present & is_json_number(value) & has_fraction(metric_decimal(value)))
    return F.coalesce(bad, F.lit(False))


def strict_metric(value: Column, name: str, integral: bool = False) -> Column:
    """Exact metric; raises (failing the job) when present but not a usable number."""
    number = metric_decimal(value)
    checked = F.when(is_absent(value), F.lit(None).cast(METRIC_DECIMAL)).when(
        is_bad_metric(value, integral),
        F.raise_error(F.lit(f"payload field {name} is present but not a valid number")).cast(
            METRIC_DECIMAL
        ),
    ).otherwise(number)
    return checked.cast("int") if integral else checked


def release_date(text: Column, strict: bool = True) -> Column:
    """Parse ``yyyy-MM-dd``; '' or null gives null. Strict mode raises on any other text."""
    empty = text.isNull() | (text == "")
    parsed = F.try_to_date(text, DATE_PATTERN)
    if not strict:
        return F.when(~empty, parsed)
    return F.when(empty, F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.lit("release_date is not a yyyy-MM-dd date")).cast("date"))
    )


def is_bad_release_date(text: Column) -> Column:
    """True when release_date is non-empty text that is not a valid ``yyyy-MM-dd`` date."""
    return F.coalesce(
        (text != "") & F.try_to_date(text, DATE_PATTERN).isNull(), F.lit(False)
    )
