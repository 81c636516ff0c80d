"""Column helpers for change-feed row images.

A row image is ``ARRAY<STRUCT<name STRING, value STRING>>``: one table row as
column name/value pairs, every value text or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, the database's date-time text.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def image_map(image: Column) -> Column:
    """The image as a ``map<string,string>`` from column name to value."""
    return F.map_from_entries(image)


def image_value(image_map_col: Column, name: str) -> Column:
    """Value of column ``name`` in an image map; null when absent."""
    return F.try_element_at(image_map_col, F.lit(name))


def image_has(image_map_col: Column, name: str) -> Column:
    """Whether the image carries column ``name`` (even with a null value)."""
    return F.map_contains_key(image_map_col, F.lit(name))


def image_json(image: Column) -> Column:
    """One JSON object of strings (or nulls) for the image, keeping names and values exactly."""
    return F.to_json(image_map(image), {"ignoreNullFields": "false"})


def parse_decimal(text: Column, precision: int = 16, scale: int = 2) -> Column:
    """Text as a decimal, or null when it does not parse (blank, ``n/a``)."""
    return text.try_cast(f"decimal({precision},{scale})")


def parse_long(text: Column) -> Column:
    """Text as a whole number, or null when it is not one."""
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast("bigint"))


def is_datetime_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DATETIME_PATTERN), F.lit(False))


def datetime_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp, or null when it does not convert."""
    ok = is_datetime_text(text)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(ok, F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(text, 18, 2).cast("decimal(8,6)"), F.lit("UTC")))


def date_of_text(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a DATE, or null when it does not convert."""
    ok = F.coalesce(text.rlike(DATE_PATTERN), F.lit(False))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
