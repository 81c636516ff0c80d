"""Readers of the raw inputs, as batch tables or as streams."""

from shoplens.sources.tables import (
    APP_LOGS,
    BASE_PROVINCE,
    DB_CHANGES,
    LOG_BATCHES,
    SKU_INFO,
    USER_INFO,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "APP_LOGS",
    "BASE_PROVINCE",
    "DB_CHANGES",
    "LOG_BATCHES",
    "SKU_INFO",
    "USER_INFO",
    "read_table",
    "stream_table",
    "table_path",
]
