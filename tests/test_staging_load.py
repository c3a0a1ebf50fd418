"""Test the staging load against Python's built-in csv and decimal modules."""

from __future__ import annotations

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from quotemart.schemas import (
    PRICE_COLUMNS,
    STAGED_COMPONENTS,
    STAGED_OVERVIEWS,
    STAGED_PRICES,
    STAGING_FILES,
)
from quotemart.sources.database import Database
from tests.support import columns


def parse_decimal(text: str, precision: int, scale: int) -> Decimal | None:
    if text == "NaN":
        return None
    return Decimal(text).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=precision)
    )


def cast_to_column_type(column: str, text: str | None) -> object:
    if not text:
        return None
    if column == "trade_date":
        return date.fromisoformat(text.split(" ")[0])
    if column in PRICE_COLUMNS:
        return parse_decimal(text, 12, 4)
    if column == "volume":
        return parse_decimal(text, 15, 0)
    if column == "market_cap":
        try:
            return parse_decimal(text, 20, 0)
        except InvalidOperation:
            return None
    return text


def test_jdbc_settings_are_read_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.of_session(session)
    # The JDBC URL and user are dummy test values.
    session.conf.set("spark.quotemart.jdbc.url", "jdbc:postgresql://db.example/mart")
    session.conf.set("spark.quotemart.jdbc.user", "loader")
    expected = Database("jdbc:postgresql://db.example/mart", {"user": "loader"})
    assert Database.of_session(session, or_embedded=True) == expected
