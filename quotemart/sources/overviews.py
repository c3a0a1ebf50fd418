"""Parse company overviews, which the vendor API returns as one JSON object per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotemart.schemas import LONG, TEXT, build_schema

# Maps each extracted JSON field to its staging column.
JSON_FIELD_TO_COLUMN = {
    "Symbol": "symbol",
    "Name": "company_name",
    "Exchange": "exchange",
    "Sector": "sector",
    "Industry": "industry",
    "Country": "country",
    "MarketCapitalization": "market_cap",
    "Description": "description",
}
BODY_SCHEMA = build_schema(**dict.fromkeys(JSON_FIELD_TO_COLUMN, TEXT))
OVERVIEW_SCHEMA = build_schema(
    requested_symbol=TEXT,
    response_id=LONG,
    **dict.fromkeys(JSON_FIELD_TO_COLUMN.values(), TEXT),
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_overviews(responses: DataFrame) -> DataFrame:
    """Parse ``overview`` responses into string columns; rejects have a ``reason`` and ``body``."""
    body, parsed = F.col("body"), F.col("parsed")
    # Spark ignores text after the first JSON value. Wrapping the body in an array makes it an error.
    json_array = F.from_json(
        F.format_string("[%s]", body), ArrayType(BODY_SCHEMA), _STRICT_JSON_OPTIONS
    )
    is_object = body.rlike(r"(?s)\A\s*\{.*\}\s*\z") & F.array_size(parsed).eqNullSafe(1)
    company = F.get(parsed, 0)
    reason = (
        F.when(body.isNull(), "no_body")
        .when(~is_object, "not_a_json_object")
        .when(company["Symbol"].isNull(), "no_symbol")
    )
    return (
        responses.filter(F.col("endpoint") == "overview")
        .repartition("response_id")
        .withColumn("parsed", json_array)
        .select(
            F.col("symbol").alias("requested_symbol"),
            "response_id",
            *(
                company[field].alias(column)
                for field, column in JSON_FIELD_TO_COLUMN.items()
            ),
            F.when(reason.isNotNull(), body).alias("body"),
            reason.alias("reason"),
        )
    )
