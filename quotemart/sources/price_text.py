"""Parse daily bars from vendor formats: per-symbol cache files, response bodies and downloads.

Cache files and response bodies are unquoted CSV with a header line. Parsers keep invalid records
and flag them with a reject ``reason``, which is null on valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quotemart.functions.text import (
    finite_or_null,
    parse_date,
    parse_decimal,
    parse_double,
    parse_whole,
)
from quotemart.operators.merge import deduplicate_by_key, union_by_name
from quotemart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    PRICE_COLUMNS,
    build_schema,
)
from quotemart.sources.files import read_files
from quotemart.sources.rejects import filter_accepted, rejected

# Cache file format: the file name's prefix and suffix, the header, and the schema of data lines.
FILE_PREFIX, FILE_SUFFIX = "prices_", ".csv"
HEADER = "timestamp,open,high,low,close,volume"
LINE_SCHEMA = build_schema(
    trade_date=DATE, **dict.fromkeys(PRICE_COLUMNS, DOUBLE), volume=LONG
)

_PARSERS = {DATE: parse_date, DOUBLE: parse_double, LONG: parse_whole}
_LINES_PER_CHUNK = 1000
_MAX_ORIGIN = 2**31 - 1


def _get_field(name: str) -> Column:
    return F.get("fields", LINE_SCHEMA.fieldNames().index(name))


def _explode_numbered_lines(df: DataFrame, text_col: str, *id_cols: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``line``, with a 1-based ``line_no``.

    The text compresses so well that one input split, or even one value, can take minutes to parse.
    A shuffle is cheap by comparison, so chunks of lines are first repartitioned across all tasks.
    """
    # Splitting on a single character is several times faster than a regex that also matches CRLF.
    normalized_text = F.replace(
        F.concat(text_col, F.lit("\n")), F.lit("\r\n"), F.lit("\n")
    )
    lines = F.col("lines")
    chunk_starts = F.sequence(F.lit(1), F.size(lines), F.lit(_LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(lines, start, _LINES_PER_CHUNK)
    )
    return (
        df.select(*id_cols, F.split(normalized_text, "\n").alias("lines"))
        .select(*id_cols, F.posexplode(chunks).alias("run", "lines"))
        .repartition(*id_cols, "run")
        .select(*id_cols, "run", F.posexplode(lines).alias("nth", "line"))
        .select(
            *id_cols,
            (F.col("run") * _LINES_PER_CHUNK + F.col("nth") + 1).alias("line_no"),
            "line",
        )
    )


def _parse_lines(df: DataFrame, text_col: str, *id_cols: str) -> DataFrame:
    """Parse each non-empty line after the header. Invalid numbers become null, not rejects."""
    typed_cols = {
        field.name: _PARSERS[field.dataType](_get_field(field.name))
        for field in LINE_SCHEMA
    }
    reason = F.when(F.size("fields") != len(LINE_SCHEMA), "wrong_field_count").when(
        F.col("trade_date").isNull(), "bad_date"
    )
    return (
        _explode_numbered_lines(df, text_col, *id_cols)
        .filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("fields", F.split("line", ","))
        .withColumns(typed_cols)
        .withColumn("reason", reason)
    )


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all cache files in a folder in a single scan."""
    return read_files(spark, folder, f"{FILE_PREFIX}*{FILE_SUFFIX}")


def with_symbol(files: DataFrame) -> DataFrame:
    """Keep files matching the cache file name pattern and extract ``symbol`` from the name."""
    file_name = F.col("file_name")
    symbol_length = F.length(file_name) - len(FILE_PREFIX + FILE_SUFFIX)
    return files.filter(
        file_name.startswith(FILE_PREFIX) & file_name.endswith(FILE_SUFFIX)
    ).withColumn("symbol", F.substring(file_name, len(FILE_PREFIX) + 1, symbol_length))


def parse_price_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse cache file lines into bars, keeping ``passthrough_cols`` from ``files``."""
    return _parse_lines(with_symbol(files), "content", "symbol", *passthrough_cols)


def parse_price_payloads(responses: DataFrame) -> DataFrame:
    """Parse ``daily`` responses into bars. An error response yields a single rejected row."""
    body = F.col("body")
    reason = F.when(body.isNull(), "no_body").when(
        body.rlike(r"(?U)\A\s*\{"), "error_response"
    )
    daily_responses = responses.filter(F.col("endpoint") == "daily").withColumn(
        "reason", reason
    )
    errors = rejected(daily_responses).select(
        "response_id", "symbol", body.alias("line"), "reason"
    )
    lines = _parse_lines(
        filter_accepted(daily_responses), "body", "response_id", "symbol"
    )
    return lines.unionByName(errors, allowMissingColumns=True)


def normalize_bars(downloads: DataFrame) -> DataFrame:
    """Convert downloads to bars, keeping the exchange-local date and replacing NaN with null."""
    return downloads.select(
        "row_id",
        "symbol",
        "bar_time",
        parse_date(F.left("bar_time", F.lit(10))).alias("trade_date"),
        *(finite_or_null(F.col(name)).alias(name) for name in PRICE_COLUMNS),
        "volume",
    ).withColumn("reason", F.when(F.col("trade_date").isNull(), "bad_date"))


def merge_price_history(
    lines: DataFrame, downloads: DataFrame | None = None
) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping each rejected ``line`` with its ``reason``.

    The file with the lowest ``origin`` takes precedence, then its earliest line. Downloads have the
    lowest priority, so history is never overwritten. Passing the rejects through avoids parsing the
    lines twice.
    """
    is_reject = F.col("reason").isNotNull()
    detail_names = ("origin", "line_no", "line", "reason")

    def with_priority(
        bars: DataFrame, origin: Column, order_col: str, *extra_cols: Column
    ) -> DataFrame:
        priority = F.struct(
            origin.alias("source"), F.col(order_col).cast("long").alias("nth")
        )
        return bars.select(*BAR_COLUMNS, priority.alias("order"), *extra_cols)

    reject_cols = (F.when(is_reject, F.col(name)).alias(name) for name in detail_names)
    sources = [with_priority(lines, F.col("origin"), "line_no", *reject_cols)]
    if downloads is not None:
        sources.append(with_priority(downloads, F.lit(_MAX_ORIGIN), "row_id"))
    return deduplicate_by_key(
        union_by_name(sources), [*BAR_KEY, *detail_names], "order"
    ).drop("order", "origin")


def compute_adjustment_factors(
    cached_bars: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Find symbols whose cached history the vendor has since adjusted for dividends or splits.

    ``anchor_date`` is the latest date with a positive close in both inputs. ``factor`` is
    ``downloaded_close`` divided by the cached close on that date, rounded to 6 decimal places.
    """
    close = F.col("close_price")
    new_closes = deduplicate_by_key(
        downloads.select(*BAR_KEY, "row_id", close), BAR_KEY, "row_id"
    )
    new_closes = new_closes.filter(close > 0).select(
        *BAR_KEY, close.alias("downloaded_close")
    )
    # Round to 13 places first so that floating-point error does not affect exact rounding ties.
    factor = F.round(
        F.round(F.max_by(F.col("downloaded_close") / close, "trade_date"), 13), 6
    )
    return (
        cached_bars.filter(close > 0)
        .join(new_closes, list(BAR_KEY))
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("anchor_date"),
            F.max_by("downloaded_close", "trade_date").alias("downloaded_close"),
            factor.alias("factor"),
        )
        .filter(F.col("factor") != 1)
    )


def render_price_files(bars: DataFrame) -> DataFrame:
    """Render one cache file per symbol, newest date first. Expects at most one bar per date."""
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in LINE_SCHEMA.names
    )
    lines = F.sort_array(F.collect_list(F.concat_ws(",", *fields)), asc=False)
    return (
        bars.groupBy("symbol")
        .agg(F.concat_ws("\n", F.lit(HEADER), lines, F.lit("")).alias("content"))
        .select(
            F.concat(F.lit(FILE_PREFIX), "symbol", F.lit(FILE_SUFFIX)).alias(
                "file_name"
            ),
            "content",
        )
    )


def get_first_closes(lines: DataFrame, *order_cols: str) -> DataFrame:
    """Return the first valid ``close`` per symbol and date, rounded from raw text to 4 places."""
    rounded_close = parse_decimal(_get_field("close_price"), DecimalType(38, 4)).cast(
        "double"
    )
    closes = filter_accepted(lines).select(
        *BAR_KEY,
        F.coalesce(rounded_close, "close_price").alias("close"),
        F.struct(*order_cols).alias("nth"),
    )
    return deduplicate_by_key(
        closes.filter(F.col("close").isNotNull()), BAR_KEY, "nth"
    ).drop("nth")
