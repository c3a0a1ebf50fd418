"""Parse index members from the first table of each HTML page.

Tables must not be nested, and their tags must be properly closed.
"""

from __future__ import annotations

import html

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.text import empty_to_null
from quotemart.schemas import STAGED_COMPONENTS
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

CELL_COLUMNS = tuple(name for name in STAGED_COMPONENTS.columns if name != "load_ts")

# Matches the rest of a tag after its name. A quoted attribute value may contain ``>``.
_TAG_END = r"""(?=[\s/>])(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+>"""
_LINE_BREAK = rf"(?i)</?br{_TAG_END}"
_ANY_TAG = rf"</?[A-Za-z][^\s/>]*+{_TAG_END}"
_COMMENT = r"(?s)<!--.*?-->"
_NON_AMP_ENTITY = "&(?!amp;)[#A-Za-z]"


def _element_pattern(tag: str) -> str:
    """Return a regex whose first group captures the content of a ``tag`` element."""
    return rf"(?is)<{tag}{_TAG_END}(.*?)</{tag}\s*>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's raw cells into ``data_rows``, with a ``reason`` if it is rejected.

    One malformed row rejects the entire page, because its columns may have shifted.
    """
    stripped_html = F.regexp_replace("html", _COMMENT, "")
    rows = F.regexp_extract_all("table", F.lit(_element_pattern("tr")), 1)
    cells = F.transform(
        rows, lambda row: F.regexp_extract_all(row, F.lit(_element_pattern("td")), 1)
    )
    reason = (
        F.when(F.col("html").isNull(), "no_html")
        .when(F.col("table").isNull(), "no_table")
        .when(
            F.exists("data_rows", lambda row: F.size(row) != len(CELL_COLUMNS)),
            "wrong_cell_count",
        )
    )
    return (
        pages.repartition("page_id")
        .withColumn(
            "table", F.regexp_substr(stripped_html, F.lit(_element_pattern("table")))
        )
        .withColumn("data_rows", F.filter(cells, lambda row: F.size(row) > 0))
        .select("page_id", "data_rows", reason.alias("reason"))
    )


def _decode_html_entities(rows: pd.Series) -> pd.Series:
    """Decode the HTML entities in a batch, processing each distinct cell value only once."""
    codes, uniques = pd.factorize(np.concatenate([[], *rows]))
    decoded = np.array([html.unescape(cell) for cell in uniques], object)
    return pd.Series(list(decoded[codes].reshape(-1, len(CELL_COLUMNS))))


def _strip_tags(cell: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(cell, _LINE_BREAK, " "), _ANY_TAG, "")


def index_members(valid_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per data row, numbered from 1, with plain-text cells.

    Spark has no built-in HTML entity decoder. ``&amp;`` is replaced natively, and only rows that
    contain other entities go through the pandas UDF.
    """
    rows = (
        valid_pages.select(
            "page_id", F.posexplode_outer("data_rows").alias("index", "cells")
        )
        .where(F.col("index").isNotNull())
        .repartition("page_id", "index")
        .withColumn("cells", F.transform("cells", _strip_tags))
    )
    needs_udf = F.array_join("cells", " ").rlike(_NON_AMP_ENTITY)
    amp_decoded = F.transform(
        "cells", lambda cell: F.replace(cell, F.lit("&amp;"), F.lit("&"))
    )
    udf_decoded = F.pandas_udf(_decode_html_entities, "array<string>")("cells")
    decoded_rows = (
        rows.where(~needs_udf)
        .withColumn("cells", amp_decoded)
        .union(rows.where(needs_udf).withColumn("cells", udf_decoded))
    )
    text_cols = (
        F.trim(F.regexp_replace(F.get("cells", i), r"(?U)\s+", " ")).alias(name)
        for i, name in enumerate(CELL_COLUMNS)
    )
    members = decoded_rows.select(
        "page_id", (F.col("index") + 1).alias("row_no"), *text_cols
    )
    return members.withColumns(
        {name: empty_to_null(F.col(name)) for name in CELL_COLUMNS}
    )
