"""Test that every named query keeps the output schema and unique key its consumers rely on."""

from __future__ import annotations

import re
import tomllib
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import to_sorted_rows

RESULT_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_layouts.toml").read_text()
)


@pytest.mark.parametrize("query", RESULT_SCHEMAS)
@pytest.mark.parametrize("tables", ["odd_dir"], indirect=True)
def test_result_has_expected_schema_and_unique_key(result, query, tables):
    expected = RESULT_SCHEMAS[query]
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    column_definitions = [
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    ]
    assert column_definitions == re.split(r",\s", expected["columns"])
    if "key" in expected:
        assert len(set(to_sorted_rows(result, *expected["key"]))) == result.num_rows
