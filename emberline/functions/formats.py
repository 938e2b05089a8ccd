"""Readings as JSON objects and CSV lines, encoded and strictly decoded with built-in functions."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.values import (
    ColumnOrName,
    to_column,
    evaluate_once,
    finite_or_null,
    is_finite,
)

# The JSON tokens that each declared member type accepts, as `schema_of_variant` names them.
JSON_TOKENS = {
    "string": ("STRING",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"


def with_parsed_json(
    rows: DataFrame, payload: str, members: Mapping[str, str], into: str
) -> DataFrame:
    """Decode each JSON object into a struct of `members` (name to type), or null if it is bad.

    Members may be missing or null, and undeclared ones are ignored. This is stricter than
    `from_json` alone, which turns any value into a string and overlooks text after the object.
    Members are therefore read as variants, whose JSON type can be checked. And the payload is
    parsed as the first element of an array whose second is a seal made from its hash: the seal
    only comes out in place if the payload was exactly one value.
    """
    seal = F.xxhash64(payload)
    sealed = F.concat(
        F.lit("["), payload, F.lit(',{"_seal":'), seal.cast("string"), F.lit("}]")
    )
    fields = "".join(f"`{name}`: variant, " for name in members)
    parsed = F.from_json(
        sealed, f"array<struct<{fields}_seal: bigint>>", STRICT_JSON_OPTIONS
    )

    record = F.get("_elements", 0)
    typed = F.struct(
        *[record[name].try_cast(kind).alias(name) for name, kind in members.items()]
    )
    numbers = [
        F.col("_typed")[name] for name, kind in members.items() if kind == "double"
    ]
    checks = [
        F.size("_elements") == 2,
        F.get("_elements", 1)["_seal"] == seal,
        record.isNotNull(),
        *(_has_type(record[name], kind) for name, kind in members.items()),
        *(number.isNull() | is_finite(number) for number in numbers),
    ]
    return (
        rows.withColumn("_elements", evaluate_once(parsed))
        .withColumn("_typed", evaluate_once(typed))
        .withColumn(
            into, evaluate_once(F.when(reduce(operator.and_, checks), F.col("_typed")))
        )
        .drop("_elements", "_typed")
    )


def _has_type(member: Column, kind: str) -> Column:
    token = F.substring_index(F.schema_of_variant(member), "(", 1)
    return member.isNull() | token.isin("VOID", *JSON_TOKENS[kind])


def parse_integer(text: Column) -> Column:
    """An optional sign and ASCII digits as a 64-bit integer; null for any other text."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """A finite decimal number with optional exponent and padding; null for any other text."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def format_two_decimals(value: ColumnOrName) -> Column:
    """A double with exactly two decimals, halves rounded away from zero, and no negative zero."""
    exact = to_column(value).try_cast("decimal(38, 2)").cast("string")
    too_large = F.when(to_column(value).isNotNull(), F.format_string("%.2f", value))
    return F.coalesce(exact, too_large)


def csv_line(
    sensor_id: ColumnOrName, time_ms: ColumnOrName, temperature: ColumnOrName
) -> Column:
    """The unquoted line `id,epoch ms,temperature`; null if any of the three is null."""
    comma = F.lit(",")
    time_text = to_column(time_ms).cast("string")
    return F.concat(
        sensor_id, comma, time_text, comma, format_two_decimals(temperature)
    )
