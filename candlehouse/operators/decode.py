"""Parse raw messages into typed candle fields, assigning a reject reason to invalid messages.

All parsing runs in the JVM and supports both batch and streaming. Most messages share one compact layout, which a
fast-path regex validates and splits at a fraction of the cost of strict JSON parsing. All other messages fall back
to the strict parser. Both paths produce the same result.
"""

import json
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from candlehouse.errors import SchemaChangeError
from candlehouse.functions import json_tokens as tokens
from candlehouse.functions.json_tokens import MARKER
from candlehouse.schemas import (
    BOOLEAN,
    DOUBLE,
    FIELD_TYPES,
    FIELDS,
    LOG_SCHEMA,
    POSITION_COLUMNS,
    PRICE_COLUMNS,
    RECORDS_SCHEMA,
    STRING,
)
from candlehouse.session import repartition_small_input

# Payload keys, at the top level and nested under "window".
CODE_KEY = "종목코드"
PAYLOAD_KEYS = ("window", CODE_KEY, "open", "high", "low", "close", "candle")
WINDOW_KEYS = ("start", "end")

# Reject reasons in order of precedence. A message gets the first one that applies.
REJECT_REASONS = (
    "tombstone",
    "invalid_utf8",
    "malformed_json",
    "missing_field",
    "type_mismatch",
)
TOMBSTONE, INVALID_UTF8, MALFORMED_JSON, MISSING_FIELD, TYPE_MISMATCH = REJECT_REASONS

# Columns retained for rejected messages.
REJECT_COLUMNS = (*POSITION_COLUMNS, "timestamp", "value", "reject_reason")

# The feed's standard layout. Values are restricted to the characters used in timestamps, codes, labels and
# positive prices, so any match is valid JSON and no value can contain a comma.
_TEXT_PATTERN = r'"([0123456789TZm:.-]*)"'
_NUMBER_PATTERN = r"([1-9][0-9]*(?:\.[0-9]+|))"
_FAST_PATH_PATTERN = (
    rf'\{{"window":\{{"start":{_TEXT_PATTERN},"end":{_TEXT_PATTERN}\}},"{CODE_KEY}":{_TEXT_PATTERN},'
    rf'"open":{_NUMBER_PATTERN},"high":{_NUMBER_PATTERN},"low":{_NUMBER_PATTERN},"close":{_NUMBER_PATTERN},"candle":{_TEXT_PATTERN}'
    r'(?:,"volume":[1-9][0-9]*|)\}'
)
_FAST_PATH_TYPES = dict(
    zip(
        PAYLOAD_KEYS,
        ("object", "string", "number", "number", "number", "number", "string"),
    )
)


def message_text() -> Column:
    """Return the message value as a string, or null for tombstones and invalid UTF-8."""
    text = F.col("value").cast("string")
    return F.when(F.is_valid_utf8(text), text)


def classify_messages(log: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``reject_reason`` and the eight candle fields, which are meaningful only when ``reject_reason`` is null.

    ``lenient`` tolerates two known producer bugs: the stock code sent under the key ``stock_code``, and prices
    sent as numeric strings.
    """
    fast_path, fallback, parsed = _build_parse_expressions(log.sparkSession, lenient)
    parse_results = (
        repartition_small_input(log, "offset")
        .withColumn("_usual", fast_path)
        .withColumn("_general", fallback)
    )
    # A single-row generator blocks predicate pushdown, which would repeat the parsing for each downstream filter.
    return parse_results.select(*log.columns, F.inline(F.array(parsed)))


def accepted(log: DataFrame) -> DataFrame:
    """Return well-formed messages with their metadata and parsed fields, dropping the raw key and value."""
    return (
        classify_messages(log)
        .filter(F.col("reject_reason").isNull())
        .drop("key", "value", "reject_reason")
    )


def rejected(log: DataFrame) -> DataFrame:
    """Return rejected messages with their raw value and reject reason."""
    return (
        classify_messages(log)
        .filter(F.col("reject_reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def records(log: DataFrame) -> DataFrame:
    """Return one flat record per well-formed message, with its log position and timestamp in epoch milliseconds."""
    return (
        accepted(log)
        .withColumn("timestamp", F.unix_millis("timestamp"))
        .select(*RECORDS_SCHEMA.names)
    )


def with_extra_fields(
    log: DataFrame, extra_fields: Mapping[str, DataType]
) -> DataFrame:
    """Add a column for each payload key in ``extra_fields``. Values are meaningful only for well-formed messages."""
    return (
        log.withColumns(
            {
                key: extract_extra_field(key, data_type)
                for key, data_type in extra_fields.items()
            }
        )
        if extra_fields
        else log
    )


def extract_extra_field(key: str, data_type: DataType) -> Column:
    """Extract the last occurrence of a top-level key as an integer, double, string or boolean.

    A missing key or type mismatch yields null and never rejects the message. Integers must have no fraction or
    exponent and must fit in ``data_type``.
    """
    if not key.isidentifier() or key.lower() in (
        *LOG_SCHEMA.names,
        *FIELDS,
        "reject_reason",
    ):
        raise SchemaChangeError(
            f"the key {key!r} cannot be the name of a column of messages"
        )
    text = F.col("value").cast("string")
    # Producers append new keys, so try a regex on the suffix first. Skip parsing if the message contains
    # neither the key nor an escape sequence.
    trailing_value = F.regexp_extract(
        F.right(text, F.lit(len(key) + 32)), rf',"{key}":(-?[0-9]+)\}}\z', 1
    )
    parsed_value = tokens.parse_single_object(
        message_text(), tokens.schema_for_keys(key)
    )[MARKER + key]
    token = F.when(
        text.contains(key) | text.contains("\\"),
        F.coalesce(F.nullif(trailing_value, F.lit("")), parsed_value),
    )
    return tokens.let(token, lambda value: _cast_token(value, data_type))


def payload_shape() -> Column:
    """Return a JSON object mapping each top-level key, prefixed with ``MARKER``, to its JSON type name.

    The result is null unless the message is exactly one JSON object. Duplicate keys are preserved.
    """
    text = F.col("value").cast("string")
    base_types = {
        MARKER + key: json_type for key, json_type in _FAST_PATH_TYPES.items()
    }
    fast_path_shape = F.when(text.endswith('"}'), json.dumps(base_types)).otherwise(
        json.dumps(base_types | {MARKER + "volume": "number"})
    )
    payload = tokens.parse_single_object(message_text(), tokens.ANY_KEYS_SCHEMA)
    json_types = F.transform_values(payload, lambda _, token: tokens.json_type(token))
    return F.when(text.rlike(rf"\A{_FAST_PATH_PATTERN}\z"), fast_path_shape).otherwise(
        F.to_json(json_types)
    )


@lru_cache(maxsize=4)
def _build_parse_expressions(
    _: SparkSession, lenient: bool
) -> tuple[Column, Column, Column]:
    """Build the fast-path, fallback and combined expressions. Cached per session because they are slow to build."""
    fast_path = F.col("_usual")
    fields = [
        fast_path[index].cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    ]
    fast_path_result = F.struct(
        F.lit(None).cast("string").alias("reject_reason"), *fields
    )
    fallback = F.when(fast_path[FIELDS.index("open")] == "", _parse_strict(lenient))
    return _parse_fast_path(), fallback, F.coalesce("_general", fast_path_result)


def _cast_token(token: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(token.rlike(r"\A-?[0-9]+\z"), token.try_cast(data_type))
    if data_type == DOUBLE:
        return tokens.as_number(token)
    if data_type == STRING:
        return F.when(token.startswith(MARKER), tokens.as_text(token))
    if data_type == BOOLEAN:
        return F.when(token.isin("true", "false"), token == "true")
    raise SchemaChangeError(f"a key cannot be read as {data_type.simpleString()}")


def _parse_fast_path() -> Column:
    """Extract the eight field values from a message in the standard layout, or eight empty strings otherwise."""
    text = F.coalesce(F.col("value").cast("string"), F.lit(""))
    return F.split(
        F.regexp_replace(
            text, rf"\A(?:{_FAST_PATH_PATTERN}\z|(?s:.*))", "$1,$2,$3,$4,$5,$6,$7,$8"
        ),
        ",",
    )


def _parse_strict(lenient: bool) -> Column:
    """Parse a message in any layout into a struct of its reject reason and fields."""

    def extract_field_tokens(payload: Column) -> Column:
        code = payload[MARKER + CODE_KEY]
        prices = [payload[MARKER + name] for name in PRICE_COLUMNS]
        if lenient:
            code = F.coalesce(code, payload[MARKER + "stock_code"])
            prices = [
                F.regexp_replace(price, r"\A:([0-9]+(?:\.[0-9]+)?)\z", "$1")
                for price in prices
            ]
        window = tokens.parse_nested_object(
            payload[MARKER + "window"], tokens.schema_for_keys(*WINDOW_KEYS)
        )
        bounds = tokens.let(
            window,
            lambda window_fields: F.array(
                *(window_fields[MARKER + key] for key in WINDOW_KEYS)
            ),
        )
        return F.when(
            payload.isNotNull(),
            F.concat(bounds, F.array(code, *prices, payload[MARKER + "candle"])),
        )

    def validate_and_cast(field_tokens: Column) -> Column:
        token_by_field = {
            name: field_tokens[index] for index, name in enumerate(FIELDS)
        }
        reject_reason = (
            F.when(F.col("value").isNull(), TOMBSTONE)
            .when(message_text().isNull(), INVALID_UTF8)
            .when(field_tokens.isNull(), MALFORMED_JSON)
            .when(F.exists(field_tokens, lambda value: value.isNull()), MISSING_FIELD)
            .when(
                ~F.forall(
                    F.array(*(token_by_field[name] for name in PRICE_COLUMNS)),
                    tokens.is_number_or_null,
                ),
                TYPE_MISMATCH,
            )
        )
        fields = [
            (tokens.as_number if name in PRICE_COLUMNS else tokens.as_text)(
                token_by_field[name]
            ).alias(name)
            for name in FIELDS
        ]
        return F.struct(reject_reason.alias("reject_reason"), *fields)

    payload = tokens.parse_single_object(
        message_text(), tokens.schema_for_keys(*PAYLOAD_KEYS, "stock_code")
    )
    return tokens.let(tokens.let(payload, extract_field_tokens), validate_and_cast)
