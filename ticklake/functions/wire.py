"""Column expressions for the tick wire format: one UTF-8 JSON object per message.

Decoding parses each body once with ``from_json`` into VARIANT fields, so the
JSON type of every field is known exactly (a quoted price stays a string, 2.5
stays a decimal) without a Python UDF. Trailing text after the first complete
JSON value and surrounding white space are ignored; single quotes are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions.time import iso_text, parse_instant
from ticklake.schema import PRICE, WIRE_FIELDS

CORRUPT = "_corrupt"
_PARSE_SCHEMA = ", ".join([f"{name} VARIANT" for name in WIRE_FIELDS] + [f"{CORRUPT} STRING"])
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

_INTEGRAL_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def body_text(value: Column) -> Column:
    """The message body as text, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_body(text: Column) -> Column:
    """Struct of the seven wire fields as VARIANT plus ``_corrupt``.

    The struct is null for empty or blank text; ``_corrupt`` is set when the
    text does not start with a complete JSON object.
    """
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def json_kind(field: Column) -> Column:
    """JSON type of a VARIANT field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID for null, ..."""
    return F.schema_of_variant(field)


def is_json_string(field: Column) -> Column:
    return json_kind(field) == F.lit("STRING")


def is_json_integer(field: Column) -> Column:
    return json_kind(field).isin(_INTEGRAL_KINDS)


def is_json_number(field: Column) -> Column:
    kind = json_kind(field)
    return kind.isin(_INTEGRAL_KINDS + ["FLOAT", "DOUBLE"]) | kind.startswith("DECIMAL")


def is_present(field: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return field.isNotNull() & ~F.is_variant_null(field)


def as_string(field: Column) -> Column:
    return F.try_variant_get(field, "$", "string")


def as_price(field: Column) -> Column:
    """A JSON number rounded half up to four decimals; null when it overflows DECIMAL(12,4)."""
    return F.try_variant_get(field, "$", PRICE.simpleString())


def as_size(field: Column) -> Column:
    """A JSON integer as INT; null when it does not fit."""
    return F.try_variant_get(field, "$", "int")


def parsed_fields(parsed: Column) -> dict[str, Column]:
    """The seven VARIANT wire fields of a ``parse_body`` struct."""
    return {name: parsed.getField(name) for name in WIRE_FIELDS}


def rejection_reason(value: Column, text: Column, parsed: Column) -> Column:
    """Why a message cannot become a tick, or null when it is a valid tick.

    ``text`` is ``body_text(value)`` and ``parsed`` is ``parse_body(text)``,
    each computed once upstream. Checks run in a fixed order and the first
    failure names the reason.
    """
    f = parsed_fields(parsed)
    checks: list[tuple[Column, str]] = [
        (value.isNull(), "empty body"),
        (text.isNull(), "body is not UTF-8"),
        (parsed.isNull() | parsed.getField(CORRUPT).isNotNull(), "no JSON object at start"),
    ]
    checks += [(~is_present(f[name]), f"missing or null {name}") for name in WIRE_FIELDS]
    checks += [
        (~is_json_string(f["ts"]), "ts is not a string"),
        (parse_instant(as_string(f["ts"])).isNull(), "ts is not a zoned ISO-8601 date-time"),
        (~is_json_number(f["price"]), "price is not a JSON number"),
        (as_price(f["price"]).isNull(), "price does not fit DECIMAL(12,4)"),
        (~is_json_integer(f["size"]), "size is not a JSON integer"),
        (as_size(f["size"]).isNull(), "size does not fit INT"),
    ]
    checks += [
        (~is_json_string(f[name]), f"{name} is not a string")
        for name in ("symbol", "side", "order_type", "order_id")
    ]
    reason = F.lit(None).cast("string")
    for failed, why in reversed(checks):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    return reason


def tick_fields(parsed: Column) -> dict[str, Column]:
    """Typed tick columns from a ``parse_body`` struct (valid only where the reason is null)."""
    f = parsed_fields(parsed)
    return {
        "ts": parse_instant(as_string(f["ts"])),
        "symbol": as_string(f["symbol"]),
        "side": as_string(f["side"]),
        "price": as_price(f["price"]),
        "size": as_size(f["size"]),
        "order_type": as_string(f["order_type"]),
        "order_id": as_string(f["order_id"]),
    }


def encode_columns(ts: Column, symbol: Column, side: Column, price: Column, size: Column,
                   order_type: Column, order_id: Column) -> Column:
    """The producer's JSON message for one tick.

    Keys in wire order, no white space, ``ts`` as UTC text with seven fraction
    digits and ``Z``, ``price`` a number with four decimals, ``size`` an
    integer, and the other fields JSON strings escaped only where JSON needs it.
    """
    return F.to_json(
        F.struct(
            iso_text(ts).alias("ts"),
            symbol.alias("symbol"),
            side.alias("side"),
            price.cast(PRICE).alias("price"),
            size.cast("int").alias("size"),
            order_type.alias("order_type"),
            order_id.alias("order_id"),
        )
    )
