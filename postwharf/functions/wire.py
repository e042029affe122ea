"""The JSON wire format: strict object parsing and serialization of post records as JSON lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    replace,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from postwharf.functions.clock import format_wire_time
from postwharf.schemas import LONG, RECORD, struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"

# JSON allows these characters unescaped, but some readers treat them as line breaks.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def is_json_object(document: Column) -> Column:
    """Check whether ``document`` is exactly one complete JSON object, ignoring surrounding whitespace.

    ``from_json`` alone is not enough: it ignores content after the first object and tolerates malformed
    fields. The document is therefore wrapped in an array, followed by a sentinel, and is valid if the parser
    skips it and reaches the sentinel. The sentinel is the document's own hash, so the document cannot contain it.
    """
    sentinel = xxhash64(document)
    wrapped = concat(
        lit("["),
        document,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    sentinels = from_json(
        wrapped, ArrayType(struct(**{_END_SENTINEL: LONG})), _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    return document.rlike(r"\A\s*\{") & F.slice(sentinels, 2, 2).eqNullSafe(
        array(sentinel)
    )


def parse_json_object(document: Column, schema: StructType) -> Column:
    """Parse ``document`` with ``schema``, returning null unless it is exactly one complete JSON object.

    Missing, mistyped or overflowing fields become null without affecting the others. The result is a single-row
    generator, which blocks predicate pushdown so that each document is parsed only once.
    """
    return explode(
        array(
            when(
                is_json_object(document),
                from_json(document, schema, _STRICT_JSON_OPTIONS),
            )
        )
    )


def parse_json_items(items: Column, schema: StructType) -> Column:
    """Parse each JSON string in an array separately so that a malformed item cannot affect the others.

    Null items stay null. Any other non-object item becomes a struct with all fields null.
    """

    def parse_item(item: Column) -> Column:
        return from_json(
            when(~item.startswith("{"), "{}").otherwise(item),
            schema,
            _STRICT_JSON_OPTIONS,
        )

    return transform(items, parse_item)


def record_to_json_line() -> Column:
    """Serialize the twelve record columns as one JSON line, in schema order and with explicit nulls."""
    fields = [
        format_wire_time(name).alias(name) if name == "created_at" else name
        for name in RECORD.names
    ]
    return to_json_line(F.struct(*fields))


def to_json_line(struct_column: Column) -> Column:
    """Serialize a struct as JSON, escaping Unicode line breaks so that every reader sees a single line."""
    line = to_json(struct_column, {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        line = replace(line, lit(character), lit(f"\\u{ord(character):04x}"))
    return line
