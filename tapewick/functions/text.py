"""Parse untrusted bytes and JSON into typed values. Malformed input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    explode_outer,
    from_json,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    substring,
    when,
)
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches control characters, nested values, premature closing braces and escapes.
_SUSPECT_JSON_CHARS_PATTERN = r"[\x00-\x1f\[{}\\]"
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def as_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_blank(data: Column) -> Column:
    """Check whether bytes are null, empty, or only spaces, tabs and line breaks."""
    # Trimming is slow, so pre-check with a comparison: blank values always sort before "!".
    may_be_blank = data < lit(b"!")
    return data.isNull() | (
        may_be_blank & (btrim(data.cast("string"), lit(" \t\r\n")) == "")
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct. All fields are null unless the text is exactly one complete object.

    `from_json` ignores trailing content after the first object and tolerates some malformed fields.
    Neither can occur in the common case of a single flat object with plain values.
    Any other input must parse both as an object member and as an array element, which only
    a single JSON value can do.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"body":' + prefix), text, lit(suffix + ',"complete":true}')
        )
        return from_json(wrapped, "complete boolean", _STRICT_JSON_OPTIONS).complete

    inner_text = substring(text.cast("binary"), 2, octet_length(text) - 2).cast(
        "string"
    )
    is_flat_object = text.endswith("}") & ~inner_text.rlike(_SUSPECT_JSON_CHARS_PATTERN)
    is_complete = is_flat_object | (
        parses_when_wrapped("", "") & parses_when_wrapped("[", "]")
    )
    return when(is_complete, from_json(text, schema, _STRICT_JSON_OPTIONS))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double. Unlike a cast, return null for "NaN", "1d" and "0x1p3"."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not re-evaluate an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push one below a generator, and this generator yields exactly one row.
    """
    return explode_outer(array(expr))


def expand_with_pushdown_barrier(struct: Column) -> Column:
    """Like `pushdown_barrier`, but expand a struct into one column per field."""
    return inline_outer(array(struct))
