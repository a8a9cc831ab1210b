"""Column expressions for JSON messages: validation, typed field access, encoding.

Messages arrive as bytes. They are checked as UTF-8, parsed into a
``VARIANT`` with ``try_parse_json`` (which rejects truncated text and
duplicate keys instead of failing the job), and fields are read with their
JSON type so that ``3``, ``"3"``, ``3.0`` and ``true`` stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits without a leading zero ('0' itself allowed).
CANONICAL_DIGITS = r"\A(0|[1-9][0-9]*)\z"


def utf8_text(col: str | Column) -> Column:
    """Bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))


def parse_whole(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else, or null.

    ``try_parse_json`` stops after the first value, so text behind it is only
    noticed when the value stands inside an array and inside an object.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(text))


def keep_object(v: Column) -> Column:
    """The variant when it holds a JSON object, else null."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT<"), v)


def field(v: Column, name: str) -> Column:
    """A field as a VARIANT: SQL null when absent, variant null for JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def string_value(fv: Column) -> Column:
    """A field variant's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(fv) == F.lit("STRING"), F.variant_get(fv, "$", "string"))


def string_field(v: Column, name: str) -> Column:
    """A field's text when it is a JSON string, else null."""
    return string_value(field(v, name))


def decode_base64_text(col: str | Column) -> Column:
    """Standard base64 to UTF-8 text; null for bad base64 or bad UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(F.try_to_binary(c, F.lit("base64")).cast("string"))


def to_message(*cols: str | Column, keep_nulls: bool = True) -> Column:
    """UTF-8 JSON bytes of the given columns as one object; nulls kept as JSON null."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.encode(F.to_json(F.struct(*cols), opts), "UTF-8")
