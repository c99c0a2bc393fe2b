"""JSON payload helpers built on Spark's VARIANT type.

Payloads are parsed once into a variant; field presence, JSON null and JSON type
are then read per field with ``variant_get`` and ``schema_of_variant``:

* a missing key gives SQL NULL for the type;
* a JSON ``null`` gives ``VOID``;
* other values give ``STRING``, ``BOOLEAN``, ``BIGINT``/``DECIMAL(p,s)``/``DOUBLE``,
  ``OBJECT<...>`` or ``ARRAY<...>``.

``try_parse_json`` reads the first JSON value of a text and ignores what follows
it. :func:`strict_object` detects trailing text exactly by parsing the payload
inside two different wrappers, ``[text]`` and ``{"k":text}``: text after the first
value can close the first wrapper only if it starts with ``]`` and the second only
if it starts with ``}``, so both parse as one complete value only when nothing but
white space follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date-time with a mandatory zone offset (Z or +hh:mm).
ISO_OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
# Hyphenated UUID text.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
CARD_PATTERN = r"^CARD-[0-9]{6}$"
USER_PATTERN = r"^USER-[0-9]{6}$"

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def payload_text(value: Column) -> Column:
    """Message bytes as text (invalid UTF-8 bytes read as U+FFFD)."""
    return value.cast("string")


def lenient_object(text: Column) -> Column:
    """The first JSON value of the text as a variant, if it is an object; else null."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def strict_object(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON object (white space may follow)."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    first = F.variant_get(listed, "$[0]", "variant")
    one = F.schema_of_variant(listed).startswith("ARRAY") & (
        F.variant_get(listed, "$[1]", "variant").isNull()
    )
    return F.when(one & keyed.isNotNull() & F.schema_of_variant(first).startswith("OBJECT"), first)


def field(v: Column, path: str) -> Column:
    """The value at a JSON path as a variant (SQL NULL when the key is missing)."""
    return F.variant_get(v, path, "variant")


def jtype(v: Column, path: str) -> Column:
    """JSON type name of the value at a path: NULL if missing, VOID if JSON null."""
    return F.schema_of_variant(field(v, path))


def is_number(t: Column) -> Column:
    return F.coalesce(t.rlike(_NUMERIC), F.lit(False))


def is_string(t: Column) -> Column:
    return F.coalesce(t == "STRING", F.lit(False))


def is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def is_absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def as_string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def as_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def object_keys(v: Column, path: str = "$") -> Column:
    """Keys of the object at a path (null if it is not an object)."""
    return F.map_keys(field(v, path).try_cast("map<string,variant>"))


def iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 date-time text with offset, else null."""
    return F.when(text.rlike(ISO_OFFSET_PATTERN), F.try_to_timestamp(text))


def decoded_rows(df: DataFrame, fields: Sequence[Column], keep: Column | None = None) -> DataFrame:
    """``df`` projected to ``fields`` (only the rows where ``keep`` holds), behind a
    generator.

    The fields read a parsed payload column computed once per row below. A filter on
    top of that projection, here or in a later query, would be pushed below it by
    the optimizer with the parse substituted into the predicate, once per field
    test, so every payload would be parsed dozens of times. Predicates are not
    pushed through a generator, so emitting each row as zero or one element of an
    array keeps the parse single.
    """
    row = F.struct(*fields)
    rows = F.array(row) if keep is None else F.array_compact(F.array(F.when(keep, row)))
    return df.select(F.explode(rows).alias("_row")).select("_row.*")
