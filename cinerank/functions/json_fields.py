"""Typed access to JSON payloads.

Payloads are parsed once into a VARIANT with ``try_parse_json`` (malformed text gives null). A field is
read only when its JSON token has the wanted kind, so ``"userId": "265"`` or ``"movieId": 21.0`` give
null instead of being coerced, and a payload that is an array or a scalar is not an object.
:func:`with_fields` reads many fields of one object; :func:`json_string` reads a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The parser stops after the first value. Read as the first item of an array, text with anything
# behind that value either breaks the array or displaces this second item.
_END = "end of the payload"


def parse(text: Column | str) -> Column:
    """VARIANT of the JSON text, or null for null, empty or malformed text and for text that holds
    more than one value."""
    text = F.col(text) if isinstance(text, str) else text
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(items, "$[1]", "string") == _END, F.variant_get(items, "$[0]", "variant"))


def is_object(text: Column | str, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object (never null)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def _kind(parsed: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, _path(field), "variant"))


def json_string(parsed: Column, field: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_kind(parsed, field) == "STRING", F.try_variant_get(parsed, _path(field), "string"))


def _typed(value: Column, kind: str) -> Column:
    t = F.schema_of_variant(value)
    if kind == "int":
        return F.when(t == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    if kind == "int32":
        return F.when(t == "BIGINT", F.try_variant_get(value, "$", "int"))
    if kind == "number":
        numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(value, "$", "double"))
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(value, "$", "string"))
    raise ValueError(f"unknown kind {kind!r}")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a step that the optimiser does not look through.

    Without it Spark copies the parsing behind a column into every later condition and output that uses
    the column, and parses each payload that many times.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_fields(df: DataFrame, parsed: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` plus one typed column per JSON field of the VARIANT column ``parsed``.

    ``fields`` maps output names to ``(json field, kind)``, kind being ``int``, ``int32``,
    ``number`` or ``string``. The object is split into its fields once per row (one struct cast),
    then each field's token kind is checked, which is cheaper than one path lookup per field.
    """
    names = sorted({f for f, _ in fields.values()})
    struct = "struct<" + ",".join(f"`{n}`: variant" for n in names) + ">"
    split = df.withColumn("_fields", F.try_variant_get(F.col(parsed), "$", struct))
    typed = [_typed(F.col("_fields").getField(f), kind).alias(out) for out, (f, kind) in fields.items()]
    return split.select("*", *typed).drop("_fields")
