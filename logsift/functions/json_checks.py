"""Typed access to JSON document bodies through Spark's VARIANT type.

``try_parse_json`` parses a body once per row (null when it is not valid JSON);
``schema_of_variant`` then tells the JSON type of each field exactly, so a
number written as text, a single string where a list is expected or a fraction
where an integer is expected are all told apart without any Python code.

A field spec maps each declared field name to one of:

* ``"text"``      - a JSON string,
* ``"int32"``     - a JSON integer within the 32-bit range,
* ``"text_list"`` - a JSON array of strings.

Missing fields and JSON null are always acceptable and read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
SPARK_TYPES = {"text": "string", "int32": "int", "text_list": "array<string>"}


def parse(body: Column | str) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b)


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (false when it is not, or did not parse)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column, name: str) -> Column:
    """JSON type of a field (``STRING``, ``BIGINT``, ``ARRAY<...>``, ``VOID`` for null); null if missing."""
    return F.schema_of_variant(field(v, name))


def type_ok(v: Column, name: str, ftype: str) -> Column:
    k = kind(v, name)
    absent = k.isNull() | (k == "VOID")
    if ftype == "text":
        return absent | (k == "STRING")
    if ftype == "int32":
        n = F.try_variant_get(v, f"$.{name}", "bigint")
        return absent | ((k == "BIGINT") & n.between(INT32_MIN, INT32_MAX))
    if ftype == "text_list":
        return absent | k.isin("ARRAY<STRING>", "ARRAY<VOID>")
    raise ValueError(f"unknown field type {ftype}")


def value(v: Column, name: str, ftype: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", SPARK_TYPES[ftype])


def all_types_ok(v: Column, spec: dict[str, str], names=None) -> Column:
    cond = F.lit(True)
    for name in names or spec:
        cond = cond & type_ok(v, name, spec[name])
    return cond


def undeclared_keys(body: Column | str, spec: dict[str, str]) -> Column:
    """Keys of the outermost object that the spec does not declare (names are case-sensitive)."""
    b = F.col(body) if isinstance(body, str) else body
    declared = F.array(*[F.lit(k) for k in spec]).cast("array<string>")
    return F.array_except(F.coalesce(F.json_object_keys(b), F.array().cast("array<string>")), declared)


def check_reason(body: Column | str, v: Column, spec: dict[str, str]) -> Column:
    """First failed rule: ``malformed``, ``undeclared_field``, ``bad_type``; null when the body conforms."""
    return (
        F.when(~is_object(v), F.lit("malformed"))
        .when(F.size(undeclared_keys(body, spec)) > 0, F.lit("undeclared_field"))
        .when(~all_types_ok(v, spec), F.lit("bad_type"))
    )


def repaired_value(v: Column, name: str, ftype: str) -> tuple[Column, Column]:
    """(repairable, value) after the standard repairs.

    Integers may be given as the text of an integer and a list of text may be given
    as one text, which is wrapped; any other type mismatch cannot be repaired.
    """
    k = kind(v, name)
    if ftype == "int32":
        text = F.try_variant_get(v, f"$.{name}", "string")
        from_text = F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).cast("decimal(38,0)"))
        n = F.when(k == "STRING", from_text).otherwise(F.try_variant_get(v, f"$.{name}", "bigint").cast("decimal(38,0)"))
        ok = type_ok(v, name, ftype) | ((k == "STRING") & n.between(INT32_MIN, INT32_MAX))
        return ok, F.when(ok, n.cast("int"))
    if ftype == "text_list":
        single = F.array(F.try_variant_get(v, f"$.{name}", "string"))
        ok = type_ok(v, name, ftype) | (k == "STRING")
        return ok, F.when(k == "STRING", single).otherwise(value(v, name, ftype))
    return type_ok(v, name, ftype), value(v, name, ftype)
