"""The tagged value type of a record and the column expressions around it.

A record's value keeps its own type per row, so it is held as a struct with
one payload field per type and a ``kind`` tag naming the one that is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The kinds a record value may carry, in the order they are checked.
ALLOWED_KINDS = ("float", "int", "str", "bool", "bytes", "list")
UNSUPPORTED_KIND = "unsupported"

VALUE_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("f", T.DoubleType()),
        T.StructField("i", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("bin", T.BinaryType()),
        T.StructField("list_json", T.StringType()),
    ]
)

FLAT_VALUE_COLUMNS = ("value_kind", "value_num", "value_text")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_is_null(value: Column | str) -> Column:
    """True when a value counts as missing: a null struct, or a float whose payload is null or NaN."""
    v = _col(value)
    return v.isNull() | (
        (v["kind"] == F.lit("float")) & (v["f"].isNull() | F.isnan(v["f"]))
    )


def value_is_present(value: Column | str) -> Column:
    return ~value_is_null(value)


def value_number(value: Column | str) -> Column:
    """The numeric payload as a double for float and int values, else null."""
    v = _col(value)
    return (
        F.when(v["kind"] == "float", v["f"])
        .when(v["kind"] == "int", v["i"].cast("double"))
    )


def value_text(value: Column | str) -> Column:
    """The non-numeric payload rendered as text.

    Strings and unsupported type names as written, booleans as ``true`` or
    ``false``, bytes as upper-case hex and lists as their JSON text.
    """
    v = _col(value)
    kind = v["kind"]
    return (
        F.when(kind.isin("str", UNSUPPORTED_KIND), v["s"])
        .when(kind == "bool", F.when(v["b"], F.lit("true")).when(~v["b"], F.lit("false")))
        .when(kind == "bytes", F.upper(F.hex(v["bin"])))
        .when(kind == "list", v["list_json"])
    )


def flatten_value(value: Column | str = "record_value") -> list[Column]:
    """Three plain columns for a tagged value: kind, number and text."""
    v = _col(value)
    return [
        v["kind"].alias("value_kind"),
        value_number(v).alias("value_num"),
        value_text(v).alias("value_text"),
    ]


def _payload(kind: str, **fields: Column) -> Column:
    parts = []
    for field in VALUE_TYPE.fields:
        if field.name == "kind":
            parts.append(F.lit(kind).alias("kind"))
        elif field.name in fields:
            parts.append(fields[field.name].cast(field.dataType).alias(field.name))
        else:
            parts.append(F.lit(None).cast(field.dataType).alias(field.name))
    return F.struct(*parts)


def tag_value(c: Column | str, dtype: T.DataType) -> Column:
    """Wrap a typed column into the tagged value struct.

    A null cell, or a NaN float, gives a null struct so that it makes no
    record. Types outside the six allowed kinds are tagged ``unsupported``
    with the type name in ``s``.
    """
    col = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(col.isNotNull() & ~F.isnan(col), _payload("float", f=col))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        tagged = _payload("int", i=col)
    elif isinstance(dtype, T.StringType):
        tagged = _payload("str", s=col)
    elif isinstance(dtype, T.BooleanType):
        tagged = _payload("bool", b=col)
    elif isinstance(dtype, T.BinaryType):
        tagged = _payload("bytes", bin=col)
    elif isinstance(dtype, T.ArrayType):
        tagged = _payload("list", list_json=F.to_json(col))
    else:
        tagged = _payload(UNSUPPORTED_KIND, s=F.lit(dtype.simpleString()))
    return F.when(col.isNotNull(), tagged)


def tag_kind(c: Column | str, kind: str) -> Column:
    """Wrap a column as a value of the named kind (for long sources whose kind is known)."""
    col = _col(c)
    field = {"float": "f", "int": "i", "str": "s", "bool": "b", "bytes": "bin", "list": "list_json"}[kind]
    if kind == "list":
        payload = _payload(kind, list_json=F.to_json(col))
    else:
        payload = _payload(kind, **{field: col})
    if kind == "float":
        return F.when(col.isNotNull() & ~F.isnan(col.cast("double")), payload)
    return F.when(col.isNotNull(), payload)
