"""Reading declared fields out of JSON text.

A text counts only if it is one JSON value and nothing else. Spark's parser ignores what
follows a value, so each text is parsed as the first element of an array that ends with a
marker: the marker comes second only if the text before it is exactly one value.

``from_json`` returns a bare number re-printed (``7.10`` becomes ``7.1``), so a
field holding a bare number takes its text as written from the object text
itself. A key is only matched where JSON allows one, right after ``{`` or
``,``; a quote inside a string value is escaped and cannot match.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"(-?[0-9][0-9.eE+-]*)"
_END = "~end"
_STRICT = {"allowSingleQuotes": "false"}


def _number_text(obj: Column, field: str) -> Column:
    pattern = r"[{,]\s*\"" + re.escape(field) + r"\"\s*:\s*" + _NUMBER + r"\s*[,}]"
    return F.nullif(F.regexp_extract(obj, pattern, 1), F.lit(""))


def select_object_fields(df: DataFrame, obj: str, fields: list[str], keep: list) -> DataFrame:
    """``keep`` and the declared ``fields`` of the JSON object text in column
    ``obj``, as text columns named by field.

    A JSON string gives its value, a bare number its text as written, and JSON
    null, a missing field or text that is not one object give null.

    Each object is parsed once, in a generator with one row as its result. The
    optimizer pushes filters below a projection and copies the definitions they
    use, but a filter on what a generator returns stays above it.
    """
    text = F.col(obj)
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]
                                      + [T.StructField(_END, T.IntegerType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), schema, _STRICT)
    # Only objects holding a bare number pay for the per-field extraction.
    bare = text.rlike(r"\"\s*:\s*-?[0-9]")

    def read(found: Column) -> Column:
        values = found["values"]
        whole = (F.size(values) == 2) & (values[1][_END] == 1)
        return F.when(whole, F.struct(*[
            F.when(found["bare"], _as_written(values[0][f], _number_text(text, f)))
            .otherwise(values[0][f]).alias(f) for f in fields]))

    once = F.transform(F.array(F.struct(parsed.alias("values"), bare.alias("bare"))), read)
    return df.select(*keep, F.inline_outer(once))


def _as_written(parsed: Column, number: Column) -> Column:
    """``number`` where it is the same number as the parsed value; a nested field of the
    same name may have matched instead."""
    return F.when(parsed.try_cast("double") == number.try_cast("double"), number).otherwise(parsed)


def array_elements(text: Column) -> Column:
    """The elements of a JSON array, each as text (a JSON string as its value); null for
    text that is not one array."""
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END}"]]')), "array<array<string>>", _STRICT)
    return F.transform(F.array(framed), lambda parts: F.when(
        (F.size(parts) == 2) & (parts[1][0] == _END), parts[0]))[0]


def array_objects(text: Column) -> Column:
    """The elements of a JSON array as structs ``(element, is_object)``; null for text that
    is not one array. A JSON string that holds the text of an object is not an object."""
    # No bracket follows a quote unless a string begins with it, so few texts are parsed twice.
    strings = F.when(text.rlike(r"\"\s*\{"), F.transform(
        F.from_json(text, "array<variant>", _STRICT), lambda v: F.schema_of_variant(v) == "STRING"))
    return F.zip_with(array_elements(text), F.coalesce(strings, F.array().cast("array<boolean>")),
                      lambda element, is_string: F.struct(element.alias("element"), (
                          F.coalesce(element.startswith("{"), F.lit(False))
                          & ~F.coalesce(is_string, F.lit(False))).alias("is_object")))


def has_key(obj, key: str) -> Column:
    """True when the JSON object text has ``key`` at its top level, even if null."""
    obj = F.col(obj) if isinstance(obj, str) else obj
    return F.coalesce(F.array_contains(F.json_object_keys(obj), F.lit(key)), F.lit(False))
