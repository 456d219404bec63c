"""Strict parsing of JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_objects(value: Column, schema: T.StructType) -> Column:
    """The value parsed as the inside of a JSON array, so that trailing text is an error.

    A text could close that array itself and open another one. One that might must also be
    sound as a field of an object: no text closes both.
    """
    inside_array = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), STRICT)
    fields = F.json_object_keys(F.concat(F.lit('{"value":'), value, F.lit("}")))
    return F.when(~value.rlike(r"\}\s*\]") | (F.size(fields) == 1), inside_array)


def single_object(parsed: Column) -> Column:
    """The one object of ``parse_objects``, or null if the value is anything else."""
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
