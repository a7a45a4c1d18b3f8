"""Typing one transaction record, whatever encoding it arrived in.

A record is either a one-level JSON object (keys by business name or by masked
name ``V0..V7``; the business name wins) or a comma-separated line with the
eight fields in wire order.  All numbers go through the lenient conversions, so
junk becomes null and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.text import BOM, to_double_lenient, to_int_lenient, to_long_lenient
from cardwatch.schemas import MASKED_FIELDS, WIRE_FIELDS, WIRE_TYPES

# Every key a JSON record may carry, read as text so that numbers, numeric
# strings and junk can all be judged by the lenient conversions.
TEXT_RECORD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in WIRE_FIELDS + MASKED_FIELDS + ["@timestamp"]]
)


def lenient(text: Column, field: str, json_number: bool = False) -> Column:
    """Convert text to the wire type of ``field``.

    ``json_number`` marks text taken from a JSON value, where a number may be
    written in exponent form even for an integer field.
    """
    t = WIRE_TYPES[field]
    if isinstance(t, T.LongType):
        return to_long_lenient(text, json_number)
    if isinstance(t, T.IntegerType):
        return to_int_lenient(text, json_number)
    return to_double_lenient(text)


def typed_from_text_fields(fields: list[Column]) -> list[Column]:
    """The eight typed wire columns from eight text columns in wire order."""
    return [lenient(f, name).alias(name) for f, name in zip(fields, WIRE_FIELDS)]


def json_record_fields(parsed: Column, text: Column) -> list[Column]:
    """Text value per wire field of the record ``text``, parsed as ``parsed``.

    The masked name counts only where the business name is absent; an explicit null is a value.
    """
    fields = []
    for business, masked in zip(WIRE_FIELDS, MASKED_FIELDS):
        # the keys are looked up only where the parsed record can't tell
        given = parsed[masked].isNotNull() & F.array_contains(F.json_object_keys(text), business)
        fields.append(F.when(parsed[business].isNotNull(), parsed[business]).when(~given, parsed[masked]))
    return fields


def clean_line(line, trailing: str = r"\s+$") -> Column:
    """Remove a leading byte-order mark and the trailing pattern (white space by default)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^" + BOM, ""), trailing, "")


def csv_text_fields(cleaned: Column, n: int = len(WIRE_FIELDS)) -> list[Column]:
    """The first ``n`` comma-separated fields as text; missing and empty fields are null."""
    parts = F.split(cleaned, ",", -1)
    return [F.nullif(F.get(parts, i), F.lit("")) for i in range(n)]


#: Only standard JSON counts; the parser would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of body 5b1e7c"


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    The parser stops where an object ends. So the text is read as the first of two elements
    of an array, the other one being a known text: anything after the object breaks
    the array or puts something else in that place.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", STRICT_JSON)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == _END), F.lit(False))


def json_object(text: Column, schema) -> Column:
    """The text as a record of ``schema``, or null if it isn't one valid JSON object."""
    return F.when(is_json_object(text), F.from_json(text, schema, STRICT_JSON))


def json_array(text: Column) -> Column:
    """The texts of a JSON array's elements, or null if the text isn't one valid JSON array."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END}"]]')), "array<array<string>>", STRICT_JSON)
    whole = text.rlike(r"^[ \t\r\n]*\[") & (F.size(pair) == 2) & (F.get(F.get(pair, F.lit(1)), F.lit(0)) == _END)
    return F.when(whole, F.get(pair, F.lit(0)))


def typed_records(df, text: str):
    """Type the record in column ``text``: a JSON object by names, anything else as a CSV line.

    The JSON parse is materialised once as a column before the fields are read.
    """
    c = F.col(text)
    staged = df.select(
        "*",
        json_object(c, TEXT_RECORD_SCHEMA).alias("__obj"),
        F.split(clean_line(c), ",", -1).alias("__csv"),
    )
    from_json_fields = json_record_fields(F.col("__obj"), c)
    from_csv_fields = [F.nullif(F.get(F.col("__csv"), i), F.lit("")) for i in range(len(WIRE_FIELDS))]
    typed = [
        F.when(F.col("__obj").isNotNull(), lenient(j, name, True)).otherwise(lenient(t, name)).alias(name)
        for j, t, name in zip(from_json_fields, from_csv_fields, WIRE_FIELDS)
    ]
    return staged.select(*df.columns, *typed)
