"""File formats of the pipeline: the training CSV, the CSV archive, JSON
record exports and plain text lines."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.time import datetime_to_epoch_ms
from cardwatch.schemas import MASKED_FIELDS, TRAINING_COLUMNS, TRAINING_SCHEMA, WIRE_FIELDS, WIRE_SCHEMA, WIRE_TYPES

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _lookup(df: DataFrame, name: str):
    lower = {c.lower(): c for c in df.columns}
    return F.col(lower[name.lower()]) if name.lower() in lower else F.lit(None)


def read_training_csv(spark: SparkSession, path: str, schema: T.StructType = TRAINING_SCHEMA) -> DataFrame:
    """Read the headered training CSV, binding columns by position.

    The header line is skipped whatever its names say; empty fields and fields
    that do not parse as their type are null (the row is kept).
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timeZone", "UTC")
        .schema(schema)
        .csv(path)
    )


def write_training_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows in the eleven-column training layout, with a header line."""
    cols = [_lookup(df, c).cast(TRAINING_SCHEMA[c].dataType).alias(c) for c in TRAINING_COLUMNS]
    (
        df.select(*cols)
        .write.mode(mode)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timeZone", "UTC")
        .csv(path)
    )


def wire_projection(df: DataFrame) -> DataFrame:
    """The eight wire fields in order; event time as epoch milliseconds."""
    cols = []
    for name in WIRE_FIELDS:
        c = _lookup(df, name)
        if name == "TRX_DATETIME" and isinstance(_type_of(df, name), T.TimestampType):
            c = datetime_to_epoch_ms(c)
        cols.append(c.cast(WIRE_TYPES[name]).alias(name))
    return df.select(*cols)


def _type_of(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f.dataType
    return None


def append_csv_archive(df: DataFrame, path: str, delivery: str | None = None) -> None:
    """Append rows as headerless CSV lines of the eight wire fields in fixed order.

    Nulls are written as empty fields.  With the name of a ``delivery`` the rows replace
    what an earlier attempt archived under that name, so a retry doubles nothing;
    without one, appending the same rows twice doubles every line.  Keep ``path`` apart
    from any landing folder, or archived lines would be ingested again.
    """
    rows = wire_projection(df).write.option("header", False)
    if delivery is None:
        rows.mode("append").csv(path)
    else:
        rows.mode("overwrite").csv(f"{path}/delivery={quote(delivery, safe='')}")


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV archive back with the eight wire fields."""
    return spark.read.option("header", False).option("recursiveFileLookup", True).schema(WIRE_SCHEMA).csv(path)


def masked_wire_projection(df: DataFrame) -> DataFrame:
    """Wire projection under the masked names ``V0..V7``."""
    wire = wire_projection(df)
    return wire.select(*[F.col(b).alias(m) for b, m in zip(WIRE_FIELDS, MASKED_FIELDS)])


def export_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export rows as JSON Lines with masked names and epoch-millisecond times.

    Null fields are omitted from each object.
    """
    masked_wire_projection(df).write.mode(mode).option("ignoreNullFields", True).json(path)


MASKED_SCHEMA = T.StructType([T.StructField(m, WIRE_TYPES[b], True) for b, m in zip(WIRE_FIELDS, MASKED_FIELDS)])


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON records back; an omitted key reads as null."""
    return spark.read.schema(MASKED_SCHEMA).json(path)


def one_line(value: Column) -> Column:
    """The value without line ends: they become ``\\n`` and ``\\r``, and a backslash is doubled."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(written))
    return value


def original_value(line: Column) -> Column:
    """The value that :func:`one_line` made ``line`` from."""
    # doubled backslashes part the line, so that what is left of them can't be mistaken
    parts = F.split(line, r"\\\\", -1)
    ends = F.transform(parts, lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(ends, "\\")


def write_text_lines(df: DataFrame, path: str, column: str = "value", mode: str = "append") -> None:
    """Write each non-null value as one line of UTF-8 text; see :func:`one_line` for line ends in it."""
    values = df.select(one_line(F.col(column).cast("string")).alias("value"))
    values.where(F.col("value").isNotNull()).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The values that :func:`write_text_lines` wrote, one row each."""
    return spark.read.text(path).select(original_value(F.col("value")).alias("value"))
