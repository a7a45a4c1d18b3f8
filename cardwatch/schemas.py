"""Column names and schemas of the transaction data at each stage."""

from __future__ import annotations

from pyspark.sql import types as T

# Business names of the eight published transaction fields, in wire order,
# and the masked names that stand for them (V0 is TRX_ID, ..., V7 is ON_NIGHT).
WIRE_FIELDS = [
    "TRX_ID",
    "TRX_DATETIME",
    "CLIENT_ID",
    "TERMINAL_ID",
    "TRX_AMOUNT",
    "TRX_SECONDS",
    "IS_FRAUD",
    "ON_NIGHT",
]
MASKED_FIELDS = [f"V{i}" for i in range(len(WIRE_FIELDS))]

# Spark type of each wire field once typed.
WIRE_TYPES = {
    "TRX_ID": T.LongType(),
    "TRX_DATETIME": T.LongType(),  # epoch milliseconds
    "CLIENT_ID": T.LongType(),
    "TERMINAL_ID": T.LongType(),
    "TRX_AMOUNT": T.DoubleType(),
    "TRX_SECONDS": T.IntegerType(),
    "IS_FRAUD": T.DoubleType(),
    "ON_NIGHT": T.IntegerType(),
}

WIRE_SCHEMA = T.StructType([T.StructField(n, WIRE_TYPES[n], True) for n in WIRE_FIELDS])

# The eleven-column training layout, bound by position when read from CSV.
TRAINING_COLUMNS = [
    "TRX_ID",
    "TRX_DATETIME",
    "CLIENT_ID",
    "TERMINAL_ID",
    "TRX_AMOUNT",
    "TRX_SECONDS",
    "TRX_DAYS",
    "IS_FRAUD",
    "FRAUD_SCENARIO",
    "ON_WEEKEND",
    "ON_NIGHT",
]
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("TRX_ID", T.LongType(), True),
        T.StructField("TRX_DATETIME", T.TimestampType(), True),
        T.StructField("CLIENT_ID", T.LongType(), True),
        T.StructField("TERMINAL_ID", T.LongType(), True),
        T.StructField("TRX_AMOUNT", T.DoubleType(), True),
        T.StructField("TRX_SECONDS", T.IntegerType(), True),
        T.StructField("TRX_DAYS", T.IntegerType(), True),
        T.StructField("IS_FRAUD", T.DoubleType(), True),
        T.StructField("FRAUD_SCENARIO", T.IntegerType(), True),
        T.StructField("ON_WEEKEND", T.IntegerType(), True),
        T.StructField("ON_NIGHT", T.IntegerType(), True),
    ]
)

# Columns the simulator keeps internally and never publishes or trains on.
INTERNAL_COLUMNS = ["TRX_DAYS", "FRAUD_SCENARIO"]

# Ingest metadata that is removed before typed rows move on; @timestamp stays.
INGEST_METADATA_COLUMNS = ["log", "file", "@version", "host", "message", "tags", "event"]

PAYMENT_COLUMNS = ["payment_id", "client_id", "terminal_id", "trx_amount", "trx_seconds", "trx_days"]
