"""Fixed schemas of the records that flow through the engine.

Every field is nullable: upstream producers are loosely typed, so the engine
types values on the way in and never trusts a field to be present.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEGMENT = StructType([StructField("start", DoubleType()), StructField("text", StringType())])
SEGMENTS = ArrayType(SEGMENT)

UTTERANCE = StructType([StructField("t", StringType()), StructField("text", StringType())])
CONTEXT = ArrayType(UTTERANCE)

TRANSPORT = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The seven annotation fields the model is asked for, minus the verdict.
ANNOTATION_FIELDS = ["character", "action", "roll", "roll_type", "party_risk", "dm_hint"]

ANNOTATION = StructType(
    [
        StructField("error", StringType()),
        StructField("kept", BooleanType()),
        StructField("character", StringType()),
        StructField("action", StringType()),
        StructField("roll", IntegerType()),
        StructField("roll_type", StringType()),
        StructField("party_risk", StringType()),
        StructField("dm_hint", StringType()),
    ]
)

# The 11-field enriched record, in publication order.
ENRICHED_FIELDS = [
    "event_time",
    "session_id",
    "campaign",
    "raw_text",
    "character",
    "action",
    "roll",
    "roll_type",
    "party_risk",
    "dm_hint",
    "ingest_ts",
]

ENRICHED = StructType(
    [
        StructField(name, IntegerType() if name == "roll" else StringType())
        for name in ENRICHED_FIELDS
    ]
)

SERVED = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType())]
    + list(ENRICHED.fields)
    + [StructField("ingest_time", TimestampType()), StructField("ingest_date", DateType())]
)

SERVED_COLUMNS = [f.name for f in SERVED.fields]

ENRICHED_RESULT = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("session_id", StringType()),
        StructField("context", CONTEXT),
    ]
    + [f for f in ANNOTATION.fields]
)

__all__ = [
    "ANNOTATION",
    "ANNOTATION_FIELDS",
    "CONTEXT",
    "ENRICHED",
    "ENRICHED_FIELDS",
    "ENRICHED_RESULT",
    "SEGMENT",
    "SEGMENTS",
    "SERVED",
    "SERVED_COLUMNS",
    "TRANSPORT",
    "UTTERANCE",
]
