"""The event topic: decoding, encoding and streaming of keyed event records.

Records have the Kafka shape `(key, value, topic, partition, offset,
timestamp, timestamp_type)`. The value is the UTF-8 JSON of one event and is
decoded with the fixed raw event schema, so unknown fields are ignored,
invalid JSON decodes to an all-null event and a mistyped field becomes null
while its siblings survive. Catalyst prunes the parsed schema down to the
fields a query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from touchline.schemas import FEED_RECORD_DDL, RAW_EVENT_DDL

UNKNOWN_MATCH_KEY = "unknown_match"
# Field that marks the end of a parsed value; events have no such field.
END = "_end_of_value"

# Defaults of the live consumer: a 10-second trigger and 1,000 offsets per trigger.
DEFAULT_TRIGGER = "10 seconds"
DEFAULT_MAX_OFFSETS = 1000


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch export of the event topic (Parquet with the record columns)."""
    return spark.read.parquet(path)


def value_text(records: DataFrame | None = None) -> Column:
    """The record value decoded as UTF-8 text."""
    return F.col("value").cast("string")


def key_text() -> Column:
    """The record key decoded as UTF-8 text."""
    return F.col("key").cast("string")


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each record value with the raw event schema and expand it to columns.

    `keep` names record columns (such as `partition`, `offset`) to carry along.
    A value that is not exactly one JSON object gives nulls; of repeated keys the
    last one counts.
    """
    return decode_events(records, value_text(), keep)


def decode_events(rows: DataFrame, text: Column, keep: Sequence[str] = (), schema: str = RAW_EVENT_DDL) -> DataFrame:
    """The fields of `schema` in a JSON text column, behind the columns named in `keep`.

    The event is expanded by a one-row generator, so filters on event fields
    stay above the parse: each text is parsed once, in the task that holds
    it, instead of once per filtered field below an exchange. Text fields are
    read with their JSON type, so that a number among them is null, not text.
    """
    parsed = rows.select(*keep, F.inline(F.transform(F.array(_with_end(text, schema.replace("string", "variant"))), _only_event)))
    fields = [f for f in parsed.schema.fields if f.name not in (*keep, END)]
    return parsed.select(*keep, *(_with_text(F.col(f.name), f.dataType).alias(f.name) for f in fields))


def _with_end(text: Column, schema: str) -> Column:
    """The text parsed as the first object of an array whose second one marks the end.

    The parser stops behind the first value. In a text that is more or less than
    one object the array breaks, or the mark isn't second.
    """
    array = F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]'))
    return F.from_json(array, f"array<struct<{schema}, {END} boolean>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _only_event(parsed: Column) -> Column:
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[END], F.get(parsed, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    parsed = F.transform(F.array(_with_end(text, "id variant")), _only_event)
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")) & F.get(parsed, F.lit(0)).isNotNull()


def _with_text(value: Column, kind: DataType) -> Column:
    """The value with every variant inside as text, null unless it is a JSON string."""
    if isinstance(kind, VariantType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, StructType):
        return F.struct(*(_with_text(value[f.name], f.dataType).alias(f.name) for f in kind.fields))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        return F.transform(value, lambda element: _with_text(element, kind.elementType))
    return value


def encode_records(events: DataFrame, match_id: str = "match_id") -> DataFrame:
    """Event rows to `(key, value)` records.

    The key is the match id, or `unknown_match` when it is null or empty. The
    value is the JSON of the event's columns with nulls written out and
    non-ASCII characters kept.
    """
    key = F.coalesce(F.nullif(F.col(match_id), F.lit("")), F.lit(UNKNOWN_MATCH_KEY))
    value = F.to_json(F.struct(*[F.col(c) for c in events.columns]), {"ignoreNullFields": "false"})
    return events.select(key.alias("key"), value.alias("value"))


def write_kafka(
    records: DataFrame,
    servers: str,
    topic: str,
    order_by: str | None = "seq",
    retries: int = 5,
) -> None:
    """Publish `(key, value)` records to a Kafka topic.

    Each key's records go through one task in `order_by` order, and the
    producer is idempotent, waits for all replicas and retries up to `retries`
    times, so the order per key survives retries.
    """
    out = records.repartition("key")
    if order_by:
        out = out.sortWithinPartitions(order_by)
    (
        out.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", str(retries))
        .option("kafka.enable.idempotence", "true")
        .save()
    )


def read_event_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "kafka",
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = DEFAULT_MAX_OFFSETS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of event records.

    With `fmt="kafka"`, `source` is `servers/topic` and the stream subscribes
    to that topic from `starting_offsets`, taking at most `max_per_trigger`
    offsets per micro-batch. With `fmt="parquet"`, `source` is a folder of
    record exports with the same columns, read as a file stream that takes at
    most `max_per_trigger` files per micro-batch.
    """
    if fmt == "kafka":
        servers, _, topic = source.partition("/")
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    else:
        reader = spark.readStream.format(fmt).schema(FEED_RECORD_DDL)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load() if fmt == "kafka" else reader.load(source)
