"""Order event codec: JSON order events inside stream records (key, value, topic, ...).

Decoding is permissive, as a stream consumer must be: a record that is not one complete
JSON object gives four nulls, and a missing, null or wrongly typed field gives null for
that field only. Works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.json_objects import with_whole_object

# The payload as parsed: each field keeps its JSON kind (text, number, object...), so a value
# of the wrong kind can be told apart from one of the right kind.
_PAYLOAD_SCHEMA = ("order_id: VARIANT, customer_id: VARIANT, timestamp: VARIANT, "
                   "order_value: VARIANT")

# Strict JSON: a bare NaN or Infinity is not a number.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}

# Kinds a JSON number can take after parsing.
_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# ISO-8601 date-time with seconds, up to six fractional digits and a Z or +hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

EVENT_COLUMNS = ("order_id", "customer_id", "timestamp", "order_value")


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _text(field: Column) -> Column:
    """The field when it is JSON text, else null."""
    return F.when(_kind(field) == "STRING", F.variant_get(field, "$", "string"))


def _number(field: Column) -> Column:
    """The field as a double when it is a JSON number, else null."""
    kind = _kind(field)
    is_number = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(field, "$", "double"))


def typed_event_fields(parsed: Column) -> list[Column]:
    """The four typed event columns from the parsed payload, null when that is not one complete JSON object.

    Ids and the event time must be JSON text, the order value a JSON number; a value of
    another kind (a number for an id, text such as "23,50" for the value) gives null.
    """
    ts_text = _text(parsed["timestamp"])
    ts = F.when(ts_text.rlike(ISO_INSTANT_PATTERN), ts_text.try_cast("timestamp"))
    return [_text(parsed["order_id"]).alias("order_id"),
            _text(parsed["customer_id"]).alias("customer_id"),
            ts.alias("timestamp"), _number(parsed["order_value"]).alias("order_value")]


def decode_order_events(records: DataFrame, topic: str | None = "order_events",
                        keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Typed order events from stream records of ``topic`` (all topics when None).

    ``keep`` names record columns to carry along in front of the event fields (for
    example ``partition`` and ``offset``); key and broker fields are dropped otherwise.
    The JSON is parsed once per record.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    rows = records.select(*keep, F.col("value").cast("string").alias("_text"))
    kept = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns if c != "_text"]
    parsed = with_whole_object(rows, "_p", F.col("_text"), _PAYLOAD_SCHEMA, _JSON_OPTIONS)
    return parsed.select(*kept, *typed_event_fields(F.col("_p")))


def encode_order_events(orders: DataFrame, topic: str = "order_events") -> DataFrame:
    """Order rows as stream records ``key, value, topic`` carrying one JSON event each.

    The value always has the four keys ``order_id, customer_id, timestamp, order_value``
    (null written as JSON null); ``timestamp`` is ``order_ts`` as ISO-8601 text with its
    UTC offset and microseconds, ``order_value`` is ``amount`` as a JSON number.
    """
    event = F.struct(
        F.col("order_id").alias("order_id"),
        F.col("customer_id").alias("customer_id"),
        F.date_format("order_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
        F.col("amount").alias("order_value"))
    value = F.to_json(event, {"ignoreNullFields": "false"})
    return orders.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(value, "UTF-8").alias("value"),
                         F.lit(topic).alias("topic"))
