"""Decoding topic messages into bronze text rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Line breaks (CRLF counted once) and tabs, each replaced by one space.
LINE_BREAKS_AND_TABS = r"\r\n|[\r\n\t]"


def sanitize_text(c: Column) -> Column:
    """Tabs and line breaks become one space each, nothing is trimmed, and an
    empty result becomes NULL."""
    return F.nullif(F.regexp_replace(c, LINE_BREAKS_AND_TABS, " "), F.lit(""))


def first_message_keys(log: DataFrame, topic: str) -> list[str]:
    """Keys of the topic's first message with a value (lowest partition, then offset), in order.

    Two small reads: the smallest ``(partition, offset)``, then that single
    message, which the Parquet reader finds through pushed-down equality
    filters. Only the key list of one message reaches the driver. A topic
    without values has no keys; a first message that is not a JSON object is an error.
    """
    in_topic = log.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    first = in_topic.agg(F.min(F.struct("partition", "offset")).alias("p")).first()
    if first is None or first["p"] is None:
        return []
    position = (F.col("partition") == F.lit(first["p"]["partition"])) & (F.col("offset") == F.lit(first["p"]["offset"]))
    keys = in_topic.where(position).select(F.json_object_keys("value").alias("keys")).first()
    if not keys["keys"]:
        raise ValueError(f"the first message of {topic} is not a JSON object with keys")
    return list(keys["keys"])


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def decode_messages(messages: DataFrame, columns: list[str]) -> DataFrame:
    """One text row per message with the given columns.

    Values are read as text (a non-string JSON value keeps its JSON text), JSON
    ``null`` and absent keys give NULL, other keys are ignored, and text is
    sanitized. A NULL value gives
    a row of NULLs. Any other value that is not one JSON object fails the query.
    """
    # Parsed as the only element of an array, a value with anything beside one
    # object is an error. inline_outer keeps the parsed object from being
    # computed again for each column or pushed-down filter.
    rows = F.from_json(F.concat(F.lit("["), F.coalesce("value", F.lit("{}")), F.lit("]")), ArrayType(text_schema(columns)), {"mode": "FAILFAST"})
    single = F.when((F.size(rows) == 1) & F.get(rows, 0).isNotNull(), rows).otherwise(F.raise_error(F.lit("a message is not one JSON object")))
    parsed = messages.select(F.inline_outer(single))
    return parsed.select(*[sanitize_text(F.col(f"`{c}`")).alias(c) for c in columns])


# Why a message's record doesn't fit its columns, in the order of the checks.
UNREADABLE, TOO_LONG, TOO_SHORT = "unreadable", "too long", "too short"

# JSON as the standard has it: Spark's parser is more lenient unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "#end"


def sort_messages(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Each message either as a decoded ``record`` or with the ``reason`` it is set aside.

    The reasons are: ``unreadable``, the value is NULL or anything but exactly one
    JSON object; ``too long``, the object has a key that is no column; ``too short``,
    a column's key is absent or JSON ``null``. The first that applies counts. The
    record is decoded as :func:`decode_messages` does. Messages set aside keep their
    value and have no record; the others have no reason and no value. No message
    fails the query.
    """
    # The value is parsed as the first element of an array that ends with a checksum of
    # it: if anything follows the object, the checksum isn't found in second place.
    checksum = F.xxhash64("value").cast("string")
    array = F.concat(F.lit("["), F.col("value"), F.lit(f',{{"{END}":"'), checksum, F.lit('"}]'))
    element = StructType([*text_schema(columns).fields, StructField(END, StringType())])
    parsed = messages.select(
        "topic", "partition", "offset", "value",
        F.from_json(array, ArrayType(element), STRICT_JSON).alias("parsed"),
        F.json_object_keys("value").alias("keys"),
    )
    found = F.get("parsed", F.lit(0))
    readable = found.isNotNull() & (F.get("parsed", F.lit(1))[END] == checksum)
    cells = [found[c] for c in columns]
    reason = (
        F.when(~F.coalesce(readable, F.lit(False)), UNREADABLE)
        .when(F.size(F.array_except("keys", F.array(*[F.lit(c) for c in columns]))) > 0, TOO_LONG)
        .when(F.exists(F.array(*cells), lambda c: c.isNull()), TOO_SHORT)
    )
    record = F.struct(*[sanitize_text(cell).alias(c) for cell, c in zip(cells, columns)])
    return parsed.select("topic", "partition", "offset", "value", reason.alias("reason"), record.alias("record")).select(
        "topic",
        "partition",
        "offset",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.col("record")).alias("record"),
    )
