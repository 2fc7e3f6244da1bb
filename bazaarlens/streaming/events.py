"""Serialize, parse, validate and deduplicate JSON order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    rint,
    sha2,
    struct,
    to_json,
    try_validate_utf8,
    unhex,
    when,
    xxhash64,
)

from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.parsing import parse_timestamp
from bazaarlens.schemas import ORDER_EVENT, to_ddl

_AMOUNT_COLUMNS = ("price", "freight_value", "payment_value")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def event_json() -> Column:
    """Serialize all ten event fields, including nulls, as a JSON object in schema order."""
    return to_json(struct(*ORDER_EVENT), {"ignoreNullFields": "false"})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the ten event fields and a ``readable`` flag to each message, without dropping any.

    A ``payload`` that is not exactly one UTF-8 JSON object is marked unreadable and all its fields
    are null. An amount that is not a JSON number becomes null without affecting the other fields.
    """
    # from_json alone ignores trailing garbage and cannot distinguish "{}" from malformed JSON.
    # Wrapping the payload in an array followed by a sentinel requires it to be one complete
    # object. The sentinel contains the payload's hash, so the payload cannot spoof it.
    text = try_validate_utf8(col("payload").cast("string"))
    sentinel = xxhash64("payload").cast("string")
    wrapped = concat(lit("["), text, lit(',{"order_id":"'), sentinel, lit('"}]'))
    objects = from_json(
        wrapped, f"array<struct<{to_ddl(ORDER_EVENT)}>>", _STRICT_JSON_OPTIONS
    )
    # explode blocks predicate pushdown, so downstream filters do not parse the JSON again.
    parsed_df = messages.withColumn("objects", explode(array(objects)))
    event = when(get("objects", 1)["order_id"] == sentinel, get("objects", 0))
    return parsed_df.withColumn("event", event).select(
        *messages.columns, col("event").isNotNull().alias("readable"), "event.*"
    )


def order_events(messages: DataFrame) -> DataFrame:
    """Decode every message and select only the ten event fields."""
    return decode_messages(messages).select(*ORDER_EVENT)


def with_validation_outcome(decoded_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each message's first failed validation check, or ``ok``."""
    price, freight, payment = (rint(col(name) * 100) for name in _AMOUNT_COLUMNS)
    return decoded_df.withColumn(
        "outcome",
        when(~col("readable"), "unreadable")
        .when(col("order_id").isNull(), "no_order_id")
        .when(parse_timestamp(PURCHASE_TIME_COL).isNull(), "bad_time")
        .when((price + freight + payment).isNull(), "bad_amount")
        .when(price + freight != payment, "wrong_total")
        .otherwise("ok"),
    )


def deduplicate_order_events(events: DataFrame) -> DataFrame:
    """Drop events without an order id and deduplicate on all ten fields, keeping the first.

    Order ids can collide, so the id alone is not the deduplication key. Duplicates can arrive
    arbitrarily late, so state is never evicted; it stores only a 32-byte SHA-256 digest per order.
    """

    def deduplicate_within_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            digests = batch.column("digest")
            yield batch.take(pc.index_in(pc.unique(digests), value_set=digests))

    hashed_df = (
        events.filter(col("order_id").isNotNull())
        # Adding zero normalizes -0.0 to 0.0, so equal amounts serialize identically.
        .withColumns({name: col(name) + 0.0 for name in _AMOUNT_COLUMNS}).withColumn(
            "digest", unhex(sha2(event_json(), 256))
        )
    )
    # Streaming deduplication has no map-side step. Add one so that a burst of duplicates of one
    # message does not skew the shuffle toward a single task.
    locally_deduped_df = hashed_df.mapInArrow(
        deduplicate_within_batches, hashed_df.schema
    )
    return locally_deduped_df.dropDuplicates(["digest"]).drop("digest")
