"""Which fields messages carry, and of which types.

Collection ignores fields that it doesn't know and fills missing ones with
NULL, so a change at the publisher goes unseen.  The profile shows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.messages import reject_reason
from ordertide.schemas import RECORD_FIELDS

#: A name with its colon (kept), or any other JSON string (of which only the quotes are kept).
_NAME_OR_STRING = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:)|(")[^"\\]*+(?:\\.[^"\\]*+)*+(")'


def field_types(text: Column) -> Column:
    """The top-level names of a JSON object, each with the type of its value; a repeated name comes back each time.

    Strings are emptied first.  A value's text then tells its type: no other value is empty.
    """
    emptied = F.regexp_replace(text, _NAME_OR_STRING, "$1$2$3")
    fields = F.map_entries(F.from_json(emptied, "map<string,string>", {"allowSingleQuotes": "false"}))

    def type_of(value: Column) -> Column:
        first = F.substring(value, 1, 1)
        return (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    return F.transform(fields, lambda f, at: F.struct(f["key"].alias("field"), at.alias("at"), type_of(f["value"]).alias("type")))


def profile_message_fields(messages: DataFrame, known: list[str] = RECORD_FIELDS) -> DataFrame:
    """Per field and type: the decodable messages that carry it, and the first and last time of publishing.

    ``known`` fields that a message lacks count as type ``missing``.  A name
    repeated in a message counts once, with its last value, and so do
    envelopes with the same ack id.  Payloads are reduced to names and types
    before anything is shuffled.
    """
    data = F.col("message.data")
    decoded = messages.where(reject_reason(data).isNull()).select(
        "ack_id",
        F.col("message.publish_time").alias("published"),
        F.array_sort(field_types(F.try_to_binary(data, F.lit("base64")).cast("string"))).alias("fields"),
    )
    once = decoded.dropDuplicates(["ack_id"])
    # Sorted by name and place, the last of equal names is the one that another name follows.
    following = F.col("fields")
    last = F.filter("fields", lambda f, at: ~F.coalesce(F.get(following, at + 1)["field"] == f["field"], F.lit(False)))
    carried = F.transform(last, lambda f: F.struct(f["field"].alias("field"), f["type"].alias("type")))
    lacking = F.array_except(F.array(*[F.lit(name) for name in known]), F.transform("fields", lambda f: f["field"]))
    missing = F.transform(lacking, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("type")))
    return (
        once.select("published", F.explode(F.concat(carried, missing)).alias("f"))
        .groupBy("f.field", "f.type")
        .agg(F.count("*").alias("messages"), F.min("published").alias("first_published"), F.max("published").alias("last_published"))
        .select("field", "type", F.col("field").isin(known).alias("known"), "messages", "first_published", "last_published")
    )
