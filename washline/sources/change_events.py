"""Parse the change feed from JSON events delivered through a message queue or text files.

Each event has one field per feed column, with timestamps as ISO strings. ``before`` and ``after`` hold the producer's
original documents, where ``userId`` is the customer ID and ``sentAt`` is the send time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, from_json

from washline.schemas import FEED_SCHEMA, TIMESTAMP, LONG, STRING, struct

_DOCUMENT_SCHEMA = struct(
    userId=STRING, sentAt=TIMESTAMP, status=STRING, content=STRING, phone=STRING
)
_REQUIRED_FIELDS_SCHEMA = struct(
    event_id=LONG, op=STRING, path=STRING, changed_at=TIMESTAMP, received_at=TIMESTAMP
)
_EVENT_SCHEMA = struct(
    _REQUIRED_FIELDS_SCHEMA,
    before=_DOCUMENT_SCHEMA,
    after=_DOCUMENT_SCHEMA,
    unparsed=STRING,
)


def parse_change_events(
    raw_df: DataFrame, json_col: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """Split a batch or streaming DataFrame of JSON strings into parsed feed rows and unmodified invalid rows."""
    options = {"columnNameOfCorruptRecord": "unparsed", "timeZone": "UTC"}
    parsed_df = raw_df.withColumn(
        "_event", from_json(col(json_col).cast("string"), _EVENT_SCHEMA, options)
    )
    # The explode blocks predicate pushdown, which would otherwise repeat the JSON parsing for each filter.
    parsed_df = parsed_df.withColumn("_event", explode(array("_event")))
    is_valid = " AND ".join(
        [
            "_event.unparsed IS NULL",
            *(f"_event.{name} IS NOT NULL" for name in _REQUIRED_FIELDS_SCHEMA.names),
        ]
    )
    columns = (
        col(f"_event.{field.name}").cast(field.dataType).alias(field.name)
        for field in FEED_SCHEMA
    )
    return parsed_df.filter(is_valid).select(*columns), parsed_df.filter(
        f"NOT ({is_valid})"
    ).drop("_event")
