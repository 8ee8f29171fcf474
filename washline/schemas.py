"""Explicit schemas and keys for all tables. Schemas are never inferred, so tax ids keep their leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 2)
MONEY = DecimalType(28, 2)


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Customer ids, tax ids and message ids are not unique across businesses, so every key starts with the business.
BUYER_KEY = ["cnpj", "cpf"]
CUSTOMER_KEY = ["cnpj", "customer_id"]
CAMPAIGN = ["cnpj", "campaign_type"]
RECIPIENT_KEY = [*CAMPAIGN, "customer_id"]
SEND_KEY = [*RECIPIENT_KEY, "sent_at"]
MESSAGE_KEY = [*CAMPAIGN, "message_id"]
SNAPSHOT_KEY = ["tenant_id", "campaign_type"]
TARGET_KEY = [*SNAPSHOT_KEY, "customer_id"]

TENANTS_SCHEMA = struct(tenant_id=STRING, cnpj=STRING)

REQUESTS_SCHEMA = struct(
    request_id=LONG, tenant_id=STRING, campaign_type=STRING, requested_at=TIMESTAMP
)

DRAWS_SCHEMA = struct(
    draw_id=LONG,
    cnpj=STRING,
    campaign_type=STRING,
    customer_id=STRING,
    drawn_at=TIMESTAMP,
    held_out=BOOLEAN,
)

CUSTOMERS_SCHEMA = struct(
    cnpj=STRING,
    id=LONG,
    name=STRING,
    cpf=STRING,
    phone=STRING,
    birth_ts=TIMESTAMP,
    registered_ts=TIMESTAMP,
)

# Exports can use any customer id format, so their id column is a string.
EXPORTED_CUSTOMERS_SCHEMA = struct(
    **{
        field.name: STRING if field.name == "id" else field.dataType
        for field in CUSTOMERS_SCHEMA
    }
)

SALES_SCHEMA = struct(
    cnpj=STRING,
    cpf=STRING,
    sold_at=TIMESTAMP,
    amount=PRICE,
    status=STRING,
    payment_type=STRING,
)

APP_SALES_SCHEMA = struct(struct(sale_id=LONG), SALES_SCHEMA)
SALES_FEED_SCHEMA = struct(
    struct(delivery_id=LONG), APP_SALES_SCHEMA, received_at=TIMESTAMP
)

HISTORY_SCHEMA = struct(
    cnpj=STRING,
    customer_id=STRING,
    campaign_type=STRING,
    sent_at=TIMESTAMP,
    status=STRING,
    previous_status=STRING,
    message_content=STRING,
    phone=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    metadata=struct(message_id=STRING, source=STRING),
)

MESSAGE_DOCUMENT_SCHEMA = struct(
    customer_id=STRING, sent_at=TIMESTAMP, status=STRING, content=STRING, phone=STRING
)

FEED_SCHEMA = struct(
    event_id=LONG,
    op=STRING,
    path=STRING,
    before=MESSAGE_DOCUMENT_SCHEMA,
    after=MESSAGE_DOCUMENT_SCHEMA,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

PAYLOAD_SCHEMA = struct(
    birth_date=STRING,
    registration_date=STRING,
    last_purchase_date=STRING,
    days_since_last_purchase=LONG,
    purchase_count=LONG,
    total_spent=MONEY,
)

TARGETS_SCHEMA = struct(
    tenant_id=STRING,
    campaign_type=STRING,
    customer_id=STRING,
    name=STRING,
    phone=STRING,
    data=PAYLOAD_SCHEMA,
    created_at=TIMESTAMP,
    status=STRING,
    attempts=INT,
)
