"""Message schemas and table definitions for the card-payment platform."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.operators.changes import CHANGE_FIELDS
from millrace.operators.documents import Collection, DocumentField
from millrace.operators.flatten import flatten_schema
from millrace.tables.spec import TableSpec


def _make_fields(names: str, data_type: DataType = StringType()) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _prefix_fields(prefix: str, fields: list[StructField]) -> list[StructField]:
    return [StructField(prefix + field.name, field.dataType) for field in fields]


TENANT_COLUMN = "clientId"
KAFKA_PREFIX = "_kafka_"

# Primary keys of a single topic's raw table and of the refined table derived from it.
RAW_KEY = ("partition", "offset")
REFINED_KEY = ("_kafka_partition", "_kafka_offset")

# Customer, card and merchant keys in the refined table. Customer ids are unique only within
# a client.
CUSTOMER_KEY = (TENANT_COLUMN, "clientCustomerId")
CARD_ID_COLUMN = "paymentSource_externalId"
MERCHANT_ID_COLUMN = "paymentStore_Merchant_id"

# Payment states.
AUTHORIZED = "AUTHORIZED"
DECLINED = "DECLINED"
CLEARED = "CLEARED"
REVERSED = "REVERSED"
REFUNDED = "REFUNDED"
TRANSACTION_STATES = (AUTHORIZED, DECLINED, CLEARED, REVERSED, REFUNDED)

KAFKA_METADATA_SCHEMA = StructType(
    _make_fields("topic")
    + _make_fields("partition", IntegerType())
    + _make_fields("offset", LongType())
    + _make_fields("timestamp", TimestampType())
    + _make_fields("timestampType", IntegerType())
)
KAFKA_MESSAGE_SCHEMA = StructType(
    _make_fields("key value", BinaryType()) + KAFKA_METADATA_SCHEMA.fields
)

# CDC payload fields, in storage order.
CDC_PAYLOAD_SCHEMA = StructType(
    _make_fields("after patch filter source op")
    + _make_fields("ts_ms", LongType())
    + _make_fields("transaction")
)
RAW_CDC_SCHEMA = StructType(
    _make_fields("key value")
    + KAFKA_METADATA_SCHEMA.fields
    + _make_fields("schema")
    + CDC_PAYLOAD_SCHEMA.fields
)

# Payment event fields. Names and nesting match the JSON that producers send.
_AUDIT_FIELDS = (
    _make_fields("createdBy")
    + _make_fields("createdDate", TimestampType())
    + _make_fields("lastModifiedBy")
    + _make_fields("lastModifiedDate", TimestampType())
)
_ADDRESS_SCHEMA = StructType(
    _make_fields("address1 address2 address3 city state zipCode countryCode")
)
_STORE_SCHEMA = StructType(
    _AUDIT_FIELDS
    + _make_fields("id name status")
    + _make_fields("location", StructType(_make_fields("longitude latitude")))
    + _make_fields("address", _ADDRESS_SCHEMA)
)
_MERCHANT_SCHEMA = StructType(
    _AUDIT_FIELDS
    + _make_fields("id name displayName code merchantLogoAssetId status website")
    + _make_fields("contactName contactEmail locale")
    + _make_fields("address", _ADDRESS_SCHEMA)
)
_PAYMENT_STORE_SCHEMA = StructType(
    _make_fields(
        "storeId storeName categoryCode mcgCode mcgDescription mcgIcon acquirerBin"
    )
    + _make_fields("cardAcceptorId address1 address2 city state zipCode countryCode")
    + _make_fields("Store", _STORE_SCHEMA)
    + _make_fields("Merchant", _MERCHANT_SCHEMA)
)
_PAYMENT_SOURCE_SCHEMA = StructType(
    _make_fields("externalId par last4Digits paymentSourceProduct paymentFundingSource")
    + _make_fields("paymentSourceNetwork paymentMethod bin cardArtWork")
)
_TRANSACTION_SCHEMA = StructType(
    _AUDIT_FIELDS
    + _make_fields(
        "id clientId clientCode eventId clientTransactionId networkTransactionId"
    )
    + _make_fields("time", TimestampType())
    + _make_fields("state clientCustomerId homeCurrency")
    + _make_fields("homeAmount", DoubleType())
    + _make_fields("merchantCurrency")
    + _make_fields("merchantAmount", DoubleType())
    + _make_fields("savedInKafka", BooleanType())
    + _make_fields("receiptLinkingKey")
)
PAYMENT_DATA_SCHEMA = StructType(
    _make_fields("paymentStore", _PAYMENT_STORE_SCHEMA)
    + _make_fields("paymentSource", _PAYMENT_SOURCE_SCHEMA)
    + _make_fields("transaction", _TRANSACTION_SCHEMA)
)

_CLIENT_ID_FIELDS = _make_fields(
    "clientId clientTransactionId clientCustomerId clientPaymentSourceId"
)
# Refined columns that the live tables group by, order by or sum.
_AGGREGATION_COLUMNS = (
    *REFINED_KEY,
    *CUSTOMER_KEY,
    CARD_ID_COLUMN,
    MERCHANT_ID_COLUMN,
    "paymentSource_paymentFundingSource",
    "paymentSource_paymentSourceNetwork",
    "paymentStore_Merchant_lastModifiedDate",
    "paymentStore_storeId",
    *(
        f"transaction_{name}"
        for name in (
            "date",
            "eventId",
            "homeAmount",
            "homeCurrency",
            "id",
            "state",
            "time",
        )
    ),
)

RAW_TRANSACTION = TableSpec(
    "raw.transaction",
    StructType(KAFKA_METADATA_SCHEMA.fields + _CLIENT_ID_FIELDS + _make_fields("data")),
    key=RAW_KEY,
    partition_by=(TENANT_COLUMN,),
    required=(TENANT_COLUMN,),
    change_feed=True,
)
RAW_CDC_CLIENT = TableSpec(
    "raw.cdc_client", RAW_CDC_SCHEMA, key=RAW_KEY, change_feed=True
)
REFINED_TRANSACTION = TableSpec(
    "refined.transaction",
    StructType(
        _prefix_fields(KAFKA_PREFIX, KAFKA_METADATA_SCHEMA.fields)
        + _CLIENT_ID_FIELDS
        + _prefix_fields("_raw", CHANGE_FIELDS)
        + _make_fields("transaction_date", DateType())
        + flatten_schema(PAYMENT_DATA_SCHEMA).fields
    ),
    key=REFINED_KEY,
    partition_by=(TENANT_COLUMN, "transaction_date"),
    required=(TENANT_COLUMN,),
    change_feed=True,
    retracted_by=_AGGREGATION_COLUMNS,
)
REFINED_EVENT = "refined.event"
PLATFORM_TABLES = (RAW_TRANSACTION, RAW_CDC_CLIENT, REFINED_TRANSACTION)

CLIENTS = Collection(
    "refined.client",
    "client_id",
    (
        DocumentField("name", "name"),
        DocumentField("tier", "tier"),
        DocumentField("status", "status"),
        DocumentField("parent_id", "parentId"),
        DocumentField("city", "address.city"),
    ),
)
CARDS = Collection(
    "refined.payment_source",
    "card_id",
    (
        DocumentField("clientId", "clientId"),
        DocumentField("paymentSourceProduct", "paymentSourceProduct"),
        DocumentField("last4Digits", "last4Digits"),
        DocumentField("status", "status"),
        DocumentField("dailyLimit", "dailyLimit", LongType()),
    ),
)
