"""Replicate the current state of a document collection into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.documents import (
    EXISTS,
    ID,
    Collection,
    extract_document_writes,
    get_latest_writes,
    build_documents_from_writes,
)
from millrace.streaming.sinks import DEFAULT_TRIGGER, UPDATE, write_stream
from millrace.tables.keyed import DELETED
from millrace.tables.lake import Lake


def replicate(
    lake: Lake,
    events: DataFrame,
    collection: Collection,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Apply a stream of raw CDC events to the collection's table, and publish its changes.

    The streaming state holds each field's latest write, even for deleted documents, so events may
    be out of order or duplicated: a stale event never restores or reverts a document.
    """
    fields = collection.fields
    documents = (
        build_documents_from_writes(
            get_latest_writes(extract_document_writes(events, fields)), fields
        )
        .withColumn(DELETED, ~col(EXISTS))
        .drop(EXISTS)
        .withColumnRenamed(ID, collection.id_column)
    )
    return write_stream(
        documents,
        lake,
        collection.table_name,
        output_mode=UPDATE,
        trigger=trigger,
        key=[collection.id_column],
        change_feed=True,
    )
