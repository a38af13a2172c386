"""An independent reference encoder and decoder using the Apache Avro Java library bundled with Spark."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def to_wire_format(schema_id: int, payload: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + payload


class JavaAvro:
    def __init__(self, spark: SparkSession, schema: str):
        self._jvm = spark.sparkContext._jvm
        avro = self._jvm.org.apache.avro
        self._schema = avro.Schema.Parser().parse(schema)
        self._reader = avro.generic.GenericDatumReader(self._schema)
        self._writer = avro.generic.GenericDatumWriter(self._schema)
        self._decoders = avro.io.DecoderFactory.get()
        self._encoders = avro.io.EncoderFactory.get()

    def encode(self, record: dict) -> bytes:
        """Serialize a record given in Avro's JSON encoding to a binary payload."""
        datum = self._reader.read(
            None, self._decoders.jsonDecoder(self._schema, json.dumps(record))
        )
        output_stream = self._jvm.java.io.ByteArrayOutputStream()
        self._writer.write(
            datum, self._encoders.directBinaryEncoder(output_stream, None)
        )
        return bytes(output_stream.toByteArray())

    def decode(self, payload: bytes) -> dict | None:
        """Deserialize a payload to a dict with bytes fields as Latin-1 strings, or return None if it is corrupt."""
        try:
            return json.loads(
                self._reader.read(
                    None, self._decoders.binaryDecoder(payload, None)
                ).toString()
            )
        except (Py4JJavaError, PySparkException):
            return None
