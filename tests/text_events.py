"""Helpers for manually encoding Avro events that have only string fields."""

import json

from tests.java_avro import to_wire_format


def schema(*field_names: str) -> str:
    fields = [
        {"name": name, "type": "string", "default": "unsaid"} for name in field_names
    ]
    return json.dumps({"type": "record", "name": "Event", "fields": fields})


def _add_length_prefix(data: bytes) -> bytes:
    zigzag_length, varint_bytes = 2 * len(data), []
    while zigzag_length >= 0x80:
        zigzag_length, low_bits = divmod(zigzag_length, 0x80)
        varint_bytes.append(low_bits | 0x80)
    return bytes([*varint_bytes, zigzag_length]) + data


def encode_event(schema_id: int, *values: str) -> bytes:
    return to_wire_format(
        schema_id, b"".join(_add_length_prefix(value.encode()) for value in values)
    )
