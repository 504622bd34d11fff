"""Byte-level reference codec for TFRecord files and Example messages, independent of the library."""

import struct
from functools import cache

FEATURE_KINDS = {1: "bytes", 2: "float", 3: "int64"}


@cache
def _crc_of_byte(register: int) -> int:
    for _ in range(8):
        register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register


def crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register = register >> 8 ^ _crc_of_byte((register ^ byte) & 0xFF)
    return register ^ 0xFFFFFFFF


def masked_crc32c(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def encode_tfrecords(*payloads: bytes) -> bytes:
    content = b""
    for payload in payloads:
        length = struct.pack("<Q", len(payload))
        content += length + masked_crc32c(length) + payload + masked_crc32c(payload)
    return content


def decode_tfrecords(content: bytes) -> tuple[list[bytes], str, int]:
    """Return the readable payloads, the file status, and the number of unread bytes."""
    payloads, offset = [], 0
    while remaining := len(content) - offset:
        if remaining < 12:
            return payloads, "cut_off", remaining
        if (
            masked_crc32c(content[offset : offset + 8])
            != content[offset + 8 : offset + 12]
        ):
            return payloads, "bad_length_checksum", remaining
        end = offset + 12 + struct.unpack_from("<Q", content, offset)[0]
        if end + 4 > len(content):
            return payloads, "cut_off", remaining
        if masked_crc32c(content[offset + 12 : end]) != content[end : end + 4]:
            return payloads, "bad_payload_checksum", remaining
        payloads.append(content[offset + 12 : end])
        offset = end + 4
    return payloads, "ok", 0


def varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + varint(number >> 7)
    )


def encode_field(number: int, content: bytes) -> bytes:
    return varint(number << 3 | 2) + varint(len(content)) + content


def encode_float_list(*values: float) -> bytes:
    return encode_field(2, encode_field(1, struct.pack(f"<{len(values)}f", *values)))


def encode_unpacked_float_list(*values: float) -> bytes:
    return encode_field(
        2, b"".join(b"\x0d" + struct.pack("<f", value) for value in values)
    )


def encode_int64_list(*values: int) -> bytes:
    return encode_field(3, encode_field(1, b"".join(map(varint, values))))


def encode_bytes_list(*values: bytes) -> bytes:
    return encode_field(1, b"".join(encode_field(1, value) for value in values))


def encode_example(*features: tuple[str, bytes]) -> bytes:
    entries = (
        encode_field(1, encode_field(1, name.encode()) + encode_field(2, feature))
        for name, feature in features
    )
    return encode_field(1, b"".join(entries))


def parse_example(payload: bytes) -> dict[str, tuple[str, list]] | None:
    """Return each feature's kind and values by name, or None if the payload is malformed."""
    try:
        entries = [
            entry
            for message in _get_length_delimited_fields(payload, 1)
            for entry in _get_length_delimited_fields(message, 1)
        ]
        return {
            [b"", *_get_length_delimited_fields(entry, 1)][-1].decode(): _parse_feature(
                b"".join(_get_length_delimited_fields(entry, 2))
            )
            for entry in entries
        }
    except (ValueError, IndexError, struct.error):
        return None


def _parse_feature(data: bytes) -> tuple[str, list]:
    kind, values = "none", []
    for number, wire_type, content in _fields(data):
        if number not in FEATURE_KINDS or wire_type != 2:
            continue
        if FEATURE_KINDS[number] != kind:
            kind, values = FEATURE_KINDS[number], []
        for _, item_wire_type, item in (
            field for field in _fields(content) if field[0] == 1
        ):
            if kind == "float":
                values += struct.unpack(f"<{len(item) // 4}f", item)
            elif kind == "bytes":
                values.append(item)
            else:
                unsigned_values = (
                    [item] if item_wire_type == 0 else _decode_varints(item)
                )
                values += [
                    value - 2**64 * (value >= 2**63) for value in unsigned_values
                ]
    return kind, values


def _get_length_delimited_fields(data: bytes, number: int) -> list[bytes]:
    return [
        content
        for field_number, wire_type, content in _fields(data)
        if (field_number, wire_type) == (number, 2)
    ]


def _fields(data: bytes) -> list[tuple[int, int, bytes | int]]:
    fields, offset = [], 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        number, wire_type = divmod(tag, 8)
        if number == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("not a field")
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            if offset + size > len(data):
                raise ValueError("cut off")
            value = data[offset : offset + size]
            offset = offset + size
        fields.append((number, wire_type, value))
    return fields


def _decode_varints(data: bytes) -> list[int]:
    values, offset = [], 0
    while offset < len(data):
        value, offset = _read_varint(data, offset)
        values.append(value)
    return values


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 127) << shift
        offset, shift = offset + 1, shift + 7
        if data[offset - 1] < 128:
            return value, offset
