"""TFRecord framing: length, checksum of the length, payload, checksum of the payload."""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from barcast.functions.binary import (
    concat_binary,
    crc32c,
    encode_fixed_width,
    get_data_buffer,
    byte_lengths,
)

FILE_ERRORS = ("cut_off", "bad_length_checksum", "bad_payload_checksum")

# Sizes of a frame's fixed-width fields, and the constant added to the rotated CRC to mask it.
_HEADER_BYTES = 12
_CHECKSUM_BYTES = 4
FRAME_OVERHEAD = _HEADER_BYTES + _CHECKSUM_BYTES
_CRC_MASK_DELTA = np.uint32(0xA282EAD8)

_VERIFY_BATCH_BYTES = 1 << 18

# Matches any 12 bytes whose length field is below 4 GiB.
_HEADER_CANDIDATE_PATTERN = re.compile(rb"(?=(.{4}\x00{4}.{4}))", re.DOTALL)


def encode_frames(payloads: pa.Array) -> pa.BinaryArray:
    """Encode each payload as a TFRecord frame."""
    payloads = payloads.cast(pa.binary())
    headers = pa.array(
        [_encode_header(size) for size in byte_lengths(payloads).tolist()], pa.binary()
    )
    return concat_binary(
        headers,
        payloads,
        encode_fixed_width(_compute_masked_crcs(payloads.to_pylist())),
    )


def encode_frame_buffer(payloads: pa.Array) -> pa.Buffer:
    """Encode a column of payloads as one contiguous buffer of TFRecord frames."""
    return get_data_buffer(encode_frames(payloads))


def _compute_masked_crcs(messages: Sequence[bytes]) -> np.ndarray:
    crc = crc32c(messages)
    return (((crc >> 15) | (crc << 17)) + _CRC_MASK_DELTA).astype("<u4")


@lru_cache(maxsize=1 << 16)
def _encode_header(size: int) -> bytes:
    length_bytes = size.to_bytes(8, "little")
    return length_bytes + _compute_masked_crcs([length_bytes]).tobytes()


def find_frame(stream: BinaryIO, start: int, end: int) -> int | None:
    """Return the offset of the first valid frame header in ``[start, end)``, or None."""
    for offset in range(start, end, _VERIFY_BATCH_BYTES):
        stream.seek(offset)
        data = stream.read(min(_VERIFY_BATCH_BYTES, end - offset) + _HEADER_BYTES - 1)
        for match in _HEADER_CANDIDATE_PATTERN.finditer(data):
            if match[1] == _encode_header(int.from_bytes(match[1][:8], "little")):
                return offset + match.start()
    return None


class FrameReader:
    """Stream a file's payloads up to the first error, buffering one small batch at a time.

    After iteration, ``status`` is ``ok`` or one of ``FILE_ERRORS``, and ``unread_bytes`` is the
    number of bytes from the start of the corrupt frame to the end of the file.
    """

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self.unread_bytes = size
        self.status = "ok"

    def __iter__(self) -> Iterator[bytes]:
        while self.unread_bytes and self.status == "ok":
            payloads, checksums = self._read_frames()
            mismatches = np.flatnonzero(
                _compute_masked_crcs(payloads) != np.frombuffer(checksums, "<u4")
            )
            if len(mismatches):
                payloads, self.status = (
                    payloads[: mismatches[0]],
                    "bad_payload_checksum",
                )
            self.unread_bytes -= sum(map(len, payloads)) + FRAME_OVERHEAD * len(
                payloads
            )
            yield from payloads

    def _read_frames(self) -> tuple[list[bytes], bytearray]:
        """Return the payloads and stored checksums of the next frames with valid headers."""
        payloads, checksums = [], bytearray()
        remaining = self.unread_bytes
        while (
            remaining
            and self.status == "ok"
            and self.unread_bytes - remaining < _VERIFY_BATCH_BYTES
        ):
            header = self._stream.read(_HEADER_BYTES)
            size = int.from_bytes(header[:8], "little")
            if remaining >= _HEADER_BYTES and header != _encode_header(size):
                self.status = "bad_length_checksum"
            elif remaining < size + FRAME_OVERHEAD:
                self.status = "cut_off"
            else:
                payloads.append(self._stream.read(size))
                checksums += self._stream.read(_CHECKSUM_BYTES)
                remaining -= size + FRAME_OVERHEAD
        return payloads, checksums
