"""Vectorized byte operations on Arrow arrays: concatenation, varint encoding and CRC32C."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The reflected Castagnoli polynomial of CRC32C.
_POLYNOMIAL = np.uint32(0x82F63B78)


def split_buffer(data: pa.Buffer | np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """View a buffer as consecutive byte strings of the given sizes."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def encode_fixed_width(values: np.ndarray) -> pa.BinaryArray:
    """Return the raw fixed-width bytes of each value."""
    return split_buffer(values, np.full(len(values), values.itemsize))


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def get_data_buffer(strings: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of the array's byte strings as one contiguous buffer."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return pa.py_buffer(b"")
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return data[int(offsets[0]) : int(offsets[-1])]


def concat_binary(*parts: pa.Array | bytes) -> pa.BinaryArray:
    """Concatenate columns and constants row by row."""
    return pc.binary_join_element_wise(*parts, b"")


def encode_varints(values: np.ndarray) -> pa.BinaryArray:
    """Encode integers as minimal base-128 varints, using 64-bit two's complement for negatives."""
    unsigned = values.astype(np.int64).view(np.uint64)
    max_bytes = max(1, -(-int(unsigned.max(initial=0)).bit_length() // 7))
    shifted = unsigned[:, None] >> np.arange(0, 7 * max_bytes, 7, dtype=np.uint64)
    encoded = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return split_buffer(encoded[byte_mask], byte_mask.sum(axis=1))


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC32C checksums of a batch of byte strings.

    A CRC is linear and unaffected by leading zeros, so messages are left-padded to 2**k words and
    adjacent words are combined in a k-level tree reduction. This avoids a per-byte loop.
    """
    indexes_by_depth = defaultdict(list)
    for index, message in enumerate(messages):
        indexes_by_depth[((len(message) + 3) // 4).bit_length()].append(index)
    prefix = _crc_init_prefix()
    checksums = np.empty(len(messages), np.uint32)
    for depth, indexes in indexes_by_depth.items():
        padded = b"".join(
            [(prefix + messages[index]).rjust(4 << depth, b"\0") for index in indexes]
        )
        words = np.frombuffer(padded, "<u4")
        for level in range(depth):
            words = _advance_crc(words[0::2], level) ^ words[1::2]
        checksums[indexes] = ~_advance_crc(words, 0)
    return checksums


def _advance_crc(registers: np.ndarray, level: int) -> np.ndarray:
    """Advance CRC registers by 2**level zero words."""
    low_table, high_table = _build_advance_table(level)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_advance_table(level: int) -> np.ndarray:
    if level:
        return _advance_crc(_build_advance_table(level - 1), level - 1)
    half_words = np.arange(1 << 16, dtype=np.uint32)
    table = np.stack([half_words, half_words << 16])
    for _ in range(32):
        table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
    return table


@cache
def _crc_init_prefix() -> bytes:
    """Return the four bytes that advance a zero register to the standard all-ones initial value."""
    register = 0xFFFFFFFF
    for _ in range(32):
        carry = register >> 31
        register = (register ^ carry * int(_POLYNOMIAL)) << 1 | carry
    return register.to_bytes(4, "little")
