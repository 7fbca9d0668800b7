"""Variable-byte encoding of 32-bit integers, with byte lengths stored in a separate control stream.

Each control byte packs the lengths of four integers (1 to 4 bytes, stored as length - 1) into two bits each, least
significant bits first. One table lookup gives the byte positions of all four, so decoding can be vectorized.

See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression", 2018.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# For each control byte, a mask of which of the 16 little-endian bytes of its four integers are stored.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The last group of four is zero-padded."""
    padded = np.pad(numbers.astype("<u4", copy=False), (0, -len(numbers) % 4))
    length_codes = sum(
        (padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, padded.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the control and data bytes and return the first ``count`` integers."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return unpacked.view("<u4")[:count]
