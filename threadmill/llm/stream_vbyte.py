"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths stored separately.

Each control byte holds the lengths of four values in two bits each, least significant bits first. The data
bytes are the values in little-endian order with their high-order zero bytes dropped.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup table from control byte to a mask of the stored bytes among its four values' 16 bytes.
_BYTE_MASKS = (
    np.arange(4) <= ((np.arange(256)[:, None] >> _SHIFTS) & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """The number of control bytes for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and data bytes of unsigned 32-bit values. Zeros fill the last group of four."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` values: one table lookup per control byte says where the data bytes belong."""
    byte_positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data) or len(control) != control_size(count):
        raise ValueError("the control bytes do not describe the data bytes")
    padded = np.zeros(16 * len(control), np.uint8)
    padded[byte_positions] = data
    return padded.view("<u4")[:count]
