"""Fixed-width bit packing for unsigned integers, least significant bit first.

Eight values fill exactly ``bit_width`` bytes, so values at the same position in their group of
eight share a bit shift. A whole block is therefore packed or unpacked in eight vectorized steps.
"""

import numpy as np

_VALUES_PER_GROUP = 8
_WORD_BYTES = 8


def min_bit_width(cardinality: int) -> int:
    """Return the minimum bit width needed to encode ``cardinality`` distinct values."""
    return max(1, (cardinality - 1).bit_length())


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack ``values`` into ``bit_width`` bits each (1 to 32), zero-padding the last byte."""
    if (
        not 1 <= bit_width <= 32
        or len(values)
        and (values.min() < 0 or int(values.max()) >> bit_width)
    ):
        raise ValueError(f"the values cannot be packed in {bit_width} bits")
    groups = np.zeros(
        (len(values) // _VALUES_PER_GROUP + 1, _VALUES_PER_GROUP), np.uint64
    )
    groups.ravel()[: len(values)] = values
    buffer = np.zeros((len(groups), bit_width + _WORD_BYTES), np.uint8)
    for position in range(_VALUES_PER_GROUP):
        byte_offset, shift = divmod(position * bit_width, 8)
        words = np.ndarray(len(groups), "<u8", buffer, byte_offset, buffer.strides[:1])
        words |= groups[:, position] << shift
    return buffer[:, :bit_width].tobytes()[: (len(values) * bit_width + 7) // 8]


def unpack(packed: bytes, bit_width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``[start, stop)``, reading only the surrounding bytes."""
    if stop * bit_width > 8 * len(packed):
        raise ValueError(
            f"{len(packed)} bytes do not hold {stop} values of {bit_width} bits"
        )
    first_group = start // _VALUES_PER_GROUP
    num_groups = stop // _VALUES_PER_GROUP - start // _VALUES_PER_GROUP + 1
    data = bytes(
        packed[first_group * bit_width : (first_group + num_groups) * bit_width]
    )
    data = data.ljust(num_groups * bit_width + _WORD_BYTES, b"\0")
    groups = np.empty((num_groups, _VALUES_PER_GROUP), np.uint32)
    for position in range(_VALUES_PER_GROUP):
        byte_offset, shift = divmod(position * bit_width, 8)
        words = np.ndarray(num_groups, "<u8", data, byte_offset, (bit_width,))
        groups[:, position] = (words >> shift) & ((1 << bit_width) - 1)
    return groups.ravel()[
        start - first_group * _VALUES_PER_GROUP : stop - first_group * _VALUES_PER_GROUP
    ]
