"""A minimal perfect hash function built from a cascade of bit arrays (Limasset et al., SEA 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from orderlake.llm.batches import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, using about 3.3 bits per key and 1.6 probes per lookup for any n.

    A key is a row of two unsigned 64-bit integers. Each level sets the bits that exactly one remaining key hashes to,
    and passes colliding keys to the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_bytes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for the given distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_bytes = len(keys) * _BITS_PER_KEY // 8 + 8
            positions = _bit_positions(keys, len(levels), n_bytes)
            is_unique = np.bincount(positions, minlength=8 * n_bytes) == 1
            levels.append(np.packbits(is_unique, bitorder="little"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"), np.concatenate(levels)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, n_bytes in enumerate(self.level_bytes.tolist()):
            byte_index, bit_index = np.divmod(
                8 * offset + _bit_positions(keys[pending], level, n_bytes), 8
            )
            found = (self.bits[byte_index] >> bit_index) & 1 == 1
            ranks = (
                self._set_before[byte_index]
                + _POPCOUNT_TABLE[self.bits[byte_index] & ((1 << bit_index) - 1)]
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            offset = offset + n_bytes
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count and level sizes as little-endian 64-bit integers, followed by the bit arrays."""
        return (
            len(self.level_bytes).to_bytes(8, "little")
            + self.level_bytes.tobytes()
            + self.bits.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        n_levels = int.from_bytes(data[:8], "little")
        return cls(
            np.frombuffer(data, "<u8", n_levels, 8),
            np.frombuffer(data, np.uint8, offset=8 + 8 * n_levels),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(_POPCOUNT_TABLE[self.bits])


def _bit_positions(keys: np.ndarray, level: int, n_bytes: int) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(8 * n_bytes)).astype(np.int64)
