"""Count stores for 64-bit keys: a compact approximate store with one-sided error, and an exact store."""

from dataclasses import dataclass

import numpy as np

from nightrate.llm.batches import mix64

_LEVEL_STRIDE = 0x9E3779B97F4A7C15
_BITS_PER_ENTRY = 5


@dataclass(frozen=True)
class LogFrequencyBloom:
    """A log-frequency Bloom filter (Talbot and Osborne, 2007).

    Each count is quantized to the level ``1 + floor(log(count, base))``, and its key is inserted once per level up
    to that one. A lookup probes successive levels until the first miss, so it never underestimates the level. All
    bits of an entry are in one 64-bit cell, so a probe is a single memory access. With ``room_per_entry`` set to
    12 bits, the false positive rate is about 1% per probe.

    Only the low 32 bits of a key are used. In a shard of a million keys, about one key in 4,000 collides.
    """

    base: float = 2.0
    room_per_entry: int = 12

    key_type = np.uint32

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(len(self._lowest_counts()))

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        levels = np.searchsorted(self._lowest_counts(), counts, side="right")
        cells = np.zeros(1 + levels.sum() * self.room_per_entry // 64, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(
                cells, *_bloom_cell_and_bits(keys, level, np.uint64(len(cells)))
            )
        return cells

    def probe(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Return the level of each key, or 0 if it is absent."""
        levels = np.zeros(len(keys), self.code_type)
        active = np.flatnonzero(sizes)
        for level in range(1, len(self._lowest_counts())):
            cell_indices, masks = _bloom_cell_and_bits(
                keys[active], level, sizes[active]
            )
            active = active[cells[offsets[active] + cell_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels

    def counts_of(self, codes: np.ndarray) -> np.ndarray:
        """Decode each level to the midpoint of its count range."""
        lower_bounds = self._lowest_counts()
        return np.append(0, (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2)[codes]

    def _lowest_counts(self) -> np.ndarray:
        """Return the minimum count of each level."""
        return np.unique(np.ceil(self.base ** np.arange(64 / np.log2(self.base))))


class ExactCounts:
    """An exact count store of interleaved key-count pairs, sorted by key."""

    key_type = code_type = np.uint64

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.column_stack([keys, counts.astype(np.uint64)]).ravel()

    def probe(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's count. Shards are ascending key ranges, so one binary search covers them all."""
        stored_keys, counts = cells[::2], cells[1::2]
        if not len(stored_keys):
            return np.zeros(len(keys), self.code_type)
        indices = np.searchsorted(stored_keys, keys).clip(max=len(stored_keys) - 1)
        return counts[indices] * (stored_keys[indices] == keys)

    def counts_of(self, codes: np.ndarray) -> np.ndarray:
        return codes.astype(np.float64)


def _bloom_cell_and_bits(
    keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each entry's cell index from the high 32 bits of its hash and its bitmask from the low 32 bits."""
    hashes = mix64(
        keys.astype(np.uint32).astype(np.uint64)
        + np.uint64(level * _LEVEL_STRIDE % 2**64)
    )
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _BITS_PER_ENTRY, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(32)) * sizes >> np.uint64(32), masks
