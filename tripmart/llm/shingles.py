"""Word shingle sets, global orderings and filters for a prefix-filtered similarity join.

If two sets meet a Jaccard threshold, then under any global ordering their first common shingle is in
both prefixes (Chaudhuri et al., ICDE 2006). This holds for each ordering independently, so a candidate
pair must pass under all of them (Rong et al., TKDE 2013). Each ordering sorts rare shingles first and
breaks ties with its own hash function.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.words import (
    HASH_BASE,
    Words,
    lengths_to_offsets,
    mix_hashes,
    owners,
    find_run_offsets,
    segmented_sum,
)

# A token is a shingle's sort key in one ordering. It packs the frequency level, a hash and the ordering's index.
MAX_ORDERS = 8
LEVEL_SHIFT = 58
_HASH_MASK = (1 << LEVEL_SHIFT) - MAX_ORDERS
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as a flat array of 64-bit hashes, where set `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of lowercased `width`-word shingles. A shorter text has one; an empty text has none."""
        words = Words.of(pc.ascii_lower(texts))
        rolling = word_hashes = words.hashes()
        remaining = words.remaining()
        for offset in range(1, width):
            rolling = np.where(
                remaining > offset,
                rolling * HASH_BASE + np.roll(word_hashes, -offset),
                rolling,
            )
        is_start = remaining >= np.repeat(np.minimum(words.counts, width), words.counts)
        offsets = lengths_to_offsets(words.totals(is_start))
        hashes = _segmented_sort(mix_hashes(rolling[is_start]).view(np.int64), offsets)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][words.counts > 0]] = True
        return cls(
            hashes[is_first], lengths_to_offsets(segmented_sum(is_first, offsets))
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "ShingleSets":
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return one 64-bit hash per set."""
        return mix_hashes(segmented_sum(self.hashes.view(np.uint64), self.bounds)).view(
            np.int64
        )

    def only(self, mask: np.ndarray) -> "ShingleSets":
        return ShingleSets(
            self.hashes[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )

    def overlaps(self) -> np.ndarray:
        """Compute the intersection size of each pair of different sets by multiplying binary incidence matrices."""
        sort_indices = np.argsort(self.hashes)
        doc_freqs = np.diff(find_run_offsets(self.hashes[sort_indices]))
        row_indices = owners(self.bounds)[sort_indices][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
        overlaps = np.zeros((len(self.sizes),) * 2, np.int64)
        for batch_start in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
            offsets = column_offsets[batch_start : batch_start + _COLUMN_BATCH_SIZE + 1]
            matrix = np.zeros((len(overlaps), len(offsets) - 1), np.float32)
            matrix[row_indices[offsets[0] : offsets[-1]], owners(offsets)] = 1
            overlaps += (matrix @ matrix.T).astype(np.int64)
        return overlaps


@dataclass(frozen=True)
class PrefixFilter:
    """A Jaccard prefix filter over `orders` global orderings.

    `levels` holds the frequency level of each shingle in `frequent`. All other shingles have level 0.
    """

    threshold: Fraction
    orders: int
    frequent: np.ndarray
    levels: np.ndarray

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.frequent), np.append(self.levels, 0).astype(np.int64)

    def levels_of(self, sets: ShingleSets) -> np.ndarray:
        index, levels = self._lookup
        return levels[index.get_indexer(sets.hashes)]

    def prefixes(self, sets: ShingleSets) -> list[ShingleSets]:
        """Return the sorted prefix tokens of every set under each ordering."""
        lengths = np.minimum(
            sets.sizes,
            sets.sizes * self._slack.numerator // self._slack.denominator + 1,
        )
        offsets = lengths_to_offsets(lengths)
        prefix_indices = np.repeat(
            sets.bounds[:-1] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        level_bits = self.levels_of(sets) << LEVEL_SHIFT
        prefix_sets = []
        for order in range(self.orders):
            seeded_hashes = mix_hashes(
                sets.hashes.view(np.uint64) + np.uint64(order)
            ).view(np.int64)
            tokens = _segmented_sort(
                level_bits | (seeded_hashes & _HASH_MASK) | order, sets.bounds
            )
            prefix_sets.append(ShingleSets(tokens[prefix_indices], offsets))
        return prefix_sets

    def reaches(self, overlap, total_size):
        """Check whether sets with this overlap and summed size meet the threshold. Accepts arrays or Columns."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    @property
    def _slack(self) -> Fraction:
        return 1 - self.threshold


def _segmented_sort(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    offset_list = offsets.tolist()
    for start, stop in zip(offset_list, offset_list[1:]):
        values[start:stop].sort()
    return values
