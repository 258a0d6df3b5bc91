"""A counting quotient filter (Pandey et al., 2017), built and merged in bulk.

A fingerprint's high bits (the quotient) select a slot, which stores only the remainder and a
counter. Remainders with the same quotient form a sorted run, shifted right as needed to follow
earlier runs. Two bit vectors mark which quotients have a run and where each run ends. Scanning the
slots from left to right therefore recovers all fingerprints in sorted order, so filters of any size
can be merged losslessly.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import run_starts

FILTER_SCHEMA = (
    "fingerprint_bits long, quotient_bits long, occupieds binary, run_ends binary, "
    "remainders binary, counts binary"
)

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints below ``2 ** fingerprint_bits``. Empty slots have a count of 0."""

    fingerprint_bits: int
    quotient_bits: int
    occupieds: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> QuotientFilter:
        """Build the smallest filter that holds the fingerprints, summing the counts of duplicates."""
        order = np.argsort(fingerprints, kind="stable")
        first_indices = run_starts(fingerprints[order])
        fingerprints = fingerprints[order[first_indices]]
        counts = np.add.reduceat(counts[order], first_indices)
        quotient_bits = min(
            int(len(first_indices) / _MAX_LOAD_FACTOR).bit_length(), fingerprint_bits
        )
        quotients, remainders = np.divmod(
            fingerprints, 1 << fingerprint_bits - quotient_bits
        )
        ranks = np.arange(len(first_indices))
        slots = np.maximum.accumulate(quotients - ranks) + ranks
        num_slots = max(1 << quotient_bits, slots.max(initial=0) + 1)
        occupieds, run_ends = np.zeros((2, num_slots), bool)
        slot_remainders, slot_counts = np.zeros((2, num_slots), np.int64)
        occupieds[quotients] = True
        run_ends[slots[np.diff(quotients, append=-1) != 0]] = True
        slot_remainders[slots], slot_counts[slots] = remainders, counts
        return cls(
            fingerprint_bits,
            quotient_bits,
            occupieds,
            run_ends,
            slot_remainders,
            slot_counts,
        )

    @classmethod
    def merged(
        cls, filters: Iterable[QuotientFilter], fingerprint_bits: int
    ) -> QuotientFilter:
        """Combine several filters into one by merging their sorted entries."""
        fingerprints, counts = zip(*(qf.entries() for qf in filters))
        return cls.of(
            np.concatenate(fingerprints), np.concatenate(counts), fingerprint_bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and counts. The nth run maps to the nth occupied quotient."""
        slots = np.flatnonzero(self.counts)
        run_indices = np.searchsorted(np.flatnonzero(self.run_ends), slots)
        quotients = np.flatnonzero(self.occupieds)[run_indices]
        remainder_bits = self.fingerprint_bits - self.quotient_bits
        return quotients << remainder_bits | self.remainders[slots], self.counts[slots]

    def to_row(self) -> dict:
        """Serialize the filter to a row matching ``FILTER_SCHEMA``."""
        return {
            "fingerprint_bits": self.fingerprint_bits,
            "quotient_bits": self.quotient_bits,
            "occupieds": np.packbits(self.occupieds).tobytes(),
            "run_ends": np.packbits(self.run_ends).tobytes(),
            "remainders": self.remainders.tobytes(),
            "counts": self.counts.tobytes(),
        }

    @classmethod
    def from_row(cls, row: dict) -> QuotientFilter:
        slot_arrays = [
            np.frombuffer(row[name], np.int64) for name in ("remainders", "counts")
        ]
        bit_vectors = [
            np.unpackbits(
                np.frombuffer(row[name], np.uint8), count=len(slot_arrays[0])
            ).view(bool)
            for name in ("occupieds", "run_ends")
        ]
        return cls(
            row["fingerprint_bits"], row["quotient_bits"], *bit_vectors, *slot_arrays
        )
