"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) that is built and merged in bulk."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """Stores exact counts for fingerprints of up to 62 bits.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with
    the same quotient form a sorted run at the home slot or the next free slot. A remainder that occurs more than once
    is followed by a variable-length repeat counter, so a billion copies take little more space than one.
    """

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    """Whether each slot is the home slot of at least one fingerprint."""
    run_ends: np.ndarray
    is_digit: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> QuotientFilter:
        """Build a filter from one or more fingerprints below 2 ** `bits`, in any order."""
        return cls._of_entries(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter | None:
        """Merge the filters, which may differ in size. Return None if there are none.

        Filters are buffered until they exceed the size of the merged result, which bounds memory and repeated work.
        """
        pending, pending_slots = [], 0
        for qf in filters:
            pending.append(qf)
            pending_slots += len(qf.slots)
            if pending_slots > 2 * len(pending[0].slots) + 2**16:
                pending = [cls._merge(pending)]
                pending_slots = len(pending[0].slots)
        return cls._merge(pending) if pending else None

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        flags, slot_bytes = np.split(body, [(3 * num_slots + 7) // 8])
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, : (remainder_bits + 7) // 8] = slot_bytes.reshape(num_slots, -1)
        flags = (
            np.unpackbits(flags, count=3 * num_slots).reshape(3, num_slots).astype(bool)
        )
        return cls(quotient_bits, remainder_bits, slots.view("<i8").ravel(), *flags)

    def to_bytes(self) -> bytes:
        """Serialize the filter, using three flag bits and one byte-aligned remainder per slot."""
        flags = np.packbits([self.occupied, self.run_ends, self.is_digit])
        slot_bytes = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        return header + flags.tobytes() + slot_bytes.tobytes()

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        # The n-th run belongs to the n-th occupied slot; a slot is in use while more runs have started than ended.
        run_by_slot = np.cumsum(self.run_ends) - self.run_ends
        used_idx = np.flatnonzero(np.cumsum(self.occupied) > run_by_slot)
        is_digit = self.is_digit[used_idx]
        starts = used_idx[~is_digit]
        digit_idx = used_idx[is_digit]
        quotients = np.flatnonzero(self.occupied)[run_by_slot[starts]]
        entry_idx = np.searchsorted(starts, digit_idx) - 1
        counts = np.ones(len(starts), np.int64)
        np.add.at(
            counts,
            entry_idx,
            self.slots[digit_idx]
            << self.remainder_bits * (digit_idx - starts[entry_idx] - 1),
        )
        return quotients << self.remainder_bits | self.slots[starts], counts

    @classmethod
    def _merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter's entries are already sorted, so a stable sort only has to merge those runs.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_entries(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts), bits
        )

    @classmethod
    def _of_entries(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        repeats = counts - 1
        quotient_bits = min(
            int(len(counts) + np.count_nonzero(repeats)).bit_length(), bits - 1
        )
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        shifts = range(0, int(repeats.max()).bit_length(), remainder_bits)
        widths = sum((repeats >> shift > 0 for shift in shifts), np.ones_like(counts))

        # An entry starts at its home slot or at the end of the previous entry, whichever is later.
        packed_offsets = np.cumsum(widths) - widths
        starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        num_slots = max(2**quotient_bits, starts[-1] + widths[-1])
        slots, (occupied, run_ends, is_digit) = np.zeros(num_slots, np.int64), np.zeros(
            (3, num_slots), bool
        )
        slots[starts] = fingerprints & mask
        occupied[quotients] = True
        run_ends[(starts + widths - 1)[np.diff(quotients, append=-1) != 0]] = True
        for digit, shift in enumerate(shifts, 1):
            has_digit = widths > digit
            slots[starts[has_digit] + digit] = repeats[has_digit] >> shift & mask
            is_digit[starts[has_digit] + digit] = True
        return cls(quotient_bits, remainder_bits, slots, occupied, run_ends, is_digit)
