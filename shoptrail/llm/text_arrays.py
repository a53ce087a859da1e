"""Vectorized text operations on one byte array per batch, avoiding byte or word loops in Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Temporary arrays take tens of bytes per byte of text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 17
# The C allocator retains freed memory for reuse only up to the size of the largest block freed.
RETAINED_BYTES = 31 << 20

SPACE = 0x20
WHITESPACE = b" \t\n\x0b\x0c\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Row v holds the eight bits of byte value v, least significant first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of ``values`` as floats. Empty runs sum to 0."""
    sums = np.zeros(len(lengths))
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=np.float64
    )
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ values >> np.uint64(31)


def sliding_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` 32-bit ranks."""
    minima = ranks.astype(np.uint64) << np.uint64(32) | np.arange(
        len(ranks), dtype=np.uint64
    )
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


class PrefixHashes:
    """Polynomial prefix hashes modulo 2^64, for hashing any span in constant time."""

    def __init__(self, data: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        def compute_powers(factor: int) -> np.ndarray:
            low = np.cumprod(np.full(1024, factor, np.uint64))
            high = np.cumprod(np.full(len(data) // len(low) + 1, low[-1]))
            return np.outer(high, low).ravel()[: len(data) + 1]

        terms = compute_powers(base)
        terms[0] = 0
        terms[1:] *= data.astype(np.uint16) + 1
        self.prefixes = np.cumsum(terms, out=terms)
        self.unshift = compute_powers(pow(base, -1, 1 << 64))

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return the position-independent hash of each span."""
        return (self.prefixes[stops] - self.prefixes[starts]) * self.unshift[starts]

    def of_every(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` bytes."""
        return self.of(slice(None, -width), slice(width, None))


@dataclass(frozen=True)
class TextArray:
    """Byte strings in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list[bytes]) -> TextArray:
        """Wrap a string or binary column as a ``TextArray``. Nulls become empty texts."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), offsets).rows(0, len(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def rows(self, start: int, stop: int) -> TextArray:
        offsets = self.offsets[start : stop + 1]
        return TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(
        self, target_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[slice, TextArray]]:
        """Yield ``(row slice, texts)`` chunks of about ``target_bytes``, never splitting a text."""
        # Allocate and free an untouched block so slices reuse memory instead of page faulting.
        np.empty(RETAINED_BYTES, np.uint8)
        slice_starts = np.flatnonzero(
            run_start_mask(self.offsets[1:] // target_bytes)
        ).tolist()
        for start, stop in pairwise([*slice_starts, len(self)]):
            yield slice(start, stop), self.rows(start, stop)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lowered(self) -> TextArray:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return TextArray(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def pieces(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each span. Spans may overlap."""
        data = self.data.data
        return [
            data[start:stop].tobytes()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def without(self, starts: np.ndarray, stops: np.ndarray) -> TextArray:
        """Remove the given spans, which must be sorted, disjoint and each within a single text."""
        boundaries = np.column_stack([starts, stops]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_before = lengths_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextArray(self.data[keep_mask], self.offsets - removed_before)

    def merged(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each text and return them sorted."""
        shifts = self.owner_of(starts)
        starts, stops = merge_spans(starts + shifts, stops + shifts)
        shifts = (
            np.searchsorted(
                self.offsets + np.arange(len(self.offsets)), starts, "right"
            )
            - 1
        )
        return starts - shifts, stops - shifts

    def span_lists(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Group sorted spans into one ``(start, stop)`` list per text, relative to its start."""
        text_starts = self.offsets[self.owner_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.offsets), spans)

    def words(self, separators: bytes = WHITESPACE) -> WordArray:
        """Split each text into words: maximal runs of bytes that are not in ``separators``."""
        table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_texts = TextArray(self.data[in_word], lengths_to_offsets(stops - starts))
        return WordArray(
            word_texts, starts, stops, np.searchsorted(starts, self.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return mix64(PrefixHashes(self.data).of(self.offsets[:-1], self.offsets[1:]))

    def grams(self, length: int, padding: int) -> np.ndarray:
        """Pack the ``length``-byte n-gram ending at each byte into an integer, last byte lowest.

        Positions before the start of a text are filled with ``padding``.
        """
        columns = np.zeros((len(self.data), 8), np.uint8)
        shifted = self.data
        text_starts = self.offsets[:-1][self.lengths > 0]
        for lag in range(length):
            columns[:, lag] = shifted
            shifted = np.roll(shifted, 1)
            shifted[text_starts] = padding
        return columns.view("<i8").ravel()


@dataclass(frozen=True)
class WordArray:
    """The words of a batch of texts. Text ``i`` has word indices ``offsets[i]:offsets[i + 1]``."""

    spellings: TextArray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spaced(self) -> TextArray:
        """Return each word with a trailing space."""
        data = self.spellings.data
        offsets = self.spellings.offsets
        offsets = offsets + np.arange(len(offsets))
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        spaced = np.full(offsets[-1], SPACE, np.uint8)
        spaced[is_word_byte] = data
        return TextArray(spaced, offsets)

    def joined(self) -> TextArray:
        """Rebuild each text from its words, with one space after every word."""
        spaced = self.spaced()
        return TextArray(spaced.data, spaced.offsets[self.offsets])
