"""Encode each distinct piece of text once and spread the results over all places it occurs.

Natural text repeats its words, so an expensive function of a word is worth calling only for
the distinct words of an Arrow batch.  Splitting, dictionary-encoding and spreading run in
Arrow's vectorised kernels; a bounded cache carries results from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separates units inside a text while it is split; texts that hold it themselves are handled apart.
MARK = "\x00"
SLICE_BYTES = 8 << 20


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that work on long texts stays small.

    A text longer than that is a batch of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part, lo = np.cumsum(lengths, dtype=np.int64) // size, 0
        for hi in [*(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]:
            if hi > lo or not batch.num_rows:
                yield batch.slice(lo, hi - lo)
            lo = hi


def string_array(column) -> pa.StringArray:
    """A column of an Arrow batch as one plain string array, NULL as ''."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


class UnitEncoder:
    """Map texts to the joined integer codes of their units.

    `encode_units(units)` returns one integer sequence per distinct unit.  `limit` bounds the
    cached units; when it is reached, rarer units are simply encoded again in later batches.
    """

    def __init__(self, encode_units: Callable[[list[str]], list], dtype=np.uint32, limit: int = 500_000):
        self.encode_units, self.dtype, self.limit = encode_units, np.dtype(dtype), limit
        self._cache: dict[str, bytes] = {}

    def _codes(self, units: list[str]) -> list[bytes]:
        found = list(map(self._cache.get, units))
        missing = [i for i, b in enumerate(found) if b is None]
        for lo in range(0, len(missing), 20_000):
            part = missing[lo:lo + 20_000]
            for i, codes in zip(part, self.encode_units([units[i] for i in part])):
                found[i] = np.asarray(codes, dtype=self.dtype).tobytes()
                if len(self._cache) < self.limit:
                    self._cache[units[i]] = found[i]
        return found

    def encode(self, units: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """(codes of all texts joined, end position of each text in them)."""
        flat = units.flatten().dictionary_encode()
        coded = self._codes(flat.dictionary.to_pylist())
        size = self.dtype.itemsize
        lengths = np.fromiter((len(b) // size for b in coded), np.int64, len(coded))
        starts = np.cumsum(lengths) - lengths
        values = np.frombuffer(b"".join(coded), self.dtype)
        index = flat.indices.to_numpy(zero_copy_only=False)
        per_unit = lengths[index]
        ends = np.cumsum(per_unit)
        table = pa.LargeListArray.from_arrays(np.append(starts, len(values)), pa.array(values))
        codes = table.take(pa.array(index)).flatten().to_numpy(zero_copy_only=False)
        bounds = np.cumsum(pc.list_value_length(units).to_numpy(zero_copy_only=False))
        return codes, np.append(0, ends)[bounds]
