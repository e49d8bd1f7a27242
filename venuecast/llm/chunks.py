"""Split texts into word-like chunks within a task, so that expensive work runs once per distinct chunk."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_BLOCK_BYTES = 12 << 20
_MEMO_BYTES = 32 << 20
_CACHE_ENTRY_BYTES = 16
_CHUNKS_PER_CALL = 10_000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices of roughly equal total size, each at most `limit` plus one item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    if not len(cumulative_sizes):
        return []
    targets = np.linspace(
        0, cumulative_sizes[-1], -(-cumulative_sizes[-1] // limit) + 1
    )[1:-1]
    boundaries = np.unique(
        [
            0,
            *np.searchsorted(cumulative_sizes, targets, side="right"),
            len(cumulative_sizes),
        ]
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = _BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, limiting a string column to roughly `max_bytes` per batch."""
    for batch in batches:
        for row_slice in balanced_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            # Arrow's pool would otherwise retain freed memory on top of NumPy's allocations for the next batch.
            pa.default_memory_pool().release_unused()


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list; much faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the n + 1 offsets that delimit them."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, chunks: pa.Array, bounds: np.ndarray) -> "Chunks":
        """Dictionary-encode a flat array containing the chunks of all texts."""
        encoded = chunks.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the chunk values for each text, given one value per distinct chunk."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(values, np.int64))
        has_chunks = np.diff(self.bounds) > 0
        totals[has_chunks] = np.add.reduceat(
            values.take(self.codes), self.bounds[:-1][has_chunks], dtype=totals.dtype
        )
        return totals

    def joined(self, chunk_lists: pa.ListArray, end: list[int]) -> pa.ListArray:
        """Concatenate each text's chunk lists in order and append `end`, given one list per distinct chunk."""
        chunk_lists = pa.concat_arrays([chunk_lists, pa.array([end], chunk_lists.type)])
        ordered_lists = chunk_lists.take(
            np.insert(self.codes, self.bounds[1:], len(chunk_lists) - 1)
        )
        offsets = ordered_lists.offsets.take(self.bounds + np.arange(len(self.bounds)))
        return pa.ListArray.from_arrays(offsets, ordered_lists.values)


def cut(texts: pa.Array, is_chunk_start: Callable[[np.ndarray], np.ndarray]) -> Chunks:
    """Split texts losslessly before each byte flagged by `is_chunk_start`. An empty text has no chunks."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.append(is_chunk_start(data), True)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return Chunks.of(chunks, np.searchsorted(chunk_offsets, text_offsets))


def split_at_word_boundaries(texts: pa.Array) -> Chunks:
    """Split before a word's leading space, and between a-z and a full stop or comma.

    Common pre-tokenizers never produce a token that spans these boundaries.
    """

    def is_chunk_start(data: np.ndarray) -> np.ndarray:
        prev_bytes = np.roll(data, 1)
        next_bytes = np.roll(data, -1)
        is_word_start = (data == SPACE) & (next_bytes > SPACE)
        for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
            is_word_start &= next_bytes != lead_byte
        return is_word_start | ((data == ord(".")) | (data == ord(","))) & (
            prev_bytes >= ord("a")
        ) & (prev_bytes <= ord("z"))

    return cut(texts, is_chunk_start)


class ChunkTable:
    """A lookup table of precomputed chunk values that computes missing values on demand."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        chunks: pa.Array,
        values: pa.Array,
    ):
        self._compute = compute
        self._chunks = chunks.cast(pa.string())
        self._values = values

    def lookup(self, requested: pa.Array) -> pa.Array:
        """Return the value of each requested chunk. The chunks must be distinct."""
        indices = pc.index_in(self._chunks, value_set=requested)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(requested)), hits)
        computed = (
            self._compute(
                requested.take(misses[start : start + _CHUNKS_PER_CALL])
            ).cast(self._values.type)
            for start in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        values = pa.concat_arrays([self._values.filter(indices.is_valid()), *computed])
        values = values.take(np.argsort(np.concatenate([hits, misses])))
        self._remember(requested, values, indices.is_null())
        return values

    def _remember(
        self, requested: pa.Array, values: pa.Array, is_unused: pa.Array
    ) -> None:
        """Hook for caching lookup results. A no-op here, as the base table is read-only."""


class ChunkCache(ChunkTable):
    """A size-limited LRU cache of chunk values, initially empty."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], value_type: pa.DataType
    ):
        ChunkTable.__init__(
            self, compute, pa.array([], pa.string()), pa.array([], value_type)
        )

    def _remember(
        self, requested: pa.Array, values: pa.Array, is_unused: pa.Array
    ) -> None:
        chunks = pa.concat_arrays([requested, self._chunks.filter(is_unused)])
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(chunks).to_numpy() + _CACHE_ENTRY_BYTES),
            _MEMO_BYTES,
        )
        self._chunks = chunks[:n_retained]
        self._values = pa.concat_arrays([values, self._values.filter(is_unused)])[
            :n_retained
        ]
