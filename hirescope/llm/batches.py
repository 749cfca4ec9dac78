"""Helpers for tasks that receive Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_SLICE = 4 << 20


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `max_bytes` of `text` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        first_row, consumed_bytes = 0, 0
        while first_row < len(end_offsets):
            last_row = min(
                int(np.searchsorted(end_offsets, consumed_bytes + max_bytes)),
                len(end_offsets) - 1,
            )
            yield batch.slice(first_row, last_row + 1 - first_row)
            first_row = last_row + 1
            consumed_bytes = end_offsets[last_row]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows that are sorted by integer keys so that no group is split.

    Each batch is yielded with its group offsets. With many small groups, this is much cheaper
    than processing one group at a time.
    """
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()[0]
        )
        starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        pending = [batch.slice(starts[-1])]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on 64-bit hashes."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes, several times faster than `np.argsort`.

    A plain sort is much faster, so the hashes are presorted with their indices packed into the
    low bits. The final stable sort then runs on nearly sorted input.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    presorted = hashes & ~index_mask
    presorted |= np.arange(len(hashes))
    presorted.sort()
    presorted &= index_mask
    return presorted[np.argsort(hashes[presorted], kind="stable")]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and their `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flat values and offsets. The inverse of `to_list_array`."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
