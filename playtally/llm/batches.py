"""Helpers for processing Arrow batches in Python in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Vectorised code uses tens of bytes per byte of text, and is fastest when that working set fits in the CPU cache.
SLICE_BYTES = 512 * 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a `func` that yields the columns of `schema` as lists or arrays, or no columns at all."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in map(list, func(batches)):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows via `map_batches`. `func` takes the values of one row and returns zero or more rows."""

    def process_partition(batches: Batches) -> Iterator[zip]:
        for batch in slice_batches(batches):
            yield zip(*(result for row in iter_rows([batch]) for result in func(*row)))

    return map_batches(df, process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Split batches on row boundaries into slices that average about `target_bytes` bytes."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * target_bytes // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one slice at a time."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def chunked(items: Iterable[T], size: int) -> Iterator[list[T]]:
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by the integer column `key` so that no key spans two tables."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if buffered is not None:
            split_index = np.searchsorted(
                buffered[key].to_numpy(), table[key][0].as_py()
            )
            if split_index:
                yield buffered.slice(0, split_index)
            table = pa.concat_tables([buffered.slice(split_index), table])
        buffered = table
    if buffered is not None:
        yield buffered


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a uint64 view of `data` whose i-th element covers bytes i to i + 7."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))
