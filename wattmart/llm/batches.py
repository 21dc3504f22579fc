"""Helpers for applying Python functions to Arrow batches with bounded memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattmart.llm.columns import text_or_empty

# Bytes of input converted to Python objects at a time. A single larger value is never split.
BATCH_BYTES = 2 << 20

_RESULT_BATCH_ROWS = 512


def _slices(values: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    slice_ids = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // slice_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def _iter_chunks(values: Iterable, chunk_size: int) -> Iterator[list]:
    values = iter(values)
    while chunk := list(islice(values, chunk_size)):
        yield chunk


def map_array_batches(
    make_converter: Callable[[], Callable[[pa.Array], Iterable]],
    result_type: str,
    values: Column | None = None,
    slice_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply an Arrow UDF to slices of non-null ``values`` (by default, ``text`` as UTF-8).

    ``make_converter`` is called once per task. It returns a function that maps a binary array to
    one result per element, with structs represented as tuples.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = make_converter()
        for batch in batches:
            for batch_slice in _slices(batch, slice_bytes):
                for results in _iter_chunks(convert(batch_slice), _RESULT_BATCH_ROWS):
                    yield pa.array(results, arrow_type)

    values = text_or_empty() if values is None else values
    return arrow_udf(process_batches, data_type)(values.cast("binary"))


def map_list_batches(
    make_converter: Callable[[], Callable[[list[bytes]], Iterable]],
    result_type: str,
    values: Column | None = None,
) -> Column:
    """Like ``map_array_batches``, but pass the values to the converter as a Python list."""

    def make_array_converter() -> Callable[[pa.Array], Iterable]:
        convert = make_converter()
        return lambda batch_slice: convert(batch_slice.to_pylist())

    return map_array_batches(make_array_converter, result_type, values)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        step = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def per_group(
    rows: DataFrame,
    keys: list[str],
    convert: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Apply ``convert`` to each group and return the rows it produces.

    ``convert`` receives the group key and an iterator of tuples of the non-key columns. Unlike
    ``applyInArrow``, this sends many groups to Python in one batch, which matters when there are
    millions of groups of two or three rows.
    """
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), get_key)
        results = (
            row for key, group in groups for row in convert(key, map(get_values, group))
        )
        for chunk in _iter_chunks(results, _RESULT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    keyed_df = rows.select(*keys, *rows.drop(*keys).columns)
    return (
        keyed_df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_batches, output_schema)
    )
