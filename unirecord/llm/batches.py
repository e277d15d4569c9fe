"""Run per-row Python over a DataFrame in Arrow batches, with bounded output batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

INPUT_TEXT_BYTES = 16 << 20
OUTPUT_BATCH_BYTES = 4 << 20
OUTPUT_BATCH_ROWS = 20_000
#: Rows that are turned into Python objects at once.
ROWS_TOGETHER = 500


@lru_cache(maxsize=8)
def ship_package(context: SparkContext) -> None:
    """Send this package to the Python workers of an application, which may not have it installed."""
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows, a few at a time, so that a batch isn't held twice."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_TOGETHER):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_TOGETHER).columns))


def map_columns(df: DataFrame, columns: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Like :func:`map_rows`, but ``columns`` yields whole columns, as NumPy arrays of equal length."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = _rows(batches)
        for some in columns(incoming):
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(some, arrow)], schema=arrow)

    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(run, schema)


def map_texts(df: DataFrame, columns: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``columns`` on Arrow batches whose last column is text, cut to a few megabytes of it.

    It yields whole columns as arrays of equal length. A single longer text stays whole.
    """
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + INPUT_TEXT_BYTES, "right")))
                for some in columns(batch.slice(start, stop - start)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(some, arrow)], schema=arrow)
                start = stop

    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """``rows`` gets all rows of a partition one by one and yields the output rows.

    Input arrives in Arrow batches; output leaves in batches of a few megabytes, so a worker
    holds one input batch and one output batch whatever the size of the partition.
    """
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = _rows(batches)
        waiting, size = [], 0
        for row in rows(incoming):
            waiting.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str, list)))
            if size >= OUTPUT_BATCH_BYTES or len(waiting) >= OUTPUT_BATCH_ROWS:
                yield _batch(waiting, arrow)
                waiting, size = [], 0
        if waiting:
            yield _batch(waiting, arrow)

    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
