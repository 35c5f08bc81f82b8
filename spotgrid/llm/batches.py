"""Run Python code over the rows of a table in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS = 256  # rows computed at once


def with_computed(rows: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], added: str,
                  at_once: int = ROWS) -> DataFrame:
    """``rows`` with the columns ``added`` (a schema string), computed from one column.

    They replace columns of the same names.  Spark hands over thousands of rows at a
    time; these are computed and passed on ``at_once`` rows at a time, so a task never holds
    the results of more than a few long texts.
    """
    new = StructType.fromDDL(added)
    rows = rows.drop(*new.fieldNames())
    schema = StructType([*rows.schema.fields, *new.fields])
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part[column])], names=names)

    return rows.mapInArrow(run, schema)


def int_lists(packed: list[bytes]) -> pa.ListArray:
    """array<int> from one bytes object of int32 values per row."""
    offsets = [0]
    for ids in packed:
        offsets.append(offsets[-1] + len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
