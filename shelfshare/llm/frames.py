"""Helpers for running text UDFs on size-bounded slices and adding their results to a DataFrame."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

from shelfshare.llm.arrays import from_list_array, lengths_to_offsets, find_runs

# Intermediate arrays are tens of times larger than their input text; this size keeps them CPU cache friendly.
SLICE_BYTES = 2**19


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split an array of texts or hash lists at row boundaries into slices of about ``SLICE_BYTES`` each."""
    sizes = (
        8 * from_list_array(texts)[1]
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts).to_numpy()
    )
    starts, counts = find_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
    return (
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It receives a list of texts as bytes, then any additional Arrow columns."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        results = [
            func(texts[chunk].to_pylist(), *(col[chunk] for col in extra_cols))
            for chunk in iter_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    udf = arrow_udf(process_batch, return_type)
    return lambda text, *extra_cols: udf(text_bytes(text), *extra_cols)


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain the peak memory
    of any earlier batch. An executor's footprint would then be the sum of all its workers' peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
