"""Run per-document functions over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Texts handed to one call of a per-document function hold about this many bytes at most, unless a
#: single text is longer.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values in ``column`` hold about ``limit`` bytes."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def measure_texts(docs: DataFrame, id_col: str, text_col: str, schema: StructType,
                  prepare: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """One row per document: its id and the columns of ``schema`` computed from its whole text.

    ``prepare`` runs once in each task and returns the function that turns a list of texts into one
    sequence of values per column. A null text counts as empty. Only the id and the text are read,
    so other columns of ``docs`` may have any name.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    result = StructType([StructField(id_col, source.schema["id"].dataType), *schema.fields])
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            for part in slices(batch, 1):
                values = measure(part.column(1).to_pylist())
                columns = [part.column(0).cast(arrow.field(0).type)]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, arrow.field(i + 1).type)
                            for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, result)


def keep_texts(docs: DataFrame, text_col: str,
               prepare: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, unchanged, whose whole text passes; a null text counts as empty."""
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = prepare()
        for batch in batches:
            for part in slices(batch, position):
                texts = [text or "" for text in part.column(position).to_pylist()]
                yield part.filter(pa.array(passes(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
