"""Running a per-text function over a document table in Arrow batches.

Spark partitions the rows and streams them to the function; a task holds one
bounded slice of texts at a time, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes handed to a function at once.  A longer single text comes alone.
SLICE_BYTES = 8 << 20

TextFunction = Callable[[list[bytes | None]], Sequence[Sequence]]


def without(docs: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``docs`` except those that new columns will replace."""
    taken = {name.lower() for name in names}
    return [name for name in docs.columns if name.lower() not in taken]


def column(name: str) -> Column:
    """A column by its literal name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def slices(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``SLICE_BYTES`` of text."""
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def add_from_text(docs: DataFrame, build: Callable[[], TextFunction], new: str,
                  keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """Append columns computed from each whole text.

    ``build`` runs once per task and returns a function from a list of UTF-8
    texts (``None`` for null) to one sequence per new column.  ``new`` is the
    DDL of those columns.  ``keep`` names the input columns to carry along (all
    by default); an input column named like a new one is replaced by it.
    """
    fields = T.StructType.fromDDL(new)
    kept = [c for c in (docs.columns if keep is None else keep)
            if c in set(without(docs, fields.names))]
    # Columns travel under plain names, as their own may hold dots.
    source = docs.select(*(column(c).alias(f"kept{i}") for i, c in enumerate(kept)))
    place = kept.index(text) if text in kept and docs.schema[text].dataType == T.StringType() else len(kept)
    carried = [T.StructField(f.name, f.dataType, True) for f in source.schema.fields]
    schema = T.StructType(carried + fields.fields)
    if place == len(kept):
        source = docs.select(*(column(c).alias(f"kept{i}") for i, c in enumerate(kept)), column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields.fields]
        apply = build()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_pylist()
            for part in slices(batch, sizes):
                texts = part.column(place)
                values = apply(texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist())
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + arrays, names=schema.names)

    return source.mapInArrow(run, schema).toDF(*kept, *fields.names)


def rows_where(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs`` whose marks meet a condition, with all their columns.

    ``mark`` adds columns to a table with ``text`` and the other columns under
    names of their own, so that these cannot clash with the marks.
    """
    names = ["text" if name == "text" else f"own{i}" for i, name in enumerate(docs.columns)]
    return mark(docs.toDF(*names)).where(condition).select(*names).toDF(*docs.columns)
