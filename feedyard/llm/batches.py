"""Run a function over whole texts in blocks of bounded size, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text that a function gets at once, unless one text alone is longer.
BLOCK_BYTES = 2 << 20


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        start, held = 0, 0
        for i, t in enumerate(texts):
            if held and held + len(t) > block_bytes:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(t) + 64
        yield batch.slice(start), texts[start:]


def map_texts(docs: DataFrame, function: Callable[[list[bytes]], dict], schema: str,
              keep: dict[str, Column] | None = None, text: str = "text") -> DataFrame:
    """One output row for each row of ``docs``.

    ``keep`` names the columns to carry over; ``function`` takes a list of
    texts and returns the columns of ``schema`` (a DDL string), each with one
    value for each text. Only the named columns are read.
    """
    keep = {"doc_id": F.col("doc_id")} if keep is None else keep
    rows = docs.select(*[c.alias(n) for n, c in keep.items()], F.col(text).cast("string").alias("text"))
    names = list(keep)
    result = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(schema).fields])

    def run(batches):
        for part, texts in blocks(batches):
            made = function(texts)
            arrays = [part.column(n) for n in names] + [
                a if isinstance(a, (pa.Array, pa.ChunkedArray)) else pa.array(a) for a in made.values()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, *made])

    return rows.mapInArrow(run, result)
