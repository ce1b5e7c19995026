"""Running a function on every document's text, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Documents handled, and returned, together.
BATCH_ROWS = 1000


def per_batch(docs: DataFrame, fields: str, work: Callable[[pa.Array], list[tuple]]) -> DataFrame:
    """``doc_id`` and ``fields`` of each document; ``work`` gets a column of texts and returns a tuple for each."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType.fromDDL(f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {fields}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = list(to_arrow_schema(schema))
        for batch in batches:
            for begin in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(begin, BATCH_ROWS)
                columns = zip(*work(part["text"]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(kinds[0].type), *(pa.array(c, k.type) for c, k in zip(columns, kinds[1:], strict=True))],
                    schema=pa.schema(kinds))

    return rows.mapInArrow(run, schema)


def sampled(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of a narrow table with a ``doc_id``, the same ones on every run, spread evenly."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
