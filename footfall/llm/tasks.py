"""Python inside tasks, fed and drained in small portions so that its memory stays bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.documents import text_or_empty

BATCH_BYTES = 2 * 2**20
_VALUE_OVERHEAD_BYTES = 32


def map_texts(function: Callable[[list[bytes]], Sequence], result: str) -> Column:
    """The value of the SQL type ``result`` that ``function`` gives for each text.

    The function gets whole texts in UTF-8, about ``PORTION_BYTES`` of them at a time.
    """
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    @arrow_udf(kind)
    def of_texts(texts: pa.Array) -> pa.Array:
        parts = _batch_by_size((text.as_py() for text in texts), _estimate_bytes)
        return pa.concat_arrays(
            [pa.array(function(part), arrow_kind) for part in parts]
        )

    return of_texts(text_or_empty().cast("binary"))


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], result: str
) -> DataFrame:
    """The rows, with the columns ``result``, that ``function`` makes of each partition's rows."""
    layout = DataType.fromDDL(result)
    arrow_layout = to_arrow_schema(layout)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for part in _batch_by_size(
            made, lambda row: sum(map(_estimate_bytes, row.values()))
        ):
            yield pa.RecordBatch.from_pylist(part, arrow_layout)

    return rows.mapInArrow(of_batches, layout)


def _batch_by_size(items: Iterable, size: Callable[[object], int]) -> Iterator[list]:
    part, total = [], 0
    for item in items:
        part.append(item)
        total += size(item)
        if total >= BATCH_BYTES:
            yield part
            part, total = [], 0
    if part:
        yield part


def _estimate_bytes(value: object) -> int:
    return _VALUE_OVERHEAD_BYTES + (len(value) if isinstance(value, Sized) else 0)
