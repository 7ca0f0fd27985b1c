"""Apply a per-payload decoding function to Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillfeed.session import set_defaults

# A worker holds several copies of a batch while converting Python objects to Arrow.
BATCH_BYTES = 2 << 20
_RECORD_OVERHEAD_BYTES = 256
# Each row is a whole file, so batches limited only by row count would grow with the partition size.
_PAYLOAD_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20)}


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    weigh: Callable[[tuple], int] = lambda record: 0,
) -> DataFrame:
    """Flat-map ``func`` over each row's ``input_cols``, producing records that match ``output_ddl``.

    All other columns are repeated for each output record without conversion to Python objects.
    ``weigh`` estimates a record's size in bytes: a batch is flushed as soon as it reaches
    ``BATCH_BYTES``, however much a single payload expands. Input batches are also size-limited.
    """
    set_defaults(df.sparkSession, _PAYLOAD_SPARK_CONF)
    input_cols = list(input_cols)
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]
    record_schema = StructType.fromDDL(output_ddl)
    output_cols = passthrough_cols + record_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in record_schema]

    def build_batch(
        source: pa.RecordBatch, row_indices: list[int], records: list
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            source.column(name).take(row_indices) for name in passthrough_cols
        ]
        record_arrays = [
            pa.array(values, dtype) for values, dtype in zip(zip(*records), arrow_types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + record_arrays, output_cols
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for row_idx, values in enumerate(zip(*batch.select(input_cols).columns)):
                for record in func(*(value.as_py() for value in values)):
                    row_indices.append(row_idx)
                    records.append(record)
                    buffered_bytes += _RECORD_OVERHEAD_BYTES + weigh(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    return df.mapInArrow(
        map_batches, StructType(passthrough_fields + record_schema.fields)
    )
