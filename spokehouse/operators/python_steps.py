"""Run user-defined Python functions on executors.

A step maps one Arrow batch to another and declares its output schema. A step defined at module
level requires that module on the executors; one defined inside a function is serialized
with the job.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GROUPS_PER_BATCH = 256


@dataclass(frozen=True)
class ArrowStep:
    """A function on Arrow batches and its output schema as a DDL string."""

    function: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


def pandas_step(func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> ArrowStep:
    """Wrap a pandas function as a step. Columns are Arrow-backed, so decimals stay exact and vectorized."""
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        result = func(batch.to_pandas(types_mapper=pd.ArrowDtype))
        return pa.RecordBatch.from_pandas(result, output_schema, preserve_index=False)

    return ArrowStep(process_batch, schema)


def apply_per_batch(df: DataFrame, step: ArrowStep) -> DataFrame:
    """Apply a step to batches of arbitrary size, without a shuffle."""
    func = step.function
    return df.mapInArrow(lambda batches: map(func, batches), step.schema)


def apply_per_group(
    df: DataFrame, keys: Sequence[str], step: ArrowStep, order: Sequence[str] = ()
) -> DataFrame:
    """Apply a step once per group, with the group's rows sorted by ``order``.

    Pre-aggregate the input to bound group size. ``applyInArrow`` would make one Python round trip
    per group, which for small groups costs more than the step itself. Instead, sorted batches
    containing many groups are transferred and then split in the Python worker.
    """
    func = step.function

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_slices = []
        for flagged_batch in batches:
            batch = flagged_batch.drop_columns("_starts_group")
            boundaries = [
                *pc.indices_nonzero(flagged_batch["_starts_group"]).to_pylist(),
                batch.num_rows,
            ]
            if boundaries[0]:
                group_slices.append(batch[: boundaries[0]])
            for start, end in pairwise(boundaries):
                if group_slices:
                    yield pa.concat_batches(group_slices)
                group_slices = [batch[start:end]]
        if group_slices:
            yield pa.concat_batches(group_slices)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(func, iter_groups(batches))
        while output_batches := list(islice(results, _GROUPS_PER_BATCH)):
            yield pa.concat_batches(output_batches)

    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order or keys))
    )
    return df.withColumn("_starts_group", row_number == 1).mapInArrow(
        process_partition, step.schema
    )
