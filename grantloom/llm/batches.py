"""Helpers for passing text to Python UDFs in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from grantloom.llm.arrays import lengths_to_offsets, run_offsets

MB = 1 << 20
# Target text size per batch. A Python worker needs roughly 30 times this much memory to process it.
BATCH_BYTES = 4 * MB


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` that exceed ``target_bytes`` by less than the size of one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_bytes).tolist())
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds at most roughly ``target_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], target_bytes)
    )


def make_batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once per row, however often its result is referenced.

    It is marked nondeterministic because the optimizer would otherwise inline it into every
    downstream filter that uses its result.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def make_text_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    target_bytes: int,
) -> Callable[..., Column]:
    """Create a UDF over one text column. Each task calls ``make_batch_fn`` once to initialize it."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            yield from (
                batch_fn(texts[rows]) for rows in slice_by_bytes(texts, target_bytes)
            )

    return make_batch_udf(process_batches, return_type)
