"""Group equal fingerprints across a corpus that has one fingerprint per word.

Shuffling one row per posting would triple the shuffle size. Instead, tasks emit one row of arrays per
chunk and bucket, with enough buckets that each fits in memory. With millions of buckets those arrays
would be nearly empty, so postings are then shuffled in stages, each with a fan-out of at most `FAN_OUT`.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.llm.arrays import to_list_array, run_lengths, run_starts, mix64

BUCKET_POSTINGS = 1 << 21
CHUNK_BYTES = 4 << 20
FAN_OUT = 1 << 12


def compute_bucket_count(
    spark: SparkSession, n_postings: int, bucket_postings: int = BUCKET_POSTINGS
) -> int:
    """Return the number of buckets needed at the given size, rounded up to a multiple of the shuffle partitions."""
    n_partitions = _get_shuffle_partitions(spark)
    return n_partitions * max(
        math.ceil(n_postings / (bucket_postings * n_partitions)), 1
    )


def pack_postings(
    n_buckets: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack `keys` and the other columns into one row of arrays per `bucket` or bucket range, preserving order."""
    return _pack_with_stride(n_buckets, _compute_strides(n_buckets)[0], keys, **columns)


def reduce_by_bucket(
    postings: DataFrame,
    n_buckets: int,
    reduce_fn: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `reduce_fn` once per bucket of packed postings, passing each column as a single array."""
    n_partitions = _get_shuffle_partitions(postings.sparkSession)
    for stride, next_stride in pairwise(_compute_strides(n_buckets)):
        # A bucket range need not be colocated, so salt it across a proportional number of partitions.
        n_salts = math.ceil(n_partitions * stride / n_buckets)
        salted_bucket = F.col("bucket") * n_salts + F.pmod(
            F.xxhash64(F.col("keys")[0]), F.lit(n_salts)
        )
        repack = partial(_pack_with_stride, n_buckets, next_stride)
        postings = _shuffle_and_reduce(
            postings,
            (salted_bucket % n_partitions).cast("int"),
            repack,
            postings.schema,
            BUCKET_POSTINGS,
        )
    return _shuffle_and_reduce(
        postings, F.col("bucket") % n_partitions, reduce_fn, schema, math.inf
    )


def find_duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur more than once, ordered so that equal keys are adjacent."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    adjacent_equal = sorted_keys[1:] == sorted_keys[:-1]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = adjacent_equal
    is_duplicate[:-1] |= adjacent_equal
    return order[is_duplicate]


def _compute_strides(n_buckets: int) -> list[int]:
    """Return the number of buckets that one row covers in each shuffle stage."""
    strides = [1]
    while n_buckets > strides[0] * FAN_OUT:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def _pack_with_stride(
    n_buckets: int, stride: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    bucket = ((mix64(keys) >> 32) * np.uint64(n_buckets) >> 32) // np.uint64(stride)
    order = np.argsort(
        bucket.astype(np.min_scalar_type(n_buckets // stride)), kind="stable"
    )
    starts = run_starts(bucket[order])
    lengths = run_lengths(starts, len(order))
    arrays = {
        name: to_list_array(values[order], lengths)
        for name, values in {"keys": keys.view(np.int64), **columns}.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int32), **arrays})


def _shuffle_and_reduce(
    postings: DataFrame,
    partition_id: Column,
    reduce_fn: Callable[..., pa.RecordBatch],
    schema: str | StructType,
    flush_threshold: float,
) -> DataFrame:
    """Shuffle by `partition_id` and reduce buffered postings at `flush_threshold` and at the end of each bucket."""
    array_columns = postings.columns[1:]

    def reduce_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return reduce_fn(
            **{
                name: np.concatenate([batch[name].flatten() for batch in buffer])
                for name in array_columns
            }
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in groupby(
            _split_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        ):
            buffer, n_buffered = [], 0
            for batch in bucket_batches:
                if n_buffered >= flush_threshold:
                    yield reduce_buffer(buffer)
                    buffer, n_buffered = [], 0
                buffer.append(batch)
                n_buffered += len(batch["keys"].flatten())
            yield reduce_buffer(buffer)

    partitioned = postings.repartitionById(
        _get_shuffle_partitions(postings.sparkSession), partition_id
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        reduce_partition, schema
    )


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [*run_starts(batch["bucket"].to_numpy()), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
