"""Look up document tokens in sharded files, using one of two equivalent strategies.

Files within a size limit are memory-mapped by every task, which avoids a shuffle. Above the limit, or
when files cannot be mapped, requests are shuffled by shard and responses are shuffled back, so a task
opens one shard at a time. Lookup keys are deduplicated within each block of documents. A block's state
is many times larger than its texts, so it is always recomputed rather than persisted or shuffled.

The state of a block is an integer array with one row per field and one column per token. Each lookup
appends its value fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial, reduce
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from duebook.llm.arrays import argsort_by_group, lengths_to_segment_ids, sorted_distinct
from duebook.llm.corpus import SHUFFLE_CLEANUP_CONF, Batches, parts_for
from duebook.llm.exchange import PACKED_SCHEMA, unpack_records, pack_records
from duebook.llm.files import can_memory_map
from duebook.llm.words import split_batches
from duebook.session import checkpoint, temporary_defaults, temporary_steps

BLOCK_BYTES = 5 << 20
# Stored size of the documents whose texts, requests or responses one task processes.
BYTES_PER_TASK = 16 << 20
# Process documents in up to this many waves to limit the shuffle data on disk at any one time.
TASK_WAVES = 3
TEXTS_SCHEMA = "doc_id long, text string, block long"
# A block's requests to shard `bucket` of a lookup, or the responses in the same order.
MESSAGES_SCHEMA = f"{PACKED_SCHEMA}, block long, lookup long"

SearchFn = Callable[[np.ndarray], np.ndarray]
ShardOpener = Callable[[int], SearchFn]


class ShardedFiles(Protocol):
    key_fields: int
    value_fields: int

    def route(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each key."""

    def open(self, shard: int) -> SearchFn:
        """Open a shard and return a function that maps its keys to their values."""

    def paths(self) -> list[str]:
        """Return the file paths of all shards."""


@dataclass(frozen=True)
class TokenJob:
    """A job that builds a `first_state` of `fields` rows from texts, applies `lookups` and emits rows of `schema`."""

    first_state: Callable[[pa.Array], np.ndarray]
    fields: int
    lookups: Sequence[tuple[Callable[[np.ndarray], np.ndarray], ShardedFiles]]
    finish: Callable[[pa.Array, np.ndarray], pa.RecordBatch]
    schema: str

    def run_mapped(self, batches: Batches) -> Batches:
        openers = [cache(files.open) for _, files in self.lookups]
        for batch in split_batches(batches, BLOCK_BYTES):
            yield self.finish(batch["doc_id"], self._state(batch["text"], openers))

    def ask(
        self,
        openers: Sequence[ShardOpener | None],
        block: pa.Table,
        responses: pa.Table,
    ) -> pa.Table:
        """Build a block's requests for the next lookup after those covered by `openers`."""
        key_fn, files = self.lookups[len(openers)]
        keys, _ = sorted_distinct(
            key_fn(self._state(block["text"].combine_chunks(), openers, responses))
        )
        requests = _with_constant_column(
            pack_records(files.route(keys), keys), "block", block["block"][0].as_py()
        )
        return pa.table(_with_constant_column(requests, "lookup", len(openers)))

    def finish_block(
        self,
        openers: Sequence[ShardOpener | None],
        block: pa.Table,
        responses: pa.Table,
    ) -> pa.Table:
        state = self._state(block["text"].combine_chunks(), openers, responses)
        return pa.table(self.finish(block["doc_id"].combine_chunks(), state))

    def _state(
        self,
        texts: pa.Array,
        openers: Sequence[ShardOpener | None],
        responses: pa.Table | None = None,
    ) -> np.ndarray:
        """Compute the state after one lookup per opener. If an opener is None, read its values from `responses`."""
        state = self.first_state(texts)
        for lookup_idx, ((key_fn, files), open_shard) in enumerate(
            zip(self.lookups, openers)
        ):
            keys, inverse = sorted_distinct(key_fn(state))
            shard_ids = files.route(keys)
            order, offsets = argsort_by_group(shard_ids)
            if open_shard:
                keys = keys.take(order, axis=1)
                values = np.empty((files.value_fields, len(order)), np.int64)
                for start, end in pairwise(offsets):
                    values[:, start:end] = open_shard(int(shard_ids[order[start]]))(
                        keys[:, start:end]
                    )
            else:
                lookup_responses = responses.filter(
                    pc.equal(responses["lookup"], lookup_idx)
                )
                values = unpack_records(
                    lookup_responses.sort_by("bucket"), files.value_fields
                )
            for field in values:
                field[order] = field.copy()
            state = np.vstack([state, values.take(inverse, axis=1)])
        return state


def run_lookups(job: TokenJob, docs: DataFrame, max_mapped_bytes: int) -> DataFrame:
    """Run `job` on `docs`. Each task memory-maps files up to `max_mapped_bytes`; the other lookups use a shuffle."""
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    paths, openers = [], []
    for _, files in job.lookups:
        paths += files.paths()
        openers.append(files.open if can_memory_map(paths, max_mapped_bytes) else None)
    if all(openers):
        return texts.mapInArrow(job.run_mapped, job.schema)
    n_partitions = parts_for(docs, BYTES_PER_TASK)
    results = []
    n_waves = min(TASK_WAVES, n_partitions // spark.sparkContext.defaultParallelism)
    for wave in range(n_waves):
        wave_texts = texts.filter(
            pmod(xxhash64("doc_id", "text"), lit(n_waves)) == wave
        )
        with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF), temporary_steps(
            spark
        ) as keep:
            results.append(
                keep(_run_shuffled(job, wave_texts, openers, n_partitions // n_waves))
            )
    return reduce(DataFrame.union, results)


def _run_shuffled(
    job: TokenJob,
    texts: DataFrame,
    openers: Sequence[ShardOpener | None],
    n_partitions: int,
) -> DataFrame:
    # Checkpoint so that block assignments stay stable if a task is retried between requests and responses.
    blocks = checkpoint(texts.mapInArrow(_assign_block_ids, TEXTS_SCHEMA)).repartition(
        n_partitions, "block"
    )
    responses = texts.sparkSession.createDataFrame([], MESSAGES_SCHEMA).limit(0)

    def apply_per_block(
        func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(
            responses.repartition(n_partitions, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, block_responses: func(block, block_responses), schema
        )

    for lookup_idx, (_, files) in enumerate(job.lookups):
        if not openers[lookup_idx]:
            requests = apply_per_block(
                partial(job.ask, openers[:lookup_idx]), MESSAGES_SCHEMA
            )
            # Any task can open any shard, so Spark is free to split skewed partitions.
            by_shard = requests.hint("rebalance", col("bucket")).sortWithinPartitions(
                "bucket"
            )
            responses = by_shard.mapInArrow(
                partial(_serve_lookups, files=files), MESSAGES_SCHEMA
            ).union(responses)
    return apply_per_block(partial(job.finish_block, openers), job.schema)


def _assign_block_ids(batches: Batches) -> Batches:
    for block_id, batch in enumerate(
        split_batches(batches, BLOCK_BYTES), TaskContext.get().partitionId() << 32
    ):
        yield _with_constant_column(batch, "block", block_id)


def _serve_lookups(batches: Batches, files: ShardedFiles) -> Batches:
    open_shard = lru_cache(maxsize=1)(files.open)
    for batch in split_batches(batches, column="records"):
        for shard in batch["bucket"].unique().to_pylist():
            requests = batch.filter(pc.equal(batch["bucket"], shard))
            values = open_shard(shard)(unpack_records(requests, files.key_fields))
            packed = pack_records(
                lengths_to_segment_ids(requests["n_records"].to_numpy()), values
            )["records"]
            yield requests.set_column(
                requests.column_names.index("records"), "records", packed
            )


def _with_constant_column(
    batch: pa.RecordBatch, name: str, value: int
) -> pa.RecordBatch:
    return batch.append_column(name, pa.array(np.full(len(batch), value)))
