"""Write a corpus as binary token files, pre-shuffled into training order.

Documents are concatenated in id order into one token stream, each followed by an end-of-text token.
The stream is split into fixed-length sequences, and a keyed Feistel permutation assigns each a slot.
Each slot range is one partition and is written as one fixed-stride file. A trainer reads the files
sequentially and can resume at any slot with a single seek.

    <folder>/shard-000000.bin ...    little-endian 16-bit token ids, or 32-bit for a larger vocabulary
    <folder>/index/                  Parquet: the location of each document segment
    <folder>/layout.json             written last, so it marks a complete dataset

Tokens are shuffled once, and raw text is never shuffled. This requires tokenizing the corpus twice:
the first pass counts tokens, and in the second each task looks up the stream offsets of its own rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from duebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from duebook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    ROW_KEY_TYPE,
    Batches,
    cache_per_worker,
    read_table,
    row_key,
)
from duebook.llm.feistel import Permutation
from duebook.llm.files import locate, read_file, require_unused_folder, write_file
from duebook.llm.tokenizing import (
    SPLIT_PATTERN,
    TextEncoder,
    read_ranks,
    valid_utf8_text,
)
from duebook.llm.words import split_batches
from duebook.operators.numbering import with_offsets
from duebook.session import (
    checkpoint,
    temporary_defaults,
    temporary_steps,
    create_temp_dir,
)

BATCH_BYTES = 2 << 20
INDEX_SCHEMA = "doc_id long, first_token long, n_tokens long, slot long, shard long, byte_offset long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a dataset. The stream's last sequence is padded with `end_of_text`."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    end_of_text: int
    dtype: str
    seed: int

    @classmethod
    def read(cls, folder: str) -> ShardLayout:
        return cls(**json.loads(read_file(f"{folder}/layout.json").to_pybytes()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.n_sequences, self.seed)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
    rank_file: str | None = None,
) -> DataFrame:
    """Write `docs` as token shards to a `folder` shared by all executors, and return the index.

    The index has one row per segment (the part of a document within one sequence): `doc_id`, the segment's
    `first_token` offset in the document, `n_tokens`, `slot`, `shard`, `byte_offset` and `tokens_crc32`.
    The files depend only on the rows and the parameters, not on input order or partitioning.

    A null or empty text produces only an end-of-text token. Null ids sort as 0, ties are broken by a
    hash of the text, and duplicate rows are all written. Other columns are ignored. Empty input
    produces a dataset with no shards. Fails if the folder already contains an index.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError(
            "a sequence needs at least one token, and a shard one sequence"
        )
    spark = docs.sparkSession
    ranks = read_ranks(rank_file)
    folder = require_unused_folder(spark, folder, "index")
    end_of_text = max(ranks.values()) + 1
    encoder = cache_per_worker(spark, _encoder, ranks)
    index_path = f"{folder}/index"
    offsets_path = create_temp_dir(spark, "starts")
    # Both passes must use identical input splits, even if executors are added or removed in between.
    fixed_splits_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with temporary_defaults(
        spark, SHUFFLE_CLEANUP_CONF | fixed_splits_conf
    ), temporary_steps(spark):
        texts_df = _ensure_deterministic_order(
            docs.select(
                row_key().alias("key"), col("doc_id").cast("long"), valid_utf8_text()
            )
        )
        n_tokens = _write_start_offsets(texts_df, encoder, offsets_path)
        dtype = "<u2" if end_of_text < 1 << 16 else "<u4"
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, end_of_text, dtype, seed
        )
        tokenize = partial(
            _tokenize_and_split, encoder=encoder, starts=offsets_path, layout=layout
        )
        segments_df = texts_df.mapInArrow(tokenize, f"{INDEX_SCHEMA}, tokens binary")
        sharded_df = segments_df.repartitionById(
            max(1, layout.n_shards), col("shard").cast("int")
        )
        write_partition = partial(_write_shard, folder=folder, layout=layout)
        index_df = sharded_df.withColumn("tokens_crc32", crc32("tokens")).mapInArrow(
            write_partition, f"{INDEX_SCHEMA}, tokens_crc32 long"
        )
        index_df.write.parquet(index_path)
    write_file(f"{folder}/layout.json", json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(index_df.schema).parquet(index_path)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a dataset's sequences in training order, starting at `first_slot`."""
    layout = ShardLayout.read(folder)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        tokens = np.frombuffer(read_file(shard_path(folder, shard)), layout.dtype)
        yield from tokens.reshape(-1, layout.sequence_length)[
            max(0, first_slot - shard * layout.sequences_per_shard) :
        ]


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def training_shard_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a temporary directory as shuffled 2,048-token sequences, and return the index."""
    return write_token_shards(
        read_table(spark, sf_dir, "documents"), create_temp_dir(spark, "tokens")
    )


def _ensure_deterministic_order(texts_df: DataFrame) -> DataFrame:
    """Checkpoint if the plan has an exchange, so each partition's rows and their order are as repeatable as a scan's."""
    return (
        checkpoint(texts_df)
        if "Exchange" in texts_df._jdf.queryExecution().executedPlan().toString()
        else texts_df
    )


def _write_start_offsets(
    texts_df: DataFrame, encoder: Callable[[], TextEncoder], folder: str
) -> int:
    """Write each row's start offset in the stream, partitioned by input partition, and return the total token count."""
    schema = f"key {ROW_KEY_TYPE}, origin long, row long, n_tokens long"
    lengths_df = checkpoint(
        texts_df.mapInArrow(partial(_count_tokens, encoder=encoder), schema)
    )
    offsets_df, n_tokens = with_offsets(
        lengths_df, "start", ["key", "origin", "row"], col("n_tokens")
    )
    partitioned_df = offsets_df.select(
        "origin", "row", "key.hash", "start"
    ).repartition("origin")
    partitioned_df.write.mode("append").partitionBy("origin").parquet(folder)
    return n_tokens


def _encoder(ranks: Mapping[bytes, int]) -> TextEncoder:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = list(map(encoding.encode_ordinary, chunks))
        return np.fromiter(chain.from_iterable(token_ids), np.uint32), np.fromiter(
            map(len, token_ids), np.int64
        )

    return TextEncoder(encode_chunks)


def _count_tokens(batches: Batches, encoder: Callable[[], TextEncoder]) -> Batches:
    partition_id = TaskContext.get().partitionId()
    n_rows = 0
    for batch in split_batches(batches, BATCH_BYTES):
        row_numbers = np.arange(n_rows, n_rows + len(batch))
        n_rows = n_rows + len(batch)
        id_columns = {
            "key": batch["key"],
            "origin": np.full_like(row_numbers, partition_id),
            "row": row_numbers,
        }
        yield pa.record_batch(
            id_columns | {"n_tokens": encoder().count(batch["text"]) + 1}
        )


def _with_start_offsets(
    batches: Batches, folder: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    remaining_offsets = None
    for batch in batches:
        if remaining_offsets is None:
            filesystem, partition_path = locate(
                f"{folder}/origin={TaskContext.get().partitionId()}"
            )
            remaining_offsets = pq.read_table(
                partition_path, filesystem=filesystem, use_threads=False
            ).sort_by("row")
        batch_offsets = remaining_offsets[: len(batch)]
        remaining_offsets = remaining_offsets[len(batch) :]
        if not np.array_equal(batch_offsets["hash"], batch["key"].field("hash")):
            raise RuntimeError(
                "the documents changed between two readings; store them before writing shards"
            )
        yield batch, batch_offsets["start"].to_numpy()


def _tokenize_and_split(
    batches: Batches,
    encoder: Callable[[], TextEncoder],
    starts: str,
    layout: ShardLayout,
) -> Batches:
    """Tokenize documents and split them into segments at sequence boundaries."""
    seq_len = layout.sequence_length
    for batch, doc_starts in _with_start_offsets(
        split_batches(batches, BATCH_BYTES), starts
    ):
        token_ids, counts = encoder().encode(batch["text"])
        tokens = np.insert(
            token_ids.astype(layout.dtype), np.cumsum(counts), layout.end_of_text
        )
        n_segments = (doc_starts + counts) // seq_len - doc_starts // seq_len + 1
        row = lengths_to_segment_ids(n_segments)
        sequence = concat_ranges(doc_starts // seq_len, n_segments)
        segment_starts = np.maximum(doc_starts[row], sequence * seq_len)
        n_tokens = (
            np.minimum((doc_starts + counts + 1)[row], (sequence + 1) * seq_len)
            - segment_starts
        )
        slot = layout.order.apply(sequence)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "first_token": segment_starts - doc_starts[row],
                "n_tokens": n_tokens,
                "slot": slot,
                "shard": slot // layout.sequences_per_shard,
                "byte_offset": (
                    slot % layout.sequences_per_shard * seq_len
                    + segment_starts % seq_len
                )
                * tokens.itemsize,
                "tokens": to_binary_array(lengths_to_offsets(n_tokens), tokens),
            }
        )


def _write_shard(batches: Batches, folder: str, layout: ShardLayout) -> Batches:
    shard = TaskContext.get().partitionId()
    n_sequences = min(
        layout.sequences_per_shard,
        layout.n_sequences - shard * layout.sequences_per_shard,
    )
    buffer = np.full(
        n_sequences * layout.sequence_length, layout.end_of_text, layout.dtype
    ).view(np.uint8)
    for batch in batches:
        data, offsets = flatten_bytes(batch["tokens"])
        for byte_offset, segment in zip(
            batch["byte_offset"].to_pylist(), np.split(data, offsets[1:-1])
        ):
            buffer[byte_offset : byte_offset + len(segment)] = segment
        yield batch.drop_columns("tokens")
    if n_sequences:
        write_file(shard_path(folder, shard), buffer)
