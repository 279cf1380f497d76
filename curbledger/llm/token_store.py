"""Store a corpus as one stream of token ids, bit-packed at the minimum width for its vocabulary.

``blocks/`` holds the stream in shards of consecutive documents, one Parquet file each, which Spark
commits like any table. A row is one block: its bit-packed ids, its offset in the shard, and the id
and length of each document in it. ``manifest.json`` is written last, with the bit width and the
offset of each shard. The id at index p of a block starts at bit p * width, so any range of the
stream can be read without unpacking the preceding ids.
"""

import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from curbledger import storage
from curbledger.llm.arrays import (
    Batches,
    binary_array,
    chunk_by_size,
    iter_rows,
    list_array,
    sizes_to_offsets,
)
from curbledger.llm.bit_packing import pack, unpack, min_bit_width
from curbledger.llm.corpus import select_id_and_text, write_large_rows
from curbledger.llm.tokenizing import load_encoder
from curbledger.llm.words import slice_text_batches
from curbledger.shipping import register_pickle_by_value

BLOCK_IDS = 1 << 16

_BLOCK_SCHEMA = "offset long, end_offset long, doc_ids array<long>, doc_sizes array<long>, packed binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> "TokenStore":
    """Encode each ``text``, append ``end_id``, and write to the new ``path`` in ``doc_id`` order.

    A null or empty text encodes to just ``end_id``. Every row is written: null ids sort first, and
    rows with the same id are ordered by text hash. A long text makes its block exceed
    ``block_ids`` tokens. Empty input gives an empty store. Other columns are ignored. The tokenizer
    file is read on the driver.
    """
    register_pickle_by_value()
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    width = min_bit_width(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def pack_shard(batches: Batches) -> Batches:
        # Workers retain broadcast values between tasks, so the encoder's word cache is reused.
        worker_state, offset = broadcast_state.value, 0
        if "encoder" not in worker_state:
            worker_state["encoder"] = load_encoder(worker_state["definition"])
        for batch in slice_text_batches(batches):
            ids, sizes = worker_state["encoder"].encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes = sizes + 1
            bounds = sizes_to_offsets(sizes)
            for chunk in chunk_by_size(sizes, block_ids):
                start = bounds[chunk.start]
                stop = bounds[chunk.stop]
                doc_count = chunk.stop - chunk.start
                yield pa.record_batch(
                    {
                        "offset": [offset + start],
                        "end_offset": [offset + stop],
                        "doc_ids": list_array(batch["doc_id"][chunk], [doc_count]),
                        "doc_sizes": list_array(sizes[chunk], [doc_count]),
                        "packed": [pack(ids[start:stop], width)],
                    }
                )
            offset += len(ids)

    # The last partition key acts as a salt, spreading duplicate rows across shards.
    ordered = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    ordered = ordered.withColumn("task", spark_partition_id())
    ordered = ordered.repartitionByRange("doc_id", "text_hash", "task")
    ordered = ordered.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    blocks = ordered.mapInArrow(pack_shard, _BLOCK_SCHEMA).withColumns(
        {
            "shard": spark_partition_id(),
            "first_doc_id": array_min("doc_ids"),
            "last_doc_id": array_max("doc_ids"),
        }
    )
    blocks = write_large_rows(blocks, f"{path}/blocks")
    broadcast_state.destroy()
    sizes = dict(blocks.groupBy("shard").agg(F.max("end_offset")).collect())
    offsets = sizes_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)]
    )
    manifest = {"width": width, "end_id": end_id, "shard_offsets": offsets.tolist()}
    storage.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token stream written by ``write_tokens``."""

    blocks: DataFrame
    width: int
    end_id: int
    shard_offsets: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        manifest = json.loads(storage.read_text(spark, f"{path}/manifest.json"))
        return cls(spark.read.parquet(f"{path}/blocks"), **manifest)

    def __len__(self) -> int:
        return self.shard_offsets[-1]

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers, readable with ``np.frombuffer``.
        """
        return self._unpacked(lit(True))

    def document(self, doc_id: int) -> DataFrame:
        """Return the rows of ``documents`` with this id, pruning blocks by their id range."""
        in_id_range = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        return self._unpacked(in_id_range).filter(col("doc_id") == doc_id)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids in ``[start, stop)``, e.g. a training window, clipped to the stream end."""
        first_shard = bisect_right(self.shard_offsets, start) - 1
        chunks = [np.empty(0, np.uint32)]
        for shard in range(
            first_shard, bisect_left(self.shard_offsets, min(stop, len(self)))
        ):
            low = start - self.shard_offsets[shard]
            high = stop - self.shard_offsets[shard]
            blocks = self.blocks.filter(col("shard") == shard)
            blocks = blocks.filter((col("end_offset") > low) & (col("offset") < high))
            for offset, end, packed in sorted(
                blocks["offset", "end_offset", "packed"].collect()
            ):
                bounds = max(low, offset) - offset, min(high, end) - offset
                chunks.append(unpack(packed, self.width, *bounds))
        return np.concatenate(chunks)

    def _unpacked(self, block_filter: Column) -> DataFrame:
        register_pickle_by_value()
        width = self.width
        shard_offsets = self.shard_offsets

        def unpack_blocks(batches: Batches) -> Batches:
            for block in iter_rows(batches):
                sizes = block["doc_sizes"].values
                bounds = sizes_to_offsets(sizes.to_numpy())
                ids = unpack(block["packed"].as_buffer(), width, 0, bounds[-1]).astype(
                    "<u4"
                )
                start = shard_offsets[block["shard"].as_py()] + block["offset"].as_py()
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_ids"].values,
                        "start": start + bounds[:-1],
                        "n_tokens": sizes,
                        "ids": binary_array(ids, bounds),
                    }
                )

        blocks = self.blocks.filter(block_filter)[
            "shard", "offset", "doc_ids", "doc_sizes", "packed"
        ]
        return blocks.mapInArrow(unpack_blocks, _DOCUMENT_SCHEMA)
