"""Token ids of a corpus in compressed files with random access.

A file holds pages. A page holds the ids of whole documents one after another, in blocks of
``BLOCK`` ids, by patched frames of reference: a block stores its minimum, the distances from it
packed at a width that fits most of them, and an exception list with the full distances of the
others. The page's index holds where each block starts, so any run of ids can be read without
unpacking what stands before it.

Pages are rows of Parquet files, so they are written and read on any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfield.llm.texts import slices
from sensorfield.llm.tokenizing import worker_tokenizer

BLOCK = 128
LANES = 64
#: Share of a block's ids, in percent, that its width must fit.
PERCENTILE = 97
#: A page is closed once it holds so many ids; a longer document has a page of its own.
PAGE_IDS = 500_000

PAGE = ("shard int, page int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
        "minima binary, widths binary, block_starts binary, payload binary, "
        "exception_starts binary, exception_places binary, exception_values binary")


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 values into ``width`` 64-bit words each."""
    words = np.zeros((len(values), width), np.uint64)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return words


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values from ``pack_bits``."""
    values = np.zeros((len(words), LANES), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        part = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            part = part | (words[:, word + 1] << np.uint64(64 - shift))
        values[:, lane] = part & mask
    return values


def bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def encode_blocks(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks, exceptions and index of a run of unsigned 32-bit ids."""
    blocks = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint64)
    blocks.reshape(-1)[:len(ids)] = ids
    if len(ids) % BLOCK:
        blocks[-1, len(ids) % BLOCK:] = ids[-1]
    minima = blocks.min(axis=1, initial=2**32 - 1)
    blocks -= minima[:, None]
    place = BLOCK * PERCENTILE // 100
    widths = bit_lengths(np.partition(blocks, place, axis=1)[:, place])
    outside = (blocks >> widths[:, None].astype(np.uint64)) > 0
    rows, places = np.nonzero(outside)
    values = blocks[rows, places].astype(np.uint32)
    blocks[rows, places] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    payload = np.zeros(int(starts[-1]) // 8, np.uint64)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        packed = pack_bits(blocks[own].reshape(-1, LANES), int(width)).reshape(len(own), -1)
        payload[(starts[own] // 8)[:, None] + np.arange(packed.shape[1])] = packed
    return {
        "minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
        "block_starts": starts.astype("<u4").tobytes(), "payload": payload.astype("<u8").tobytes(),
        "exception_starts": np.concatenate([[0], np.cumsum(outside.sum(axis=1))]).astype("<u4").tobytes(),
        "exception_places": places.astype(np.uint8).tobytes(), "exception_values": values.astype("<u4").tobytes(),
    }


def decode_blocks(page: dict[str, bytes], start: int, stop: int) -> np.ndarray:
    """The page's ids from ``start`` up to ``stop``, from the blocks that hold them alone."""
    if stop <= start:
        return np.zeros(0, np.uint32)
    first, last = start // BLOCK, -(-stop // BLOCK)
    widths = np.frombuffer(page["widths"], np.uint8)[first:last]
    starts = np.frombuffer(page["block_starts"], "<u4")[first:last].astype(np.int64) // 8
    payload = np.frombuffer(page["payload"], "<u8")
    blocks = np.zeros((last - first, BLOCK), np.uint64)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        words = payload[starts[own][:, None] + np.arange(int(width) * BLOCK // 64)]
        blocks[own] = unpack_bits(words.reshape(-1, int(width)) if width else np.zeros((2 * len(own), 0), np.uint64),
                                  int(width)).reshape(-1, BLOCK)
    patches = np.frombuffer(page["exception_starts"], "<u4")[first:last + 1]
    rows = np.repeat(np.arange(last - first), np.diff(patches))
    run = slice(int(patches[0]), int(patches[-1]))
    blocks[rows, np.frombuffer(page["exception_places"], np.uint8)[run]] = np.frombuffer(page["exception_values"], "<u4")[run]
    blocks += np.frombuffer(page["minima"], "<u4")[first:last, None].astype(np.uint64)
    return blocks.reshape(-1)[start - first * BLOCK:stop - first * BLOCK].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write every whole text's ids and ``end_id`` to files below ``path``, ascending by document id.

    Null and empty texts have the end id alone. A document without an id comes first; rows that
    share an id stand together, in the order of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value, spaced=True)
        shard, page, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), np.uint32)
            row = {"shard": shard, "page": page, "shard_start": start, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(x) // 4 for x in held], **encode_blocks(ids)}
            return pa.RecordBatch.from_pylist([row], schema=PAGE_ARROW)

        for batch in batches:
            for part in slices(batch, 1):
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= PAGE_IDS:
                        yield close()
                        page, start, doc_ids, held, size = page + 1, start + size, [], [], 0
        if held:
            yield close()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, PAGE).write.mode("errorifexists").parquet(path))


PAGE_ARROW = pa.schema([
    ("shard", pa.int32()), ("page", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    *((name, pa.binary()) for name in ("minima", "widths", "block_starts", "payload", "exception_starts",
                                       "exception_places", "exception_values"))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Shards follow each other, so a page's place is the ids of all shards before its own and of its
    shard before it. There is one total for each shard, whatever the number of documents.
    """
    pages = spark.read.parquet(path)
    totals = pages.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = totals.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                lengths = np.array(page["lengths"], np.int64)
                ends = np.cumsum(lengths)
                packed = decode_blocks(page, 0, page["n_ids"]).astype("<u4").tobytes()
                crcs = [zlib.crc32(packed[4 * (b - n):4 * b]) for n, b in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page["shard"]] * len(lengths), pa.int32()), pa.array(page["doc_ids"], pa.int64()),
                     pa.array(page["shard_start"] + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    read = pages.mapInArrow(run, "shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
