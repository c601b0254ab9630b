"""Pack documents into token sequences of a fixed size by a grouping genetic algorithm.

Documents are tokenized and cut into pieces, and a full piece is a sequence of its own. The others are
dealt into blocks of bounded size. Several islands evolve packings of a block: a crossover injects
whole well-filled sequences of one packing into another, removes the sequences that hold one of
their pieces, and best-fits the pieces that lost their place. Between epochs each island sends its
best packing to the next one; at the end the block's best packing counts. Islands are rows that
Spark spreads over tasks, and epochs are joins between them.
"""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sensorfield.llm.texts import measure_texts
from sensorfield.llm.tokenizing import worker_tokenizer
from sensorfield.session import cut_lineage

#: Pieces that are packed together, on average.
BLOCK = 8192
ISLANDS, EPOCHS = 3, 2
POPULATION, GENERATIONS = 4, 12
#: Sequences filled to so much of their size are worth injecting.
WELL_FILLED = 0.995


class Packing:
    """Sequences as lists of piece numbers, with the tokens each holds."""

    def __init__(self, bins: list[list[int]], fills: list[int]):
        self.bins, self.fills = bins, fills

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better, then fuller ones; smaller is fitter."""
        return len(self.bins), -sum(f * f for f in self.fills)

    def place(self, pieces: Sequence[int], lengths: Sequence[int], size: int) -> Packing:
        """Best fit: each piece goes where the least space stays free. Spaces in use are bits of a number."""
        bins, fills = self.bins, self.fills
        open_bins, spaces = defaultdict(list), 0
        for at, fill in enumerate(fills):
            if fill < size:
                open_bins[size - fill].append(at)
                spaces |= 1 << size - fill
        for piece in pieces:
            length = lengths[piece]
            if wide := spaces >> length:
                space = length + (wide & -wide).bit_length() - 1
                at = open_bins[space].pop()
                if not open_bins[space]:
                    spaces ^= 1 << space
            else:
                space, at = size, len(bins)
                bins.append([])
                fills.append(0)
            bins[at].append(piece)
            fills[at] += length
            if space > length:
                open_bins[space - length].append(at)
                spaces |= 1 << space - length
        return self


def cross(into: Packing, source: Packing, lengths: Sequence[int], size: int, rng: random.Random) -> Packing:
    """``into`` with about half of the well-filled sequences of ``source``."""
    injected = [i for i, fill in enumerate(source.fills) if fill >= WELL_FILLED * size and rng.random() < 0.5]
    held = {piece for i in injected for piece in source.bins[i]}
    kept = [i for i, own in enumerate(into.bins) if held.isdisjoint(own)]
    kept_set = set(kept)
    displaced = [p for i, own in enumerate(into.bins) if i not in kept_set for p in own if p not in held]
    child = Packing([into.bins[i][:] for i in kept] + [source.bins[i][:] for i in injected],
                    [into.fills[i] for i in kept] + [source.fills[i] for i in injected])
    return child.place(sorted(displaced, key=lengths.__getitem__, reverse=True), lengths, size)


def evolve(lengths: Sequence[int], size: int, elites: list[list[int]], seed: int) -> list[int]:
    """Sequence number of each piece in the best packing found. ``elites`` are earlier such lists."""
    rng = random.Random(seed)
    population = []
    for elite in elites:
        bins: dict[int, list[int]] = defaultdict(list)
        for piece, number in enumerate(elite):
            bins[number].append(piece)
        population.append(Packing([*bins.values()], [sum(lengths[p] for p in own) for own in bins.values()]))
    least = -(-sum(lengths) // size)
    while len(population) < POPULATION and not any(len(p.bins) <= least for p in population):
        spread = 0.1 * len(population) * rng.random()
        order = sorted(range(len(lengths)), key=lambda p: lengths[p] * (1 + spread * rng.random()), reverse=True)
        population.append(Packing([], []).place(order, lengths, size))
    population.sort(key=Packing.fitness)
    for _ in range(GENERATIONS):
        if len(population[0].bins) <= least:
            break
        into, source = rng.sample(population, 2)
        child = cross(into, source, lengths, size, rng)
        if child.fitness() < population[-1].fitness():
            population[-1] = child
            population.sort(key=Packing.fitness)
    number = [0] * len(lengths)
    for at, own in enumerate(population[0].bins):
        for piece in own:
            number[piece] = at
    return number


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for every row of ``item long, length int``.

    Items are unique, and lengths lie between 1 and ``size``. Sequences have no gaps.
    """
    spark = pieces.sparkSession
    partial = pieces.where(F.col("length") < size)
    blocks = max(1, -(-partial.count() // BLOCK))
    held = partial.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("length", "item"))).alias("pieces"))
    dealt = held.select("block", F.col("pieces.item").alias("items"), F.col("pieces.length").alias("lengths"))
    schema = "block long, island int, items array<long>, lengths array<int>, numbers array<int>, used int"

    def run_epoch(epoch: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    own = batch.slice(row, 1).to_pylist()[0]
                    numbers = evolve(own["lengths"], size, own.pop("elites"), hash((own["block"], own["island"], epoch)))
                    yield pa.RecordBatch.from_pylist([{**own, "numbers": numbers, "used": max(numbers) + 1}], schema=ISLAND)
        return run

    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = dealt.select("block", island, "items", "lengths", F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        spread = state.repartition("block", "island")
        evolved = cut_lineage(spread.mapInArrow(run_epoch(epoch), schema), spark, "islands")
        arrived = evolved.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int").alias("island"),
                                 F.col("numbers").alias("arrived"))
        state = evolved.join(arrived, ["block", "island"]).select(
            "block", "island", "items", "lengths", F.array("numbers", "arrived").alias("elites"))
    best = evolved.groupBy("block").agg(F.min_by(F.struct("items", "lengths", "numbers"), F.struct("used", "island")).alias("best"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, numbers = (np.array(row["best"][c], np.int64) for c in ("lengths", "numbers"))
                order = np.argsort(numbers, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(numbers[order], numbers[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(row["best"]["items"], np.int64)[order]),
                     pa.array((row["block"] << 32) + numbers[order]), pa.array(before - before[first])],
                    names=["item", "sequence_id", "offset"])

    full = pieces.where(F.col("length") == size).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return best.mapInArrow(place, "item long, sequence_id long, offset long").unionByName(full)


ISLAND = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("items", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int32())), ("numbers", pa.list_(pa.int32())), ("used", pa.int32())])


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` ids of every whole text and its end id, each with a unique ``item``.

    Null and empty texts are one piece with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], np.uint32).tobytes()

    def prepare():
        tokenizer = worker_tokenizer(shared.value, spaced=False)

        def cut(texts: list[str]) -> list[list]:
            ids = [own + end for own in tokenizer.encode(texts)]
            return [[len(own) // 4 for own in ids],
                    [[zlib.crc32(own[at:at + 4 * size]) for at in range(0, len(own), 4 * size)] for own in ids]]

        return cut

    schema = StructType([StructField("n_tokens", LongType()), StructField("crcs", ArrayType(LongType()))])
    found = measure_texts(docs, id_col, text_col, schema, prepare)
    start = F.col("piece").cast("long") * size
    return found.select(id_col, "n_tokens", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        F.monotonically_increasing_id().alias("item"), id_col, "piece", start.alias("start"),
        F.least(F.lit(size), F.col("n_tokens") - start).cast("int").alias("length"), "ids_crc32")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece: document id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Only documents longer than ``size`` are cut. Repeated rows are packed as often as they occur.
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary, end_id, size, id_col, text_col), docs.sparkSession, "pieces")
    return pieces.join(pack(pieces.select("item", "length"), size), "item").select(
        id_col, "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
