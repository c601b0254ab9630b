"""Remove passages that an earlier document holds too, found in prefix-partitioned suffix trees.

A suffix matters here up to the length of a window of words. Suffixes with a common stretch of words, an
anchor, are collected in one subtree, and the suffixes of one document around one anchor travel together as
one bundle of words. Anchors that a single document holds are dropped before any text is sent. Where
an anchor is so common that its suffixes would outgrow memory, it grows to the whole window, so
variable lengths keep every subtree small. A subtree is built top-down: a node's suffixes split by
their next words, and nodes left with one suffix are leaves and go. What reaches the full depth is a
repeat, with the smallest document id that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sensorfield.llm.texts import slices
from sensorfield.session import cut_lineage

WINDOW = 50
ANCHOR, STEP = 8, 10
#: An anchor with more suffix bundles grows to the whole window.
MANY = 50_000
#: Parts, at most 64, into which an anchor's places are dealt, so that a common anchor is no single task's work.
PARTS = 32
#: Bundles of small subtrees that are built at once.
RUN = 10_000
#: Windows whose anchors are found at once; each takes the room of all its stretches.
VIEWS = 50_000
NO_ID = 2**63 - 1
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_symbols(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position that has so many."""
    size = max(0, len(symbols) - length + 1)
    out = np.zeros(size, np.uint64)
    for at in range(length):
        out = out * BASE + symbols[at:at + size]
        out ^= out >> np.uint64(29)
    return out


def find_anchors(symbols: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchors of the windows in texts that follow each other: text, hash, first window and number of windows.

    A window's anchor is the stretch with the smallest hash in it, the first one among equals, so equal
    windows have equal anchors wherever they stand.
    """
    ends = np.cumsum(sizes)
    hashes = run_hashes(symbols, ANCHOR)
    if len(symbols) < window:
        return (np.zeros(0, np.int64),) * 4
    views = sliding_window_view(hashes, window - ANCHOR + 1)
    place = np.concatenate([views[at:at + VIEWS].argmin(axis=1) for at in range(0, len(views), VIEWS)]) + np.arange(len(views))
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(place)]
    starts = np.flatnonzero(np.arange(len(place)) + window <= ends[text])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    place, text = place[starts], text[starts]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    text = text[first]
    return text, hashes[place[first]].view(np.int64), starts[first] - (ends - sizes)[text], np.diff(first, append=len(starts))


def deep_nodes(symbols: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (positions in ``starts``) that share ``window`` symbols with another, and their node's number."""
    node, active, depth = np.zeros(len(starts), np.uint64), np.arange(len(starts)), 0
    while depth < window and len(active):
        step = min(STEP, window - depth)
        branch = (node[active] + np.uint64(1)) * BASE ^ run_hashes(symbols, step)[starts[active] + depth]
        order = np.argsort(branch, kind="stable")
        branch, active = branch[order], active[order]
        first = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
        sizes = np.diff(first, append=len(active))
        node[active] = np.repeat(first, sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        depth += step
    return active, node[active]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Other columns as ``row``, the id, a hash that tells rows of one id apart, and the text.

    A missing id comes after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("row"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.unhex(F.md5(text)).alias("mark"), text.alias("text"))


def find_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where windows start that a document with a smaller id holds too: ``id``, ``mark``, ``copied``, ``starts``.

    ``copied`` marks whole texts that an earlier document equals; all of their windows are repeats.
    """
    spark = docs.sparkSession
    keyed = _keyed(docs, id_col, text_col).drop("row")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                words = [text.encode().split() for text in part.column(2).to_pylist()]
                sizes = np.array([*map(len, words)], np.int64)
                text, hashes, lows, counts = find_anchors(word_symbols([w for own in words for w in own]), sizes, window)
                ends = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
                held = pa.StructArray.from_arrays([pa.array(hashes, pa.int64()), pa.array(lows, pa.int32()), pa.array(counts, pa.int32())], ["anchor", "low", "windows"])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.ListArray.from_arrays(ends, held)], names=["id", "mark", "anchors"])

    found = cut_lineage(keyed.mapInArrow(anchors, "id long, mark binary, anchors array<struct<anchor:long,low:int,windows:int>>"), spark, "anchors")
    originals = found.groupBy("mark").agg(F.min("id").alias("original"))
    marked = found.join(originals, "mark")
    places = marked.where(F.col("id") == F.col("original")).select(
        "id", "mark", F.pmod(F.xxhash64("mark"), F.lit(PARTS)).cast("int").alias("part"), F.inline("anchors"))
    shared = places.groupBy("anchor").agg(
        F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("held"),
        F.expr("bit_or(shiftleft(1L, part))").alias("parts")).where("least < most")
    every = F.sequence(F.lit(0), F.lit(PARTS - 1))
    told = shared.select("anchor", "held", F.explode(F.filter(every, lambda part: F.getbit("parts", part) == 1)).alias("part"))
    wanted = places.join(told, ["anchor", "part"]).groupBy("id", "mark").agg(F.collect_list(
        F.struct("anchor", "low", "windows", (F.col("held") > MANY).alias("grown"))).alias("anchors"))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                rows = []
                for row in part.to_pylist():
                    symbols = word_symbols(row["text"].encode().split()).astype("<u4")
                    for own in row["anchors"]:
                        low, high = own["low"], own["low"] + own["windows"]
                        if own["grown"]:
                            runs = [symbols[at:at + window].tobytes() for at in range(low, high)]
                            rows += [(xxhash.xxh3_64_intdigest(run) - 2**63, row["id"], row["mark"], low + at, run) for at, run in enumerate(runs)]
                        else:
                            rows.append((own["anchor"], row["id"], row["mark"], low, symbols[low:high + window - 1].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), BUNDLE.types)], schema=BUNDLE)

    sent = keyed.join(wanted, ["id", "mark"]).select("id", "mark", "text", "anchors").mapInArrow(
        bundles, "anchor long, id long, mark binary, low int, words binary")
    sent = cut_lineage(sent.withColumn("bundle", F.xxhash64("words")), spark, "suffix-bundles")
    distinct = sent.groupBy("anchor", "bundle", "words").agg(F.min("id").alias("least"), F.max("id").alias("most"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            anchor = table["anchor"].to_numpy()
            borders, start = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, 0
            for border in borders.tolist():
                if border - start >= RUN:
                    yield lowest_ids(table.slice(start, border - start), window)
                    start = border
            held = table.slice(start).to_batches()
        if held:
            yield lowest_ids(pa.Table.from_batches(held), window)

    lowest = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        subtrees, "anchor long, bundle long, lowest array<long>")
    repeated = sent.select("anchor", "bundle", "id", "mark", "low").join(lowest, ["anchor", "bundle"]).select(
        "id", "mark", F.filter(F.transform("lowest", lambda least, at: F.when(least < F.col("id"), F.col("low") + at)), F.isnotnull).alias("starts"))
    spans = repeated.where(F.size("starts") > 0).groupBy("id", "mark").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    copies = marked.where(F.col("original") < F.col("id")).select("id", "mark", F.lit(True).alias("copied"), F.array().cast("array<int>").alias("starts")).distinct()
    return copies.unionByName(spans.withColumn("copied", F.lit(False)))


BUNDLE = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("mark", pa.binary()), ("low", pa.int32()), ("words", pa.binary())])


def lowest_ids(table: pa.Table, window: int) -> pa.RecordBatch:
    """For each bundle with a repeat in a document of smaller id, the smallest id that holds each window."""
    words = table["words"].to_pylist()
    sizes = np.array([len(w) // 4 for w in words], np.int64)
    symbols = np.frombuffer(b"".join(words), "<u4").astype(np.uint64)
    windows = sizes - window + 1
    before = np.cumsum(windows) - windows
    bundle = np.repeat(np.arange(len(words)), windows)
    starts = np.arange(len(bundle)) - before[bundle] + (np.cumsum(sizes) - sizes)[bundle]
    least = table["least"].to_numpy()[bundle]
    suffixes, nodes = deep_nodes(symbols, starts, window)
    in_node = np.full(len(bundle) + 1, NO_ID)
    np.minimum.at(in_node, nodes.astype(np.int64), least[suffixes])
    least[suffixes] = in_node[nodes.astype(np.int64)]
    below = np.minimum.reduceat(least, before) < table["most"].to_numpy()
    ends = np.concatenate([[0], np.cumsum(windows[below])]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(table["anchor"].to_numpy()[below]), pa.array(table["bundle"].to_numpy()[below]),
        pa.ListArray.from_arrays(ends, pa.array(least[below[bundle]]))], names=["anchor", "bundle", "lowest"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", tidy: bool = False) -> DataFrame:
    """``docs`` without repeats: a struct ``row`` of its other columns, ``n_words``, ``n_removed`` and ``kept``.

    Each word goes that is covered by a window of ``window`` words which also starts in a document with a
    smaller id, as the documents are given. ``kept`` is the rest, joined by single spaces; a text that
    loses nothing stays as it is unless ``tidy``. A document without an id comes after all others; rows
    that share an id take nothing from each other. Null and empty texts have no words.
    """
    rows = _keyed(docs, id_col, text_col)
    joined = rows.join(find_repeats(docs, window, id_col, text_col), ["id", "mark"], "left").select("row", "text", "copied", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sizes, removed, kept = [], [], []
                for text, copied, starts in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    words = text.encode().split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    if copied and len(words) >= window:
                        gone[:-1] = 1
                    elif starts:
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, np.array(starts) + window, -1)
                        gone = np.cumsum(gone)
                    left = np.flatnonzero(gone[:-1] == 0)
                    sizes.append(len(words))
                    removed.append(len(words) - len(left))
                    if len(left) < len(words):
                        text = b" ".join([words[i] for i in left.tolist()]).decode()
                    elif tidy:
                        text = b" ".join(words).decode()
                    kept.append(text)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                                 names=["row", "n_words", "n_removed", "kept"])

    schema = StructType([rows.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
    return joined.mapInArrow(cut, schema)
