"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint bit is 1 if it is set in more than half of the hashes of the text's shingles. Two
fingerprints that differ in few bits agree exactly in some pieces when cut into a few more pieces
than bits may differ, so equal pieces are the candidates. Candidates are stored as vertical bit
planes, 64 fingerprints to a word: one word operation compares a bit of 64 pairs, carry-save
counters add up the differing bits, and words in which all pairs exceed the limit are dropped early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorfield.llm.texts import measure_texts
from sensorfield.operators.components import connect
from sensorfield.session import cut_lineage

SEED = 42
#: Hashes whose bits are counted at once.
HASHES = 50_000
#: Expected candidates that share a key by chance, from which keys are made longer.
CHANCE_GROUP = 256
#: Groups of more fingerprints are split into parts, and each pair of parts is compared by itself.
PART = 2048
#: Small groups are compared together up to so many fingerprints.
RUN = 512
ROWS_AT_ONCE = 64
ALL = np.uint64(2**64 - 1)


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, repeats included; of all words if there are fewer."""
    words = text.encode().lower().split()
    if len(words) <= length:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The majority bits, as a signed number; 0 for no hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at:at + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``fingerprint long``. A null text counts as empty."""
    def prepare():
        return lambda texts: [[fingerprint(shingle_hashes(text, shingle_words)) for text in texts]]

    return measure_texts(docs, id_col, text_col, StructType([StructField("fingerprint", LongType())]), prepare)


def exceeds(planes: list[np.ndarray], over: np.ndarray, limit: int) -> np.ndarray:
    """Lanes whose count, given as bit planes from the ones upwards, is above the limit."""
    above, equal = over, ~over
    for place in reversed(range(len(planes))):
        if limit >> place & 1:
            equal = equal & planes[place]
        else:
            above = above | (equal & planes[place])
            equal = equal & ~planes[place]
    return above


def close_pairs(marks: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints that differ in at most ``limit`` bits, the smaller first."""
    words = -(-len(marks) // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:len(marks)] = np.unpackbits(marks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(marks), ROWS_AT_ONCE):
        rows = np.arange(start, min(start + ROWS_AT_ONCE, len(marks)))
        own = bits[rows].T * ALL
        row, word = (x.ravel() for x in np.meshgrid(rows - start, np.arange(start // 64, words), indexing="ij"))
        counters = [np.zeros(len(row), np.uint64) for _ in range(max(1, limit.bit_length()))]
        over = np.zeros(len(row), np.uint64)
        for place in range(0, 64, 2):
            one, two = (planes[b][word] ^ own[b][row] for b in (place, place + 1))
            half = counters[0] ^ one
            carry = (counters[0] & one) | (half & two)
            counters[0] = half ^ two
            for k in range(1, len(counters)):
                carry, counters[k] = counters[k] & carry, counters[k] ^ carry
            over |= carry
            if place % 8 == 6 and place > 8:
                kept = np.flatnonzero(exceeds(counters, over, limit) != ALL)
                if len(kept) < 0.8 * len(row):
                    row, word, over = row[kept], word[kept], over[kept]
                    counters = [c[kept] for c in counters]
        near = ~exceeds(counters, over, limit)
        cell, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = row[cell] + start, word[cell] * 64 + lane
        real = (left < right) & (right < len(marks))
        found.append((left[real], right[real]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def lowest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions, the smallest one that links lead to."""
    lowest = np.arange(size)
    while True:
        least = np.minimum(lowest[left], lowest[right])
        new = lowest.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def piece_masks(count: int, limit: int) -> list[int]:
    """Masks of pieces such that fingerprints within ``limit`` bits agree under one of them at least.

    Of ``p`` pieces at most ``limit`` differ, so the others agree. More pieces give longer keys, which
    fewer fingerprints share by chance, and more masks; ``p`` grows with the number of fingerprints.
    """
    pieces = limit + 1
    while pieces < limit + 4 and count / 2 ** (64 * (pieces - limit) // pieces) > CHANCE_GROUP:
        pieces += 1
    borders = [64 * i // pieces for i in range(pieces + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:])]
    return [sum(chosen) for chosen in combinations(masks, pieces - limit)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def links(marks: DataFrame, count: int, limit: int) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``fingerprint`` rows within ``limit`` bits.

    A group of linked fingerprints gives one link for each of them, not one for each pair.
    """
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"))
            for i, mask in enumerate(piece_masks(count, limit))]
    rows = marks.select("fingerprint", F.inline(F.array(*keys)))
    large = rows.groupBy("mask", "key").count().where(F.col("count") > PART).select(
        "mask", "key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = rows.join(large, ["mask", "key"], "left").select(
        "fingerprint", "mask", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    grouped = dealt.select("fingerprint", F.xxhash64(
        "mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("in_group"))

    def compare(held: np.ndarray) -> pa.RecordBatch:
        held = np.unique(held)
        lowest = lowest_linked(len(held), *close_pairs(held.view(np.uint64), limit))
        linked = np.flatnonzero(lowest != np.arange(len(held)))
        return pa.RecordBatch.from_arrays([pa.array(held[linked]), pa.array(held[lowest[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, groups = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            held = np.concatenate([held, batch.column(0).to_numpy()])
            groups = np.concatenate([groups, batch.column(1).to_numpy()])
            ends, start = np.flatnonzero(groups[1:] != groups[:-1]) + 1, 0
            for end in ends.tolist():
                if end - start >= RUN:
                    yield compare(held[start:end])
                    start = end
            held, groups = held[start:], groups[start:]
        if len(held):
            yield compare(held)

    return grouped.repartition("in_group").sortWithinPartitions("in_group").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 4, limit: int = 4, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    The component is the smallest document id that links lead to, the document's own included.
    Null and empty texts have fingerprint 0 and link like any other. Null ids name no component
    unless no linked document has an id; repeated rows stay.
    """
    spark = docs.sparkSession
    marks = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col), spark, "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min(id_col).alias("lowest"))
    found = links(distinct.select("fingerprint"), distinct.count(), limit)
    joined = connect(found).withColumnRenamed("node", "fingerprint")
    named = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return marks.join(named.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, limit: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the smallest document id stays.

    Rows that share id and text count as one document, of which one row stays; a row with the same id but
    another text is a document of its own. Documents without an id cannot be told apart, so they all stay.
    """
    key = F.struct(F.col(id_col).alias("id"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("content"))
    rows = docs.where(F.col(id_col).isNotNull()).select(key.alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    kept = near_copies(rows, shingle_words, limit, "key", "text").where("key = component_id").select("key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*").unionByName(docs.where(F.col(id_col).isNull()))
