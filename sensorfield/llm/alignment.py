"""Align the tokens of two tokenizers byte by byte, and score each alignment by corpus-wide counts.

Both tokenizers cut the same bytes, a blank and the text, into tokens. One merge walks along the token ends
of both: a state vector holds two pointers for every document of a batch, each step advances all of
them at once, and a pair of tokens that end together is a link and a cut. Documents that are through leave
the vector; long ones are walked in several stretches, so a batch takes about as many steps as one
stretch has tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from sensorfield.llm.texts import measure_texts
from sensorfield.llm.tokenizing import WORD_MEMORY, WordTokenizer, worker_tokenizer
from sensorfield.session import cut_lineage

#: Bytes of text in one stretch of the merge.
STRETCH = 512
#: Characters of the texts that are aligned together, unless one text is longer; small arrays stay in the cache.
ALIGNED_AT_ONCE = 400_000
#: Id pairs that hold at least this share of all links are sent to every task; at most as many exist.
COMMON_PAIRS = 2 ** 17
#: Links that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 4_000_000

SCHEMA = StructType([StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [
    StructField("groups_sha256", StringType()), StructField("pairs", BinaryType()), StructField("times", BinaryType())])


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the
    others for the characters from 256 upwards."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """Bytes of a piece: U+2581 is a blank, and ``<0xHH>`` the byte HH."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class PieceTokenizer:
    """Piece ids of texts, remembered word by word. No piece holds a blank after another character and none a
    line break, so a word is encoded the same alone; only where blanks follow each other a text is encoded whole."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [piece_bytes(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.blank = np.array([self.model.piece_to_id("▁")], np.int32).tobytes()
        self.memory: dict[str, bytes | None] = {}

    def encode_directly(self, texts: list[str]) -> list[bytes | None]:
        """Little-endian 32-bit ids, or None where their bytes are not a blank and the text."""
        found = self.model.encode(texts, num_threads=1)
        whole = [b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() for ids, text in zip(found, texts)]
        return [np.array(ids, np.int32).tobytes() if same else None for ids, same in zip(found, whole)]

    def learn(self, new: list[str]) -> None:
        """Remember words; before one that starts with a line break stands no blank."""
        found = zip(new, self.encode_directly(new))
        self.memory.update((word, ids[4:] if ids and word[:1] == "\n" else ids) for word, ids in found)


def encode_both(first: WordTokenizer, second: PieceTokenizer, texts: list[str]) -> tuple[list[bytes], list[bytes | None]]:
    """Byte-level ids and piece ids of a blank and each text, word by word."""
    split = [text.replace("\n", " \n").split(" ") for text in texts]
    words = set().union(*split)
    known = len(first.memory), len(second.memory)
    first.learn(words.difference(first.memory))
    second.learn([*words.difference(second.memory, [""])])
    second.memory[""] = second.blank
    a, b = [], []
    for text, held in zip(texts, split):
        ids = [*map(first.memory.__getitem__, held)]
        a.append(first.encode_directly([" " + text])[0] if None in ids else b"".join(ids))
        ids = second.encode_directly([text]) if "" in held else [*map(second.memory.__getitem__, held)]
        b.append(None if None in ids else b"".join(ids))
    for tokenizer, size in zip((first, second), known):
        while len(tokenizer.memory) > max(size, WORD_MEMORY):
            tokenizer.memory.popitem()
    return a, b


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all token pairs with equal ends, in order. ``borders`` cut the bytes into stretches, which
    are merged in lockstep."""
    a, b = (np.searchsorted(ends, borders, side="right").astype(np.int32) for ends in (a_ends, b_ends))
    a, a_stop, b, b_stop = a[:-1], a[1:], b[:-1], b[1:]
    linked = []
    while True:
        active = (a < a_stop) & (b < b_stop)
        if not active.all():
            a, a_stop, b, b_stop = a[active], a_stop[active], b[active], b_stop[active]
        if not len(a):
            break
        gap = a_ends[a] - b_ends[b]
        both = gap == 0
        linked.append((a[both], b[both]))
        a, b = a + (gap <= 0), b + (gap >= 0)
    left, right = (np.concatenate(x) if linked else np.zeros(0, np.int64) for x in (zip(*linked) if linked else ((), ())))
    order = np.argsort(left, kind="stable")
    return left[order], right[order]


class Aligner:
    """Aligns batches of texts, with the vocabularies' tables of token lengths and written ids."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = worker_tokenizer(vocabulary, True)
        self.b = PieceTokenizer(model)
        values = byte_values()
        entries = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.a_sizes = np.zeros(max(entries.values()) + 1, np.int32)
        for token, i in entries.items():
            self.a_sizes[i] = len(token) if all(c in values for c in token) else len(token.encode())
        self.b_sizes = np.array([len(x) for x in self.b.bytes], np.int32)
        numbers = max(len(self.a_sizes), len(self.b_sizes))
        self.after = {c: np.array([f"{c}{i}".encode() for i in range(numbers)], object) for c in ",;|"}

    def align_all(self, texts: list[str]) -> list[list]:
        """``align`` for any number of texts, a few at a time."""
        out: list[list] = [[] for _ in SCHEMA]
        part, held = [], 0
        for at, text in enumerate(texts, 1):
            part.append(text)
            held += len(text)
            if held >= ALIGNED_AT_ONCE or at == len(texts):
                for column, values in zip(out, self.align(part)):
                    column += values
                part, held = [], 0
        return out

    def align(self, texts: list[str]) -> list[list]:
        """Columns of ``SCHEMA`` for the texts. ``pairs`` and ``times`` hold the distinct id pairs that are
        linked in a text, as ``a * (number of B ids) + b``, and how often."""
        a_ids, b_ids = encode_both(self.a, self.b, texts)
        sizes = np.array([len(text.encode()) + 1 for text in texts], np.int64)
        whole = [bool(text) and b is not None and int(self.a_sizes[np.frombuffer(a, np.uint32)].sum()) == size
                 for text, a, b, size in zip(texts, a_ids, b_ids, sizes.tolist())]
        rows = np.flatnonzero(whole)
        out = [[0] * len(texts) for _ in range(4)] + [[""] * len(texts), [b""] * len(texts), [b""] * len(texts)]
        if not len(rows):
            return out
        n_a, n_b = (np.array([len(ids[i]) // 4 for i in rows]) for ids in (a_ids, b_ids))
        a = np.frombuffer(b"".join(a_ids[i] for i in rows), np.int32)
        b = np.frombuffer(b"".join(b_ids[i] for i in rows), np.int32)
        ends = np.cumsum(sizes[rows])
        starts = ends - sizes[rows]
        stretches = -(-sizes[rows] // STRETCH)
        within = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        borders = np.append(np.repeat(starts, stretches) + within * STRETCH, ends[-1])
        # A batch holds far less than 2 GB of text, so places and ends fit into 32 bits.
        ends = (np.cumsum(sizes[ids], dtype=np.int32) for sizes, ids in ((self.a_sizes, a), (self.b_sizes, b)))
        left, right = merge_ends(*ends, borders.astype(np.int32))

        a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
        written = self.write_groups(a, b, left, right)
        link_stops = np.searchsorted(left, a_stops)
        pairs = a[left].astype(np.int64) * len(self.b_sizes) + b[right]
        start = first = 0
        for k, row in enumerate(rows.tolist()):
            stop, last = int(a_stops[k] + b_stops[k]), int(link_stops[k])
            groups = b"".join(written[start:stop].tolist())[1:]
            ids, times = np.unique(pairs[first:last], return_counts=True)
            values = (int(n_a[k]), int(n_b[k]), last - first, last - first, hashlib.sha256(groups).hexdigest(),
                      ids.astype("<u4" if self.narrow else "<u8").tobytes(), times.astype("<u4").tobytes())
            for column, value in zip(out, values):
                column[row] = value
            start, first = stop, last
        return out

    @property
    def narrow(self) -> bool:
        """Whether every id pair fits into 32 bits."""
        return len(self.a_sizes) * len(self.b_sizes) <= 2 ** 32

    def write_groups(self, a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """All tokens as text, group by group, A before B, each after the sign that stands before it."""
        out = np.empty(len(a) + len(b), object)
        for ids, ends, others, sign in ((a, left, np.append(0, right[:-1] + 1), ";"), (b, right, left + 1, "|")):
            counts = np.diff(ends, prepend=-1)
            places = np.arange(len(ids), dtype=np.int32) + np.repeat(others.astype(np.int32), counts)
            out[places] = self.after[","][ids]
            firsts = ends - counts + 1
            out[places[firsts]] = self.after[sign][ids[firsts]]
        return out


_ALIGNERS: dict[int, Aligner] = {}


def worker_aligner(vocabulary: str, model: bytes) -> Aligner:
    """The worker's aligner, kept between its tasks with the words it remembers."""
    key = hash((vocabulary, model))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(vocabulary, model)
    return _ALIGNERS[key]


def _numbers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of packed unsigned numbers, and how many each row holds."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // width
    return np.frombuffer(b"".join(column.to_pylist()), f"<u{width}").astype(np.int64), sizes


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a, n_b, n_groups, n_links, groups_sha256, n_best`` and ``count_sum``.

    A is the byte-level ``vocabulary`` of the tokenizers library, B the sentencepiece ``model``. The digest is
    that of the groups between cuts, ``a1,a2|b1;a3|b2,b3``. The count of an id pair is its number of links in all
    documents; ``count_sum`` adds it up over a document's links, and ``n_best`` tells how many links have the
    highest count of their B id. Null and empty texts, and texts that either tokenizer does not give back
    byte by byte, have no tokens: zeros and an empty digest. Repeated rows and null ids stay.

    Common pairs have a bounded number and go to every task; only links of rare pairs are shuffled.
    """
    spark = docs.sparkSession
    size_b = len(PieceTokenizer(model).bytes)

    def prepare():
        return worker_aligner(vocabulary, model).align_all

    found = measure_texts(docs, id_col, text_col, SCHEMA, prepare).withColumn("row", F.monotonically_increasing_id())
    stored = cut_lineage(found, spark, "aligned-tokens")

    def decode(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        times, sizes = _numbers(batch.column("times"), 4)
        held = sum(map(len, batch.column("pairs").to_pylist()))
        return _numbers(batch.column("pairs"), held // len(times) if len(times) else 4)[0], times, sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            pairs, places = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            times = np.bincount(places, np.concatenate([t for _, t in held]), len(pairs)).astype(np.int64)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])

        waiting = 0
        for batch in batches:
            held.append(decode(batch)[:2])
            waiting += len(held[-1][0])
            if waiting > COUNTED_AT_ONCE:
                yield summed()
                waiting = 0
        if held:
            yield summed()

    counted = stored.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = cut_lineage(counted.withColumn("b", F.col("pair") % size_b), spark, "pair-counts")
    # One row per B id: the vocabulary bounds this table.
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))
    scored = counted.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_PAIRS >= total
    common = scored.where(is_common).orderBy("pair").toArrow()
    known, counts, best = (common.column(c).to_numpy() for c in ("pair", "n", "best"))

    def places(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
        return at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

    def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, sizes = decode(batch)
            at, hit = places(pairs)
            owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
            at, times = at[hit], times[hit]
            sums = np.zeros((2, len(sizes)), np.int64)
            np.add.at(sums[0], owner, times * best[at])
            np.add.at(sums[1], owner, times * counts[at])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[0]), pa.array(sums[1])], names=["row", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, sizes = decode(batch)
            left = ~places(pairs)[1]
            rows = np.repeat(batch.column("row").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(x[left]) for x in (rows, pairs, times)], names=["row", "pair", "times"])

    links = stored.select("row", "pairs", "times")
    by_rare = links.mapInArrow(rare, "row long, pair long, times long").join(scored.where(~is_common), "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = links.mapInArrow(score_common, "row long, n_best long, count_sum long").unionByName(by_rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.drop("pairs", "times").join(sums, "row").drop("row")
