"""Byte-level BPE encoding and decoding as a reduction over a balanced tree.

Encoding splits a text by a pattern and encodes every match by itself. A match is cut into halves,
down to short leaves that are merged directly. Two encoded neighbours join by re-encoding a window
of bytes around their border. The window grows until the tokens outside it are provably stable: a
token sequence is the encoding of its bytes exactly if every two adjacent tokens are the encoding
of theirs, because the first merge across a token border would already happen in that pair alone.
So joining is associative, and any tree gives the same ids.

Decoding looks up each token's bytes and concatenates them, blocks of tokens first.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from sensorfield.llm.texts import measure_texts

#: Split pattern of the public byte-level vocabularies: contractions, letters, digits, other, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_BYTES = 4
#: Windows of more bytes keep their pairs in a heap.
LONG_WINDOW = 200
#: Entries that a worker may remember: words with their ids, and short strings and pairs of tokens.
WORD_MEMORY, MEMORY = 350_000, 120_000
NO_RANK = 1 << 62


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Ranks by token from the lines of a rank file: base64 token, blank, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines()) if token}


class BytePairs:
    """Encoder for one rank table. Encoded strings are tuples of ids, of whole texts packed int32."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(pattern).findall
        self.short: dict[bytes, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], tuple[int, ...]] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the adjacent pair of lowest rank, the leftmost first, until none is in the table."""
        if len(piece) > LONG_WINDOW:
            return self.merge_long(piece)
        ranks = self.ranks
        parts = [piece[i:i + 1] for i in range(len(piece))]
        joined = [ranks.get(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]
        while joined and (lowest := min(joined)) != NO_RANK:
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = ranks.get(parts[at - 1] + parts[at], NO_RANK)
            if at < len(joined):
                joined[at] = ranks.get(parts[at] + parts[at + 1], NO_RANK)
        return tuple(map(ranks.__getitem__, parts))

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a heap of pairs, for windows in which a scan for each join would be slow."""
        ranks, size = self.ranks, len(piece)
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, at, stop = heapq.heappop(heap)
            middle = end[at]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[at], end[middle] = stop, 0
            if stop < size:
                before[stop] = at
                if (rank := ranks.get(piece[at:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, at, end[stop]))
            if (left := before[at]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        return tuple(ranks[piece[i:stop]] for i, stop in enumerate(end) if stop)

    def pair(self, left: int, right: int) -> tuple[int, ...]:
        """Encoding of two adjacent tokens' bytes; the border between them is stable if it is these two."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.merge(self.tokens[left] + self.tokens[right])
            if len(self.pairs) < MEMORY:
                self.pairs[left, right] = known
        return known

    def is_stable(self, left: int, right: int) -> bool:
        return self.pair(left, right) == (left, right)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of the bytes of two encodings."""
        if not left or not right:
            return left + right
        before, after = len(left) - 1, 1
        middle = self.pair(left[-1], right[0])
        while True:
            open_left = before > 0 and not self.is_stable(left[before - 1], middle[0])
            open_right = after < len(right) and not self.is_stable(middle[-1], right[after])
            if not open_left and not open_right:
                return left[:before] + middle + right[after:]
            if open_left:
                before = max(0, 2 * before - len(left))
            if open_right:
                after = min(len(right), after * 2)
            middle = self.merge(b"".join(map(self.tokens.__getitem__, left[before:] + right[:after])))

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        known = self.short.get(piece)
        if known is None:
            if len(piece) <= LEAF_BYTES:
                known = self.merge(piece)
            else:
                half = len(piece) // 2
                known = self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))
            if len(piece) <= 2 * LEAF_BYTES and len(self.short) < MEMORY:
                self.short[piece] = known
        return known

    def encode_matches(self, text: str) -> bytes:
        encode = self.encode_piece
        return array("i", [i for match in self.matches(text) for i in encode(match.encode())]).tobytes()

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text, packed.

        No match of the pattern reaches from a character that is no blank into a space, so the runs
        between such borders are encoded alone and remembered. A text with other blanks before a
        space is matched as a whole.
        """
        words, memory = text.split(" "), self.words
        if not text or any(not word or word[-1].isspace() for word in (words[0], words[-1])):
            return self.encode_matches(text)
        found = [*map(memory.get, words)]
        found[0] = self.encode_matches(words[0])
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    word = words[at]
                    if not word or word[-1].isspace():
                        return self.encode_matches(text)
                    found[at] = ids = self.encode_matches(" " + word)
                    if len(memory) < WORD_MEMORY:
                        memory[word] = ids
        return b"".join(found)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return np.frombuffer(self.encode_text(text), np.int32).tolist()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PATTERN, decode: bool = False) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids array<int>``.

    With ``decode`` the same task turns the ids back into bytes, in the further column ``decoded``. Null and empty texts give an empty array; repeated rows stay; a null id is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        encoder = _encoder(shared.value, pattern)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids = [encoder.encode_text(text) for text in texts]
            ends = np.cumsum([0, *(len(packed) // 4 for packed in ids)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))]
            if decode:
                columns.append(pa.array([join_bytes(array("i", packed), encoder.tokens) for packed in ids], pa.binary()))
            return columns

        return encode

    schema = StructType([StructField("ids", ArrayType(IntegerType(), True)),
                         *([StructField("decoded", BinaryType())] if decode else [])])
    return measure_texts(docs, id_col, text_col, schema, prepare)


_ENCODERS: dict[tuple[int, str], BytePairs] = {}


def _encoder(ranks: dict[bytes, int], pattern: str) -> BytePairs:
    """The worker's encoder, kept between its tasks with what it remembers."""
    key = (hash(frozenset(ranks.items())), pattern)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BytePairs(ranks, pattern)
    return _ENCODERS[key]


def join_bytes(ids: Sequence[int], tokens: dict[int, bytes], block: int = 4096) -> bytes:
    """Bytes of a token sequence: blocks of tokens are joined first, then the blocks."""
    return b"".join(b"".join(map(tokens.__getitem__, ids[at:at + block])) for at in range(0, len(ids), block))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with its token ids turned back into bytes in ``bytes_col``; a null array is empty.

    An id outside the table raises ``KeyError``. A column that already has the name is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c != bytes_col]
    source = encoded.select(*kept, F.col(ids_col).alias(bytes_col))
    schema = StructType([*source.schema.fields[:-1], StructField(bytes_col, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            texts = [join_bytes(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else [], tokens)
                     for ids in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())],
                                             names=[*kept, bytes_col])

    return source.mapInArrow(run, schema)
