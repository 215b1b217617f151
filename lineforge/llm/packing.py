"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full windows first. The
remainders go, longest first, each into the open sequence that it fits most
tightly; a segment tree over remaining capacities finds that sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lineforge.llm.words import few_rows
from lineforge.operators.partitioning import ensure_parallelism

VOCABULARY = "word_bpe_49k.json"
LENGTH = 4096
END_ID = 2
#: Documents that a task packs together; their remainders' lengths are held in memory.
PACK_TOGETHER = 100_000
TEXTS_AT_ONCE = 2000
#: Distinct words whose ids a task remembers.
REMEMBERED = 600_000
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class BestFit:
    """Open sequences by remaining capacity; finds the smallest capacity that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest sequence with room for ``needed``."""
        node, count = needed + self.size, self.count
        if not count[node]:
            # Up to the first larger neighbour that has an open sequence, then down to its smallest room.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not count[2 * node])
        room = node - self.size
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def pack(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; pieces are at most ``capacity`` long."""
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    tree, used = BestFit(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found, used = (capacity, used), used + 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > lengths[i]:
            tree.add(room - lengths[i], sequence[i])
    return sequence, offset


class WordTokens:
    """Ids of whole texts, put together from the ids of their distinct words.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in turn. It also lower-cases, and parts a word
    from the full stop or comma behind it, so such forms share one entry. Texts
    that hold one of its special tokens are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.whole = Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values())
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.flat, self.begin, self.size = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        sizes, ids = [], []
        for at in range(0, len(words), 10_000):
            for e in self.tokenizer.encode_batch_fast(words[at : at + 10_000], add_special_tokens=False):
                sizes.append(len(one := e.ids))
                ids += one
        for n, word in enumerate(words, len(self.place)):
            self.place[word] = n
        sizes = np.array(sizes, np.int64)
        self.begin = np.concatenate([self.begin, len(self.flat) + np.cumsum(sizes) - sizes])
        self.size = np.concatenate([self.size, sizes])
        self.flat = np.concatenate([self.flat, np.array(ids, np.uint32)])

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, as unsigned 32-bit numbers."""
        lines = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        words = pc.split_pattern(lines, " ")
        coded = words.values.dictionary_encode()
        entries = coded.dictionary.to_pylist()
        # A mark behind a lower-case letter is a token of its own; the last entry stands for no mark.
        parted = [(w[:-1], w[-1]) if w[-1:] in (".", ",") and w[-2:-1].islower() else (w, "") for w in entries]
        if len(self.place) > REMEMBERED:
            self.forget()
        place = self.place
        self.learn(list(dict.fromkeys(w for pair in parted for w in pair if w not in place)))
        at = np.array([place[w] for pair in parted for w in pair], np.int64).reshape(-1, 2)
        used = at[coded.indices.to_numpy(zero_copy_only=False)].ravel()
        sizes = self.size[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.begin[used] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[2 * (words.offsets.to_numpy() - words.offsets[0].as_py())]
        special = pc.match_substring_regex(texts, self.special).to_pylist() if self.special else [False] * len(texts)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32) if special[i] else ids[a:b]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One per Python worker, which keeps its known words from task to task."""
    return WordTokens(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` ids.

    A document is the ids of its text and then ``end_id``; a null text counts as
    empty. Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (CRC-32 of its ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    that sequence. Repeated rows are packed as often as they occur.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer_path)
        first = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        documents = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            if rows:
                sequence, offset = pack([r[2] for r in rows], length)
                columns = [*map(list, zip(*rows, strict=True)), [first + s for s in sequence], offset]
                first += max(sequence) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )
            rows.clear()

        for part in few_rows(batches, TEXTS_AT_ONCE):
            texts = pc.fill_null(part.column("text"), "")
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            documents += part.num_rows
            if documents >= PACK_TOGETHER:
                yield from placed()
                documents = 0
        yield from placed()

    return ensure_parallelism(docs.select("doc_id", "text"), "doc_id").mapInArrow(packed, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids of the 49k word vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
