"""Phrases whose words keep company more often than their parts would suggest.

Frequent phrases are found in two passes. In the first, every task sums up the
phrases it reads by hash partition; the summaries of a partition are merged by
Misra and Gries's rule, with more counters than the partition's phrases divided
by the threshold, so that no frequent phrase is lost. The second pass counts the
phrases that are left exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.llm.columns import text_slices
from lineforge.llm.words import few_rows, mixed
from lineforge.operators.joins import join_bounded
from lineforge.operators.partitioning import ensure_parallelism, planned_partitions
from lineforge.operators.scratch import materialize

#: Occurrences that make a phrase a candidate, and the most words it has.
LEAST, LONGEST = 30, 4
#: A phrase is dropped if a longer one around it has this share, in percent, of its occurrences.
INSIDE = 80
#: Phrases returned for each language.
FIRST = 2000
#: Bytes of text for each hash partition, bytes looked at together, and phrases that a task sums up at once.
PARTITION_BYTES, SLICE_BYTES, TOGETHER = 1 << 24, 1 << 19, 1 << 21
#: Counters for each phrase that could be frequent: the more, the fewer rare phrases the first pass takes for frequent.
SPARE = 4
#: Partitions at most, so that a summary still holds many phrases of each; beyond, a partition gets more counters.
MOST_PARTITIONS = 1 << 15
#: Bits of the filter that brings the first pass's result to the second: for each partition, and at most.
PARTITION_BITS, FILTER_BITS = 1 << 21, 1 << 29

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = 1  # parts words
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = 2  # parts pieces, which no phrase crosses
_FACTORS = np.random.Generator(np.random.PCG64(13)).integers(0, 2**64, LONGEST + 1, np.uint64) | np.uint64(1)


class Slice(NamedTuple):
    """The words of a few texts: number of each word in ``vocabulary``, its language's number, and its piece."""

    vocabulary: pa.Array
    words: np.ndarray
    langs: np.ndarray
    pieces: np.ndarray

    def hashes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For phrases of one word, two words and so on: their first words' positions and their hashes."""
        known = pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[self.words]
        sums = mixed(self.langs.astype(np.uint64) + np.uint64(1))
        for n in range(1, LONGEST + 1):
            sums = sums[: len(known) - n + 1] + known[n - 1 :] * _FACTORS[n]
            at = np.flatnonzero(self.pieces[: len(sums)] == self.pieces[n - 1 :])
            yield n, at, mixed(sums[at])


def slices(batch: pa.RecordBatch, langs: Callable[[list[str]], np.ndarray]) -> Iterator[Slice]:
    """The words of a batch (``lang``, ``text``) in slices; ``langs`` numbers the languages."""
    lang = langs(batch.column("lang").to_pylist())
    for row, bounds, data in text_slices(batch.column("text"), SLICE_BYTES):
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == 0, [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        if not len(begins):
            continue
        letters = pa.py_buffer(_FOLDED[data[kind == 0]])
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(ends - begins)]))
        words = pa.Array.from_buffers(pa.large_string(), len(begins), [None, offsets, letters]).dictionary_encode()
        text = np.searchsorted(bounds, begins, "right") - 1
        yield Slice(words.dictionary, words.indices.to_numpy().astype(np.int64), lang[row + text], np.cumsum(kind == 2)[begins] + text)


def _lang_hashes(names: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(names, object), categorize=False)


def _partition(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's partition (its first bits, as ``partitions`` is a power of two) and the 32 bits behind them."""
    first = partitions.bit_length() - 1
    part = (hashes >> np.uint64(32)).astype(np.int64) >> (32 - first)
    return part, (hashes >> np.uint64(32 - first)).astype(np.uint32)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first the lowest byte of all, then the next: small ones leave zeros that compress away."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(content: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _summaries(partitions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted keys of the phrases read, by partition, as steps from one to the next; a repeated key is a step of zero.

    Their number is a row of its own, so that a partition's total can be known before its keys are read.
    """

    def summed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        part, keys = _partition(np.sort(np.concatenate(waiting)), partitions)
        cut = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        ranges = list(zip(cut.tolist(), [*cut[1:].tolist(), len(part)], strict=True))
        steps = [_packed(np.diff(keys[a:b], prepend=np.uint32(0))) for a, b in ranges]
        masses, empty = [b - a for a, b in ranges], [None] * len(ranges)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.tile(part[cut], 2)), pa.array([*masses, *empty], pa.int64()), pa.array([*empty, *steps], pa.binary())], ["part", "mass", "steps"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in few_rows(batches):
            for part in slices(batch, _lang_hashes):
                waiting += [hashes for _, _, hashes in part.hashes()]
                if sum(map(len, waiting)) >= TOGETHER:
                    yield summed(waiting)
                    waiting = []
        if sum(map(len, waiting)):
            yield summed(waiting)

    return run


class Counters:
    """A Misra-Gries summary of ``capacity`` counters; ``lost`` is the most that any count is short of."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost, self.waiting = capacity, 0, 0
        self.keys, self.counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts.astype(np.int64))
        self.waiting += len(keys)
        if self.waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            # The greatest count that finds no counter is taken from all, and from more than capacity of them.
            over = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            keys, counts = keys[counts > over], counts[counts > over] - over
            self.lost += over
        self.keys, self.counts, self.waiting = [keys], [counts], 0

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have occurred ``least`` times."""
        self.merge()
        return self.keys[0][self.counts[0] + self.lost >= least]


def _frequent(bits: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the summaries of each partition, which follow each other, their masses first, into a filter of ``bits``."""

    def found(part: int, counters: Counters) -> pa.RecordBatch:
        marks = np.zeros(bits, bool)
        marks[counters.frequent(least) % np.uint32(bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(marks).tobytes()])], ["part", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, counters = None, 0, None
        for batch in batches:
            for part, mass, steps in zip(*(batch.column(c) for c in ("part", "mass", "steps")), strict=True):
                if part != current:
                    if counters:
                        yield found(current.as_py(), counters)
                    current, total, counters = part, 0, None
                if mass.is_valid:
                    total += mass.as_py()
                    continue
                counters = counters or Counters(SPARE * total // least + 1)
                keys = np.cumsum(_unpacked(steps.as_buffer()), dtype=np.uint32)
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                counters.add(keys[first], np.diff(first, append=len(keys)))
        if counters:
            yield found(current.as_py(), counters)

    return run


def _counts(partitions: int, bits: int, marks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact counts of each slice's phrases that pass the filter, and of all its words (``words`` 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.frombuffer(marks.value, np.uint8)
        for batch in few_rows(batches):
            names: list[str] = []
            for part in slices(batch, lambda langs: np.unique(langs, return_inverse=True)[1]):
                names = names or np.unique(batch.column("lang").to_pylist()).tolist()
                size, vocabulary = len(part.vocabulary), part.vocabulary.to_pylist()
                totals = np.bincount(part.langs)
                yield _rows(names, np.flatnonzero(totals), [""] * np.count_nonzero(totals), 0, totals[totals > 0])
                # Only a phrase that goes on from a frequent one can be frequent itself; equal numbers are equal phrases.
                number = np.full(len(part.words), -1)
                hashed = Slice(part.vocabulary, part.words, _lang_hashes(names)[part.langs], part.pieces)
                for n, at, hashes in hashed.hashes():
                    place, keys = _partition(hashes, partitions)
                    bit = place * bits + keys % np.uint32(bits)
                    at = at[filled[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0]
                    before = part.langs[at] if n == 1 else number[at]
                    at, before = at[before >= 0], before[before >= 0]
                    _, first, number_here, counts = np.unique(before * size + part.words[at + n - 1], return_index=True, return_inverse=True, return_counts=True)
                    number = np.full(len(part.words), -1)
                    number[at] = number_here
                    begin = at[first]
                    columns = [map(vocabulary.__getitem__, part.words[begin + i].tolist()) for i in range(n)]
                    yield _rows(names, part.langs[begin], list(map(" ".join, zip(*columns, strict=True))), n, counts)

    return run


def _rows(names: list[str], langs: np.ndarray, phrases: list[str], n: int, counts: np.ndarray) -> pa.RecordBatch:
    lang = pa.DictionaryArray.from_arrays(pa.array(langs.astype(np.int32)), pa.array(names, pa.string())).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [lang, pa.array(phrases, pa.string()), pa.array(np.full(len(phrases), n, np.int32)), pa.array(counts.astype(np.int64))],
        ["lang", "phrase", "words", "count"],
    )


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases of one to four words that occur ``least`` times.

    A row with no words holds the count of all words of its language.
    """
    spark = docs.sparkSession
    texts = ensure_parallelism(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = min(1 << (size // PARTITION_BYTES).bit_length(), MOST_PARTITIONS)
    bits = max(8, min(PARTITION_BITS, FILTER_BITS // partitions) // 8 * 8)
    summaries = texts.mapInArrow(_summaries(partitions), "part long, mass long, steps binary")
    # More tasks than partitions, so that hardly any task gets several and their summaries fit in its batches.
    dealt = summaries.repartition(2 * partitions, "part").sortWithinPartitions("part", F.desc_nulls_last("mass"))
    filters = dealt.mapInArrow(_frequent(bits, least), "part long, bits binary")
    # At most FILTER_BITS in all, however many phrases there are; a fuller filter only lets more of them be counted.
    marks = bytearray(partitions * bits // 8)
    for row in filters.collect():
        marks[row.part * bits // 8 : (row.part + 1) * bits // 8] = row.bits
    counts = texts.mapInArrow(_counts(partitions, bits, spark.sparkContext.broadcast(bytes(marks))), "lang string, phrase string, words int, count long")
    summed = counts.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return summed.where((F.col("count") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = LEAST, inside: int = INSIDE, first: int = FIRST) -> DataFrame:
    """The ``first`` collocations of each language (``lang``) in ``docs.text``.

    A-Z count as lower case. Words are parted by space and tab; no phrase crosses
    ``.,;:!?`` or a line end. Candidates are phrases of two to four words that
    occur ``a >= least`` times. A cut parts a candidate in two that occur ``l`` and
    ``r`` times; the cut with the lowest ``floor(2000000 a / (l + r))`` is its
    score. A candidate within a longer one that has ``inside`` percent of its
    occurrences is dropped. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``. Repeated rows count each
    time; null texts are empty, and a null language is ``und``.
    """
    phrases = materialize(frequent_phrases(docs, least), "frequent-phrases")
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    known = phrases.where("words > 0").select("lang", "phrase", "count")
    candidates = phrases.where("words > 1").withColumnRenamed("count", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    around = candidates.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside * F.col("a"))
    )
    best = lambda *cols: F.row_number().over(Window.partitionBy(*cols).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    # Shares of a language are ranked first, and only the first of each together, so that no task ranks all its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(planned_partitions(docs.sparkSession)))
    leading = alone.withColumn("share", share).withColumn("rank", best("lang", "share")).where(F.col("rank") <= first)
    ranked = leading.withColumn("rank", best("lang")).where(F.col("rank") <= first)
    return join_bounded(ranked, totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))
