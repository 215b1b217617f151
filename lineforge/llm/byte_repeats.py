"""Remove byte strings that occur more than once in a corpus, wherever they begin.

Every window of ``WINDOW`` bytes has an anchor, its run of ``GRAM`` bytes with the
smallest hash, so equal windows have equal anchors. A stretch is a run of windows
with the same anchor. Where different stretches share an anchor, one copy of each
goes to a shard, whose suffix array brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.columns import text_slices
from lineforge.llm.suffix_sort import sorted_suffixes
from lineforge.llm.words import few_rows, mixed
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.scratch import materialize

#: Bytes in a string that must not occur twice.
WINDOW = 400
#: Bytes in an anchor, a power of two; real copies share anchors of this length, other texts hardly do.
GRAM = 128
#: Bytes of text hashed at once; a longer text is taken alone.
SLICE_BYTES = 1 << 17
#: Bytes of stretches that a shard holds on average.
SHARD_BYTES = 1_000_000
#: Windows of an anchor with more different stretches are dealt out one by one, by content.
FREQUENT = 10_000

_random = np.random.Generator(np.random.PCG64(9))
_CODES = _random.integers(0, 2**64, 256, np.uint64)
_FACTORS = _random.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def stretches(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last (exclusive) window start of each stretch in ``data``, and its anchor's hash.

    No window crosses a bound between texts.
    """
    if len(data) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams, width = _CODES[data], 1
    while width < GRAM:
        grams = grams[:-width] * _FACTORS[width.bit_length()] + grams[width:]
        width *= 2
    grams = mixed(grams)
    # The order of anchors takes the hash's upper half and, on a tie, the first position.
    ranked = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    chosen = (_least(ranked, WINDOW - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for bound in bounds[1:-1].tolist():
        chosen[max(0, bound - WINDOW + 1) : bound] = -1
    cut = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1], [True]]))
    whole = chosen[cut[:-1]] >= 0
    first, last = cut[:-1][whole], cut[1:][whole]
    return first, last, grams[chosen[first]]


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        ids = batch.column("id").to_numpy()
        for row, bounds, data in text_slices(batch.column("text"), SLICE_BYTES):
            first, last, anchors = stretches(bounds, data)
            owner = np.searchsorted(bounds, first, "right") - 1
            content = memoryview(data.tobytes())
            digests = [blake2b(content[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), (last + WINDOW - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[row + owner]), pa.array((first - bounds[owner]).astype(np.int32)), pa.array((last - first).astype(np.int32)),
                    pa.array(anchors.view(np.int64)), pa.array(digests, pa.binary()),
                ],
                ["id", "start", "windows", "anchor", "digest"],
            )


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches wanted from each text."""
    for batch in few_rows(batches):
        found = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
            data = text.as_buffer()
            found += [(w["digest"], w["anchor"], w["windows"], data[w["start"] : w["start"] + w["windows"] + WINDOW - 1].to_pybytes()) for w in wanted]
        columns = zip(*found, strict=True) if found else [[]] * 4
        kinds = (pa.binary(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["digest", "anchor", "windows", "content"])


def _search(shard: pa.Table) -> pa.Table:
    """Windows of a shard's stretches that equal another one, as ranges of their starts."""
    contents, windows = shard.column("content").to_pylist(), shard.column("windows").to_numpy().astype(np.int64)
    text = np.frombuffer(b"".join(contents), np.uint8)
    begins = np.cumsum([0, *map(len, contents)])[:-1]
    starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    order, equal = sorted_suffixes(text, starts, WINDOW)
    marked = np.zeros(len(text) + 1, np.int8)
    marked[order[equal]] = 1
    marked[order[:-1][equal[1:]]] = 1
    change = np.flatnonzero(np.diff(marked, prepend=0))
    low, high = change[::2], change[1::2]
    owner = np.searchsorted(begins, low, "right") - 1
    return pa.table(
        {
            "digest": shard.column("digest").take(pa.array(owner)),
            "low": pa.array((low - begins[owner]).astype(np.int32)), "high": pa.array((high - begins[owner]).astype(np.int32)),
        }
    )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches, 100):
        digests, lows, windows = [], [], []
        for digest, count, content in zip(*(batch.column(c).to_pylist() for c in ("digest", "windows", "content")), strict=True):
            digests += [digest] * count
            lows += range(count)
            windows += [blake2b(content[i : i + WINDOW], digest_size=16).digest() for i in range(count)]
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(lows, pa.int32()), pa.array(windows, pa.binary())], ["digest", "low", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        kept, sizes, removed, spans = [], [], [], []
        for text, repeats in zip(batch.column("text"), batch.column("repeats").to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            parts, at, runs = [], 0, 0
            for low, high in sorted((r["low"], r["high"] + WINDOW - 1) for r in repeats or ()):
                if low > at or not runs:
                    parts.append(data[at:low])
                    runs += 1
                at = max(at, high)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            spans.append(runs)
        counts = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), *counts], ["row", "kept_bytes", "n_bytes", "n_removed", "n_spans"])


def _repeated_windows(rows: DataFrame) -> DataFrame:
    """Ranges ``low`` to ``high`` (exclusive) of window starts in each text (``id``) that occur again anywhere."""
    found = materialize(rows.select("id", "text").mapInArrow(_stretch_rows, "id long, start int, windows int, anchor long, digest binary"), "stretches")
    shared = found.groupBy("anchor").agg(F.count("*").alias("count"), (F.min("digest") != F.max("digest")).alias("varied"))
    shared = materialize(shared.where("count > 1").select("anchor", "varied"), "shared-anchors")
    live = materialize(found.join(shared, "anchor"), "shared-stretches")
    one = F.min(F.struct("id", "start", "windows")).alias("one")
    kinds = materialize(live.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.first("varied").alias("varied"), one), "distinct-stretches")

    # Different stretches with the same anchor: one copy of each is read from its text and compared.
    wanted = kinds.where("varied").groupBy("one.id").agg(F.collect_list(F.struct("digest", "anchor", "one.windows", "one.start")).alias("wanted"))
    contents = rows.select("id", "text").join(wanted, "id").mapInArrow(_contents, "digest binary, anchor long, windows int, content binary")
    contents = materialize(contents, "stretch-contents")
    frequent = contents.groupBy("anchor").count().where(F.col("count") > FREQUENT).select("anchor")
    frequent = materialize(frequent, "frequent-anchors")
    size = contents.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(int(size // SHARD_BYTES) + 1)).alias("shard")
    searched = contents.join(frequent, "anchor", "left_anti").select("*", shard).groupBy("shard").applyInArrow(_search, "digest binary, low int, high int")
    single = materialize(contents.join(frequent, "anchor", "left_semi").mapInArrow(_single_windows, "digest binary, low int, window binary"), "single-windows")
    again = materialize(single.groupBy("window").count().where("count > 1").select("window"), "repeated-single-windows")
    dealt = single.join(again, "window").select("digest", "low", (F.col("low") + 1).alias("high"))
    copied = kinds.where("copies > 1").select("digest", F.lit(0).alias("low"), F.col("one.windows").alias("high"))
    ranges = materialize(searched.unionByName(dealt).unionByName(copied), "repeated-windows")
    return live.join(ranges, "digest").select("id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs.text`` that lies in a string of 400 bytes occurring elsewhere.

    Texts count as UTF-8 bytes. "Elsewhere" is any other place in any text, the
    same one included and overlaps too; strings are judged on the texts as given
    and never cross from one text to the next. Replaces ``text`` by ``kept_bytes``
    (binary, since a cut may fall inside a character), ``n_bytes``, ``n_removed``
    and ``n_spans`` (runs of removed bytes), and keeps the other columns. A null
    text is empty. Repeated rows are each other's copies.
    """
    results = ("kept_bytes", "n_bytes", "n_removed", "n_spans")
    others = F.struct(*[c for c in docs.columns if c not in ("text", *results)]).alias("row")
    # Numbered once and written, so that each row keeps its number.
    spread = ensure_parallelism(docs.select(others, F.coalesce("text", F.lit("")).alias("text")), "text")
    rows = materialize(spread.withColumn("id", F.monotonically_increasing_id()), "numbered-texts")
    repeats = _repeated_windows(rows).groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("repeats"))
    kind = rows.schema["row"].dataType.simpleString()
    cut = rows.join(materialize(repeats, "repeats"), "id", "left").select("row", "text", "repeats")
    return cut.mapInArrow(_cut, f"row {kind}, kept_bytes binary, n_bytes long, n_removed long, n_spans long").select("row.*", *results)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many lie in repeated strings, in how many runs, and a checksum of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
