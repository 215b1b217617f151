"""Remove passages that occur more than once in a corpus, word for word.

Every window of consecutive words has an anchor, its run of ``GRAM`` words with
the smallest hash, so equal windows have equal anchors. Windows whose anchors
occur once are unique and stay where they are. The others go to shards by
anchor; each shard builds an FM-index of its distinct pieces and streams the
pieces through it to report the windows that occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.fm_index import FMIndex, repeated_windows
from lineforge.llm.words import Words, column_words, few_rows, runs_of
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.scratch import materialize

#: Words in a window that must not occur twice.
WINDOW = 35
#: Words in an anchor.
GRAM = 8
#: Words that a shard's index holds on average.
SHARD_WORDS = 1_000_000
#: Anchors with more occurrences have their windows dealt out one by one, by content.
FREQUENT = 5000


def _anchors(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of words at each position, and the anchor's position for each window."""
    grams = runs_of(part.hashes, GRAM)
    width = WINDOW - GRAM + 1
    best, have = np.arange(len(grams)), 1
    while have < width and len(best):
        step = min(have, width - have)
        a, b = best[: max(0, len(best) - step)], best[step:]
        best, have = np.where(grams[b] < grams[a], b, a), have + step
    return grams, best


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, int, int]]:
    """Row, words, anchors and the range of windows for every text that is long enough."""
    for part in column_words(batch.column("text"), fold=False):
        grams, best = _anchors(part)
        for i in range(len(part.bounds) - 1):
            first, last = int(part.bounds[i]), int(part.bounds[i + 1])
            if last - first >= WINDOW:
                yield part.first + i, part, grams, best, first, last - WINDOW + 1


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        rows, places, hashes = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for row, _, grams, best, first, last in _documents(batch):
            chosen = best[first:last]
            chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
            rows.append((row, len(chosen)))
            places.append(chosen - first)
            hashes.append(grams[chosen])
        at = np.repeat([r for r, _ in rows], [n for _, n in rows]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(at)), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64))],
            ["key", "place", "anchor"],
        )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows with the same repeated anchor."""
    for batch in few_rows(batches):
        keys, starts, anchors, words = [], [], [], []
        for row, part, grams, best, first, last in _documents(batch):
            live = np.array(batch.column("places")[row].as_py()) + first
            often = batch.column("often")[row].as_py()
            chosen = best[first:last]
            alive = np.isin(chosen, live)
            cut = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1], [True]]))
            short = part.hashes[first : last + WINDOW - 1].astype(np.uint32)
            frequent = set(often)
            for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
                if not alive[a]:
                    continue
                spread = int(chosen[a]) - first in frequent
                for x, y in ((x, x + 1) for x in range(a, b)) if spread else ((a, b),):
                    keys.append(row)
                    starts.append(x)
                    anchors.append(None if spread else int(grams[chosen[a]].view(np.int64)))
                    words.append(short[x : y + WINDOW - 1].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(keys, pa.int64())), pa.array(starts, pa.int32()), pa.array(anchors, pa.int64()), pa.array(words, pa.binary())],
            ["key", "start", "anchor", "words"],
        )


def _search(shard: pa.Table) -> pa.Table:
    """Repeated windows of a shard's distinct pieces, as ranges of their starts."""
    pieces = [np.frombuffer(w, np.uint32) for w in shard.column("words").to_pylist()]
    copies = shard.column("copies").to_numpy()
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    symbols, codes = np.unique(np.concatenate(pieces), return_inverse=True)
    text = np.zeros(int(ends[-1]) + 1, np.int64)
    text[np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(len(codes))] = codes + 1
    marked = repeated_windows(FMIndex(text, len(symbols) + 1), text, begins, ends, WINDOW)
    for i in np.flatnonzero(copies > 1):
        marked[begins[i] : ends[i] - WINDOW + 1] = True
    change = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    low, high = change[::2], change[1::2]
    owner = np.searchsorted(begins, low, "right") - 1
    return pa.table(
        {
            "piece": shard.column("piece").take(pa.array(owner)),
            "low": pa.array((low - begins[owner]).astype(np.int32)),
            "high": pa.array((high - begins[owner]).astype(np.int32)),
        }
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        kept, counts, removed = [None] * batch.num_rows, np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for part in column_words(batch.column("text"), fold=False):
            data = part.data.tobytes()
            for i in range(len(part.bounds) - 1):
                first, last, row = int(part.bounds[i]), int(part.bounds[i + 1]), part.first + i
                keep = np.ones(last - first, bool)
                for span in batch.column("repeats")[row].as_py() or ():
                    keep[span["low"] : span["high"] + WINDOW - 1] = False
                left = np.flatnonzero(keep) + first
                counts[row], removed[row] = last - first, last - first - len(left)
                kept[row] = b" ".join([data[a:b] for a, b in zip(part.begins[left].tolist(), part.ends[left].tolist(), strict=True)])
        columns = [c for c in batch.schema.names if c not in ("text", "repeats")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)],
            [*columns, "kept_text", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word of ``docs.text`` that lies in a window of 35 words occurring elsewhere.

    "Elsewhere" is any other place in any document, the same one included;
    windows are judged on the texts as given. Words are parted by ASCII white
    space and compared unchanged. Replaces ``text`` by ``kept_text`` (the words
    left, joined by one space), ``n_words`` and ``n_removed``, and keeps the
    other columns. A null text has no words. Repeated rows are each other's
    copies.
    """
    others = [c for c in docs.columns if c not in ("text", "kept_text", "n_words", "n_removed")]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = ensure_parallelism(rows.withColumn("key", F.xxhash64("row", "text")), "key")
    anchors = materialize(rows.select("key", "text").mapInArrow(_anchor_rows, "key long, place int, anchor long"), "anchors")
    # Written first, so that the join reads two plain shuffles and Spark can split an anchor with very many places.
    repeated = materialize(anchors.groupBy("anchor").count().where("count > 1"), "repeated-anchors")
    frequent = F.collect_list(F.when(F.col("count") > FREQUENT, F.col("place")))
    live = anchors.join(repeated, "anchor").groupBy("key").agg(F.collect_set("place").alias("places"), frequent.alias("often"))
    live = materialize(live, "live-anchors")
    pieces = rows.select("key", "text").join(live, "key").mapInArrow(_pieces, "key long, start int, anchor long, words binary")
    pieces = materialize(pieces.withColumn("piece", F.xxhash64("anchor", "words")), "pieces")

    words = pieces.agg(F.sum(F.octet_length("words") / 4)).first()[0] or 0
    shards = max(1, int(words // SHARD_WORDS))
    distinct = pieces.groupBy("piece").agg(F.count("*").alias("copies"), F.first("anchor").alias("anchor"), F.first("words").alias("words"))
    # A window of a frequent anchor is a piece of its own, and equal ones are one piece: its hash is its shard.
    shard = F.pmod(F.coalesce("anchor", "piece"), F.lit(shards)).cast("int")
    found = distinct.withColumn("shard", shard).groupBy("shard").applyInArrow(_search, "piece long, low int, high int")
    spans = pieces.select("piece", "key", "start").join(materialize(found, "repeated-windows"), "piece")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    repeats = materialize(spans.groupBy("key").agg(F.collect_set(span).alias("repeats")), "repeats")
    fields = rows.select("row").schema["row"].dataType.simpleString()
    cut = rows.join(repeats, "key", "left").select("row", "text", "repeats").mapInArrow(_cut, f"row {fields}, kept_text string, n_words long, n_removed long")
    return cut.select("row.*", "kept_text", "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a checksum of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
