"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Two passes over labelled texts train the classifier: the first counts in how
many toxic and harmless texts each (hashed) n-gram occurs, the second fits a
logistic regression on the n-grams whose log-count ratio tells most, each
feature scaled by its ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.words import few_rows
from lineforge.operators.scratch import materialize

#: Lengths of the n-grams, in bytes of the case-folded text.
SIZES = (4, 6)
BUCKETS = 1 << 20
#: Labelled texts of each class that training uses at most.
PER_CLASS = 6000
#: N-grams that the linear model weighs.
FEATURES = 4096
SLICE_BYTES = 1 << 18
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


class Model(NamedTuple):
    """Weight of each n-gram bucket (0: not used) and the intercept."""

    weights: np.ndarray
    intercept: float


def text_grams(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Index and distinct n-gram buckets of every text; only buckets marked in ``wanted``, if given."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = min(len(texts), max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1))
        data = _FOLD[everything[offsets[at] : offsets[to]]].astype(np.uint32)
        texts_of, found = [], []
        for n in SIZES:
            count = len(data) - n + 1
            if count <= 0:
                continue
            code = np.full(count, n, np.uint32)
            for j in range(n):
                code *= np.uint32(0x01000193)
                code ^= data[j : j + count]
            code *= np.uint32(0x9E3779B1)
            code >>= np.uint32(32 - BUCKETS.bit_length() + 1)
            place = np.arange(count) if wanted is None else np.flatnonzero(wanted[code])
            owner = np.searchsorted(offsets[at : to + 1] - offsets[at], place, "right") - 1
            inside = place + n <= (offsets[at + 1 : to + 1] - offsets[at])[owner]
            texts_of.append(owner[inside])
            found.append(code[place[inside]])
        pairs = np.unique(np.concatenate(texts_of).astype(np.int64) << 32 | np.concatenate(found)) if found else np.empty(0, np.int64)
        cuts = np.searchsorted(pairs, np.arange(to - at + 1) << 32)
        for i in range(to - at):
            yield at + i, (pairs[cuts[i] : cuts[i + 1]] & 0xFFFFFFFF).astype(np.int64)
        at = to


def _sample(labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled ids of each class, chosen by hash; an id labelled both ways is toxic."""
    one = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ranked = one.withColumn("chosen", F.xxhash64("doc_id"))
    parts = [ranked.where(F.col("toxic") == c).orderBy("chosen", "doc_id").limit(per_class) for c in (0, 1)]
    return parts[0].unionByName(parts[1]).select("doc_id", "toxic")


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, features: int = FEATURES) -> Model:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) labelled by ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses up to ``per_class`` labelled texts of each class. Without a text of
    both classes the model scores everything 0 to 0.5 or 0.5 to 1 by the class it has seen.
    """
    chosen = _sample(labels, per_class)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in few_rows(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for i, grams in text_grams(batch.column("text")):
                counts[int(toxic[i] > 0)][grams] += 1
        at = np.flatnonzero(counts.sum(axis=0) > 1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], ["gram", "clean", "toxic"])

    # At most 2 * per_class texts remain, so a few tasks count them.
    few = texts.coalesce(8)
    totals = {r["toxic"]: r["count"] for r in texts.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    clean, toxic = totals.get(False, 0), totals.get(True, 0)
    if not clean or not toxic:
        return Model(np.zeros(BUCKETS, np.float32), float((toxic > 0) - (clean > 0)))
    ratio = F.log(((F.col("toxic") + 1) / (toxic + 2)) / ((F.col("clean") + 1) / (clean + 2)))
    # How far the two classes' shares lie apart, in standard errors, ranks the n-grams.
    seen = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(seen * (1 - seen) + 1e-9)
    best = (
        few.select("text", "toxic").mapInArrow(count, "gram long, clean long, toxic long")
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("gram", ratio.alias("ratio"), apart.alias("apart"))
        .orderBy(F.desc("apart"), "gram").limit(features).toPandas()
    )
    grams, ratios = best["gram"].to_numpy(np.int64), best["ratio"].to_numpy(np.float64)
    index = np.full(BUCKETS, -1, np.int32)
    index[grams] = np.arange(len(grams))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = [index[g].tolist() for _, g in text_grams(batch.column("text"), index >= 0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column("toxic").cast(pa.int32())], ["at", "toxic"])

    rows = few.select("text", "toxic").mapInArrow(present, "at array<int>, toxic int").collect()
    owner = np.repeat(np.arange(len(rows)), [len(r["at"]) for r in rows])
    feature = np.array([i for r in rows for i in r["at"]], np.int64)
    weights, intercept = _regression(owner, feature, ratios, np.array([r["toxic"] > 0 for r in rows], float))
    table = np.zeros(BUCKETS, np.float32)
    table[grams] = weights * ratios
    return Model(table, intercept)


def _regression(owner: np.ndarray, feature: np.ndarray, scale: np.ndarray, label: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty on sparse 0/scale rows, by Nesterov's accelerated gradient."""
    n, k, value = len(label), len(scale), scale[feature]
    weight = np.where(label > 0, 0.5 / label.sum(), 0.5 / (n - label.sum()))
    norm = np.bincount(owner, value**2, n)
    rate = 4.0 / (max(1.0, float(np.average(norm, weights=weight))) + 1)
    w = v = np.zeros(k + 1)
    for step in range(steps):
        score = np.bincount(owner, value * v[feature], n) + v[k]
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label)
        gradient = np.append(np.bincount(feature, value * error[owner], k) + 1e-4 * v[:k], error.sum())
        new = v - rate * gradient
        v, w = new + step / (step + 3) * (new - w), new
    return w[:k], float(w[k])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) of ``text`` to every row of ``docs``.

    A null text scores as an empty one. The model, of fixed size, travels with the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value
        used = weights != 0
        for batch in few_rows(batches):
            sums = np.array([weights[g].sum() for _, g in text_grams(batch.column("text"), used)], float)
            scores = 1 / (1 + np.exp(-np.clip(sums + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores)], [*columns, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return docs.select(*columns).mapInArrow(score, f"{schema}, score double")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that may train a model; every fifth document, by checksum of its id, is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, training_labels(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
