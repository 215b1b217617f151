"""Document fingerprints from closed syncmers, computed with built-in functions only.

A run of ``K`` words is kept as an anchor when the smallest of its inner word
pairs (by hash) is the first or the last one. Whether a run is kept depends on
its own words alone, so an edit changes only the anchors that it touches. The
fingerprint lists all anchors in the order of the text, each with its distance
from the one before; the share of anchors that two texts have in common tells
how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Words in an anchor; its inner substrings are pairs of words.
K = 6
#: An anchor in a fingerprint: words since the anchor before (or the start), ``K - 2`` at most, and eight hexadecimal digits of its hash.
ANCHOR = "[1-9]([0-9A-F]{8})"
#: Documents that one bucket of the id order holds on average.
BUCKET_DOCS = 1000
MAX_BUCKETS = 16384
#: Bucket bounds compared at once; two short scans replace one long one.
GROUP = 128


def _hashes(text: Column) -> Column:
    """Hash of every white-space separated word."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``into``.

    Texts without words have an empty fingerprint; a text with words but no
    anchor, which has at most ``K + 2`` of them, is one anchor as a whole.
    """
    words, pairs, at, anchors = f"{into}_w", f"{into}_p", f"{into}_at", f"{into}_a"
    n = F.size(words)
    first, last = F.lit(1), n - (K - 1)

    def edge(i: Column) -> Column:
        inner = [F.get(F.col(pairs), i + (j - 1)) for j in range(K - 1)]
        least = F.least(*inner)
        return (inner[0] == least) | (inner[-1] == least)

    run = lambda i: F.xxhash64(*[F.get(F.col(words), i + (j - 1)) for j in range(K)])
    df = df.withColumn(words, _hashes(F.col(text)))
    df = df.withColumn(
        pairs, F.zip_with(words, F.slice(words, 2, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    )
    df = df.withColumn(at, F.when(n < K, F.array().cast("array<int>")).otherwise(F.filter(F.sequence(first, last), edge)))
    df = df.withColumn(
        anchors,
        F.when(n == 0, F.array().cast("array<bigint>"))
        .when(F.size(at) == 0, F.array(F.xxhash64(words)))
        .otherwise(F.transform(at, run)),
    )
    # A whole text is an anchor at its first word.
    step = lambda i: F.coalesce(F.get(at, i) - F.coalesce(F.get(at, i - 1), F.lit(0)), F.lit(1)).cast("string")
    listed = F.transform(anchors, lambda a, i: F.concat(step(i), F.substring(F.lpad(F.hex(a), 16, "0"), 1, 8)))
    return df.withColumn(into, F.array_join(listed, "")).drop(words, pairs, at, anchors)


def _anchors(print_: Column) -> Column:
    return F.regexp_extract_all(print_, F.lit(ANCHOR), F.lit(1))


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors in all distinct anchors of both, 0 to 1; two empty fingerprints are alike."""
    common = F.size(F.array_intersect(_anchors(a), _anchors(b)))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(common / F.size(F.array_union(_anchors(a), _anchors(b))))


def _bucket(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``."""
    if not bounds:
        return F.lit(0)
    literal = lambda values: F.from_json(F.lit(str(values)), "array<bigint>")
    at_most = lambda values: F.size(F.filter(values, lambda b: b <= key))
    before = F.greatest(at_most(literal(bounds[::GROUP])) - 1, F.lit(0)) * GROUP
    return before + at_most(F.slice(literal(bounds), before + 1, GROUP))


def in_ring(docs: DataFrame, order: str) -> DataFrame:
    """Deal rows into buckets of neighbouring ``order`` keys, for ``with_next``.

    The first row of each bucket is copied to the end of the bucket before it,
    and that of the first bucket to the end of the last, so that every bucket is
    complete in itself. Null keys come first.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col(order).cast("long"), F.lit(-(2**63))))
    n = max(1, min(MAX_BUCKETS, docs.count() // BUCKET_DOCS))
    cuts = [i / n for i in range(1, n)]
    bounds = sorted(set(keyed.agg(F.percentile_approx("_key", cuts, 10 * n)).first()[0] or [])) if cuts else []
    keyed = keyed.withColumn("_bucket", _bucket(F.col("_key"), bounds))
    # One row per bucket, MAX_BUCKETS at most.
    firsts = sorted(map(tuple, keyed.groupBy("_bucket").agg(F.min("_key")).collect()))
    heads = docs.sparkSession.createDataFrame(
        [(bucket, first, firsts[i - 1][0]) for i, (bucket, first) in enumerate(firsts)],
        "_bucket int, _key long, _before int",
    )
    copies = keyed.join(F.broadcast(heads), ["_bucket", "_key"]).withColumn("_bucket", F.col("_before")).drop("_before")
    return keyed.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True)))


def with_next(ring: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the following row to rows dealt by ``in_ring``; equal keys follow ``columns``."""
    order_of = Window.partitionBy("_bucket").orderBy("_copy", "_key", *columns)
    return (
        ring.withColumns({f"next_{c}": F.lead(c).over(order_of) for c in columns})
        .where(~F.col("_copy"))
        .drop("_key", "_bucket", "_copy")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its second half replaced.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty). The last half
    of the characters, rounded down, gives way to as many from the start of the
    next document by ``doc_id``, or all of them. Returns per row ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and
    the likeness to the edited text (``near_edited``) and to the next document
    (``near_next``). An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Dealt before the fingerprints are made, so that these are not shuffled.
    ring = in_ring(texts, "doc_id").repartition("_bucket")
    pairs = with_next(fingerprint(ring, "text", "fingerprint"), ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    marked = fingerprint(pairs.withColumn("edited", edited), "edited", "edited_fingerprint")
    return marked.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
