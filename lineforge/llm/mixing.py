"""Mix documents of several sources to target weights.

Documents are aggregated by membership pattern (the set of sources that a
document belongs to). A min-cost flow sends each pattern's words to the quotas
of its sources; every further repetition of the same words costs more, so the
flow repeats text only where nothing fresh is left. Which documents of a
pattern are taken once more is settled by a seeded hash.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.operators.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a pattern's seeded order; only the slice at the cut is ordered row by row.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """Split ``budget`` by weight; a share stops at ``most`` times its size, the excess is shared again."""
    shares = {k: 0.0 for k in sizes}
    open_keys, left = [k for k in sizes if sizes[k] > 0], float(budget)
    while open_keys:
        total = sum(weights[k] for k in open_keys)
        over = [k for k in open_keys if left * weights[k] / total > most * sizes[k]]
        if not over:
            shares.update({k: left * weights[k] / total for k in open_keys})
            break
        for k in over:
            shares[k] = float(most * sizes[k])
        left -= sum(shares[k] for k in over)
        open_keys = [k for k in open_keys if k not in set(over)]
    return shares


def route_capacity(supply: list[float], members: list[Sequence[int]], quotas: list[float], repeats: int) -> list[float]:
    """Words to take of each pattern, by min-cost flow from patterns to source quotas.

    A pattern supplies its words up to ``repeats`` times; the n-th time costs
    ``n - 1`` a word. Successive cheapest augmenting paths, found with Dijkstra's
    algorithm on reduced costs, give the flow of least cost.
    """
    patterns, sources = len(supply), len(quotas)
    start, end = patterns + sources, patterns + sources + 1
    graph: list[list[int]] = [[] for _ in range(end + 1)]
    to, room, cost = [], [], []

    def edge(a: int, b: int, capacity: float, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0.0, -price)):
            graph[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)

    for i, words in enumerate(supply):
        for n in range(repeats):
            edge(start, i, float(words), n)
        for s in members[i]:
            edge(i, patterns + s, float(words) * repeats, 0)
    for s, quota in enumerate(quotas):
        edge(patterns + s, end, float(quota), 0)
    least = 1e-9 * max(1.0, sum(quotas))
    potential = [0] * (end + 1)
    while True:
        distance, via = [None] * (end + 1), [-1] * (end + 1)
        distance[start], heap = 0, [(0, start)]
        while heap:
            d, x = heapq.heappop(heap)
            if d > distance[x]:
                continue
            for e in graph[x]:
                if room[e] > least:
                    far = d + cost[e] + potential[x] - potential[to[e]]
                    if distance[to[e]] is None or far < distance[to[e]]:
                        distance[to[e]], via[to[e]] = far, e
                        heapq.heappush(heap, (far, to[e]))
        if distance[end] is None:
            break
        potential = [p + (d if d is not None else distance[end]) for p, d in zip(potential, distance, strict=True)]
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = to[via[x] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    taken = [0.0] * patterns
    for x in range(patterns):
        taken[x] = sum(room[e] for e in graph[x] if to[e] == start)
    return taken


def plan_mix(docs: DataFrame, share: float = 1.5, repeats: int = 2, cycle: Sequence[int] = (3, 1, 2), seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``sources`` (array of names, null allowed inside), ``size``
    (words) and any other columns. Repeated rows are documents of their own. Sources in code-point order, null last,
    weigh ``cycle`` in turn and share ``share`` times all words; a target stops
    at ``repeats`` times its source's size. Adds ``source_size``, ``target`` (of
    a document's first source) and ``taken``. One document at most per pattern
    is taken in part, so each pattern meets its flow to the word. The patterns
    and sources, not their documents, are held on the driver.
    """
    # The other columns stay packed, so that their names can't clash with those used here.
    others = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    # The seeded order is fixed by content, so reruns and retries agree. Maps have no hash, but text has.
    hashed = [F.to_json(c) if "map<" in docs.schema[c].dataType.simpleString() else F.col(c) for c in others if c != "sources"]
    pattern = F.array_sort(F.array_distinct("sources")).alias("pattern")
    packed = docs.select(F.struct(*others).alias("row"), "size", pattern, F.xxhash64(F.lit(seed), *hashed).alias("order_key"))
    docs = materialize(packed, "mix")
    ordered = docs.withColumn("slice", F.pmod("order_key", F.lit(SLICES)))
    sums = materialize(ordered.groupBy("pattern", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    found = [(tuple(r["pattern"]), r["words"]) for r in sums.groupBy("pattern").agg(F.sum("words").alias("words")).collect()]
    found.sort(key=lambda x: [(s is None, s or "") for s in x[0]])
    names = sorted({s for p, _ in found for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for p, words in found if s in p) for s in names}
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    targets = capped_shares(sizes, weights, share * sum(w for _, w in found), repeats)
    place = {s: i for i, s in enumerate(names)}
    flow = route_capacity([w for _, w in found], [[place[s] for s in p] for p, _ in found], [targets[s] for s in names], repeats)

    rows = []
    for (pattern, words), take in zip(found, flow, strict=True):
        take = min(round(take), repeats * words)
        full = take // words if words else 0
        first = pattern[0] if pattern else None
        rows.append((list(pattern), int(full), int(take - full * words), int(sizes.get(first, 0)), float(targets.get(first, 0.0))))
    plan = docs.sparkSession.createDataFrame(
        rows, "plan_pattern array<string>, full long, extra long, source_size long, target double"
    )
    # The slice in which a pattern's extra words run out, from sums of slices; then the document within that slice.
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("slice")) - F.col("words")
    starts = sums.withColumn("before", before).join(F.broadcast(plan), F.col("pattern") == F.col("plan_pattern"))
    left = starts.select(
        F.col("pattern").alias("p"),
        F.col("slice").alias("s"),
        "full",
        "source_size",
        "target",
        F.least("words", F.greatest(F.lit(0), F.col("extra") - F.col("before"))).alias("room"),
        "words",
    )
    dealt = ordered.join(left, (F.col("pattern") == F.col("p")) & (F.col("slice") == F.col("s")))
    cut = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    within = Window.partitionBy("pattern", "slice").orderBy("order_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = dealt.where(~cut).withColumn("more", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    partly = (
        dealt.where(cut)
        .withColumn("seen", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("more", F.least("size", F.greatest(F.lit(0), F.col("room") - F.col("seen"))))
        .drop("seen")
    )
    taken = (F.col("full") * F.col("size") + F.col("more")).cast("long").alias("taken")
    return whole.unionByName(partly).select("row.*", "source_size", "target", taken)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each: 150% of the corpus, no document over twice."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    return plan_mix(sized).select("doc_id", "size", "source_size", "target", "taken")
