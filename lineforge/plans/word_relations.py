"""How corpus words relate to files, to lines and to each other.

Every job first counts per (file, word) or per word pair with map-side
combining, so frequent words are shuffled as partial counts, not as tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.functions.tokens import token_array
from lineforge.operators.grouping import count_by_key
from lineforge.operators.joins import join_bounded
from lineforge.operators.scratch import materialize
from lineforge.plans.wordcount import corpus_lines, corpus_word_counts
from lineforge.sources.landing import LandingZone, current_files, current_lines


def word_weights_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each corpus file apart: path, word, cnt, files, weight.

    ``files`` is the number of current files that hold the word and ``weight`` is
    ``cnt * ln(files with any word / files)``: 0 for a word found in all of them.
    """
    zone = LandingZone(spark, tables_dir)
    counts = materialize(corpus_word_counts(zone, by_file=True), "words-by-file")
    all_files = counts.select("file_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weighted = join_bounded(counts, spread, "word").withColumn("weight", F.col("cnt") * F.log(F.lit(all_files) / F.col("files")))
    paths = current_files(zone.landings(), "corpus").select("file_id", "path")
    return join_bounded(weighted, paths, "file_id").select("path", "word", "cnt", "files", "weight")


def next_word_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words follow each word within a line: word, next_word, cnt, share.

    ``share`` is the pair's part of all pairs that start with ``word``.
    """
    tokens = corpus_lines(LandingZone(spark, tables_dir)).select(token_array("line").alias("tokens")).where(F.size("tokens") > 1)
    others = F.size("tokens") - 1
    pairs = F.arrays_zip(F.slice("tokens", 1, others).alias("word"), F.slice("tokens", 2, others).alias("next_word"))
    counts = materialize(count_by_key(tokens.select(F.inline(pairs)), ["word", "next_word"], "cnt"), "word-pairs")
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    return join_bounded(counts, totals, "word").select("word", "next_word", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


def _index_entries(zone: LandingZone) -> DataFrame:
    lines = current_lines(zone, "corpus")
    tokens = lines.select("file_id", "offset", F.explode(F.array_distinct(token_array("line"))).alias("word"))
    entries = tokens.groupBy("word", "file_id").agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
    paths = current_files(zone.landings(), "corpus").select("file_id", "path")
    placed = join_bounded(entries, paths, "file_id").select("word", "path", "file_id", "offsets")
    return placed.repartitionByRange("word", "path").sortWithinPartitions("word", "path")


def export_word_index(spark: SparkSession, tables_dir: str, index_path: str) -> None:
    """Write the corpus index to a new Parquet folder, sorted by word.

    A reader that filters on ``word`` skips all files and row groups whose range
    of words doesn't hold it.
    """
    _index_entries(LandingZone(spark, tables_dir)).write.mode("errorifexists").parquet(index_path)


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each word is: word, path, file_id and the ascending offsets of the lines that hold it."""
    return materialize(_index_entries(LandingZone(spark, tables_dir)), "word-index")


def word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus word's share of the text from week to week: word, week, cnt, share, growth.

    A file's words belong to the week, named after its Monday in UTC, in which the
    file was last modified. A word has a row for each week that holds it and for
    the next week with any words; ``growth`` is its share divided by that of the
    week before, null if it did not occur there.
    """
    zone = LandingZone(spark, tables_dir)
    # Days are counted in UTC, whatever the session's time zone is.
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / F.lit(86_400_000_000)).cast("int"))
    files = current_files(zone.landings(), "corpus").select("file_id", F.trunc(day, "week").alias("week"))
    by_week = join_bounded(corpus_word_counts(zone, by_file=True), files, "file_id")
    counts = materialize(by_week.groupBy("week", "word").agg(F.sum("cnt").alias("cnt")), "words-by-week")
    totals = materialize(counts.groupBy("week").agg(F.sum("cnt").alias("total")), "weeks")
    # One row per week, so a single ordered window is small.
    weeks = totals.select("week", "total", F.lead("week").over(Window.orderBy("week")).alias("next_week"))
    shares = join_bounded(counts, weeks, "week").withColumn("share", F.col("cnt") / F.col("total"))
    none = F.lit(None).cast("double")
    now = shares.select("word", "week", "cnt", "share", none.alias("before"))
    later = shares.where("next_week is not null").select("word", F.col("next_week").alias("week"), F.lit(0).cast("long").alias("cnt"), F.lit(0.0).alias("share"), F.col("share").alias("before"))
    rows = now.unionByName(later).groupBy("word", "week").agg(*(F.max(c).alias(c) for c in ("cnt", "share", "before")))
    return rows.select("word", "week", "cnt", "share", (F.col("share") / F.col("before")).alias("growth"))


def spelling_counts(lines: DataFrame) -> DataFrame:
    """word, cnt of the runs of letters and marks in ``lines.line``, each character in lower case.

    Sigma is always written as within a word, and a dotted capital I as a plain i.
    """
    lower = F.lower(F.translate("line", "\u03a3\u0130", "\u03c3i"))
    return count_by_key(lines.select(F.explode(F.regexp_extract_all(lower, F.lit(r"([\p{L}\p{M}]+)"))).alias("word")), "word")


def corrections(counts: DataFrame, times: int = 10, min_length: int = 3) -> DataFrame:
    """word, cnt, suggestion, suggestion_cnt: the most frequent word one edit away, if ``times`` as frequent.

    An edit inserts, deletes or replaces a character, or swaps two neighbours.
    Words never meet in pairs. Each offers itself under a key for every edit that
    could lead to it, only the most frequent word of a key is kept, and each word
    looks up its own keys. Keys are digests, so that long words stay small.
    """
    size = F.char_length("word")
    begin, rest = F.expr("substring(word, 1, at - 1)"), F.expr("substring(word, at + 1)")
    key = lambda kind, text: F.unhex(F.md5(F.concat(F.lit(kind), text))).alias("key")
    counts = materialize(counts, "spelled-words")
    each = counts.withColumn("at", F.explode(F.sequence(F.lit(1), size)))
    whole = F.col("word")
    replaced, shorter = key("r", F.concat(begin, F.lit(" "), rest)), key("d", F.concat(begin, rest))
    swapped = key("w", F.concat(begin, F.expr("substring(word, at + 1, 1)"), F.expr("substring(word, at, 1)"), F.expr("substring(word, at + 2)")))
    # Offers: by place of a replaced character, with a character less, and whole.
    offers = each.select("word", "cnt", F.explode(F.array(replaced, shorter)).alias("key")).unionByName(counts.select("word", "cnt", key("w", whole)))
    best = offers.groupBy("key").agg(F.min(F.struct((-F.col("cnt")).alias("rank"), "word")).alias("best"))
    # Look-ups: the same place, the word as another with a character less, and the word after a deletion or a swap.
    seeking = each.where(size >= min_length)
    edited = seeking.select("word", "cnt", F.explode(F.array(replaced, key("w", F.concat(begin, rest)), F.when(F.col("at") < size, swapped))).alias("key"))
    asked = edited.unionByName(counts.where(size >= min_length).select("word", "cnt", key("d", whole)))
    # A word can find itself; it then has no more frequent neighbour, and itself is never frequent enough.
    found = asked.join(best, "key").groupBy("word", "cnt").agg(F.min("best").alias("best"))
    return found.select("word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_cnt")).where(F.col("suggestion_cnt") >= times * F.col("cnt"))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely misspellings in the corpus folder, each with the far more frequent word it was meant to be."""
    return corrections(spelling_counts(corpus_lines(LandingZone(spark, tables_dir))))
