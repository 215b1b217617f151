"""Word counting over the corpus folder and over a documents table.

Plan shape of a word count: scan, drop repeated lines, split each line into
tokens inside whole-stage codegen, partially count per task, shuffle the
partial counts by word, then range-sort the distinct words. Words compare by
unsigned UTF-8 bytes, descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators import sketches
from lineforge.operators.grouping import count_by_key
from lineforge.operators.joins import join_bounded
from lineforge.operators.ordering import asc, desc, ordered, with_position
from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.text import token_trace, tokenize, words
from lineforge.sources.landing import LandingZone, current_files, current_lines, folder_lines
from lineforge.sources.textfiles import write_key_value, write_lines

# Order of a word count: words descending by bytes.
WORD_ORDER = [desc("word")]

# Order of a frequency ranking: most frequent first, then words ascending.
FREQUENCY_ORDER = [desc("cnt"), asc("word")]


def corpus_lines(zone: LandingZone) -> DataFrame:
    """Distinct lines of the current corpus files: file_id, offset, line."""
    return folder_lines(zone, "corpus", with_path=False)


def corpus_words(zone: LandingZone) -> DataFrame:
    """One row per token occurrence in the corpus folder: ``word``."""
    return words(corpus_lines(zone), "line")


def word_counts(tokens: DataFrame) -> DataFrame:
    """word, cnt from a one-row-per-token frame."""
    return count_by_key(tokens, "word", "cnt")


def corpus_word_counts(zone: LandingZone, by_file: bool = False) -> DataFrame:
    """word, cnt (with ``file_id`` first when ``by_file``) over the corpus folder."""
    keep = ["file_id"] if by_file else []
    return count_by_key(tokenize(corpus_lines(zone), "line", keep=keep), [*keep, "word"], "cnt")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word counts with ``pos`` in descending byte order of words."""
    counts = corpus_word_counts(LandingZone(spark, tables_dir))
    return with_position(counts, WORD_ORDER).select("word", "cnt", "pos")


def documents_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per token of every document's text: ``word``."""
    return words(documents, text)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table (doc_id, text, ...), spread if it scans too narrowly."""
    return ensure_parallelism(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), "doc_id")


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over ``documents.text`` with ``pos`` in descending byte order."""
    documents = read_documents(spark, tables_dir)
    counts = word_counts(documents_words(documents))
    return with_position(counts, WORD_ORDER).select("word", "cnt", "pos")


def word_count_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per document language: lang, word, cnt (null language kept as a group).

    Counting is partially aggregated per (lang, word) before the shuffle, so a
    dominant language does not concentrate in one task.
    """
    documents = read_documents(spark, tables_dir)
    return count_by_key(tokenize(documents, "text", keep=["lang"]), ["lang", "word"], "cnt")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of the corpus folder: file_id, offset, idx, word."""
    lines = corpus_lines(LandingZone(spark, tables_dir))
    return tokenize(lines, "line", keep=["file_id", "offset"])


def token_trace_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of ``documents.text`` with its line's byte offset: doc_id, line_offset, idx, word."""
    documents = read_documents(spark, tables_dir)
    return token_trace(documents, "doc_id", "text")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per current corpus file: path, word, cnt."""
    zone = LandingZone(spark, tables_dir)
    per_file = corpus_word_counts(zone, by_file=True)
    files = current_files(zone.landings(), "corpus").select("file_id", "path")
    return join_bounded(per_file, files, "file_id").select("path", "word", "cnt")


def word_frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus words ranked by count descending, then word ascending: word, cnt, pos."""
    counts = corpus_word_counts(LandingZone(spark, tables_dir))
    return with_position(counts, FREQUENCY_ORDER).select("word", "cnt", "pos")


def sort_text_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null corpus line, whole, in descending byte order: line, pos."""
    lines = current_lines(LandingZone(spark, tables_dir), "corpus").where(F.col("line").isNotNull())
    keys = [desc("line"), asc("file_id"), asc("offset")]
    return with_position(lines, keys, distinct_on=["file_id", "offset"]).select("line", "pos")


def distinct_word_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct corpus words (HyperLogLog), one row: words.

    Repeated lines cannot change the set of words, so they are not dropped.
    """
    lines = current_lines(LandingZone(spark, tables_dir), "corpus")
    return sketches.distinct_estimate(words(lines, "line"), "word", "words")


# Frequency threshold and error bound of the frequent-word report, as shares
# of all tokens.
FREQUENT_PHI = 0.001
FREQUENT_EPS = 0.0001


def frequent_words_approx(
    spark: SparkSession, tables_dir: str, phi: float = FREQUENT_PHI, eps: float = FREQUENT_EPS
) -> DataFrame:
    """Words occurring in at least a ``phi`` share of tokens: word, cnt_est."""
    return sketches.frequent_items(corpus_words(LandingZone(spark, tables_dir)), "word", phi, eps)


def export_word_count(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``word<TAB>count`` lines, words descending, to a new folder."""
    counts = corpus_word_counts(LandingZone(spark, tables_dir))
    write_key_value(ordered(counts, WORD_ORDER), "word", "cnt", output_path)


def export_word_frequency_rank(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``count<TAB>word`` lines, most frequent first, to a new folder."""
    counts = corpus_word_counts(LandingZone(spark, tables_dir))
    write_key_value(ordered(counts, FREQUENCY_ORDER), "cnt", "word", output_path)


def export_sort_text_desc(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write every non-null corpus line in descending byte order to a new folder."""
    lines = current_lines(LandingZone(spark, tables_dir), "corpus").where(F.col("line").isNotNull())
    keys = [desc("line"), asc("file_id"), asc("offset")]
    write_lines(ordered(lines, keys, distinct_on=["file_id", "offset"]), "line", output_path)


__all__ = [
    "corpus_lines",
    "corpus_word_counts",
    "corpus_words",
    "distinct_word_estimate",
    "documents_words",
    "export_sort_text_desc",
    "export_word_count",
    "export_word_frequency_rank",
    "frequent_words_approx",
    "sort_text_desc",
    "token_trace_documents",
    "tokenize_corpus",
    "word_count",
    "word_count_by_file",
    "word_count_by_lang",
    "word_count_documents",
    "word_counts",
    "word_frequency_rank",
]
