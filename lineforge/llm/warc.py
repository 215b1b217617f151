"""Write pages as WARC archives and read archives back in parallel.

Archives are split anywhere, so a reader finds record starts by the version
line, which may also occur inside a payload. Every candidate record names its
successor by its length. Tasks join candidates that follow each other into
chains; pointer jumping over the chains from each file's start then keeps the
records that are reached and rejects look-alikes inside payloads.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.operators.partitioning import ensure_parallelism
from lineforge.operators.scratch import materialize, new_scratch_path

VERSION_LINE = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Smallest payload in bytes that is stored only once.
SHARED_BYTES = 1000
_START = len(VERSION_LINE)
_FIELD = re.compile(rb"([A-Za-z-]+): ?([^\r\n]*)\r\n")
FIELDS = "type string, page_id long, url string, refers_to long, payload_bytes long, payload_digest string"


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new files in folder ``path``.

    The payload is the html in UTF-8; a null counts as empty. Of equal payloads
    of at least ``SHARED_BYTES`` bytes, that of the largest ``page_id`` is
    written as a response (so are its repeats); the others revisit it. Rows
    without an id are responses. ``date`` is the capture time of all records.
    """
    rows = ensure_parallelism(pages.select("page_id", "url", "html"), "page_id", "url").select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    shared = (
        rows.where(F.col("size") >= SHARED_BYTES)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Written first, so that its true size decides how it is joined.
    rows = rows.join(materialize(shared, "shared-payloads"), ["digest", "size"], "left")
    revisit = F.coalesce(F.col("page_id") < F.col("kept"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    number = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit(VERSION_LINE),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", number("page_id")),
        line("WARC-Date", F.lit(date)),
        F.when(url.isNotNull(), line("WARC-Target-URI", url)).otherwise(""),
        F.when(revisit, line("WARC-Refers-To", number("kept"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Payload-Length", F.col("size").cast("string")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("record")).write.text(path, lineSep=RECORD_END)


def _header(piece: bytes) -> tuple[int, dict[bytes, bytes]] | None:
    """Length of a record's header and its fields, or None if the text isn't one."""
    fields, at = {}, 0
    while m := _FIELD.match(piece, at):
        fields[m[1].lower()] = m[2]
        at = m.end()
    if piece[at : at + 2] != b"\r\n" or not fields.get(b"content-length", b"").isdigit():
        return None
    return at + 2, fields


def _page(value: bytes | None) -> int | None:
    m = re.fullmatch(rb"<urn:page:(-?\d+)>", value or b"")
    return int(m[1]) if m else None


def _content(fields: dict[bytes, bytes], payload: bytes) -> tuple:
    """Values of ``FIELDS``; those of a response's payload are taken from the payload itself."""
    text = lambda name: fields.get(name, b"").decode("utf-8", "replace")
    url = text(b"warc-target-uri") if b"warc-target-uri" in fields else None
    if text(b"warc-type") == "revisit":
        size, digest = int(fields.get(b"payload-length", b"0")), text(b"warc-payload-digest").removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return text(b"warc-type"), _page(fields.get(b"warc-record-id")), url, _page(fields.get(b"warc-refers-to")), size, digest


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


_CONTENT = [("type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
_CANDIDATE = pa.schema([("file", pa.string()), ("split", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("next", pa.int64()), ("chain", pa.int64()), ("whole", pa.bool_()), *_CONTENT])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every piece of text behind a version line, with its offset in the split and that of its successor."""
    split, at, chain, after = None, 0, 0, None
    awaited: set[int] = set()
    for batch in batches:
        rows = []
        for piece, file, start in zip(*(batch.column(c) for c in ("value", "file", "split")), strict=True):
            piece, file, start = piece.as_py(), file.as_py(), start.as_py()
            if split != (file, start):
                split, at, after = (file, start), 0, None
                awaited.clear()
            size, follows, whole, content = len(piece) + _START, None, False, (None,) * 6
            if head := _header(piece):
                end = head[0] + int(head[1][b"content-length"])
                follows = at + end + len(RECORD_END) + _START
                whole = end + len(RECORD_END) == len(piece)
                content = _content(head[1], piece[head[0] : end] if whole else b"")
            # A chain starts anew wherever a record before the last one leads.
            if after != at or at in awaited:
                chain = at
            awaited.discard(at)
            if follows is not None and follows != at + size:
                awaited.add(follows)
            rows.append((file, start, at, size, follows, chain, whole, *content))
            at, after = at + size, follows
        yield _batch(rows, _CANDIDATE)


def _reached(candidates: DataFrame) -> DataFrame:
    """Chains that lead on from each file's start: ``file``, ``chain`` and where they are ``entered``."""
    ends = candidates.groupBy("file", "chain").agg(F.max_by("next", "at").alias("next"))
    entries = candidates.select("file", F.col("at").alias("next"), F.col("chain").alias("to"), F.col("at").alias("entered"))
    jumps = materialize(ends.join(entries, ["file", "next"]).select("file", "chain", "to", "entered"), "jumps")
    reached = materialize(
        candidates.where(F.col("at") == _START).select("file", "chain", F.col("at").alias("entered")), "reached"
    )
    while True:
        # Everything reached so far jumps 1, 2, 4, ... chains ahead.
        new = reached.select("file", "chain").join(jumps, ["file", "chain"]).select("file", F.col("to").alias("chain"), "entered")
        new = materialize(new, "reached")
        if new.isEmpty():
            return reached
        reached = materialize(reached.unionByName(new), "reached")
        second = jumps.select("file", F.col("chain").alias("to"), F.col("to").alias("far"), F.col("entered").alias("far_entered"))
        jumps = materialize(
            jumps.join(second, ["file", "to"]).select("file", "chain", F.col("far").alias("to"), F.col("far_entered").alias("entered")), "jumps"
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the uncompressed WARC files in folder ``path``.

    Returns ``type``, ``page_id``, ``url``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hexadecimal digits). Size and digest of a
    response are those of the payload as read; a revisit states those of the
    payload it refers to. Files without records give no rows.
    """
    pieces = spark.read.text(path, lineSep=VERSION_LINE).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")
    )
    schema = f"file string, split long, at long, size long, next long, chain long, whole boolean, {FIELDS}"
    found = materialize(pieces.mapInArrow(_candidates, schema), "candidates")
    # Splits end at a version line each, so a split starts where the sizes before it end.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("file", "split").agg(F.sum("size").alias("bytes")).select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    placed = found.join(materialize(starts, "split-starts"), ["file", "split"])
    placed = placed.withColumns({c: F.col(c) + F.col("start") for c in ("at", "next", "chain")})
    records = placed.join(_reached(placed), ["file", "chain"], "left").withColumn("real", F.coalesce(F.col("at") >= F.col("entered"), F.lit(False)))
    complete = records.where("real and whole").select(*[c.split()[0] for c in FIELDS.split(", ")])

    # Records with version lines in their payload are put together from their pieces.
    torn = records.where("real and not whole").select("file", F.col("at").alias("record"), F.col("next").alias("until"))
    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    parts = records.select("file", "split", "at", "start", "real", owner.alias("record")).join(torn, ["file", "record"])
    parts = materialize(parts.select("file", "split", (F.col("at") - F.col("start")).alias("at"), "start", "record"), "torn-records")
    if parts.isEmpty():
        return complete
    texts = pieces.mapInArrow(_with_offsets, "file string, split long, at long, value binary").join(parts, ["file", "split", "at"])
    whole = texts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct((F.col("at") + F.col("start")).alias("at"), "value"))).alias("parts"))
    return complete.unionByName(whole.select(F.col("parts.value").alias("parts")).mapInArrow(_assembled, FIELDS))


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, at = None, 0
    for batch in batches:
        offsets = []
        for piece, file, start in zip(*(batch.column(c) for c in ("value", "file", "split")), strict=True):
            if split != (here := (file.as_py(), start.as_py())):
                split, at = here, 0
            offsets.append(at)
            at += len(piece.as_buffer()) + _START
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("split"), pa.array(offsets, pa.int64()), batch.column("value")], ["file", "split", "at", "value"])


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for parts in batch.column("parts"):
            record = VERSION_LINE.encode().join(parts.as_py())
            start, fields = _header(record)
            rows.append(_content(fields, record[start : start + int(fields[b"content-length"])]))
        yield _batch(rows, pa.schema(_CONTENT))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then report every record as it is read back."""
    path = new_scratch_path(spark, "warc")
    write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
