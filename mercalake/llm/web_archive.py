"""Write pages to WARC archives, read them back, and merge their indexes into capture histories.

An archive holds WARC 1.1 records in a gzip file. A payload that was archived before is stored once:
later captures are revisit records that name the first. Reading an archive gives a run of index rows
sorted by URL key and time; the runs of all archives are dealt out by key range and merged with a
loser tree, so the whole index comes out in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake.llm.text import text_table
from mercalake.session import fresh_workspace

LEAST_REVISIT_BYTES = 100  # shorter payloads are stored again each time
_END = "\r\n\r\n"

INDEX = ("url_key string, captured_at string, page_id bigint, url string, record_type string, "
         "payload_digest string, payload_bytes bigint, refers_to bigint, archive string")
_INDEX_NAMES = [column.split()[0] for column in INDEX.split(", ")]


def record_types(pages: DataFrame) -> DataFrame:
    """Add payload_bytes, payload_digest, and refers_to: the page whose response holds the same payload.

    That is the smallest page_id with the payload; its own rows, and short payloads, refer to none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", "html", F.octet_length(payload).cast("bigint").alias("payload_bytes"),
                          F.sha2(payload, 256).alias("payload_digest"))
    repeated = (marked.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("captures")).where("captures > 1"))
    return (marked.join(repeated.select("payload_digest", "first"), "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> None:
    """Write one record per row of `pages` (page_id, url, html) to gzipped WARC files in a new folder.

    A null html is an empty payload. Control characters and spaces in a URL are written as %20. Without
    `captured_at`, all captures bear the time of writing.
    """
    typed = record_types(pages)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit(_END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    when = F.date_format(F.coalesce(captured_at, F.current_timestamp()) if captured_at is not None
                         else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    page = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    header = F.concat(
        F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page("page_id")), field("WARC-Date", when),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", page("refers_to")))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")), field("Content-Length", length), F.lit(_END))
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    # The text writer ends each value with the blank lines that end a WARC record.
    typed.select(record.alias("record")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Sort key that keeps a site's captures together: com,example,www)/path."""
    host, path = re.fullmatch(r"(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)(.*)", url, re.I | re.S).groups()
    return ",".join(reversed(host.lower().rpartition("@")[2].split("."))) + ")" + (path or "/")


def _records(chunks: Iterator[str]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from an archive's text cut at every double line end.

    Payloads may hold such cuts themselves; the declared lengths tell where a record really ends.
    """
    parts, have, need, fields = [], 0, 0, None
    for chunk in chunks:
        if fields is None:
            chunk = chunk.lstrip("\r\n")
            if not chunk:
                continue
            fields = dict(line.split(": ", 1) for line in chunk.split("\r\n")[1:])
            parts, have, need = [], 0, int(fields["Content-Length"])
            continue
        parts.append(chunk.encode() + _END.encode())
        have += len(parts[-1])
        if have >= need:
            yield fields, b"".join(parts)[:need]
            fields = None
    if fields is not None:
        raise ValueError(f"archive ends inside record {fields['WARC-Record-ID']}")


def _page(urn: str | None) -> int | None:
    digits = (urn or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted index of each archive that a task reads; archives come whole and one after another."""
    run: list[tuple] = []
    archive = None

    def chunks() -> Iterator[str]:
        nonlocal archive
        for batch in batches:
            for value, name in zip(batch["value"].to_pylist(), batch["archive"].to_pylist()):
                archive = name
                yield value

    def sorted_run() -> pa.RecordBatch:
        run.sort(key=_order)
        columns = [list(column) for column in zip(*run)]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(),
                 pa.string()]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], _INDEX_NAMES)

    for fields, block in _records(chunks()):
        if run and run[-1][-1] != archive:
            yield sorted_run()
            run.clear()
        http, _, payload = block.partition(_END.encode())
        declared = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != declared:
            raise ValueError(f"damaged payload in {archive}, record {fields['WARC-Record-ID']}")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]) if revisit else len(payload)
        url = fields["WARC-Target-URI"]
        run.append((url_key(url), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"],
                    declared, size, _page(fields.get("WARC-Refers-To")), archive))
    if run:
        yield sorted_run()


def _order(row: tuple) -> tuple:
    """URL key, time, then page; a missing page comes first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one comparison per level of the tree."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    keys = [(row is None, _order(row) if row else ()) for row in rows]
    losers = [-1] * k  # losers[0] is the winner; the others hold who lost at that match

    def play(run: int) -> None:
        node = (run + k) // 2
        while node:
            if losers[node] < 0:  # first match of the node: wait for the other side
                losers[node] = run
                return
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(k):
        play(run)
    while k and rows[winner := losers[0]] is not None:
        yield rows[winner]
        rows[winner] = next(heads[winner], None)
        keys[winner] = (rows[winner] is None, _order(rows[winner]) if rows[winner] else ())
        play(winner)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices that all runs have in this key range."""
    runs: dict[str, list[tuple]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(row[-1], []).append(row)
    for run in runs.values():
        run.sort(key=_order)  # slices arrive in order but for blocks fetched early; this is then one look at each row
    portion = []
    for row in merge_runs(list(runs.values())):
        portion.append(row)
        if len(portion) == 10_000:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*portion), schema.types)], schema.names)
            portion = []
    if portion:
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*portion), schema.types)], schema.names)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives in a folder, ordered by URL key, capture time and page.

    Payloads are read whole and checked against their digests; a damaged one stops the job.
    """
    text = (spark.read.option("lineSep", _END).text(folder)
            .select("value", F.col("_metadata.file_path").alias("archive")))
    runs = text.mapInArrow(_index_rows, INDEX)
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge_range, INDEX)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list every capture with its payload's size, digest and record type."""
    folder = fresh_workspace(spark, "archives")
    write_archives(text_table(spark, tables_dir, "pages"), folder)
    return capture_histories(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                   "refers_to", "url_key", "captured_at", "archive")
