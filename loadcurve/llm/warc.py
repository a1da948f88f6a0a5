"""Web archives: WARC files with revisit records, and the ordered history of all captures in them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import stored
from loadcurve.session import read_table, work_dir

# Captures without a time of their own carry this one.
NO_TIME = "1970-01-01T00:00:00Z"
# Bytes of one archive file, at most, unless a single record is longer.
FILE_BYTES = 64 << 20
# Captures merged by one task, about, and most keys from which the ranges are set.
RANGE_CAPTURES = 50_000
BOUNDARY_SAMPLE = 20_000
BREAK = "\r\n\r\n"
INDEX = ("run string, url_key string, captured_at string, page_id long, url string, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long, offset long, length long")


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that pages of a domain sort together; odd URLs stay as they are."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){(parts.path or '/').lower()}{query}"


def payload_facts(html: str | Column) -> Column:
    """Length and base32 SHA-1 of each payload in UTF-8; null is an empty payload."""

    @F.pandas_udf("bytes long, digest string")
    def run(payloads: pd.Series) -> pd.DataFrame:
        raw = [(h or "").encode() for h in payloads]
        return pd.DataFrame({"bytes": [len(r) for r in raw],
                             "digest": [base64.b32encode(hashlib.sha1(r).digest()).decode() for r in raw]})

    return run(html)


def url_keys(url: str | Column) -> Column:
    """`url_key` of a column."""
    return F.pandas_udf(lambda urls: urls.map(url_key), "string")(url)


def packed_record(record: bytes) -> bytes:
    """A record as a gzip member of its own, whose last byte is always 0.

    A member ends with the high byte of its length, which is 0 below 16 MB; an empty member follows longer ones.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, time_col: str | None = None, least_revisit: int = 0,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per page, each compressed on its own, in files of `file_bytes` at most.

    Of pages with equal payloads of `least_revisit` bytes or more, that of smallest page_id is a
    response; the others are revisits that refer to it and hold its HTTP header only. Each file is
    a run sorted by address and time. Spark's text writer writes them, so their names end in .txt; its
    line end is the 0 that ends each record. A null url is written as the record's own id; a page with
    a null id is not written.
    """
    time = F.coalesce(F.date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(NO_TIME)) if time_col else F.lit(NO_TIME)
    facts = stored(pages.where("page_id IS NOT NULL").select("page_id", payload_facts("html").alias("f"))
                   .select("page_id", "f.*"), "payloads")
    firsts = (facts.where(F.col("bytes") >= least_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Only payloads found more than once need a partner, and no page text is moved to find it.
    repeats = stored(facts.join(firsts, "digest").where("page_id > first_id").select(F.col("page_id").alias("again"), "first_id").distinct(), "revisits")
    record_id = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    page = F.coalesce("html", F.lit(""))
    source = pages.where("page_id IS NOT NULL").select("page_id", "url", page.alias("html"), time.alias("captured_at"), payload_facts("html").alias("f"))
    joined = source.join(repeats, F.col("page_id") == F.col("again"), "left")
    again = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("f.bytes").cast("string"), F.lit(BREAK))
    # Control characters can't stand in a header line.
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x1F\x7F]", "%20"), F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")))
    header: list[Column] = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")), F.lit("\r\nWARC-Date: "), F.col("captured_at"),
        F.lit("\r\nWARC-Target-URI: "), target, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("f.digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: "), record_id(F.col("first_id")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(again, 0).otherwise(F.col("f.bytes"))).cast("string"), F.lit(BREAK)]
    records = joined.select(url_keys("url").alias("key"), "captured_at", "page_id",
                            F.concat(*header, http, F.when(again, "").otherwise(F.col("html"))).alias("value"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        volume = size = place = 0
        for rows in batches:
            out = []
            for value in rows["value"]:
                record = packed_record((value + BREAK).encode())
                if size and size + len(record) > file_bytes:
                    volume, size = volume + 1, 0
                size, place = size + len(record), place + 1
                out.append((volume, place, record[:-1]))
            yield pd.DataFrame(out, columns=["volume", "place", "record"])

    (records.sortWithinPartitions("key", "captured_at", "page_id").select("value")
     .mapInPandas(packed, "volume int, place long, record binary").sortWithinPartitions("volume", "place")
     .select("volume", F.col("record").cast("string").alias("value"))
     .write.partitionBy("volume").option("lineSep", "\0").text(path))


def members(content: bytes, step: int = 1 << 16) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and uncompressed bytes of each gzip member of a file."""
    at = 0
    while at < len(content):
        reader, parts, end = zlib.decompressobj(31), [], at
        while not reader.eof:
            if end >= len(content):
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(content[end:end + step]))
            end += step
        end = min(end, len(content)) - len(reader.unused_data)
        yield at, end - at, b"".join(parts)
        at = end


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _page_id(reference: str | None) -> int | None:
    return int(reference.strip("<>").rpartition(":")[2]) if reference else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the archives below `path`; `run` names the file, whose rows are sorted.

    `offset` and `length` say where in the file its gzip member lies, to fetch it alone. Payload facts of responses are taken from the payload itself, those of revisits from their
    headers. Files are read through Spark, one at a time in each task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, content in zip(files["path"], files["content"]):
                rows = []
                for offset, length, fields, block in ((o, n, *r) for o, n, data in members(content) for r in records(io.BytesIO(data))):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    page, revisit = _page_id(fields["warc-record-id"]), fields["warc-type"] == "revisit"
                    sizes = [int(h.split(b":")[1]) for h in head.split(b"\r\n") if h.lower().startswith(b"content-length:")]
                    digest = (fields["warc-payload-digest"].removeprefix("sha1:") if revisit
                              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                    uri = fields["warc-target-uri"]
                    uri = None if uri == f"urn:page:{page}" else uri
                    rows.append((name, url_key(uri), fields["warc-date"], page, uri, sizes[0] if revisit else len(payload),
                                 digest, fields["warc-type"], _page_id(fields.get("warc-refers-to")), offset, length))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
                yield out.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInPandas(run, INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs through a tree of losers: each item climbs one path, meeting one loser a level."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    done = (True,)  # after every item, as items are wrapped with False
    items = [next(((False, x) for x in h), done) for h in heads]
    losers = [-1] * k
    for i in range(k):  # the first climb leaves a loser at each inner node, and the winner on top
        at, node = i, (i + k) // 2
        while node and losers[node] >= 0:
            if items[losers[node]] < items[at]:
                at, losers[node] = losers[node], at
            node //= 2
        losers[node] = at
    while k and items[top := losers[0]] != done:
        yield items[top][1]
        items[top] = next(((False, x) for x in heads[top]), done)
        at, node = top, (top + k) // 2
        while node:
            if items[losers[node]] < items[at]:
                at, losers[node] = losers[node], at
            node //= 2
        losers[0] = at
    return


def capture_history(index: DataFrame) -> DataFrame:
    """All captures in order of address, time and page: by `range_no`, then `place` within it.

    The order is cut into ranges of like size at sampled keys. Each task merges the slices that the
    sorted runs have in one range. Page ids are part of the key, so one address captured very often
    spreads over several ranges.
    """
    index = stored(index, "captures")
    n = index.count()
    ranges = max(1, -(-n // RANGE_CAPTURES))
    share = min(1.0, BOUNDARY_SAMPLE / max(n, 1))
    sample = sorted(tuple(r) for r in index.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < share * (1 << 20))
                    .select("url_key", "captured_at", "page_id").limit(2 * BOUNDARY_SAMPLE).collect()) if ranges > 1 else []
    bounds = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(key: pd.Series, time: pd.Series, page: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, k) for k in zip(key, time, page)], dtype="int32")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys = list(zip(rows["url_key"], rows["captured_at"], rows["page_id"], range(len(rows))))
        # Rows of a run come back sorted here, whatever order the shuffle left them in.
        runs = [sorted(keys[i] for i in at) for at in rows.groupby("run", sort=True).indices.values()]
        order = [k[3] for k in merge_runs(runs)]
        return rows.iloc[order].assign(place=range(len(order)))

    return (index.withColumn("range_no", range_of("url_key", "captured_at", "page_id"))
            .groupBy("range_no").applyInPandas(merge, f"{INDEX}, range_no int, place long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of a landed folder, and return the capture history read back from the files."""
    path = f"{work_dir(spark)}/llm/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_history(read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range_no", "place")
