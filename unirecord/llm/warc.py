"""Web archives (WARC): write them, make each record its own gzip member, and read records by index.

Some tools compress a whole archive as one gzip stream, so that a record can only be read by inflating
all before it. The normaliser inflates such a file once, front to back, writes every record as a gzip
member of its own, and puts an index with the members' places beside the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows
from unirecord.llm.files import new_file, open_file
from unirecord.llm.skew import join_groups
from unirecord.session import cut_lineage

RECORD_ID = "urn:page:"
PIECE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A ``response`` record with a page, or a ``revisit`` record that points to an equal page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """``id_col`` and ``refers_to``: the smallest id of a page with the same payload, null for that page itself.

    Payloads of fewer than ``least_bytes`` are never referred to. A null payload counts as empty.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    digests = cut_lineage(pages.select(F.col(id_col), F.unhex(F.sha1(html)).alias("digest"), (F.octet_length(html) >= least_bytes).alias("long")))
    firsts = digests.where("long").groupBy("digest").agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("copies"))
    marked = join_groups(digests.where("long"), firsts, "digest", "copies")
    return marked.select(id_col, F.when(F.col(id_col) != F.col("first"), F.col("first")).alias("refers_to")).unionByName(
        digests.where("not long").select(id_col, F.lit(None).cast(pages.schema[id_col].dataType).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page; each partition becomes an archive, compressed as one stream.

    Pages equal to an earlier one are written as ``revisit`` records. Returns ``path`` and ``records``.
    Null URLs and payloads count as empty; page ids must be unique; no pages make no archives.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        first = next(incoming, None)
        if first is None:
            return
        path, n = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(path) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as stream:
            for page_id, refers_to, url, html in (row for some in ([first], incoming) for row in some):
                stream.write(page_record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, date))
                n += 1
        yield path, n

    marked = mark_revisits(pages, id_col, html_col).join(pages.select(id_col, url_col, html_col), id_col)
    return map_rows(marked.select(id_col, "refers_to", url_col, html_col), rows, "path string, records long")


def _header(stream: io.BufferedReader) -> dict[str, str] | None:
    """The next record's header fields, names in lower case, with its lines as ``""``; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    lines = [line]
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.decode("utf-8", "replace").partition(":") for x in lines[1:])}
    return fields | {"": (b"".join(lines) + b"\r\n").decode("latin-1")}


def normalise_archives(archives: DataFrame, folder: str, path_col: str = "path") -> DataFrame:
    """Rewrite archives with one gzip member for each record, and an index file beside each.

    Records are copied unchanged and in order, in pieces, so memory doesn't grow with a file or a
    record. Returns ``path``, ``index_path`` and ``records``. Archives that already have a member for
    each record, or are not compressed as one stream, come out the same way. An archive without
    records gives an empty file. A file that breaks off within a record stops the job.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for (source,) in incoming:
            path = f"{folder}/{source.rpartition('/')[2]}"
            places, offset = [], 0
            with open_file(source) as raw, gzip.GzipFile(fileobj=raw) as inflated, new_file(path) as out:
                stream = io.BufferedReader(inflated, PIECE)
                while fields := _header(stream):
                    member, length = zlib.compressobj(6, wbits=31), 0
                    length += out.write(member.compress(fields[""].encode("latin-1")))
                    left = int(fields["content-length"])
                    while left:
                        if not (piece := stream.read(min(left, PIECE))):
                            raise ValueError(f"{source} breaks off within a record")
                        length += out.write(member.compress(piece))
                        left -= len(piece)
                    length += out.write(member.compress(b"\r\n\r\n") + member.flush())
                    places.append({"offset": offset, "length": length, "type": fields.get("warc-type"),
                                   "id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri")})
                    offset += length
            with new_file(f"{path}.index") as out:
                out.write("".join(json.dumps(p) + "\n" for p in places).encode())
            yield path, f"{path}.index", len(places)

    few = archives.select(path_col)
    return map_rows(few.repartition(max(1, archives.count())), rows, "path string, index_path string, records long")


def read_record(archive, place: dict) -> tuple[dict[str, str], bytes]:
    """Header fields and block of the record at one place of an index."""
    archive.seek(place["offset"])
    stream = io.BufferedReader(io.BytesIO(gzip.decompress(archive.read(place["length"]))))
    fields = _header(stream)
    return fields, stream.read(int(fields["content-length"]))


def read_pages(archives: DataFrame) -> DataFrame:
    """What normalised archives hold, read record by record through their indexes.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest``, the last two of the full payload also for revisits.
    """
    def number(name: str | None) -> int | None:
        return int(name.strip("<>").removeprefix(RECORD_ID)) if name else None

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for path, index_path in incoming:
            with open_file(index_path) as index:
                places = [json.loads(line) for line in index.read().splitlines()]
            with open_file(path) as archive:
                for place in places:
                    fields, block = read_record(archive, place)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response":
                        if (len(payload), payload_digest(payload)) != (size, digest):
                            raise ValueError(f"{path}: {fields['warc-record-id']} doesn't have the payload its header names")
                    yield (number(fields["warc-record-id"]), fields["warc-target-uri"], kind, number(fields.get("warc-refers-to")),
                           payload if kind == "response" else None, size, digest)

    few = archives.select("path", "index_path")
    return map_rows(few.repartition(max(1, archives.count())), rows, "page_id long, url string, record_type string, refers_to long, "
                                                                    "payload binary, payload_bytes long, payload_digest string")
