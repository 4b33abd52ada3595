"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a reader that splits files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import bounded_broadcast
from orderlens.llm.files import full_address, new_part, open_part
from orderlens.llm.text import texts_of

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_SALTS = 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field of revisit records: the length of the payload that they leave out.
_LENGTH_FIELD = "X-Payload-Length"


def record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _key_of(urn: str | None) -> int | None:
    """The page's key in a record id that ``write_warc`` gave; None for the ids of other archives."""
    number = re.fullmatch(r"<urn:page:(-?[0-9]+)>", urn or "")
    return int(number[1]) if number else None


def _hex_digest(field: str | None) -> str | None:
    """The SHA-1 of a digest field, which many archives write in base 32."""
    digest = (field or "").removeprefix("sha1:")
    if re.fullmatch("[A-Z2-7]{32}", digest):
        return base64.b32decode(digest).hex()
    return digest.lower() or None


def record_bytes(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record as a gzip member: a revisit of record ``first`` if that is given, else a full response."""
    revisit = first is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(key)), ("WARC-Date", date),
        # A line break in a URL would end the field.
        ("WARC-Target-URI", re.sub(r"[\r\n]+", "", url or "")), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if revisit:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", record_id(first)), (_LENGTH_FIELD, str(len(payload)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000
) -> DataFrame:
    """Write one record per page; returns the table of files (``path``, ``n_bytes``, ``n_records``).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest key becomes a response record and the others revisit
    it. Rows that share this largest key are all responses, as are pages
    without a key unless a page with a key has their payload. A null text is
    an empty payload. An empty table gives no records.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("k"), F.col(url).alias("u"), F.coalesce(F.col(html), F.lit("")).alias("t")
    ).withColumn("digest", F.sha1(F.col("t").cast("binary")))
    large = F.octet_length("t") >= least_bytes
    first = (
        rows.where(large).groupBy("digest").agg(F.max("k").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").select("digest", "first")
    )
    # One payload may be on a large share of all pages: its rows are spread over several partitions.
    salted = rows.withColumn("salt", F.when(large, F.pmod(F.hash("k", "u"), F.lit(_SALTS))))
    firsts = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    roles = salted.join(bounded_broadcast(firsts), ["digest", "salt"], "left").select(
        "k", "u", "t", "digest", F.when(~F.col("k").eqNullSafe(F.col("first")), F.col("first")).alias("first")
    )
    folder = full_address(pages.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes = n_records = 0
        with new_part(folder, ".warc.gz") as (path, out):
            for batch in batches:
                columns = (batch.column(c).to_pylist() for c in ("k", "u", "digest", "first"))
                for k, u, digest, ref, payload in zip(*columns, texts_of(batch, "t"), strict=True):
                    record = record_bytes(k, u, payload, digest, ref, date)
                    out.write(record)
                    n_bytes, n_records = n_bytes + len(record), n_records + 1
        if n_records:
            yield pa.RecordBatch.from_pydict({"path": [path], "n_bytes": [n_bytes], "n_records": [n_records]})

    roles.mapInArrow(write, "path string, n_bytes long, n_records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


class _Window:
    """Part of a file, read forward in chunks; ``at`` is the file offset of ``data``."""

    def __init__(self, file: pa.NativeFile, at: int):
        file.seek(at)
        self.file, self.at, self.data = file, at, b""

    def more(self) -> bool:
        chunk = self.file.read(_CHUNK)
        self.data += chunk
        return bool(chunk)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _starts_record(window: _Window) -> bool:
    """Whether a gzip member that begins with a record's version line starts here."""
    decoder = zlib.decompressobj(31)
    head, used = b"", 0
    try:
        while len(head) < 5 and not decoder.eof:
            if used == len(window.data) and not window.more():
                break
            head += decoder.decompress(window.data[used : used + 512], 64)
            used = min(used + 512, len(window.data))
    except zlib.error:
        return False
    return head.startswith(b"WARC/")


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records whose gzip members start in ``[start, end)`` of the file.

    Looks for a gzip magic from ``start`` on and accepts it if the member
    decodes to a record header; the same bytes inside compressed data do not.
    From there on, members follow one another.
    """
    window = _Window(file, start)
    while window.at < end:
        found = window.data.find(_MAGIC)
        if found < 0:
            window.skip(max(0, len(window.data) - len(_MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.at >= end:
            return
        if _starts_record(window):
            break
        window.skip(1)
    while window.at < end:
        if not window.data and not window.more():
            return
        decoder, parts = zlib.decompressobj(31), []
        while not decoder.eof:
            if not window.data and not window.more():
                raise EOFError("a record is cut off")
            parts.append(decoder.decompress(window.data))
            window.skip(len(window.data) - len(decoder.unused_data))
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields, their names in lower case, and its HTTP payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    block = block[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return fields, block


def read_warc(files: DataFrame, split_bytes: int = 32 << 20, payloads: bool = True) -> DataFrame:
    """All records of the listed files, read in byte ranges of ``split_bytes`` that need no index.

    Columns: ``record_id``, ``record_key`` (null in archives that ``write_warc``
    did not write), ``record_type``, ``url``, ``payload_bytes`` (null for the
    revisits of other archives) and
    ``payload_digest`` (bare hexadecimal SHA-1, computed from a response and
    taken from the header of a revisit, both of the full payload),
    ``refers_to``, and with ``payloads`` the ``payload`` (null for revisits).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                with open_part(split["path"]) as file:
                    rows, size = [], 0
                    for record in records_in_range(file, split["begin"], split["begin"] + split_bytes):
                        fields, payload = parse_record(record)
                        revisit = fields["warc-type"] == "revisit"
                        rows.append({
                            "record_key": _key_of(fields.get("warc-record-id")), "record_type": fields["warc-type"],
                            "url": fields.get("warc-target-uri"),
                            "payload_bytes": int(fields.get(_LENGTH_FIELD.lower(), 0)) or None if revisit else len(payload),
                            "payload_digest": _hex_digest(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
                            "record_id": fields.get("warc-record-id"),
                            "refers_to": _key_of(fields.get("warc-refers-to")),
                            **({"payload": None if revisit else payload} if payloads else {}),
                        })
                        size += len(payload) if payloads else 200
                        if size >= _CHUNK << 3:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, columns)

    columns = pa.schema([
        ("record_key", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_id", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payloads else []),
    ])
    splits = files.select("path", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))).alias("begin"))
    spread = splits.repartition(max(1, splits.count()), "path", "begin")
    schema = "record_key long, record_type string, url string, payload_bytes long, payload_digest string, record_id string, refers_to long"
    return spread.mapInArrow(read, schema + (", payload binary" if payloads else ""))
