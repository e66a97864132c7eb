"""Write web pages to WARC 1.1 archives in parallel, and read them back by URL through a capture index.

Each record is a separate gzip member, so it can be read from its byte range alone. Duplicate payloads are written
as revisit records that refer to the original response.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.batches import Batches, chunked, map_batches, iter_rows
from playtally.llm.capture_index import (
    percent_encode_url,
    get_filesystem,
    search_index,
    url_key,
    write_index,
)
from playtally.llm.frames import (
    checkpoint_to_storage,
    salted_join,
    get_shuffle_partitions,
)
from playtally.sources.storage import Folder

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BYTE_RANGE_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = "key string, digest string, is_revisit boolean, is_revisited boolean, file string, offset long, length long"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_BYTES_PER_READER = 256 * 1024


class CorruptRecordError(ValueError):
    """Raised when an indexed byte range is not a complete record, or its payload does not match the stored digest."""


class _Page(NamedTuple):
    """A page to archive. If its payload is duplicated, `first_id` and `first_url` identify the original page."""

    page_id: int | None
    url: str
    payload: bytes
    digest: str
    first_id: int | None
    first_url: str | None

    @property
    def is_revisit(self) -> bool:
        return self.first_id is not None and self.page_id not in (None, self.first_id)

    @property
    def is_revisited(self) -> bool:
        return self.first_id is not None and self.page_id == self.first_id


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 100,
    file_bytes: int = 1024**3,
    block_lines: int = 256,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to a new archive in `folder`, and index the records.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits. Files under `warc` roll over at `file_bytes`. A failed task may leave an
    orphaned file, but the index is committed last and never references one.

    Null html is stored as an empty payload, and html is never truncated. A null URL is stored as an empty string.
    Duplicate rows each get a record, and a page with a null id is written as a response that is never revisited.
    Empty input produces an empty archive.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.has("index"):
        raise FileExistsError(f"{folder} already holds an archive")
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)

    payload_expr = "CAST(coalesce(html, '') AS BINARY)"
    payloads = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS id",
        "coalesce(url, '') AS uri",
        f"{payload_expr} AS payload",
    )
    payloads = payloads.selectExpr("*", "sha2(payload, 256) AS digest")
    dedup_candidates = payloads.filter(
        f"id IS NOT NULL AND length(payload) >= {least_revisit_bytes}"
    )
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.min(F.struct("id", "uri")).alias("first"), F.max("id").alias("last")
    )
    originals = digest_groups.filter("first.id < last").selectExpr(
        "digest", "first.id AS first_id", "first.uri AS first_uri"
    )
    records_df = salted_join(
        payloads,
        checkpoint_to_storage(originals, "revisited-pages"),
        "digest",
        spread_by="id",
    )
    records_df = records_df.select(
        "id", "uri", "payload", "digest", "first_id", "first_uri"
    )
    write_partition = partial(
        _write_records,
        f"{output_folder.uri}/warc",
        f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes,
    )
    captures = checkpoint_to_storage(
        map_batches(records_df, write_partition, _CAPTURE_SCHEMA), "captures"
    )

    # A revisit's index entry also stores the byte range of its response, so readers avoid a second lookup.
    captures_with_range = captures.selectExpr(
        "*", "struct(file, offset, length) AS record"
    )
    responses = captures_with_range.filter("NOT is_revisit")
    revisits = captures_with_range.filter("is_revisit")
    response_ranges = (
        responses.filter("is_revisited")
        .groupBy("digest")
        .agg(F.min("record").alias("response"))
    )
    index_entries = responses.unionByName(
        salted_join(revisits, response_ranges, "digest", "record"),
        allowMissingColumns=True,
    )
    line_expr = f"concat_ws(' ', key, '{capture_time:%Y%m%d%H%M%S}', to_json(struct(digest, record, response))) AS line"
    write_index(
        index_entries.selectExpr("key", line_expr),
        f"{output_folder.uri}/index",
        captures.count(),
        block_lines,
    )


def read_archive(urls: DataFrame, folder: str, whole_domain: bool = False) -> DataFrame:
    """Read all captures of the URLs in the `url` column, or of their hosts and subdomains if `whole_domain` is set.

    Returns `page_id`, `url` (percent-encoded), `record_type`, `refers_to`, `payload`, `payload_bytes` and
    `payload_digest`; a revisit resolves to the payload of its response. Each capture is returned once, even if
    requested repeatedly. A null URL matches pages stored without a URL, and an unknown URL matches nothing.
    """
    archive_uri = Folder(urls.sparkSession, folder).uri
    details_expr = f"from_json(split(line, ' ', 3)[2], 'record {_BYTE_RANGE_TYPE}, response {_BYTE_RANGE_TYPE}') AS details"
    byte_ranges = (
        search_index(urls, f"{archive_uri}/index", whole_domain)
        .selectExpr(details_expr)
        .select("details.*")
    )
    # Repartition explicitly: Spark would size tasks by the small byte-range rows, not the records they point to.
    offset_bucket = F.expr(f"record.offset DIV {_BYTES_PER_READER}")
    partitioned_ranges = byte_ranges.repartition(
        get_shuffle_partitions(byte_ranges), "record.file", offset_bucket
    )
    return map_batches(
        partitioned_ranges.sortWithinPartitions("record"),
        partial(_read_records, f"{archive_uri}/warc"),
        _PAGE_SCHEMA,
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, b"\r\n\r\n"])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or headers.get("Content-Length") != str(
        len(body) - 4
    ):
        raise CorruptRecordError("not a whole WARC record")
    return headers, body[:-4]


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _format_page_record(date: str, page: _Page) -> bytes:
    page_id, url, payload, digest, first_id, first_url = page
    headers = {
        "WARC-Type": "revisit" if page.is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not page.is_revisit:
        return format_record(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, first_id, first_url, digest),
        "WARC-Refers-To-Target-URI": percent_encode_url(first_url),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers, http_headers.encode())


def _format_warcinfo_record(date: str, name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: playtally\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Iterator[zip]:
    def write_pages() -> Iterator[tuple]:
        filesystem = get_filesystem(folder)
        pages = map(_Page._make, iter_rows(batches))
        for first_page in pages:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            filesystem.create_dir("/")
            with filesystem.open_output_stream(
                filename, compression=None, buffer_size=2**20
            ) as output:
                output.write(gzip.compress(_format_warcinfo_record(date, filename)))
                for page in chain([first_page], pages):
                    gzip_member = gzip.compress(
                        _format_page_record(date, page), compresslevel=3
                    )
                    offset, length = output.tell(), output.write(gzip_member)
                    yield url_key(
                        page.url
                    ), page.digest, page.is_revisit, page.is_revisited, filename, offset, length
                    if offset + length >= file_bytes:
                        break

    return (zip(*chunk) for chunk in chunked(write_pages(), 10_000))


def _read_records(folder: str, batches: Batches) -> Iterator[zip]:
    open_cached = lru_cache(16)(get_filesystem(folder).open_input_file)

    def read_record(
        file: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        try:
            return parse_record(
                zlib.decompress(open_cached(file).read_at(length, offset), wbits=31)
            )
        except (zlib.error, CorruptRecordError) as error:
            raise CorruptRecordError(f"{file} at {offset}: {error}") from error

    def get_page_id(headers: Mapping[str, str]) -> int | None:
        return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None

    def read_page(record_range: dict, response_range: dict | None) -> tuple:
        headers, block = read_record(**record_range)
        response_headers, block = (
            read_record(**response_range) if response_range else ({}, block)
        )
        payload = block.partition(b"\r\n\r\n")[2]
        digest = hashlib.sha256(payload).hexdigest()
        if headers["WARC-Payload-Digest"] != f"sha256:{digest}":
            raise CorruptRecordError(
                f"{record_range['file']} at {record_range['offset']}: the payload has another digest"
            )
        record_type = headers["WARC-Type"]
        url = headers["WARC-Target-URI"]
        return (
            get_page_id(headers),
            url,
            record_type,
            get_page_id(response_headers),
            len(payload),
            digest,
            payload,
        )

    return (
        zip(*chunk)
        for chunk in chunked(
            (read_page(*byte_ranges) for byte_ranges in iter_rows(batches)), 128
        )
    )
