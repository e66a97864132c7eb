"""A two-level index of archived captures by URL.

The lower level is CDXJ text, `key timestamp {details}`, sorted by key and stored as separately gzipped blocks.
The upper level is a sparse directory with the first and last key and the byte range of each block. A lookup
binary-searches the directory, reads only the blocks that may contain the key, and binary-searches their lines. Keys
start with the reversed host name, so the captures of a host and its subdomains sort together.

Tasks open files with `pyarrow.fs`, so the folder must be on a file system that it supports, such as HDFS, S3 or a
shared mount.
"""

from __future__ import annotations

import gzip
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh128_hexdigest

from playtally.llm.batches import Batches, chunked, map_batches, iter_rows

# These limits bound the size of the directory, which is broadcast for lookups. A larger index uses larger blocks.
MAX_BLOCKS = 200_000
MAX_KEY_LENGTH = 256

_URL_PATTERN = re.compile(
    r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^]]*]|[^/?#:]*)(?::\d+)?([^?#]*)\??([^#]*)"
)
_PRINTABLE_ASCII = "".join(map(chr, range(33, 127)))
_KEY_UPPER_BOUND = "\x7f"
_BLOCK_DIRECTORY_SCHEMA = (
    "first string, last string, shard string, offset long, length int"
)


def extract_host(url: str | None) -> str:
    """Return the lowercase host name without a leading `www.`, or an empty string if there is no host."""
    return _URL_PATTERN.match((url or "").strip().lower())[1].removeprefix("www.")


def percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters."""
    return quote(url, safe=_PRINTABLE_ASCII)


def url_key(url: str | None) -> str:
    """`http://www.Example.com/a?y=2&x=1#top` gives `com,example)/a?x=1&y=2`. A very long key ends in a hash."""
    _, path, query = _URL_PATTERN.match((url or "").strip().lower()).groups()
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    key = percent_encode_url(
        f"{','.join(reversed(extract_host(url).split('.')))}){path or '/'}{sorted_query}"
    ).lower()
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else key[: MAX_KEY_LENGTH - 32] + xxh128_hexdigest(key.encode())
    )


def get_filesystem(folder: str) -> FileSystem:
    fs, path = FileSystem.from_uri(folder)
    return SubTreeFileSystem(path, fs)


def write_index(
    entries: DataFrame, folder: str, estimated_rows: int, block_lines: int = 256
) -> None:
    """Write an index of `entries` under the URI `folder`. Reads `key` and `line`, which starts with the key and a space.

    Lines with the same key can span multiple blocks and tasks. Each task attempt writes its own shard, and the
    directory lists only the shards of attempts that Spark has committed.
    """
    sorted_df = (
        entries.repartitionByRange("key", F.xxhash64("line"))
        .sortWithinPartitions("line")
        .select("line")
    )
    write_shard = partial(
        _write_shard,
        f"{folder}/blocks",
        max(block_lines, ceil(estimated_rows / MAX_BLOCKS)),
    )
    map_batches(sorted_df, write_shard, _BLOCK_DIRECTORY_SCHEMA).write.parquet(
        f"{folder}/directory"
    )


def search_index(urls: DataFrame, folder: str, whole_domain: bool = False) -> DataFrame:
    """Return the `line` of each capture that matches the key of a `url`, once even if several URLs share that key.

    With `whole_domain`, return the lines of all captures from each URL's host and its subdomains.
    """
    spark = urls.sparkSession
    directory = (
        spark.read.schema(_BLOCK_DIRECTORY_SCHEMA)
        .parquet(f"{folder}/directory")
        .toArrow()
    )
    blocks = list(
        iter_rows(
            directory.sort_by(
                [("first", "ascending"), ("last", "ascending")]
            ).to_batches()
        )
    )
    select_blocks = partial(
        _select_blocks, spark.sparkContext.broadcast(blocks), whole_domain
    )
    requests = map_batches(
        urls.select("url"),
        select_blocks,
        "shard string, offset long, length int, prefix string",
    )
    by_block = (
        requests.distinct()
        .repartition("shard", "offset")
        .sortWithinPartitions("shard", "offset")
    )
    return map_batches(
        by_block, partial(_search_blocks, f"{folder}/blocks"), "line string"
    )


def _write_shard(folder: str, block_lines: int, batches: Batches) -> Iterator[zip]:
    blocks = chunked((line for (line,) in iter_rows(batches)), block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    fs = get_filesystem(folder)
    shard = f"{uuid.uuid4().hex}.cdxj.gz"
    directory = []
    fs.create_dir("/")
    with fs.open_output_stream(shard, compression=None) as output:
        for lines in chain([first_block], blocks):
            block = gzip.compress("\n".join([*lines, ""]).encode(), compresslevel=6)
            first_key, last_key = (
                line[: line.index(" ") + 1] for line in (lines[0], lines[-1])
            )
            directory.append(
                (first_key, last_key, shard, output.tell(), output.write(block))
            )
    yield zip(*directory)


def _select_blocks(
    directory: Broadcast, whole_domain: bool, batches: Batches
) -> Iterator[zip]:
    def iter_requests() -> Iterator[tuple]:
        for (url,) in iter_rows(batches):
            key = url_key(url)
            host = key.partition(")")[0]
            for prefix in (f"{host})", f"{host},") if whole_domain else (f"{key} ",):
                low = bisect_left(directory.value, prefix, key=itemgetter(1))
                high = bisect_left(
                    directory.value, prefix + _KEY_UPPER_BOUND, key=itemgetter(0)
                )
                yield from ((*block[2:], prefix) for block in directory.value[low:high])

    return (zip(*chunk) for chunk in chunked(iter_requests(), 10_000))


def _search_blocks(folder: str, batches: Batches) -> Iterator[list]:
    fs = get_filesystem(folder)
    for (shard, offset, length), requests in groupby(
        iter_rows(batches), itemgetter(0, 1, 2)
    ):
        with fs.open_input_file(shard) as shard_file:
            lines = (
                gzip.decompress(shard_file.read_at(length, offset))
                .decode()
                .split("\n")[:-1]
            )
        matched_indices = set()
        for *_, prefix in requests:
            matched_indices.update(
                range(
                    bisect_left(lines, prefix),
                    bisect_left(lines, prefix + _KEY_UPPER_BOUND),
                )
            )
        yield [[lines[i] for i in sorted(matched_indices)]]
