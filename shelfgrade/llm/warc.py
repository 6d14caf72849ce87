"""Write WARC (ISO 28500) web archives and list their records, tolerating corrupt files.

Tasks stream the files through PyArrow, so neither a file nor a record has to fit in memory to be listed.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfgrade.llm.batches import MEGABYTE, split_batches
from shelfgrade.sources import crawl
from shelfgrade.workspace import materialize

_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r$")
_TARGET_URI = re.compile(rb"(?im)^WARC-Target-URI:[ \t]*([^\r]*)")
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 16 * 1024
_MAX_HEADER_BYTES = 64 * 1024
_RECORDS_PER_BATCH = 10_000

RECORD_SCHEMA = "archive string, offset long, length long, readable boolean, target_uri string, digest binary"
_RECORD = pa.struct(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "readable": pa.bool_(),
        "target_uri": pa.string(),
        "digest": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``(page_id, url, html)`` as gzipped resource records, and return ``(archive, records)``.

    Each task writes its partition to temporary files of about ``archive_bytes`` and renames them on completion.
    Null HTML produces an empty record, a null URL defaults to ``about:blank``, and rows are not deduplicated.
    ``output_dir`` must be new or empty, since file names would collide with those of an earlier run.
    """
    normalized = pages.select(
        col("page_id").cast("string"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("content"),
    )
    uri = crawl.to_arrow_uri(pages.sparkSession, output_dir)
    file_system, base_path = FileSystem.from_uri(uri)
    file_system.create_dir(base_path)
    if file_system.get_file_info(FileSelector(base_path, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    writer = partial(
        _write_archives,
        uri,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes,
    )
    return materialize(normalized.mapInArrow(writer, "archive string, records long"))


def list_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one `RECORD_SCHEMA` row per record in the ``.warc`` and ``.warc.gz`` files under ``input_dir``.

    ``digest`` is the SHA-256 of the stored bytes. A corrupt byte range (up to the next valid record) or an
    empty file produces a row with ``readable`` set to false, so every byte is covered by exactly one row.
    """
    files = crawl.walk_tree(spark, input_dir).filter(
        col("path").rlike(r"\.warc(\.gz)?\z")
    )
    reader = partial(_list_archives, crawl.to_arrow_uri(spark, input_dir))
    return crawl.repartition_files(files).mapInArrow(reader, RECORD_SCHEMA)


def scan_archive(
    file: BinaryIO, gzipped: bool
) -> Iterator[tuple[int, int, bool, str | None, bytes]]:
    """Yield ``(offset, length, readable, target_uri, digest)`` for each record or corrupt range in an archive."""
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while True:
        record = _read_record_at(file, offset, file_size, gzipped)
        end, header = record or (
            _find_next_record(file, offset + 1, file_size, gzipped),
            b"",
        )
        uri_match = _TARGET_URI.search(header)
        digest = hashlib.sha256()
        file.seek(offset)
        for position in range(offset, end, MEGABYTE):
            digest.update(file.read(min(MEGABYTE, end - position)))
        yield offset, end - offset, bool(header), uri_match and uri_match[1].decode(
            errors="replace"
        ), digest.digest()
        if (offset := end) >= file_size:
            return


def _format_record(date: str, page: dict) -> bytes:
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {date} {page['url']}"
    )
    header = (
        "WARC/1.1\r\nWARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: {quote(page['url'], _URI_CHARACTERS)}\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['content'])}"
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + page["content"] + _BLANK_LINE, 3, mtime=0
    )


def _write_archives(
    uri: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    pages = (
        page for batch in split_batches(batches, MEGABYTE) for page in batch.to_pylist()
    )
    for file_index, first_page in zip(count(), pages, strict=False):
        file_name = f"part-{task_context.partitionId():05}-{file_index:05}.warc.gz"
        temp_path = f"{base_path}/{file_name}.{task_context.taskAttemptId()}.open"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=MEGABYTE
        ) as file:
            for page in chain([first_page], pages):
                file.write(_format_record(date, page))
                record_count += 1
                if file.tell() >= archive_bytes:
                    break
        file_system.move(temp_path, f"{base_path}/{file_name}")
        yield pa.record_batch({"archive": [file_name], "records": [record_count]})


def _list_archives(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(uri)
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(
            file_system.open_input_file(f"{base_path}/{path}"), 8 * MEGABYTE
        ) as file:
            for records in batched(
                scan_archive(file, path.endswith(".gz")), _RECORDS_PER_BATCH
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array([(path, *record) for record in records], _RECORD)
                )


def _read_record_at(
    file: BinaryIO, offset: int, file_size: int, gzipped: bool
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``offset``, or None if no valid record starts there."""
    file.seek(offset)
    if gzipped:
        member = _inflate_member(file)
        return member if member and member[1].startswith(_VERSION) else None
    header = _extract_header(file.read(_MAX_HEADER_BYTES))
    length_match = _CONTENT_LENGTH.search(header)
    if not header.startswith(_VERSION) or not length_match:
        return None
    file.seek(min(offset + len(header) + int(length_match[1]), file_size))
    return (file.tell(), header) if file.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _inflate_member(file: BinaryIO) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at the current position, or None if corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    try:
        while not decompressor.eof and (block := file.read(_READ_BYTES)):
            prefix += decompressor.decompress(block)[: _MAX_HEADER_BYTES - len(prefix)]
    except zlib.error:
        return None
    return (
        (file.tell() - len(decompressor.unused_data), _extract_header(prefix))
        if decompressor.eof
        else None
    )


def _extract_header(data: bytes) -> bytes:
    end = data.find(_BLANK_LINE)
    return data[: end + len(_BLANK_LINE)] if end >= 0 else b""


def _find_next_record(file: BinaryIO, start: int, file_size: int, gzipped: bool) -> int:
    """Return the offset of the first valid record at or after ``start``, or ``file_size`` if there is none."""
    magic_pattern = re.escape(_GZIP_MAGIC if gzipped else _VERSION)
    for position in range(start, file_size, _READ_BYTES):
        file.seek(position)
        for match in re.finditer(magic_pattern, file.read(_READ_BYTES + len(_VERSION))):
            if _read_record_at(file, position + match.start(), file_size, gzipped):
                return position + match.start()
    return file_size
