"""Read metadata bundles (a tar inside a zip) in memory, without extracting them to disk."""

import io
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from shelfgrade.scaling.addresses import materialize_with_row_ids
from shelfgrade.scaling.joins import lookup_join

_BUNDLE_KEYS = ["archive_path", "fetched_at"]
_MEMBERS_SCHEMA = (
    "archive_path string, fetched_at timestamp, member_no bigint, path string, content binary, "
    "reason string"
)
_MEMBER_ARROW_TYPES = {
    "member_no": pa.int64(),
    "path": pa.string(),
    "content": pa.binary(),
    "reason": pa.string(),
}
_BYTES_PER_BATCH = 16 * 1024 * 1024
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnpackedBundles(NamedTuple):
    """Extracted files and read errors. Both DataFrames start with ``archive_path`` and ``fetched_at``."""

    # ``member_no``, ``path`` and ``content`` of each regular file in a valid bundle.
    files: DataFrame
    # The failure ``reason`` for each bundle that cannot be fully read. All of its files are excluded.
    unreadable: DataFrame


def expand_archives(archives_df: DataFrame) -> UnpackedBundles:
    """Unpack all bundles in parallel, reading each one once.

    A bundle is a non-splittable compressed stream, so its task only emits the files in small batches
    to be repartitioned across the cluster. Files from corrupt bundles are filtered out afterwards.
    """
    unpacked_df = archives_df.select(*_BUNDLE_KEYS, "content").mapInArrow(
        _unpack_batches, _MEMBERS_SCHEMA
    )
    members_df = materialize_with_row_ids(
        unpacked_df.repartition("archive_path", "member_no")
    )
    unreadable_df = members_df.filter(isnotnull("reason")).select(
        *_BUNDLE_KEYS, "reason"
    )
    files_df = lookup_join(
        members_df,
        unreadable_df,
        ["archive_path"],
        salt_by="member_no",
        how="left_anti",
    )
    return UnpackedBundles(files_df.drop("reason"), unreadable_df)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bundle_keys = batch.select(_BUNDLE_KEYS)
        rows, batch_bytes = [], 0
        for index, bundle in enumerate(batch.column("content")):
            for member_no, path, content, reason in _iter_bundle_rows(bundle.as_py()):
                rows.append((index, member_no, path, content, reason))
                batch_bytes += tarfile.BLOCKSIZE + len(content or b"")
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield _to_record_batch(bundle_keys, rows)
                    rows, batch_bytes = [], 0
        if rows:
            yield _to_record_batch(bundle_keys, rows)


def _to_record_batch(bundle_keys: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    indexes, *columns = zip(*rows, strict=True)
    batch = bundle_keys.take(pa.array(indexes))
    for (name, arrow_type), values in zip(
        _MEMBER_ARROW_TYPES.items(), columns, strict=True
    ):
        batch = batch.append_column(name, pa.array(values, arrow_type))
    return batch


def _iter_bundle_rows(bundle: bytes) -> Iterator[tuple]:
    try:
        for member_no, (path, content) in enumerate(_iter_regular_files(bundle), 1):
            yield member_no, path, content, None
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield None, None, None, f"{type(error).__name__}: {error}"


def _iter_regular_files(bundle: bytes) -> Iterator[tuple[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(bundle)) as zip_file, zip_file.open(
        _find_tar_entry(zip_file)
    ) as stream:
        tar = tarfile.TarFile(
            fileobj=stream, tarinfo=_StrictTarInfo, encoding="utf-8", errors="replace"
        )
        while (member := tar.next()) is not None:
            tar.members.clear()
            if member.isfile():
                yield member.name, tar.extractfile(member).read()
        # Read to EOF, since the zip checksum is only verified at the end of the entry.
        while stream.read(_BYTES_PER_BATCH):
            pass


def _find_tar_entry(zip_file: zipfile.ZipFile) -> zipfile.ZipInfo:
    files = [entry for entry in zip_file.infolist() if not entry.is_dir()]
    tar_entries = [entry for entry in files if entry.filename.endswith(".tar")] or files
    if len(tar_entries) != 1:
        raise zipfile.BadZipFile(f"expected one tar, found {len(tar_entries)}")
    return tar_entries[0]


class _StrictTarInfo(tarfile.TarInfo):
    """Treats a cut-off or garbled header as damage; ``tarfile`` would take it for the end."""

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(tar)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error
