"""Tests for writing, listing and auditing WARC files. All corruption here is synthetic."""

import gzip
import io
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shelfgrade.llm import fixity, jobs, warc
from tests.support.builders import write_files
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 5, 1, tzinfo=UTC)


def record(record_id: int, size: int = 3000) -> bytes:
    body = b"WARC/1.1\r\n\r\n" + random.Random(record_id).randbytes(size)
    header = f"WARC/1.0\r\nWARC-Target-URI: http://example.org/{record_id}\r\ncontent-length: {len(body)}"
    return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_warc_round_trip_preserves_all_pages(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", random.Random(n).randbytes(900).hex())
        for n in range(40)
    ]
    rows += [
        (None, None, None),
        (50, "http://example.org/é\r\nX: y", ""),
        rows[0],
        (51, "long", "é" * 2_000_000),
    ]
    summary = warc.write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
        archive_bytes=3000,
    )
    records = warc.list_records(spark, str(tmp_path))
    assert_same_rows(records.filter("readable").groupBy("archive").count(), summary)
    actual = []
    for row in records.collect():
        compressed = (tmp_path / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        actual.append(
            (
                row.target_uri,
                gzip.decompress(compressed).partition(b"\r\n\r\n")[2][:-4].decode(),
            )
        )
    sanitized_pages = [
        ("about:blank", ""),
        ("http://example.org/%C3%A9%0D%0AX:%20y", ""),
    ]
    assert_same_rows(
        actual, [row[1:] for row in rows[:40] + rows[42:]] + sanitized_pages
    )


@settings(max_examples=200, deadline=None)
@given(st.booleans(), st.integers(0, 700), st.integers(0, 200), st.binary(max_size=30))
def test_scan_covers_each_byte_of_corrupt_archive_exactly_once(
    gzipped, start, num_removed, inserted_bytes
):
    records = [
        gzip.compress(record(n, 60), mtime=0) if gzipped else record(n, 60)
        for n in range(9)
    ]
    original = b"".join(records)
    corrupted = original[:start] + inserted_bytes + original[start + num_removed :]
    rows = list(warc.scan_archive(io.BytesIO(corrupted), gzipped))
    assert [*(row[0] for row in rows), len(corrupted)] == [
        0,
        *accumulate(row[1] for row in rows),
    ]
    assert rows[-1][1:4] == (len(records[-1]), True, "http://example.org/8")


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_audit_locates_each_corruption_type(spark, tmp_path, suffix, request):
    if suffix == "warc":
        request.getfixturevalue("large_scale")
    records = [
        record(n) if suffix == "warc" else gzip.compress(record(n), mtime=0)
        for n in range(1500)
    ]
    offsets = [0, *accumulate(map(len, records))]
    bit_flipped = (
        records[1200][:900] + bytes([records[1200][900] ^ 1]) + records[1200][901:]
    )
    versions = {
        "sound": (records, records),
        "deep/flipped": (records, [*records[:1200], bit_flipped, *records[1201:]]),
        "cut": (records[:3], [records[0], records[1][:500]]),
        "gap": (records[:3], records[:3:2]),
        "longer": (records[:1], records[:2]),
        "emptied": (records[:1], []),
        "lost": (records[:1], None),
        "stray": (None, records[:1]),
    }
    for index, side in enumerate(["primary", "replica"]):
        archives = {
            name: pair[index]
            for name, pair in versions.items()
            if pair[index] is not None
        }
        write_files(
            tmp_path / side,
            {f"{name}.{suffix}": b"".join(parts) for name, parts in archives.items()},
        )
    discrepancies = [
        ("deep/flipped", 1200, "changed"),
        ("cut", 1, "changed"),
        ("cut", 2, "missing"),
        ("gap", 1, "missing"),
        ("gap", 2, "moved"),
        ("longer", 1, "unexpected"),
        ("emptied", 0, "changed"),
        ("lost", 0, "missing"),
        ("stray", 0, "unexpected"),
    ]
    expected = [
        (
            f"{name}.{suffix}",
            offsets[n],
            len(records[n]),
            f"http://example.org/{n}",
            problem,
        )
        for name, n, problem in discrepancies
    ]
    assert_same_rows(jobs.audit_replica(spark, str(tmp_path)), expected)


def test_merkle_diff_only_descends_into_differing_nodes(spark, tmp_path):
    def build_manifest(name: str, changed_index: int) -> fixity.Manifest:
        rows = [
            ("a", n << 22, 9, True, None, bytes([n == changed_index]))
            for n in range(100)
        ]
        fixity.write_manifest(
            spark.createDataFrame(rows, warc.RECORD_SCHEMA), str(tmp_path / name)
        )
        return fixity.read_manifest(spark, str(tmp_path / name))

    trusted = build_manifest("trusted", -1)
    replica = build_manifest("replica", 70)
    assert_same_rows(fixity.find_differing_leaves(trusted, replica), [("a", 70 << 6)])
    masked_nodes = trusted.nodes.filter("level > 1").union(
        replica.nodes.filter("level <= 1")
    )
    assert fixity.find_differing_leaves(
        trusted, fixity.Manifest(replica.records, masked_nodes)
    ).isEmpty()


def test_audit_of_empty_replicas_finds_no_differences(spark, tmp_path):
    for side in ("primary", "replica"):
        assert warc.write_warc(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / side), CAPTURED_AT
        ).isEmpty()
    assert jobs.audit_replica(spark, str(tmp_path)).isEmpty()


def test_existing_archives_and_manifests_are_not_overwritten(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    manifest_dir = str(tmp_path / "manifest")
    warc.write_warc(
        spark.createDataFrame([(1, "first", "")], PAGES_SCHEMA),
        archive_dir,
        CAPTURED_AT,
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(
            spark.createDataFrame([(2, "second", "")], PAGES_SCHEMA),
            archive_dir,
            CAPTURED_AT,
        )
    records = warc.list_records(spark, archive_dir)
    fixity.write_manifest(records, manifest_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fixity.write_manifest(records.limit(0), manifest_dir)
    assert_same_rows(
        fixity.read_manifest(spark, manifest_dir).records.select("target_uri"),
        [("first",)],
    )
