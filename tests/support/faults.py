"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfgrade.sources import storage


@contextmanager
def stop_at_marker(part: str, written: bool = False) -> Iterator[None]:
    """Inject a failure at the first marker file whose path contains ``part``, and expect the block to raise.

    The failure occurs after the marker is written if ``written`` is true, and before it otherwise.
    """
    original_write_marker = storage.write_marker

    def write_marker_or_fail(spark, location: str, note: str = "") -> None:
        if written or part not in location:
            original_write_marker(spark, location, note)
        if part in location:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(storage, "write_marker", write_marker_or_fail)
        yield
