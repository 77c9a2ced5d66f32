"""Fault injection for simulating job failures at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from wardline.sources import files


@contextmanager
def stopped_at_commit(after: bool = False) -> Iterator[None]:
    """Fail the enclosed job once all its files are written: just before its commit, or just after if ``after`` is set."""
    original_create_text = files.create_text

    def create_text_or_fail(spark, path: str, text: str) -> None:
        is_commit_marker = path.endswith(".committed")
        if after or not is_commit_marker:
            original_create_text(spark, path, text)
        if is_commit_marker:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "create_text", create_text_or_fail)
        yield
