"""Fault injection helpers that simulate a crash at a given commit or make given files unreadable."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from stallwise.sources.filesystem import FileSystem


@contextmanager
def stopped_at_commit(path_part: str, after: bool = False) -> Iterator[None]:
    """Inject a failure at a commit whose path contains ``path_part`` and expect the block to raise.

    The failure occurs just before the commit, or just after it if ``after`` is true.
    """
    original_publish = FileSystem.publish_text

    def publish_or_fail(filesystem: FileSystem, path: str, text: str) -> None:
        if after or path_part not in path:
            original_publish(filesystem, path, text)
        if path_part in path:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files owned by the test to verify that the block never reads them."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)
