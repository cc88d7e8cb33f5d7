"""Fault injection helpers that crash a job just before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from ringup.storage.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(path: str) -> Iterator[None]:
    """Fail any write under ``path`` after its data files are written but before they are committed."""
    original_add_marker = Folder.add_marker

    def add_marker_or_crash(folder: Folder, name: str) -> None:
        if folder.path.startswith(path):
            raise SimulatedCrash(f"stopped before {name}")
        original_add_marker(folder, name)

    with patch.object(Folder, "add_marker", add_marker_or_crash):
        yield
