"""Versioned outputs that are published atomically, without deleting earlier versions.

Each write goes to a new numbered subdirectory and is committed with a small marker file. Readers use the latest
subdirectory that has a marker, so a rerun replaces the output atomically and a failed run leaves the
previous output in place. Assumes a single writer per directory.

From version 100 on, directories are nested by their leading digits, e.g. ``from050000/from054300/v054321``.
Finding the latest version therefore lists only a few hundred entries, regardless of how many versions exist.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from dishlane.sources import storage

PUBLISH_MARKER_FILE = "_PUBLISHED.json"
_ENTRY_NAME = re.compile(r"(v|from)(\d+)")
_FANOUT = 100


@dataclass(frozen=True)
class Version:
    """A committed write: its version number, path and the metadata (``facts``) recorded by the writer."""

    number: int
    path: str
    facts: dict[str, Any]


@contextmanager
def publish(spark: SparkSession, folder: str, **facts: Any) -> Iterator[str]:
    """Yield a new version path under ``folder`` and commit it as the current version if the block succeeds."""
    path = version_path(folder, next(_iter_versions_descending(spark, folder), 0) + 1)
    yield path
    storage.write_json(spark, f"{path}/{PUBLISH_MARKER_FILE}", facts)


def publish_version(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], Any],
    source: Any,
    reuse: bool = False,
) -> str:
    """Call ``write`` with a new version path, publish it with ``source`` as metadata, and return the path.

    With ``reuse``, skip the write and return the current version's path if it has the same ``source``.
    """
    if (
        reuse
        and (current := get_current_version(spark, folder))
        and current.facts.get("source") == source
    ):
        return current.path
    with publish(spark, folder, source=source) as path:
        write(path)
    return path


def get_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    for number in _iter_versions_descending(spark, folder):
        path = version_path(folder, number)
        if storage.exists(spark, f"{path}/{PUBLISH_MARKER_FILE}"):
            return Version(
                number, path, storage.read_json(spark, f"{path}/{PUBLISH_MARKER_FILE}")
            )
    return None


def current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, or ``folder`` itself if it has no committed versions."""
    version = get_current_version(spark, folder)
    return version.path if version else folder


def version_path(folder: str, number: int) -> str:
    segments = [f"v{number:06d}"]
    bucket_size = _FANOUT
    while number >= bucket_size:
        if number // bucket_size % _FANOUT:
            segments.append(f"from{number // bucket_size * bucket_size:06d}")
        bucket_size *= _FANOUT
    return "/".join([folder.rstrip("/"), *reversed(segments)])


def _iter_versions_descending(spark: SparkSession, folder: str) -> Iterator[int]:
    """Yield all version numbers, committed or not, newest first. Nested directories are listed lazily."""
    entries = filter(
        None, map(_ENTRY_NAME.fullmatch, storage.child_names(spark, folder))
    )
    for entry in sorted(entries, key=lambda match: int(match[2]), reverse=True):
        if entry[1] == "v":
            yield int(entry[2])
        else:
            yield from _iter_versions_descending(spark, f"{folder}/{entry[0]}")
