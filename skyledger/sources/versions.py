"""Tracking and retention of table version folders."""

import re
import threading
import time
from collections import defaultdict, deque
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skyledger.sources.folders import NewFolder, list_child_names

_VERSION_NAME_PATTERN = re.compile(r"version-\d{8}T\d{12}-[0-9a-f]{32}")


class VersionTracker:
    """Track the version folders written by this process and delete expired ones.

    A stream writes one version per micro-batch. Superseded data is retained for `retention_seconds` so
    that in-flight reads can finish, then deleted at the next table switch.
    """

    def __init__(self, spark: SparkSession, retention_seconds: float) -> None:
        self._spark = spark
        self._keep_seconds = retention_seconds
        self._folders: dict[str, NewFolder] = {}
        self._retired: deque[tuple[float, NewFolder, str]] = deque()
        self._lock = threading.Lock()

    def new_folder(self, table_folder: str) -> NewFolder:
        """Allocate a folder for the next version, named so that it sorts after earlier versions."""
        folder = NewFolder(
            self._spark, table_folder, f"version-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        self._folders[_split_version_path(folder.path)[0]] = folder
        return folder

    def switched(self, old_paths: Iterable[str], new_paths: Iterable[str]) -> None:
        """Record a table switch from `old_paths` to `new_paths` and delete expired folders.

        An unreferenced version is retired entirely. For a version still in use, only replaced partitions are retired.
        """
        in_use = defaultdict(set)
        for version, subfolder in map(_split_version_path, new_paths):
            in_use[version].add(subfolder)
        with self._lock:
            now = time.monotonic()
            for version, subfolder in map(_split_version_path, old_paths):
                if version not in self._folders or subfolder in in_use[version]:
                    continue
                if not in_use[version]:
                    self._retired.append((now, self._folders.pop(version), ""))
                elif not any(path.startswith(subfolder) for path in in_use[version]):
                    self._retired.append((now, self._folders[version], subfolder))
            while self._retired and now - self._retired[0][0] >= self._keep_seconds:
                _, folder, subfolder = self._retired.popleft()
                folder.discard(subfolder)


def list_superseded_versions(
    spark: SparkSession, table_folder: str, paths_in_use: Iterable[str]
) -> list[str]:
    """List the version folders in `table_folder` that contain none of `paths_in_use`, oldest first.

    Folders newer than every version in use are excluded because a job may still be writing to them.
    """
    in_use = {
        name for path in paths_in_use for name in _VERSION_NAME_PATTERN.findall(path)
    }
    latest_in_use = max(in_use, default="")
    versions = sorted(
        filter(_VERSION_NAME_PATTERN.fullmatch, list_child_names(spark, table_folder))
    )
    return [
        f"{table_folder}/{name}"
        for name in versions
        if name < latest_in_use and name not in in_use
    ]


def _split_version_path(location: str) -> tuple[str, str]:
    """Split `location` into its version folder name and relative path. Both are empty for attached data."""
    match = re.fullmatch(f"(?s).*/({_VERSION_NAME_PATTERN.pattern})/?(.*)", location)
    return (match[1], match[2]) if match else ("", "")
