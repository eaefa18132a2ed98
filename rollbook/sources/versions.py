"""Versioned directories. The latest committed version is current, so a failed rewrite is safe."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rollbook.sources.folders import make_folder, glob_paths

_VERSION_DIGITS = 6
_COMPLETE_MARKER = "_complete"


@dataclass(frozen=True)
class VersionedFolders:
    """Directories numbered from `<parent>/<prefix>-000001`. Old and failed ones are retained."""

    spark: SparkSession
    parent: str
    prefix: str

    def folder(self, version: int) -> str:
        return f"{self.parent}/{self.prefix}-{version:0{_VERSION_DIGITS}d}"

    def number_of(self, version_dir: str) -> int:
        return int(version_dir[-_VERSION_DIGITS:])

    def current(self) -> str | None:
        marker_paths = self._matching(f"/{_COMPLETE_MARKER}")
        return (
            marker_paths[-1].removesuffix(f"/{_COMPLETE_MARKER}")
            if marker_paths
            else None
        )

    def begin(self) -> str:
        """Create an empty, uncommitted directory for the next version."""
        latest_version = max(map(self.number_of, self._matching()), default=0)
        return make_folder(self.spark, self.folder(latest_version + 1))

    def complete(self, version_dir: str) -> None:
        """Commit a version atomically by creating its completion marker."""
        make_folder(self.spark, f"{version_dir}/{_COMPLETE_MARKER}")

    def _matching(self, suffix: str = "") -> list[str]:
        return glob_paths(
            self.spark,
            self.parent,
            f"{self.prefix}-{'[0-9]' * _VERSION_DIGITS}{suffix}",
        )
