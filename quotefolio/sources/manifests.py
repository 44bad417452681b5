"""Versioned JSON manifests that track which data folders are current."""

import json

from quotefolio.sources.files import FileSystemClient


class ConcurrentChangeError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class ManifestStore:
    """A folder of manifests, versioned from 1. The highest version is the current one."""

    def __init__(self, fs_client: FileSystemClient, folder: str):
        self._files = fs_client
        self.folder = folder

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        file_names = self._files.names(f"{self.folder}/*.json", last_only=True)
        return int(file_names[0].removesuffix(".json")) if file_names else 0

    def read(self, version: int) -> dict:
        """Read and parse the manifest for ``version``."""
        return json.loads(self._files.read(self._path(version)))

    def publish(self, version: int, manifest: dict) -> None:
        """Commit a manifest, raising ``ConcurrentChangeError`` if ``version`` already exists."""
        if not self._files.create(
            self._path(version), json.dumps(manifest, indent=1).encode()
        ):
            raise ConcurrentChangeError(
                f"{self._path(version)} was published by another writer"
            )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
