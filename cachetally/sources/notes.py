"""Table metadata persisted between job runs, such as the last id or a pending commit."""

import json
from typing import Any

from cachetally.files import SharedPath


class MetadataStore:
    """A small, versioned JSON object with atomic updates.

    Writes alternate between two files, so a crash mid-write leaves the previous version intact.
    """

    def __init__(self, folder: SharedPath):
        self._files = [folder / "even.json", folder / "odd.json"]

    def read(self) -> dict[str, Any]:
        """Return the latest metadata, which contains only `version` if nothing was written yet."""
        return max(
            map(_read_version, self._files), key=lambda metadata: metadata["version"]
        )

    def get(self, key: str, default: Any = None) -> Any:
        return self.read().get(key, default)

    def update(self, **values: Any) -> None:
        """Merge `values` into the existing metadata."""
        self._write_after({**self.read(), **values})

    def reset(self, **values: Any) -> None:
        """Replace the existing metadata with `values`."""
        self._write_after({**values, "version": self.get("version")})

    def _write_after(self, metadata: dict[str, Any]) -> None:
        version = metadata["version"] + 1
        self._files[version % 2].write_text(
            json.dumps({**metadata, "version": version})
        )


def _read_version(file: SharedPath) -> dict[str, Any]:
    try:
        return json.loads(file.read_text())
    except json.JSONDecodeError:
        return {"version": 0}
