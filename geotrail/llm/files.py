"""Files in a folder that all executors share, by any address Arrow can open."""

from __future__ import annotations

from pyarrow import fs


def opened(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def listed(address: str, suffix: str) -> list[tuple[str, int]]:
    """Paths and sizes of the files below a folder, in order of their names."""
    system, path = opened(address)
    found = system.get_file_info(fs.FileSelector(path, recursive=True))
    return sorted((f.path, f.size) for f in found if f.is_file and f.path.endswith(suffix))
