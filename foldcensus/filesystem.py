"""Read and write individual files on a shared mount or any Arrow-supported file system.

Spark's file source skips empty files and names that start with ``_`` or ``.``, and its writers
generate their own file names. Structure files, hit files and reports need unfiltered listings and
exact names, so tasks access them through these helpers.
"""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# A root path with one subfolder per organism, or a mapping from organism to folder.
OrganismFolders = str | Mapping[str, str]

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Characters that are illegal in file names are escaped as private-use code points.
_ESCAPE_TABLE = str.maketrans("/\0", "\uf02f\uf000")
_UNESCAPE_TABLE = str.maketrans("\uf02f\uf000", "/\0")
_RESERVED_NAMES = ("", ".", "..")
_RESERVED_MARK = "\uf02e"

# Maximum file name length in bytes on common file systems.
MAX_NAME_BYTES = 255

_SUPERSEDED_FOLDER = "_superseded"


def join(path: str, *parts: str) -> str:
    """Join ``parts`` to ``path``, ensuring a scheme so Spark and Arrow resolve it identically."""
    path = os.fspath(path)
    if not re.match(r"[a-z][a-z0-9+.-]*:/", path):
        path = "file:" + os.path.abspath(path)
    return "/".join([path.rstrip("/"), *parts])


def escape_name(name: str) -> str:
    """Escape ``name`` for use as a file name, preventing path traversal."""
    return (
        name + _RESERVED_MARK
        if name in _RESERVED_NAMES
        else name.translate(_ESCAPE_TABLE)
    )


def unescape_name(name: str) -> str:
    """Reverse :func:`escape_name`."""
    return name.removesuffix(_RESERVED_MARK).translate(_UNESCAPE_TABLE)


def get_organism_folder(folders: OrganismFolders, organism: str) -> str:
    """Return the folder path for ``organism``."""
    if isinstance(folders, Mapping):
        return join(folders[organism])
    return join(folders, escape_name(organism))


def list_locations(folders: OrganismFolders) -> list[str]:
    """Return the root path or the per-organism paths as a list."""
    return list(folders.values()) if isinstance(folders, Mapping) else [folders]


def to_absolute_paths(folders: OrganismFolders) -> OrganismFolders:
    """Convert ``folders`` to fully qualified paths that resolve identically in every process."""
    if isinstance(folders, Mapping):
        return {organism: join(folder) for organism, folder in folders.items()}
    return join(folders)


class Folder:
    """Non-recursive access to a single folder. A missing folder is treated as empty."""

    def __init__(self, location: str):
        scheme, _, path = join(location).partition(":")
        self.is_mounted = scheme == "file"
        if self.is_mounted:
            self._store = fs.LocalFileSystem()
            self.path = "/" + path.lstrip("/")
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
            self._store, self.path = fs.FileSystem.from_uri(uri)
        self._location, self._created = location, False

    def exists(self) -> bool:
        return self._store.get_file_info(self.path).type == fs.FileType.Directory

    def create(self) -> None:
        if not self._created:
            self._store.create_dir(self.path)
            self._created = True

    def files(self) -> Iterator[str]:
        return (name for name, is_folder in self._entries() if not is_folder)

    def subfolders(self) -> Iterator[str]:
        return (name for name, is_folder in self._entries() if is_folder)

    def modified_micros(self, name: str) -> int | None:
        """Return the modification time in microseconds, or None if the file is missing."""
        mtime_ns = self._store.get_file_info(self.path_of(name)).mtime_ns
        return None if mtime_ns is None else mtime_ns // 1000

    def stamp(self, name: str) -> str | None:
        """Return a size/mtime fingerprint for change detection, or None if the file is missing."""
        info = self._store.get_file_info(self.path_of(name))
        return f"{info.size} {info.mtime_ns}" if info.is_file else None

    def supersede(self, name: str) -> None:
        """Mark the file, if it exists, as stale until it is rewritten."""
        if fingerprint := self.stamp(name):
            self._notes.write(name, fingerprint.encode())

    def is_superseded(self, name: str) -> bool:
        stale_fingerprint = self._has_notes and self._notes.read_text(name)
        return bool(stale_fingerprint) and stale_fingerprint == self.stamp(name)

    @cached_property
    def _notes(self) -> "Folder":
        return Folder(join(self._location, _SUPERSEDED_FOLDER))

    @cached_property
    def _has_notes(self) -> bool:
        return self._notes.exists()

    def open(self, name: str) -> pa.NativeFile:
        return self._store.open_input_file(self.path_of(name))

    def read(self, name: str) -> bytes:
        with self.open(name) as stream:
            return stream.read()

    def read_if_possible(self, name: str) -> bytes | None:
        """Return the file's bytes, or None if missing or forbidden. Transient errors propagate."""
        try:
            return self.read(name)
        except (FileNotFoundError, PermissionError):
            return None

    def read_text(self, name: str) -> str | None:
        """Return the file's text, or None if it is unreadable or not valid UTF-8."""
        content = self.read_if_possible(name)
        try:
            return None if content is None else content.decode()
        except UnicodeDecodeError:
            return None

    @contextmanager
    def replacing(self, name: str) -> Iterator[BinaryIO | pa.NativeFile]:
        """Yield an output stream whose content atomically replaces ``name`` on success."""
        self.create()
        tmp_path = f"{self.path}/.{uuid.uuid4().hex}.tmp"
        # For small files on a mount, Arrow's overhead is almost as high as the cost of the write.
        if self.is_mounted:
            stream, move = open(tmp_path, "wb"), os.replace
        else:
            stream = self._store.open_output_stream(tmp_path, compression=None)
            move = self._store.move
        try:
            with stream:
                yield stream
            move(tmp_path, self.path_of(name))
        except Exception:
            self._store.delete_file(tmp_path)
            raise

    def write(self, name: str, content: bytes = b"") -> None:
        with self.replacing(name) as stream:
            stream.write(content)

    @contextmanager
    def marked(self) -> Iterator[str]:
        """Create an empty marker file, yield its name and delete it on exit."""
        name = f".{uuid.uuid4().hex}.mark"
        with self.replacing(name):
            pass
        try:
            yield name
        finally:
            self._store.delete_file(self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{escape_name(name)}"

    def _entries(self) -> Iterator[tuple[str, bool]]:
        if not self.exists():
            return
        if self.is_mounted:
            with os.scandir(self.path) as entries:
                yield from (
                    (unescape_name(entry.name), entry.is_dir()) for entry in entries
                )
        else:
            for info in self._store.get_file_info(fs.FileSelector(self.path)):
                yield unescape_name(info.base_name), not info.is_file
