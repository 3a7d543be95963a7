"""File access for stores, through ``pyarrow.fs`` so that local paths, HDFS and object
stores are handled alike on the driver and on executors."""

from __future__ import annotations

import json
import posixpath
import re
import uuid

from pyarrow import fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and normalised path for a local path or a URI."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), posixpath.abspath("/" + path.removeprefix("file:").lstrip("/"))
    if "://" in path:
        filesystem, inner = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
        return filesystem, inner.rstrip("/")
    return pafs.LocalFileSystem(), posixpath.abspath(path)


def join(*parts: str) -> str:
    return posixpath.join(*parts)


def exists(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def is_dir(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type == pafs.FileType.Directory


def read_bytes(filesystem: pafs.FileSystem, path: str) -> bytes | None:
    """Whole file, or None when it does not exist."""
    try:
        with filesystem.open_input_stream(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def write_bytes(filesystem: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write a file so that readers see either the old or the new content. Object stores do so
    by themselves; elsewhere the bytes go to a sibling temporary name first, and that file is
    then renamed."""
    if filesystem.type_name in ("s3", "gcs", "abfs"):
        with filesystem.open_output_stream(path) as out:
            out.write(data)
        return
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)


def read_json(filesystem: pafs.FileSystem, path: str) -> dict | None:
    raw = read_bytes(filesystem, path)
    return None if raw is None else json.loads(raw)


def write_json(filesystem: pafs.FileSystem, path: str, doc: dict) -> None:
    write_bytes(filesystem, path, json.dumps(doc, indent=2).encode())


def list_dirs(filesystem: pafs.FileSystem, path: str) -> list[str]:
    """Names of the immediate sub-directories of ``path``."""
    if not is_dir(filesystem, path):
        return []
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)


def snapshot(filesystem: pafs.FileSystem, path: str) -> dict[str, tuple[int, int]]:
    """Relative path -> (size, mtime in ns) of every file under ``path``."""
    if not is_dir(filesystem, path):
        return {}
    out = {}
    for info in filesystem.get_file_info(pafs.FileSelector(path, recursive=True)):
        if info.type == pafs.FileType.File:
            out[posixpath.relpath(info.path, path)] = (info.size, info.mtime_ns or 0)
    return out
