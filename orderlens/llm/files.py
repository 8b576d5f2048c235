"""Binary files in the shared work folder, written and read inside Spark tasks.

Tasks give every file a fresh name and report it in the rows they return, so a
retried task leaves an unlisted orphan instead of a torn or doubled file.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:/") and not location.startswith("file://"):
        location = "file://" + location[len("file:"):]
    return fs.FileSystem.from_uri(location)


def create(folder: str, suffix: str):
    """A new file in ``folder``: its location and a binary output stream."""
    system, path = _resolve(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_sequential(location: str):
    """A binary stream over a stored file, for reading front to back."""
    system, path = _resolve(location)
    return system.open_input_stream(path, compression=None)


def open_random(location: str):
    """A stored file that can be read at any position."""
    system, path = _resolve(location)
    return system.open_input_file(path)
