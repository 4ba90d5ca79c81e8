"""Fault injection helpers that make a job fail partway through, or when it reads a given file."""

import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest


@contextmanager
def stopping_at(store, table, keep=None):
    """Inject and expect a write failure on ``table``, after writing any rows matching ``keep``."""
    write_run = store.write_run

    def failing_write_run(table_name, df, *args):
        if table_name != table:
            return write_run(table_name, df, *args)
        if keep:
            write_run(table_name, df.where(keep), *args)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "write_run", failing_write_run)
        yield


def list_input_files(*tables):
    return [
        Path(unquote(urlparse(uri).path))
        for table in tables
        for uri in table.inputFiles()
    ]


@contextmanager
def unreadable(files):
    """Corrupt files by zero-filling them, preserving size and mtime, and restore them on exit."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def rewrite_files(transform):
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    rewrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        rewrite_files(bytes)
