"""Fault injection helpers for simulating job crashes and corrupt files."""

from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq


class InjectedFailure(Exception):
    pass


def fail_at_call(target, name, number):
    """Return a patch that makes call ``number`` (1-based) raise instead of running."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == number:
            raise InjectedFailure
        return original(*args, **kwargs)

    return patch.object(target, name, wrapper)


def corrupt_files(folder, unless):
    """Zero out the data in Parquet files where no row satisfies ``unless``; return the file count."""
    files = [
        file
        for file in folder.rglob("*.parquet")
        if not any(map(unless, pq.ParquetFile(file).read().to_pylist()))
    ]
    for file in files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
        file.with_name(f".{file.name}.crc").unlink()
    return len(files)
