"""Files that executors write to and read from a shared store.

A task writes under a name of its own and reports it in its result rows. Only rows of successful attempts reach the
manifest, so what a lost or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from cinder.session import job_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for one run's files, under the shared work folder."""
    return job_dir(spark, kind, uuid.uuid4().hex)


def create(folder: str, suffix: str):
    """(path, stream) of a new file in ``folder``."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)


def open_file(path: str):
    """A random-access stream of a file."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
