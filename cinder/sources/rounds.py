"""Persisted state for iterative jobs: one atomically written folder per completed round.

An iterative job (graph search, component labelling) writes the tables of round r to ``round-<r>`` under its state
folder. Each round's folder appears only once complete, so after a stop the job resumes from the last complete round,
and reading a round back from storage also cuts the lineage that would otherwise grow with every iteration.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from cinder.session import job_dir
from cinder.sources import publish

DONE = "done"


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of the inputs' paths, sizes and modification times, to key state to the data it came from."""
    parts = []
    for path in paths:
        fs, jpath = publish._fs(spark, path)
        for status in fs.listStatus(jpath):
            parts.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(json.dumps(sorted(parts)).encode()).hexdigest()[:16]


class RoundStore:
    """Round folders of one job run, keyed by its inputs and parameters."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, fingerprint: str, params: dict) -> "RoundStore":
        key = hashlib.sha1(json.dumps(params, sort_keys=True).encode()).hexdigest()[:12]
        return cls(spark, job_dir(spark, "rounds", job, fingerprint, key))

    def path(self, r: int) -> str:
        return f"{self.folder}/round-{r:06d}"

    def completed(self) -> list[int]:
        names = publish.list_names(self.spark, self.folder)
        return sorted(int(n[6:]) for n in names if n.startswith("round-") and n[6:].isdigit())

    def last(self) -> int | None:
        done = self.completed()
        return done[-1] if done else None

    def write(self, r: int, frames: dict[str, DataFrame]) -> None:
        def write(staging: str) -> None:
            for name, df in frames.items():
                df.write.parquet(f"{staging}/{name}")
        publish.write_atomic(self.spark, self.path(r), write)

    def read(self, r: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(r)}/{name}")

    def read_rounds(self, name: str, rounds: list[int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(r)}/{name}" for r in rounds])

    def is_done(self) -> bool:
        return publish.exists(self.spark, f"{self.folder}/{DONE}")

    def mark_done(self) -> None:
        publish.write_atomic(self.spark, f"{self.folder}/{DONE}", lambda staging: publish.write_marker(
            self.spark, staging, "rounds", str(self.last())))
