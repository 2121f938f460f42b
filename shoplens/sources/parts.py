"""Tables stored in parts, of which a commit replaces only some."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from shoplens.sources.sinks import CURRENT, path_exists, read_text, write_text


class PartedTable:
    """A table below ``root`` whose rows lie in named parts.

    One small file lists the folder of every current part, with a note of the caller's. A commit writes
    new folders first and then replaces that file, so a reader sees all of a commit or nothing of it, and
    a stopped commit changes nothing. Parts that a commit does not name keep their files. Old folders
    stay where they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _state(self) -> dict:
        text = read_text(self.spark, f"{self.root}/{CURRENT}")
        return json.loads(text) if text else {"parts": {}, "note": None}

    @property
    def note(self):
        """What the last commit noted; None before the first."""
        return self._state()["note"]

    @property
    def parts(self) -> dict[str, str]:
        """The folder of each part that has rows."""
        return self._state()["parts"]

    def read(self, names: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of the named parts, or of all; None if there are none."""
        parts = self.parts
        paths = [parts[name] for name in (parts if names is None else names) if name in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, rows: DataFrame, part: Column, replaced: Iterable[str], note) -> None:
        """Replace the parts ``replaced`` by ``rows``, whose parts ``part`` names. They must be among ``replaced``."""
        replaced = list(replaced)
        folder = f"{self.root}/v-{uuid.uuid4().hex}"
        rows.withColumn("part", part).repartition("part", *rows.columns[:1]).write.partitionBy("part").parquet(folder)
        kept = {name: path for name, path in self.parts.items() if name not in replaced}
        written = {name: f"{folder}/part={name}" for name in replaced if path_exists(self.spark, f"{folder}/part={name}")}
        write_text(self.spark, f"{self.root}/{CURRENT}", json.dumps({"parts": kept | written, "note": note}))
