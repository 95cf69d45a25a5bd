"""Tables that grow by micro-batches and are read in whole versions.

A trigger writes the rows that it changes as one more part.  Parts of equal
rank are merged as they are joined by the next one, so a reader opens a number
of parts that grows with the logarithm of the triggers.  A version is one small
file that names its parts; it appears at once when all of them are written.
So readers find complete versions only, and parts never change under them.

Parts that later versions have merged stay, since readers may still use them;
the store's own retention can drop them by age.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import list_names, put_text


@dataclass(frozen=True)
class GrowingTable:
    """Rows by ``keys`` in the folder ``path``; ``merge`` names how each other column adds up: sum or max.

    One stream writes the table, always with the same checkpoint.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    merge: dict[str, str]

    def versions(self) -> list[int]:
        """Numbers of the published versions, from 1."""
        return sorted(int(name.removesuffix(".json")) for name in list_names(self.spark, f"{self.path}/versions")
                      if name.endswith(".json") and not name.startswith((".", "_")))

    def _parts(self, version: int) -> dict:
        return json.loads(self.spark.read.text(f"{self.path}/versions/{version:010}.json", wholetext=True).first()[0])

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(getattr(F, how)(name).alias(name) for name, how in self.merge.items()))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Publish the next version with the rows of a micro-batch; one without rows or seen before changes nothing."""
        number = max(self.versions(), default=0)
        last = self._parts(number) if number else {"batch_id": -1, "parts": []}
        if batch_id <= last["batch_id"]:
            return
        held = rows.select(*self.keys, *self.merge).persist()
        try:
            if held.isEmpty():
                return
            kept, joined, rank = list(last["parts"]), [], 0
            while kept and kept[-1]["rank"] == rank:
                joined.append(f"{self.path}/parts/{kept.pop()['name']}")
                rank += 1
            rows = self._merged(held.unionByName(self.spark.read.parquet(*joined))) if joined else held
            name = f"{batch_id:010}-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(f"{self.path}/parts/{name}")
        finally:
            held.unpersist()
        put_text(self.spark, f"{self.path}/versions/{number + 1:010}.json",
                 json.dumps({"batch_id": batch_id, "parts": [*kept, {"name": name, "rank": rank}]}))

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, the latest one by default."""
        version = version or max(self.versions(), default=0)
        if not version:
            raise FileNotFoundError(f"{self.path} has no version yet")
        names = [part["name"] for part in self._parts(version)["parts"]]
        return self._merged(self.spark.read.parquet(*(f"{self.path}/parts/{name}" for name in names)))
