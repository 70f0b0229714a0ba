"""The warehouse: tables as partitioned Parquet folders under one root.

Every load writes its own partition, named for the load, and overwrites it
on replay; readers take the union of partitions. Bookmarks, audit rows and
step logs are append-only event tables whose current state is the latest
event. Together this makes each write replayable without transactions:
data is written first, the bookmark last, and a rerun after a crash rewrites
the same partitions with the same content.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ambulo.plans.files import child_folders, folder_exists, written_folders
from ambulo.plans.record_index import RecordIndex

# Tables whose rows belong to the load that landed them, and go when it is withdrawn.
ROWS_OF_RUNS = ("silver_clean", "silver_reject", "fact", "daily_summary")

LAYERS = {
    "silver_clean": "silver",
    "silver_reject": "silver",
    "fact": "gold",
    "date_dim": "gold",
    "daily_summary": "gold",
    "silver_ranges": "silver",
    "silver_loads": "silver",
    "silver_records": "silver",
    "attached_records": "silver",
    "gold_published": "gold",
    "fact_records": "gold",
    **{f"dim_{n}": "gold" for n in ("county", "complaint", "symptom", "provider", "disposition", "destination_type")},
}

# Tables whose partitions, named for a gold load, are read once that load is published.
PUBLISHED = tuple(name for name in LAYERS if name in ("fact", "date_dim") or name.startswith("dim_"))


@dataclass
class Warehouse:
    """Tables under ``root``; ``attached`` maps a table name to read-only
    external sources (for example an existing bronze table) unioned into it.

    Silver and gold tables live in generations: a full refresh writes a new
    generation and then appends a pointer event, so nothing is deleted and a
    refresh stopped half-way leaves the previous generation in place. Attached
    sources of a refreshed layer are no longer read.

    ``buckets`` is the number of buckets of new record indexes (see
    :class:`RecordIndex`); by default, the session's shuffle partitions.
    """

    spark: SparkSession
    root: str
    attached: dict[str, list[DataFrame]] = field(default_factory=dict)
    pending: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    buckets: int | None = None

    def generation(self, layer: str) -> str:
        if layer in self.pending:
            return self.pending[layer]
        events = [name.split(".") for name in written_folders(self.spark, f"{self.root.rstrip('/')}/generations")]
        return max(((int(moment), gen) for of, moment, gen in events if of == layer), default=(0, "0"))[1]

    def begin_generation(self, layer: str, gen: str) -> None:
        """Direct writes and reads of ``layer`` to a new generation until it is committed."""
        self.pending[layer] = gen

    def commit_generation(self, layer: str) -> None:
        gen = self.pending.pop(layer)
        event = self.spark.range(1).select(F.lit(layer).alias("layer"), F.lit(gen).alias("generation"))
        event.coalesce(1).write.mode("overwrite").parquet(f"{self.root.rstrip('/')}/generations/{layer}.{time.time_ns()}.{gen}")

    def path(self, name: str) -> str:
        layer = LAYERS.get(name)
        if layer is None:
            return f"{self.root.rstrip('/')}/{name}"
        return f"{self.root.rstrip('/')}/{layer}-{self.generation(layer)}/{name}"

    def without_withdrawn(self, rows: DataFrame) -> DataFrame:
        """Rows (with a ``run_id``) of all loads that have not been withdrawn."""
        withdrawn = self.own("withdrawals")
        return rows if withdrawn is None else rows.join(withdrawn.select("run_id"), "run_id", "left_anti")

    def own(self, name: str, exclude: dict[str, str] | None = None) -> DataFrame | None:
        """This warehouse's own rows of a table, optionally without one partition."""
        rows = self.stored(name, exclude)
        return self.without_withdrawn(rows) if rows is not None and name in ROWS_OF_RUNS else rows

    def stored(self, name: str, exclude: dict[str, str] | None = None) -> DataFrame | None:
        """The rows in a table's files, those of withdrawn loads included."""
        p = self.path(name)
        if not folder_exists(self.spark, p):
            return None
        left_out = {f"{col}={value}" for col, value in (exclude or {}).items()}
        parts = [c for c in child_folders(self.spark, p) if c not in left_out]
        if name in PUBLISHED:
            published = {c.split("=", 1)[1] for c in written_folders(self.spark, self.path("gold_published"))}
            parts = [c for c in parts if c.split("=", 1)[1] in published]
        if not parts:
            return None
        folders = [f"{p}/{c}" for c in parts]
        if name not in self.schemas:
            # read from one file's footer, once per table; silver numbers its loads, all other partitions are named by text
            schema = self.spark.read.option("basePath", p).parquet(folders[0]).schema
            kind = T.LongType() if LAYERS.get(name) == "silver" else T.StringType()
            partition = parts[0].split("=")[0]
            self.schemas[name] = T.StructType([T.StructField(f.name, kind if f.name == partition else f.dataType) for f in schema.fields])
        return self.spark.read.schema(self.schemas[name]).option("basePath", p).parquet(*folders)

    def read(self, name: str, exclude: dict[str, str] | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        refreshed = name in LAYERS and self.generation(LAYERS[name]) != "0"
        frames = [] if refreshed else list(self.attached.get(name, []))
        own = self.own(name, exclude)
        if own is not None:
            frames.append(own)
        if not frames:
            if schema is None:
                return None
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out

    def records(self, name: str) -> RecordIndex:
        """The index of the records that a table holds (``silver_records`` or ``fact_records``)."""
        return RecordIndex(self.spark, self.path(name), self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def write_partition(self, name: str, df: DataFrame, column: str, value: object, files: int | None = None) -> None:
        """Replace one partition ``column=value`` of a table (an empty ``df`` clears it)."""
        out = df.drop(column) if column in df.columns else df
        if files:
            out = out.repartition(files)
        out.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def append(self, name: str, df: DataFrame, column: str = "event", value: object | None = None) -> None:
        """Append event rows as a new partition of their own."""
        tag = value if value is not None else uuid.uuid4().hex
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={tag}")

    def partitions(self, name: str) -> list[str]:
        return child_folders(self.spark, self.path(name))


def events(spark: SparkSession, rows: Sequence[dict], schema: T.StructType) -> DataFrame:
    """A small DataFrame of event rows (a handful per load) built from literals,
    so no Python worker is involved."""
    frames = [
        spark.range(1).select(*[F.lit(r.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]) for r in rows
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
