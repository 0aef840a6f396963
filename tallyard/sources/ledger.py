"""Track which log files have been loaded, so that incremental loads are exactly-once.

Each run compares the source files with the ledger once and splits the new ones, in name order,
into batches called deliveries. A delivery's file count is capped because its paths are collected
to the driver. Its size is capped because it must fit in the scratch directory, and to limit the
work lost on failure.

This plan, the *manifest*, is persisted before any table changes. It is partitioned by delivery, so
the cost of a delivery is independent of ledger and backlog size. An interrupted run resumes from
its manifest: the same files get the same load ids, and idempotent writes make the retry safe.
"""

import json
import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from tallyard.operators.ranking import with_batch_number
from tallyard.sources import files
from tallyard.sources.lines import list_files, read_log_lines
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import Table, new_load_id
from tallyard.tables import LOADED_FILES

logger = logging.getLogger(__name__)

FILES_PER_DELIVERY = 2_000
BYTES_PER_DELIVERY = 256 * 2**30


@dataclass(frozen=True)
class Delivery:
    """A batch of log files that are loaded together."""

    load_id: str
    file_count: int
    lines: DataFrame


@dataclass(frozen=True)
class Manifest:
    """A run's plan for loading ``source``, valid for one ``generation`` of the ledger."""

    run_id: str
    source: str
    deliveries: int
    generation: str


class Ledger:
    """The ``loaded_files`` table under ``root``.

    Holds one row per claimed file, and one ``finished`` row per delivery of a completed run. Files
    are never reloaded. If a file's size has changed since :meth:`claim`, every run logs a warning.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._table = Table(spark, root, LOADED_FILES)
        self._folder = f"{root}/_manifest"

    def unfinished(self) -> Manifest | None:
        """Return the manifest of an incomplete run, if there is one."""
        payload = files.read_marker(self._spark, f"{self._folder}/_MANIFEST")
        manifest = Manifest(**json.loads(payload)) if payload else None
        is_current = (
            manifest and manifest.generation == self._table.history.latest().generation
        )
        return (
            manifest
            if is_current and not self._table.has_load(manifest.run_id)
            else None
        )

    def claim(
        self, log_path: str, max_files: int | None = None, max_bytes: int | None = None
    ) -> Iterator[Delivery]:
        """Yield pending deliveries from an earlier run, then deliveries of new files in name order.

        The caller must :meth:`finish` each delivery before requesting the next. The limits apply
        only to deliveries of new files, and the last file may push a delivery over ``max_bytes``.
        """
        self._table.settle()
        self._table.create()
        if manifest := self.unfinished():
            yield from self._deliveries(manifest)
        limits = (max_files or FILES_PER_DELIVERY, max_bytes or BYTES_PER_DELIVERY)
        if manifest := self._deal(log_path, *limits):
            yield from self._deliveries(manifest)

    def finish(self, delivery: Delivery) -> None:
        """Permanently mark a delivery as loaded."""
        self._table.history.record(delivery.load_id, delivery.file_count)

    def start_over(self, loaded_files: DataFrame, load_id: str, log_path: str) -> None:
        """Reset the ledger and record the given files as loaded."""
        cols = {
            "delivery_id": lit(load_id),
            "source": lit(log_path),
            "finished": lit(True),
        }
        self._table.replace(loaded_files.withColumns(cols))

    def _new_files(self, log_path: str, scratch: Scratch) -> DataFrame | None:
        """Return the files under a path that are not in the ledger, or None if there are none."""
        known_files = self._table.read().selectExpr(
            "file_name", "file_bytes AS claimed_bytes", "true AS is_known"
        )
        source_files = list_files(self._spark, log_path).join(
            known_files, "file_name", "left"
        )
        new_or_changed = source_files.where(
            "is_known IS NULL OR file_bytes != claimed_bytes"
        )
        observation = Observation()
        metrics = (
            "count_if(is_known IS NULL) AS new",
            "count(is_known) AS changed",
            "min(if(is_known, file_name, NULL)) AS example",
        )
        materialized = scratch.table(
            new_or_changed.observe(observation, *map(expr, metrics))
        )
        if observation.get["changed"]:
            warning = "%(changed)d loaded file(s) changed and are not read again: first %(example)s"
            logger.warning(warning, observation.get)
        if not observation.get["new"]:
            return None
        return materialized.where("is_known IS NULL").select("file_name", "file_bytes")

    def _deal(self, log_path: str, max_files: int, max_bytes: int) -> Manifest | None:
        """Batch the new files under a path, if any, into deliveries and write their manifest."""
        with Scratch(self._spark) as scratch:
            if (new_df := self._new_files(log_path, scratch)) is None:
                return None
            batched_df = with_batch_number(
                new_df,
                "file_name",
                size=col("file_bytes"),
                max_rows=max_files,
                max_size=max_bytes,
            ).withColumnRenamed("batch", "delivery")
            observation = Observation()
            writer = batched_df.observe(
                observation, F.max("delivery").alias("delivery")
            ).write
            writer.options(**files.STATIC_OVERWRITE_OPTIONS).parquet(
                self._folder, "overwrite", "delivery"
            )

        delivery_count = observation.get["delivery"] + 1
        generation = self._table.history.latest().generation
        manifest = Manifest(new_load_id(), log_path, delivery_count, generation)
        files.write_note(
            self._spark, f"{self._folder}/_MANIFEST", json.dumps(asdict(manifest))
        )
        return manifest

    def _deliveries(self, manifest: Manifest) -> Iterator[Delivery]:
        reader = self._spark.read.schema(
            "file_name string, file_bytes bigint, delivery bigint"
        )
        load_id = concat_ws("-", lit(manifest.run_id), col("delivery").cast("string"))
        metadata_cols = [
            load_id.alias("delivery_id"),
            lit(manifest.source).alias("source"),
        ]
        claims = reader.parquet(self._folder).select(
            "file_name", "file_bytes", *metadata_cols
        )
        self._table.append(
            claims.withColumn("finished", lit(False)), f"{manifest.run_id}-claims"
        )

        for number in range(manifest.deliveries):
            if self._table.has_load(delivery_id := f"{manifest.run_id}-{number}"):
                continue
            file_rows = reader.parquet(f"{self._folder}/delivery={number}").collect()
            file_names = sorted(row.file_name for row in file_rows)
            lines = read_log_lines(self._spark, manifest.source, file_names)
            yield Delivery(delivery_id, len(file_names), lines)
            if not self._table.has_load(delivery_id):
                raise RuntimeError(
                    f"{delivery_id} was not finished before the next was asked for"
                )

        completed = (
            self._spark.range(manifest.deliveries)
            .toDF("delivery")
            .select(*metadata_cols)
        )
        self._table.append(completed.withColumn("finished", lit(True)), manifest.run_id)
