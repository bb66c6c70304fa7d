"""Versioned Parquet output tables that remain readable during writes.

Each write goes to a new directory and is then committed by publishing a small manifest listing the
table's directories. A failed write therefore leaves the previous version current, and data from
earlier runs is never overwritten. Concurrent writers are not supported.
"""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import zip_longest
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.files import HadoopPath
from shelfcast.operators.joins import join_lookup, sized_for_join, union_all
from shelfcast.runtime import checkpoint, run_concurrently

PERIODS = ("year", "quarter", "month", "week")
HASH_SECTIONS = 16
# A section is compacted once it has accumulated more than this many upsert layers.
MAX_LAYERS = 16


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    sections: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1
    section_rule: str | None = None
    key: list[str] = field(default_factory=list)
    made_from: str | None = None


def compute_fingerprint(*inputs: object) -> str:
    """Return a short hash of the inputs that a result depends on."""
    serialized = json.dumps(inputs, sort_keys=True, default=repr)
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]


def _quote_column_names(schema: StructType) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in schema.names]


class StoredTable:
    """A versioned table at ``path``, with partition pruning on its ``partition_by`` columns.

    ``made_from`` is the fingerprint of a job's inputs and config (see :func:`compute_fingerprint`).
    Data with a different fingerprint is ignored, so a resumed job cannot reuse stale results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        made_from: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._own_folders: set[str] = set()
        manifest_files = [
            n
            for n in HadoopPath(spark, f"{path}/_versions").names()
            if n.endswith(".json")
        ]
        self._manifest = _Manifest()
        if manifest_files:
            manifest_json = HadoopPath(
                spark, f"{path}/_versions/{manifest_files[-1]}"
            ).read_text()
            self._manifest = _Manifest(**json.loads(manifest_json))
        if made_from not in (None, self._manifest.made_from):
            self._manifest = _Manifest(self._manifest.version)
        self._manifest = replace(self._manifest, made_from=made_from)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._manifest.schema)

    def folders(self) -> list[str]:
        """Return the data directories referenced by the current manifest."""
        return self._folders(list(self._manifest.sections))

    def unused_folders(self) -> list[str]:
        """Return unreferenced data directories, which can be deleted while no job is writing."""
        referenced = {
            folder.removeprefix(f"{self.path}/").split("/")[0]
            for folder in self.folders()
        }
        names = HadoopPath(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name[0] == "v" and name not in referenced
        ]

    def schema(self) -> StructType:
        """Return the table schema."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return StructType.fromJson(self._manifest.schema)

    def read(self) -> DataFrame:
        """Read the snapshot loaded when this instance was created, or its own latest commit."""
        return self._read(list(self._manifest.sections))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the new snapshot."""
        self._commit(rows.schema, self._write(rows, self._new_folder()))
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` without rewriting existing data."""
        existing = self._manifest.sections
        written = self._write(rows, self._new_folder())
        updated = {
            name: existing.get(name, []) + folders for name, folders in written.items()
        }
        self._commit(rows.schema, existing | updated, batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, so that replays can be skipped."""
        return self.exists() and batch_id <= self._manifest.last_batch

    def _folders(self, sections: Sequence[str]) -> list[str]:
        existing = self._manifest.sections
        return [
            f"{self.path}/{folder}"
            for name in sections
            for folder in existing.get(name, [])
        ]

    def _read(
        self,
        sections: Sequence[str],
        filter_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read ``sections``. Keyed tables are merged on read, keeping each key's latest layer.

        ``filter_keys`` is applied before the merge to avoid shuffling unneeded rows.
        """
        schema, key = self.schema(), self._manifest.key
        layers = list(zip_longest(*(self._folders([name]) for name in sections)))
        if not key or len(layers) < 2:
            return filter_keys(self._scan(self._folders(sections), schema)).select(
                _quote_column_names(schema)
            )
        layer_dfs = [
            self._scan(list(filter(None, folders)), schema).withColumn(
                "_layer", F.lit(index)
            )
            for index, folders in enumerate(layers)
        ]
        latest_layers = (
            filter_keys(union_all(layer_dfs[1:]))
            .groupBy(*key)
            .agg(F.max("_layer").alias("_latest"))
        )
        rows = join_lookup(
            filter_keys(union_all(layer_dfs)), self._ready_to_join(latest_layers), key
        )
        return rows.where("_layer = coalesce(_latest, 0)").select(
            _quote_column_names(schema)
        )

    def _ready_to_join(self, latest_layers: DataFrame) -> DataFrame:
        return latest_layers

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .select(_quote_column_names(schema))
        )

    def _write(self, rows: DataFrame, folder: str) -> dict[str, list[str]]:
        rows.write.partitionBy(*self._partition_by).parquet(f"{self.path}/{folder}")
        return {"all": [folder]}

    def _new_folder(self) -> str:
        return f"v{self._manifest.version + 1}-{uuid4().hex[:12]}"

    def _commit(
        self,
        schema: StructType,
        sections: dict[str, list[str]],
        batch_id: int | None = None,
    ) -> None:
        last_batch = self._manifest.last_batch if batch_id is None else batch_id
        manifest = replace(
            self._manifest,
            version=self._manifest.version + 1,
            schema=schema.jsonValue(),
            sections=sections,
            last_batch=last_batch,
        )
        manifest_path = HadoopPath(
            self.spark, f"{self.path}/_versions/{manifest.version:010d}.json"
        )
        manifest_path.publish_text(json.dumps(asdict(manifest)))
        previous_folders = set(self.folders())
        self._manifest = manifest
        self._retire(previous_folders, set(self.folders()))

    def _retire(self, previous_folders: set[str], current_folders: set[str]) -> None:
        """Delete obsolete directories written by this instance to limit a stream's storage use.

        The previous version is retained because readers may still be using it.
        """
        self._own_folders |= current_folders - previous_folders
        for folder in self._own_folders - current_folders - previous_folders:
            HadoopPath(self.spark, folder).remove()
            self._own_folders.remove(folder)


class PartitionedTable(StoredTable):
    """A wide table partitioned by a low-cardinality ``column`` limited to the given ``values``.

    Each partition is written separately to avoid the full-row sort of a single partitioned write.
    """

    def __init__(
        self, spark: SparkSession, path: str, column: str, values: Sequence[str]
    ):
        super().__init__(spark, path, [column])
        self._values = values

    def _write(self, rows: DataFrame, folder: str) -> dict[str, list[str]]:
        [column] = self._partition_by
        for value in self._values:
            partition_df = rows.where(F.col(column) == value).drop(column)
            partition_df.write.parquet(
                f"{self.path}/{folder}/{column}={value}", compression="zstd"
            )
        return {"all": [folder]}


class SectionedTable(StoredTable):
    """A table partitioned into sections, so that an update rewrites only the affected sections.

    ``rule`` is the SQL partition expression and must depend only on a row's key. The manifest lists
    every section, so keep the count low, as :func:`section_by_period` and :func:`section_by_hash`
    do. ``key`` is required only for :meth:`upsert`; when it is set, files are sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: str,
        key: Sequence[str] = (),
        made_from: str | None = None,
    ):
        super().__init__(spark, path, ["section"], made_from)
        if self.exists() and self._manifest.section_rule != rule:
            raise ValueError(
                f"{path} is cut by {self._manifest.section_rule}, not by {rule}"
            )
        key = list(key) or self._manifest.key
        self._manifest = replace(self._manifest, section_rule=rule, key=key)
        self._section = F.expr(f"coalesce(string({rule}), 'none') AS section")

    def touched_by(self, changes: DataFrame) -> DataFrame:
        """Return all stored rows in the sections affected by ``changes``.

        Before the first write, return an empty DataFrame with the schema of ``changes``.
        """
        if not self.exists():
            return changes.limit(0)
        return self._read(self._sections_of(changes))

    def matching(self, changes: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match a row of ``changes`` on ``join_keys``.

        ``join_keys`` must cover the columns used by ``rule`` and be a subset of the table key, if
        any. Each join key's min/max range in ``changes`` is pushed down for Parquet page skipping.
        """
        if not self.exists():
            return changes.limit(0)
        keys_df = checkpoint(changes.select(*join_keys).distinct())
        if (lookup_df := sized_for_join(keys_df)) is None:
            return self._read([])
        range_exprs = (F.array(F.min(name), F.max(name)) for name in join_keys)
        keys_with_section = keys_df.select("*", self._section)
        sections, *ranges = keys_with_section.agg(
            F.collect_set("section"), *range_exprs
        ).first()

        def filter_keys(rows: DataFrame) -> DataFrame:
            for name, (min_value, max_value) in zip(join_keys, ranges, strict=True):
                rows = rows.where(F.col(name).between(min_value, max_value))
            return join_lookup(rows, lookup_df, join_keys, "left_semi")

        return self._read(sections, filter_keys)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` as a new layer that supersedes all stored rows with the same keys.

        Existing data is rewritten only when a section exceeds ``MAX_LAYERS`` and is compacted.
        """
        self.append(rows, batch_id)
        sections = self._manifest.sections
        if sections_to_compact := [
            name for name in sections if len(sections[name]) > MAX_LAYERS
        ]:
            self.replace_sections(self._read(sections_to_compact))

    def replace_sections(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the sections present in ``rows``, leaving the others unchanged."""
        written = self._write(rows, self._new_folder())
        self._commit(rows.schema, self._manifest.sections | written, batch_id)

    def _sections_of(self, rows: DataFrame) -> list[str]:
        return [row.section for row in rows.select(self._section).distinct().collect()]

    def _write(self, rows: DataFrame, folder: str) -> dict[str, list[str]]:
        # Rebalance to write one file per small section and split large sections across tasks.
        rebalanced = rows.select("*", self._section).hint("rebalance", "section")
        super()._write(
            rebalanced.sortWithinPartitions("section", *self._manifest.key), folder
        )
        return {
            name.removeprefix("section="): [f"{folder}/{name}"]
            for name in HadoopPath(self.spark, f"{self.path}/{folder}").names()
            if name.startswith("section=")
        }


def section_by_period(date_column: str, period: str = "month") -> str:
    """Return a SQL partition expression that truncates ``date_column`` to ``period``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return f"trunc({date_column}, '{period}')"


def section_by_hash(key: str, n_sections: int = HASH_SECTIONS) -> str:
    """Return a SQL partition expression that hashes ``key`` into ``n_sections`` buckets."""
    return f"pmod(xxhash64({key}), {n_sections})"


def write_tables(folder: str, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the results concurrently to ``<folder>/<name>`` and return the stored DataFrames."""
    spark = next(iter(results.values())).sparkSession
    write_tasks = [
        partial(StoredTable(spark, f"{folder}/{name}").replace, rows)
        for name, rows in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, write_tasks), strict=True))
