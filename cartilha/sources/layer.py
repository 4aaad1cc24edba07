"""Versioned tables that stay readable during rebuilds: new files are staged, then a pointer file is swapped.

Published data files are immutable. An interrupted write leaves only an unreferenced directory.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartilha.operators.joins import fits_broadcast, null_safe_join
from cartilha.operators.versions import latest_by
from cartilha.sources import storage
from cartilha.sources.table import Table

_MOST_PATCHES = 16
# Approximate ratio of a key's broadcast size to the compressed on-disk size of its entire row.
_BROADCAST_GROWTH = 4


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table version: the base files in ``folder`` and the row-level ``patches`` written since.

    For each ``key``, the row with the highest ``rank`` is current. Ties are broken by the latest patch.
    """

    folder: str
    schema: dict[str, Any]
    rows: int
    key: tuple[str, ...] = ()
    rank: tuple[str, ...] = ()
    patches: tuple[int, ...] = ()


@dataclass(frozen=True)
class Layer:
    """The tables under ``path``. Versions are resolved from the pointer file at read time unless ``pinned``."""

    spark: SparkSession
    path: str
    pinned: Mapping[str, TableVersion] | None = None

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> dict[str, TableVersion]:
        if self.pinned is not None:
            return dict(self.pinned)
        return {
            name: TableVersion(**entry)
            for name, entry in (
                storage.read_json(self.spark, self._pointer) or {}
            ).items()
        }

    def as_now(self) -> Layer:
        """Return the layer pinned to its current table versions, unaffected by later publishes."""
        return replace(self, pinned=self.versions())

    def publish(self, staged_versions: Mapping[str, TableVersion]) -> dict[str, int]:
        """Atomically publish the staged versions and return the base row count of each table."""
        manifest = {
            name: asdict(version)
            for name, version in (self.versions() | staged_versions).items()
        }
        storage.write_json(self.spark, self._pointer, manifest)
        return {name: version.rows for name, version in staged_versions.items()}

    def version(self, name: str) -> TableVersion:
        if name not in (versions := self.versions()):
            raise FileNotFoundError(
                f"{self.path} serves no table {name}: it has not been built, or not been released"
            )
        return versions[name]

    def read(self, name: str) -> DataFrame:
        version = self.version(name)
        base_df = self._scan(version.folder, StructType.fromJson(version.schema))
        if not version.patches:
            return base_df
        candidates_df = self.patch_rows(version)
        patch_keys_df = candidates_df.select(*version.key)
        if not fits_broadcast(
            self.spark, _BROADCAST_GROWTH * self.patch_bytes(version)
        ):
            # Force a sort-merge join: Spark would estimate the keys' size from their share of the files
            # and broadcast millions of them.
            patch_keys_df = patch_keys_df.hint("merge")
        if version.rank:
            matched_base_df = null_safe_join(
                base_df, patch_keys_df, version.key, "left_semi"
            )
            candidates_df = candidates_df.unionByName(
                matched_base_df, allowMissingColumns=True
            )
        latest_df = latest_by(
            candidates_df, version.key, (*version.rank, "_patch")
        ).filter("_retired IS NOT TRUE")
        return null_safe_join(
            base_df, patch_keys_df, version.key, "left_anti"
        ).unionByName(latest_df.select(*base_df.columns))

    def patch_rows(self, version: TableVersion) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_retired", "boolean")
            .add("_patch", "long")
        )
        return self._scan(
            f"{version.folder}-patches",
            schema,
            *(f"_patch={patch_id}" for patch_id in version.patches),
        )

    def patch_bytes(self, version: TableVersion) -> int:
        patch_dirs = (
            f"{self.path}/{version.folder}-patches/_patch={patch_id}"
            for patch_id in version.patches
        )
        return sum(
            storage.size_in_bytes(self.spark, patch_dir) for patch_dir in patch_dirs
        )

    def folders(self) -> list[str]:
        """List the base and patch directories of the published table versions."""
        prefixes = (
            f"{self.path}/{version.folder}" for version in self.versions().values()
        )
        return [
            path
            for prefix in prefixes
            for path in storage.glob_paths(self.spark, f"{prefix}*")
        ]

    def superseded_folders(self) -> list[str]:
        """List unreferenced version directories, including any that a running job has yet to publish."""
        return sorted(
            set(storage.glob_paths(self.spark, f"{self.path}/*/version-*"))
            - set(self.folders())
        )

    @property
    def _pointer(self) -> str:
        return f"{self.path}/_current.json"

    def _scan(
        self, relative_path: str, schema: StructType, *partitions: str
    ) -> DataFrame:
        base_path = f"{self.path}/{relative_path}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/{partition}" for partition in partitions] or [base_path]
        ).selectExpr(*schema.names)


@dataclass(frozen=True)
class ServedTable:
    """A table in a layer, stored as a ``Table``. Supports full replacement and, with a ``key``, row-level patches."""

    layer: Layer
    name: str
    split_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    rank: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The directory containing the base files of the published version."""
        return f"{self.layer.path}/{self.layer.version(self.name).folder}"

    def read(self) -> DataFrame:
        return self.layer.read(self.name)

    def stage(self, df: DataFrame) -> TableVersion:
        """Write ``df`` as a new version that is not visible to readers until the layer publishes it."""
        spark, schema = self.layer.spark, df.schema
        version_dir = storage.ManagedFolder(
            spark, f"{self.layer.path}/{self.name}", "version"
        ).path
        row_count = Table(
            spark, version_dir, schema, self.split_by, self.cluster_by
        ).append(df)
        return TableVersion(
            version_dir.removeprefix(f"{self.layer.path}/"),
            schema.jsonValue(),
            row_count,
            self.key,
            self.rank,
        )

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents with ``df`` and return the row count. ``df`` may read from this table."""
        return self.layer.publish({self.name: self.stage(df)})[self.name]

    def patch(self, df: DataFrame, retired: DataFrame | None = None) -> None:
        """Upsert ``df``, subject to ``rank``, and delete the keys in ``retired`` without reading or rewriting other rows.

        Patches are merged on read. Once there are more than ``_MOST_PATCHES``, they are compacted into a
        single patch, or into new base files if they have reached a quarter of the base size.
        """
        spark = self.layer.spark
        version = self.layer.version(self.name)
        changes_df = df.withColumn("_retired", lit(False))
        if retired is not None:
            changes_df = changes_df.unionByName(
                retired.withColumn("_retired", lit(True)), allowMissingColumns=True
            )
        version = replace(
            version, patches=(*version.patches, self._write_patch(version, changes_df))
        )
        if len(version.patches) > _MOST_PATCHES:
            if 4 * self.layer.patch_bytes(version) >= storage.size_in_bytes(
                spark, self.path
            ):
                version = self.stage(
                    replace(self.layer, pinned={self.name: version}).read(self.name)
                )
            else:
                compacted_df = latest_by(
                    self.layer.patch_rows(version),
                    version.key,
                    (*version.rank, "_patch"),
                )
                version = replace(
                    version, patches=(self._write_patch(version, compacted_df),)
                )
        self.layer.publish({self.name: version})

    def _write_patch(self, version: TableVersion, changes_df: DataFrame) -> int:
        patch_id = max(version.patches, default=0) + 1
        schema = StructType.fromJson(version.schema).add("_retired", "boolean")
        Table(
            self.layer.spark,
            f"{self.path}-patches/_patch={patch_id}",
            schema,
            self.split_by,
        ).replace(changes_df)
        return patch_id
