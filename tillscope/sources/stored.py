"""Parquet tables with atomic commits.

Overwriting a plain Parquet folder deletes the old data before the new data is durable. Instead, each
write goes to its own folder, called a *layer*, and is then published by a small commit file that lists
the table's folders::

    <path>/data/table_layer=0000000002-5f3a9c1e/...parquet
    <path>/commits/0000000002.json

If a job fails mid-write, the previous commit remains readable. Concurrent writers are not supported.
Nothing is deleted automatically; expire the folders that :meth:`StoredTable.live_folders` no longer lists.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, when
from pyspark.sql.types import StructType

from tillscope.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillscope.operators.ranking import first_per_key
from tillscope.sources.files import Folder

_LAYER_COLUMN = "table_layer"
_COMPACTION_RATIO = 3

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. ``folders`` lists live folders under ``data``, oldest first, with row counts for keyed tables."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    folders: dict[str, int | None] = field(default_factory=dict)
    delivery: str | None = None


class StoredTable:
    """A versioned table at ``path``. Writers specify its ``key`` and partition column; readers need only the path.

    Writes accept an optional ``check`` callback, which validates the written rows and raises to abort the
    commit, and an optional ``delivery`` batch ID, which is committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.key = list(key)
        self._partition_by = [partition_by] if partition_by else []
        self._root = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._root.has(_commit_file(1))

    def has_applied(self, delivery: str) -> bool:
        """Return whether a write with the batch ID ``delivery`` has been committed."""
        versions = map(int, self._root.names(_delivery_folder(delivery)))
        return any(
            self._root.has(_commit_file(v)) and self._commit(v).delivery == delivery
            for v in versions
        )

    def live_folders(self) -> list[str]:
        """Return the data folders referenced by the latest commit."""
        return [f"{self.path}/data/{folder}" for folder in self._latest().folders]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._existing())

    def read_matching(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Read the current rows that match the materialized batch ``df`` on ``keys`` (default: the table's key).

        Layers are filtered during the scan, so a small batch does not shuffle the table.
        """
        commit = self._existing()
        matched = null_safe_semi_join(
            self._scan(commit, list(commit.folders)), df, keys or commit.key
        )
        needs_dedup = commit.key and len(commit.folders) > 1
        return (
            first_per_key(matched, commit.key, [desc(_LAYER_COLUMN)])
            if needs_dedup
            else matched
        ).drop(_LAYER_COLUMN)

    def replace(
        self, df: DataFrame, delivery: str | None = None, check: Check | None = None
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._add_layer(df, replace(self._latest(), folders={}), delivery, check)

    def replace_and_divert(
        self, df: DataFrame, column: str, other: "StoredTable"
    ) -> None:
        """Overwrite this table and ``other`` in a single pass over ``df``.

        Non-null structs in ``column`` are expanded into rows of ``other``. Rows where it is null go to this table.
        """
        previous = self._latest()
        layer = _new_layer_name(previous)
        destination = when(col(column).isNull(), layer).otherwise(f"{layer}-diverted")
        routed_df = self._balanced(df.withColumn(_LAYER_COLUMN, destination))
        routed_df.write.parquet(
            f"{self.path}/data", "append", [_LAYER_COLUMN, *self._partition_by]
        )

        main_folders, diverted_folders = (
            self._written(f"{_LAYER_COLUMN}={layer}{suffix}")
            for suffix in ("", "-diverted")
        )
        other.replace(
            self._scan(_Commit(schema=df.schema.jsonValue()), diverted_folders).select(
                f"{column}.*"
            )
        )
        self._save(
            _Commit(
                previous.version + 1,
                df.drop(column).schema.jsonValue(),
                [],
                dict.fromkeys(main_folders),
            )
        )

    def replace_partitions(self, df: DataFrame, delivery: str | None = None) -> None:
        """Overwrite only the partitions present in ``df``. Other partitions keep their folders, regardless of age."""
        previous = self._latest()
        if (
            self.key
            or not self._partition_by
            or any("/" not in folder for folder in previous.folders)
        ):
            raise ValueError(
                "Only a partitioned table without a key, always written this way, can swap partitions."
            )
        df = self._conformed(df, previous)
        layer = self._write(self._balanced(df), previous)
        partitions = {folder.partition("/")[2]: folder for folder in previous.folders}
        partitions |= {
            name: f"{layer}/{name}" for name in self._root.names(f"data/{layer}")
        }
        self._save(
            _Commit(
                previous.version + 1,
                df.schema.jsonValue(),
                [],
                dict.fromkeys(partitions.values()),
                delivery,
            )
        )

    def append(self, df: DataFrame, delivery: str | None = None) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        self._add_layer(df, self._latest(), delivery, None)

    def upsert(
        self, df: DataFrame, delivery: str | None = None, check: Check | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Key comparison is null-safe.

        Only the incoming rows are written; they are merged with older layers on read. A layer is compacted
        with all newer layers once their combined row count reaches three times its own. Small writes therefore
        do not rewrite a large layer, and the number of layers grows logarithmically with table size.
        """
        if not self.key:
            raise ValueError("An upsert needs a table with a key.")
        previous = self._latest()
        layers = list(previous.folders.items())
        sizes = list(previous.folders.values()) if previous.key else []
        compact_from = next(
            (
                i
                for i, size in enumerate(sizes[:-1])
                if _COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
            ),
            None,
        )
        if compact_from is not None:
            compacted_df = self._rows(
                replace(previous, folders=dict(layers[compact_from:]))
            )
            previous = self._add_layer(
                compacted_df,
                replace(previous, folders=dict(layers[:compact_from])),
                None,
                None,
            )
        self._add_layer(df, previous, delivery, check)

    def _latest(self) -> _Commit:
        """Find the latest commit. Versions are contiguous, so exponential search avoids listing the commit log."""
        upper_bound = 1
        while self._root.has(_commit_file(upper_bound)):
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda v: not self._root.has(_commit_file(v)),
        )
        return self._commit(next_version - 1) if next_version > 1 else _Commit()

    def _existing(self) -> _Commit:
        commit = self._latest()
        if not commit.version:
            raise FileNotFoundError(f"No table has been committed at {self.path}.")
        return commit

    def _commit(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._root.read_text(_commit_file(version))))

    def _save(self, commit: _Commit) -> _Commit:
        """Write the batch's version marker, if any, then the commit. A marker is valid only if the commit's batch ID matches."""
        if commit.delivery is not None:
            marker = f"{_delivery_folder(commit.delivery)}/{commit.version}"
            if not self._root.has(marker):
                self._root.create_text(marker, commit.delivery)
        self._root.create_text(_commit_file(commit.version), json.dumps(asdict(commit)))
        return commit

    def _add_layer(
        self,
        df: DataFrame,
        previous: _Commit,
        delivery: str | None,
        check: Check | None,
    ) -> _Commit:
        df = self._balanced(self._conformed(df, previous))
        observation = Observation()
        layer = self._write(
            df.observe(observation, count("*").alias("rows")) if self.key else df,
            previous,
        )
        row_count = observation.get["rows"] if self.key else None
        folders = (
            previous.folders
            if row_count == 0 and previous.folders
            else previous.folders | {layer: row_count}
        )
        commit = _Commit(
            previous.version + 1, df.schema.jsonValue(), self.key, folders, delivery
        )
        if check:
            check(self._scan(commit, [layer]).drop(_LAYER_COLUMN))
        return self._save(commit)

    def _conformed(self, df: DataFrame, previous: _Commit) -> DataFrame:
        if not previous.folders:
            return df
        if self.key != previous.key:
            raise ValueError(
                f"The table at {self.path} has the key {previous.key}, not {self.key}."
            )
        return conform_to_schema(df, StructType.fromJson(previous.schema))

    def _write(self, df: DataFrame, previous: _Commit) -> str:
        folder = f"{_LAYER_COLUMN}={_new_layer_name(previous)}"
        df.write.parquet(f"{self.path}/data/{folder}", partitionBy=self._partition_by)
        return folder

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files while splitting skewed partitions across tasks."""
        return df.hint("rebalance", *self._partition_by) if self._partition_by else df

    def _written(self, folder: str) -> list[str]:
        return [folder] if self._root.has(f"data/{folder}") else []

    def _rows(self, commit: _Commit) -> DataFrame:
        folders = list(commit.folders)
        if not commit.key or len(folders) == 1:
            return self._scan(commit, folders).drop(_LAYER_COLUMN)
        base = self._scan(commit, folders[:1])
        changes = self._scan(commit, folders[1:])
        latest_changes = (
            first_per_key(changes, commit.key, [desc(_LAYER_COLUMN)])
            if len(folders) > 2
            else changes
        )
        return (
            null_safe_anti_join(base, changes, commit.key)
            .unionByName(latest_changes)
            .drop(_LAYER_COLUMN)
        )

    def _scan(self, commit: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(_LAYER_COLUMN, "string")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        return df.select(*(f"`{name}`" for name in schema.names))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to a table's schema by column name, as a SQL ``INSERT`` does."""
    require_known_columns(df, schema)
    return df.to(schema.toNullable())


def require_known_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if ``df`` has columns that are not in ``schema``."""
    unknown_cols = {name.lower() for name in df.columns} - {
        name.lower() for name in schema.names
    }
    if unknown_cols:
        raise ValueError(
            f"The table has no columns {sorted(unknown_cols)}; its columns are {schema.names}."
        )


def _new_layer_name(previous: _Commit) -> str:
    return f"{previous.version + 1:010d}-{uuid.uuid4().hex[:8]}"


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _delivery_folder(delivery: str) -> str:
    return f"deliveries/{hashlib.sha256(delivery.encode()).hexdigest()}"
