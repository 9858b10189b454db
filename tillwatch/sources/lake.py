"""Read and write the data lake tables under a root folder.

Every table is a plain Spark table partitioned by `load_id`, which identifies the write that
produced the rows. Rewriting a load overwrites only that partition, so retries are idempotent.
Spark commits new files only after all are written, so a failed job leaves the table unchanged.
Obsolete loads are truncated only after that commit.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_lookup
from tillwatch.schemas import STRING, make_schema
from tillwatch.session import (
    cached,
    create_literal_df,
    create_scratch_folder,
    unique_name,
)
from tillwatch.sizing import SMALL_LOAD_BYTES, broadcast_if_small, measured_in_cache
from tillwatch.sources.folders import Folder, NewFolder
from tillwatch.sources.stream_loads import (
    COMPACTED_LOAD_GLOB,
    STREAM_LOAD_PREFIX,
    get_compacted_load_name,
    find_superseded_loads,
)
from tillwatch.sources.tables import INGEST_TABLES, LAYERS, Table
from tillwatch.sources.topics import FolderTopic

LOAD_ID_COLUMN = "load_id"
COMPACT_LAYERS_SETTING = "spark.tillwatch.compactLayers"

_FULL_LOAD_ID = "full"

# Spark writes this marker to a completed output folder: either a staging folder whose loads are
# ready to be swapped in, or a load's partition folder, which is written directly only to truncate it.
_SUCCESS_MARKER = "_SUCCESS"
_STAGING_PREFIX = ".spark-staging"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Above this many loads, shuffle by load ID first so that each task does not write a file per load.
_MAX_LOADS_WITHOUT_SHUFFLE = 8


class Lake:
    """The layers, topics and stream checkpoints under `root`. Assumes one writer per table at a time.

    If `root` is omitted, the lake uses shared scratch space until the application exits. SQL schema
    names are prefixed with the root folder's name, e.g. `risk_silver` for `/data/risk`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = Folder(
            spark, root or create_scratch_folder(spark, "lake").path
        ).absolute_path()
        self.file_format = file_format
        self._opened: set[str] = set()
        self._own_loads: dict[str, NewFolder] = {}

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def topic(self, name: str) -> FolderTopic:
        """Return the named folder topic in this lake, creating it if needed."""
        return FolderTopic(self.spark, self.path("topics", name)).create()

    def sql_name(self, layer: str, *names: str) -> str:
        """Return the catalog name of a layer, or of a table or view in it."""
        prefix = re.sub(r"\W", "_", self.root.rsplit("/", 1)[-1], flags=re.ASCII)
        return ".".join((f"{prefix}_{layer}", *names))

    def create_layers(self) -> None:
        """Create the three layer schemas and the Bronze and Silver tables, preserving existing data."""
        for layer in LAYERS:
            name = self.sql_name(layer)
            location = self.path(layer)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
            )
            actual_location = self.spark.catalog.getDatabase(name).locationUri
            if location not in (actual_location, unquote(actual_location)):
                raise ValueError(
                    f"The schema {name} belongs to another lake, at {actual_location}"
                )
        for table in INGEST_TABLES:
            self.register(table)

    def register(self, table: Table) -> None:
        """Register a table and its existing partitions in the catalog. Its layer must already exist."""
        self._folder(table).create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table.layer, table.name)} "
            f"({table.stored_schema.toDDL()}) USING {self.file_format} "
            f"PARTITIONED BY ({LOAD_ID_COLUMN} STRING) LOCATION {_sql_string_literal(self._folder(table).path)}"
        )
        if self.loads(table):
            self._sync_catalog(table)

    def loads(self, table: Table) -> list[str]:
        """Return the table's sorted load IDs, excluding truncated and superseded loads."""
        folder = self._folder(table)
        all_loads = _parse_load_ids(folder.names())
        truncated_loads = _parse_load_ids(
            name for name, _ in folder.find(_SUCCESS_MARKER)
        )
        return sorted(all_loads - truncated_loads - find_superseded_loads(all_loads))

    def sizes(self, table: Table, loads: Sequence[str]) -> dict[str, int]:
        """Return the stored size in bytes of each of `loads`."""
        return {load: self._folder(table, load).size() for load in loads}

    def versions(
        self, table: Table, loads: Sequence[str] | None = None
    ) -> dict[str, str]:
        """Map each of `loads` (default: all) to a version token that changes on every rewrite."""
        loads = self.loads(table) if loads is None else loads
        files = {load: self._folder(table, load).any_entry() for load in loads}
        return {
            load: file.path.rpartition("/")[2] for load, file in files.items() if file
        }

    def read(self, table: Table, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only `loads`. The result is empty if the table was never written."""
        return self.read_stored(table, loads).drop(
            LOAD_ID_COLUMN, *table.bookkeeping.names
        )

    def read_stored(
        self, table: Table, loads: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include the metadata columns (`table.bookkeeping`) and `load_id`."""
        folder = self._folder(table)
        if loads is None and folder.holds(f"{LOAD_ID_COLUMN}={COMPACTED_LOAD_GLOB}"):
            loads = self.loads(table)
        input_dirs = (
            [folder] if loads is None else [self._folder(table, load) for load in loads]
        )
        paths = [input_dir.path for input_dir in input_dirs if input_dir.exists()]
        schema = make_schema(table.stored_schema, **{LOAD_ID_COLUMN: STRING})
        if not paths:
            return create_literal_df(self.spark, schema, [])
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=folder.path
        )

    def append(self, table: Table, df: DataFrame, load: str) -> None:
        """Append `df` as `load`, matching columns by name and overwriting any load with the same ID.

        No files are written for a new load with no rows.
        """
        folder = self._folder(table, load)
        is_removable = self.compacts(table) and not folder.exists()
        owned_folder = NewFolder(self.spark, folder.path) if is_removable else None
        self._swap_in(table, df.withColumn(LOAD_ID_COLUMN, F.lit(load)), [load])
        if folder.exists():
            self._sync_catalog(table, load)
            if owned_folder:
                self._own_loads[owned_folder.path] = owned_folder

    def compacts(self, table: Table) -> bool:
        """Return whether compaction is enabled for the table.

        It is opt-in for Bronze, Silver and Gold tables. External tools may read their folders
        directly and would double-count rows in a superseded load and its replacement.
        """
        is_enabled = (
            self.spark.conf.get(COMPACT_LAYERS_SETTING, "false").lower() == "true"
        )
        return is_enabled or table.layer not in LAYERS

    def compact(self, table: Table, loads: Sequence[str]) -> None:
        """Compact consecutive stream `loads` into a single load that supersedes them.

        Superseded folders are retained for in-flight readers. The next compaction deletes those
        created by this instance; those from earlier runs remain but are never read again.
        """
        if not self.compacts(table):
            raise ValueError(
                f"The loads of {table.layer}.{table.name} must keep their names."
            )
        for load in find_superseded_loads(_parse_load_ids(self._folder(table).names())):
            if owned_folder := self._own_loads.pop(
                self._folder(table, load).path, None
            ):
                owned_folder.remove()
        range_partitioned_df = self.read_stored(table, loads).repartitionByRange(
            LOAD_ID_COLUMN
        )
        self.append(table, range_partitioned_df, get_compacted_load_name(loads))

    def rewrite(self, table: Table, df: DataFrame, loads: Sequence[str]) -> None:
        """Replace all of `loads` with `df`, writing each row to its `load_id` partition."""
        needs_rebalance = len(loads) > _MAX_LOADS_WITHOUT_SHUFFLE
        self._swap_in(
            table,
            df.hint("rebalance", LOAD_ID_COLUMN) if needs_rebalance else df,
            loads,
        )
        self._sync_catalog(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`.

        A `load_id` column is honored if present. Existing data is untouched until all rows are written.
        """
        if LOAD_ID_COLUMN not in df.columns:
            df = df.withColumn(LOAD_ID_COLUMN, F.lit(_FULL_LOAD_ID))
        self._swap_in(table, df, self.loads(table))
        self._sync_catalog(table)

    def save(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an ad hoc table using the schema of `df`, then read it back from storage."""
        table = Table(layer, name, df.schema.toNullable())
        self.replace(table, df)
        return self.read(table)

    def merge(
        self,
        table: Table,
        updates: DataFrame,
        key_columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        group: Column | None = None,
        keys_from: DataFrame | None = None,
        top_up: bool = False,
    ) -> None:
        """Upsert `updates` on the non-null `key_columns`. Stream loads are not modified.

        `combine` reduces the existing and incoming rows for those keys to the rows to keep; by
        default, updates replace existing rows. Existing keys stay in their load, and only affected
        loads are rewritten. New keys go to a new load, or to one per value of `group`. `updates` is
        cached during key lookup, unless `keys_from` provides a cheaper source of the same keys.

        With `top_up`, new keys are added to an existing small load, if any. The number of loads
        then scales with table size rather than with the number of merges.
        """
        loads = [
            load
            for load in self.loads(table)
            if not load.startswith(STREAM_LOAD_PREFIX)
        ]
        new_load = F.concat_ws("_", F.lit(unique_name("merge")), F.lit(group))
        with ExitStack() as stack:
            df = updates.withColumn(LOAD_ID_COLUMN, F.lit(None))
            if loads:
                key_source = (
                    stack.enter_context(cached(updates))
                    if keys_from is None
                    else keys_from
                )
                distinct_keys = stack.enter_context(
                    cached(key_source.select(*key_columns).distinct())
                )
                keys = broadcast_if_small(distinct_keys)
                candidates = _filter_by_key_range(
                    self.read_stored(table, loads), distinct_keys
                )
                small_loads = self._small_loads(table, loads) if top_up else []
                loads = collect_load_ids(
                    join_lookup(candidates, keys, key_columns, "left_semi")
                )
                if small_loads and (loads or not distinct_keys.isEmpty()):
                    target_load = next(
                        (load for load in small_loads if load in loads), small_loads[0]
                    )
                    loads, new_load = sorted({target_load, *loads}), F.lit(target_load)
                df = _apply_upsert(
                    self.read_stored(table, loads), updates, keys, combine
                )
            df = df.withColumn(LOAD_ID_COLUMN, F.coalesce(LOAD_ID_COLUMN, new_load))
            self.rewrite(
                table,
                df if group is None else df.hint("rebalance", LOAD_ID_COLUMN),
                loads,
            )

    def delete(
        self, table: Table, delete_keys: DataFrame, loads: Sequence[str] | None = None
    ) -> None:
        """Delete rows matching `delete_keys` from `loads` (default: all), using null-safe equality.

        Only loads containing a matching row are rewritten.
        """
        join_key = F.struct(*delete_keys.columns).alias("unwanted")

        def read_and_join(
            load_ids: Sequence[str] | None, keys: DataFrame, how: str
        ) -> DataFrame:
            return join_lookup(
                self.read_stored(table, load_ids).select("*", join_key),
                keys,
                ["unwanted"],
                how,
            )

        with measured_in_cache(delete_keys.select(join_key).distinct()) as keys:
            if not keys.isEmpty() and (
                affected_loads := collect_load_ids(
                    read_and_join(loads, keys, "left_semi")
                )
            ):
                self.rewrite(
                    table,
                    read_and_join(affected_loads, keys, "left_anti"),
                    affected_loads,
                )

    def _small_loads(self, table: Table, loads: Sequence[str]) -> list[str]:
        threshold_bytes = SMALL_LOAD_BYTES.in_session(self.spark)
        return [
            load
            for load, size in self.sizes(table, loads).items()
            if size < threshold_bytes
        ]

    def _swap_in(self, table: Table, df: DataFrame, loads: Sequence[str]) -> None:
        """Write `df`, then truncate any of `loads` that got no rows, as dynamic overwrite skips them."""
        old_files = {load: self._folder(table, load).any_entry() for load in loads}
        self._write(table, df)
        for load, old_file in old_files.items():
            if old_file and old_file.exists():
                empty_df = create_literal_df(self.spark, table.stored_schema, [])
                path = self._folder(table, load).path
                empty_df.write.save(
                    path, self.file_format, "overwrite", **_SUCCESS_MARKER_OPTIONS
                )

    def _write(self, table: Table, df: DataFrame) -> None:
        missing_columns = set(table.columns) - set(df.columns)
        if missing_columns:
            raise ValueError(
                f"Rows for {table.layer}.{table.name} lack {sorted(missing_columns)}"
            )
        output_df = df.to(make_schema(table.stored_schema, **{LOAD_ID_COLUMN: STRING}))
        writer = output_df.write.partitionBy(LOAD_ID_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(
            self._folder(table).path,
            self.file_format,
            "overwrite",
            **_SUCCESS_MARKER_OPTIONS,
        )

    def _sync_catalog(self, table: Table, load: str | None = None) -> None:
        """Sync partition metadata for `load` (default: all) if the table is in the catalog."""
        name = self.sql_name(table.layer, table.name)
        if table.layer not in LAYERS or not self.spark.catalog.tableExists(name):
            return
        if load is None:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {_sql_partition_specs([load])}"
            )
        may_supersede = load is None or fnmatchcase(load, COMPACTED_LOAD_GLOB)
        if may_supersede and (
            superseded := find_superseded_loads(
                _parse_load_ids(self._folder(table).names())
            )
        ):
            # The table is external, so dropping partitions does not delete their files.
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {_sql_partition_specs(superseded)}"
            )

    def _folder(self, table: Table, load: str | None = None) -> Folder:
        path = self.path(table.layer, table.name)
        if path not in self._opened:
            self._opened.add(path)
            _recover_interrupted_swaps(Folder(self.spark, path))
        return Folder(
            self.spark, path if load is None else f"{path}/{LOAD_ID_COLUMN}={load}"
        )


def collect_load_ids(df: DataFrame, column: str = LOAD_ID_COLUMN) -> list[str]:
    """Collect the distinct load IDs in `df` into a sorted list."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def _parse_load_ids(entries: Iterable[str]) -> set[str]:
    prefix = f"{LOAD_ID_COLUMN}="
    return {name.removeprefix(prefix) for name in entries if name.startswith(prefix)}


def _recover_interrupted_swaps(table_dir: Folder) -> None:
    """Commit staged partitions whose writer failed between deleting the old one and the rename."""
    for staging_dir in (
        table_dir / name
        for name in table_dir.names()
        if name.startswith(_STAGING_PREFIX)
    ):
        is_ready = (staging_dir / _SUCCESS_MARKER).exists()
        for entry in staging_dir.names() if is_ready else []:
            if entry.startswith(LOAD_ID_COLUMN) and not (table_dir / entry).exists():
                (staging_dir / entry).rename_to(table_dir / entry)


def _filter_by_key_range(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to the min/max range of each non-string column in `keys` to enable data skipping."""
    for field in keys.schema:
        if field.dataType != STRING:
            min_value, max_value = (
                keys.agg(agg_fn(field.name)).scalar() for agg_fn in (F.min, F.max)
            )
            df = df.filter(F.col(field.name).between(min_value, max_value))
    return df


def _apply_upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: DataFrame,
    combine: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Return `target` with `updates` upserted. Rows with new keys have a null `load_id`."""
    key_columns = keys.columns
    matched = join_lookup(target, keys, key_columns, "left_semi")
    upserted = (
        combine(matched.drop(LOAD_ID_COLUMN).unionByName(updates))
        if combine
        else updates
    )
    load_by_key = broadcast_if_small(
        matched.groupBy(*key_columns).agg(F.min(LOAD_ID_COLUMN).alias(LOAD_ID_COLUMN))
    )
    unchanged = join_lookup(target, keys, key_columns, "left_anti")
    return unchanged.unionByName(
        join_lookup(upserted, load_by_key, key_columns), allowMissingColumns=True
    )


def _sql_partition_specs(loads: Iterable[str]) -> str:
    return ", ".join(
        f"PARTITION ({LOAD_ID_COLUMN} = {_sql_string_literal(load)})"
        for load in sorted(loads)
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
