"""Keyed tables and append-only logs backed by plain Parquet.

Files are immutable and never deleted. A write stages its rows in new directories and commits them
with a single rename, so a job that fails at any point leaves the table unchanged, and an existing
DataFrame keeps reading its original snapshot. Each table supports one writer at a time.

Upserts are merge-on-read and write only the incoming rows. If their date partition already exists,
they are stored as a patch, which supersedes older rows with the same keys at read time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions.clock import utc_now
from pricelake.operators.merge import (
    WRITE_ID,
    conform_to_spec,
    fit_schema,
    has_duplicate_keys,
    insert,
    merge,
    get_latest_rows,
    sift,
)
from pricelake.operators.selection import count_rows_by_date, is_in_dates
from pricelake.operators.spreading import rows_per_day, estimate_task_count
from pricelake.schemas import TableSpec
from pricelake.session import run_in_parallel
from pricelake.storage.files import Folder

# A partition with this many patches is compacted by its next upsert, which keeps reads cheap.
MAX_PATCHES = 16

_WHOLE_TABLE = "all"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return fit_schema(spark.range(0).drop("id"), schema).limit(0)


class UpstreamVersionRange(NamedTuple):
    """The range of upstream table versions consumed by a run."""

    run: str
    start: int
    end: int


@dataclass(frozen=True)
class Version:
    """Snapshot metadata for a keyed table after one write.

    `folders` maps each date partition, or an entire unpartitioned table, to its base directory, or
    to None while its rows are still in the external files at `adopted`. Only those files can have
    duplicate keys (`repeated_keys`). `patches` lists each partition's later writes. `sources` holds
    the last version range consumed from each upstream table. `written_at` is the timestamp the
    write assigned to its rows, and `written` holds the partitions it changed. `sizes` holds
    estimated row counts per directory, patch and external partition, so task sizing needs no scan.
    """

    number: int = 0
    folders: dict[str, str | None] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    adopted: str | None = None
    repeated_keys: bool = False
    sources: dict[str, UpstreamVersionRange] = field(default_factory=dict)
    written: dict[str, str] = field(default_factory=dict)
    written_at: str | None = None
    sizes: dict[str, int] = field(default_factory=dict)

    @property
    def last_day(self) -> date | None:
        """The latest partition date of a date-partitioned table."""
        return max(map(date.fromisoformat, self.folders), default=None)

    def parts(self, days: Collection[date | str]) -> list[str]:
        """List the base and patch directories for `days`; external partitions appear as dates."""
        existing_days = self.folders.keys() & map(str, days)
        patches = [name for day in existing_days for name in self.patches.get(day, ())]
        return [self.folders[day] or day for day in existing_days] + patches

    def size_of(self, parts: Collection[str]) -> int | None:
        """Return the estimated row count of `parts`, or None if any predates size tracking."""
        return (
            sum(self.sizes[name] for name in parts)
            if self.sizes.keys() >= set(parts)
            else None
        )

    def added_to(self, previous: "Version") -> "Version":
        """Return a version with only the base directories and patches added since `previous`."""
        known = {None, *previous.folders.values()}.union(*previous.patches.values())
        folders, patches = {}, {}
        for day, folder in self.folders.items():
            if new := [
                name
                for name in (folder, *self.patches.get(day, ()))
                if name not in known
            ]:
                folders[day], *patches[day] = new
        return Version(folders=folders, patches=patches, sizes=self.sizes)


class ChangeSet(NamedTuple):
    """Upstream changes that a downstream table has yet to process.

    `rows` holds all rows of the changed partitions, and `written` the subset stored in new files.
    The upserted rows are part of `written` and have a write timestamp at or after `since`, unless
    `since` is None. Passing `sources` to the downstream write marks the changes as consumed.
    `size` is the estimated row count of the new files, if known.
    """

    rows: DataFrame
    written: DataFrame
    since: datetime | None
    sources: dict[str, UpstreamVersionRange]
    size: int | None


class PreparedWrite(NamedTuple):
    """A staged, uncommitted write, with its total file size and the writer's counts."""

    version: Version
    file_bytes: int
    counts: dict[str, int]


class KeyedTable:
    """A table with a unique key. If partitioned by date, upserts read only affected partitions."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 precedes table creation."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        return Version(**json.loads(self.folder.read_text(_version_file(number))))

    def read(
        self, days: Collection[date] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the whole table or only `days`. A table that does not exist yet reads as empty."""
        version = version or self.version()
        selected_days = (
            version.folders.keys()
            if days is None
            else version.folders.keys() & map(str, days)
        )
        patched_days = {day for day in selected_days if version.patches.get(day)}
        df = self._unpatched(selected_days - patched_days, version)
        return df.union(self._patched(patched_days, version)) if patched_days else df

    def read_unresolved(self, days: Collection[date], version: Version) -> DataFrame:
        """Read `days` in a single scan, including superseded rows, with a `WRITE_ID` column.

        Intended for jobs that shuffle the rows anyway and can apply `get_latest_rows` afterwards.
        """
        selected_days = version.folders.keys() & map(str, days)
        base_df = self._unpatched(selected_days, version)
        patch_df = self._patches(selected_days, version)
        return base_df.unionByName(patch_df, allowMissingColumns=True)

    def rows_in_files(self, days: Collection[date], version: Version) -> int:
        """Estimate the number of rows stored for `days`, including superseded rows."""
        row_count = version.size_of(version.parts(days))
        return (
            self.read_unresolved(days, version).count()
            if row_count is None
            else row_count
        )

    def last_written(self) -> DataFrame:
        """Read the rows stored by the latest write, including entire partitions it compacted."""
        return self.read(version=Version(folders=self.version().written))

    def has_unique_keys(self) -> bool:
        """Return whether keys are unique.

        External files are checked once, and merges preserve uniqueness.
        """
        return not self.version().repeated_keys

    def changes_for(self, target: "KeyedTable | None", run: str) -> ChangeSet:
        """Return the changes `target` has not consumed yet, or all rows if there is no target.

        A `run` retried after its commit receives the same changes again, so it still counts them.
        """
        current = self.version()
        last_range = UpstreamVersionRange(run, 0, 0)
        if target:
            last_range = UpstreamVersionRange(
                *target.version().sources.get(self.spec.name, last_range)
            )
        start_version = last_range.start if last_range.run == run else last_range.end
        sources = {
            self.spec.name: UpstreamVersionRange(run, start_version, current.number)
        }
        if not start_version:
            df = self.read(version=current)
            row_count = current.size_of(current.parts(current.folders))
            return ChangeSet(df, df, None, sources, row_count)
        writes = [
            self.version(number + 1) for number in range(start_version, current.number)
        ]
        days = {date.fromisoformat(day) for write in writes for day in write.written}
        timestamps = [
            datetime.fromisoformat(write.written_at)
            for write in writes
            if write.written
        ]
        added = current.added_to(self.version(start_version))
        written_df = self.read(days, added)
        row_count = added.size_of(added.parts(days))
        return ChangeSet(
            self.read(days, current),
            written_df,
            min(timestamps, default=None),
            sources,
            row_count,
        )

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it does not exist, empty or from the Parquet files at `adopt`.

        These external files are read in place without validation. They are never written to, and
        must not change until `rewrite` has run.
        """
        if adopt and not self.spec.day_column:
            raise ValueError(
                f"{self.spec.name} is not split by day; load it with replace()"
            )
        _write_schema(self.folder, self.spec.schema)
        if self._latest_number():
            return
        if adopt:
            path = Folder(self.spark, adopt).path
            external_df = self._reader().parquet(path)
            counts_by_day, has_duplicates = run_in_parallel(
                self.spark,
                lambda: count_rows_by_date(external_df, self.spec.day_column),
                lambda: has_duplicate_keys(external_df, self.spec),
            )
            sizes = {str(day): size for day, size in counts_by_day.items()}
            folders = dict.fromkeys(sizes)
            self.commit(
                Version(
                    1, folders, adopted=path, repeated_keys=has_duplicates, sizes=sizes
                )
            )
        else:
            self.commit(Version(1))

    def upsert(
        self,
        rows: DataFrame,
        written_at: datetime | None = None,
        *,
        days: Collection[date] | None = None,
        sources: Mapping[str, UpstreamVersionRange] | None = None,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Merge `rows` into the table by key.

        Passing `days` as a mapping of partition date to estimated row count saves a scan.
        With `counts`, the write is recorded before its commit, so `commit_prepared` can recover it.
        """
        self._merge_into(
            self.version(), rows, written_at or utc_now(), days, sources or {}, counts
        )

    def commit_prepared(
        self, sources: Mapping[str, UpstreamVersionRange]
    ) -> dict[str, int] | None:
        """Commit a prepared but interrupted upsert with the same `sources` and return its counts.

        Does nothing and returns None if the table has changed since that upsert or any of its
        files are missing. The rows keep their original write timestamp.
        """
        current = self.version()
        expected_sources = {
            name: list(version_range)
            for name, version_range in {**current.sources, **sources}.items()
        }
        for version, file_bytes, counts in self._prepared(current.number + 1):
            if (
                version.sources == expected_sources
                and self._written_bytes(version) == file_bytes
            ):
                self.commit(version)
                return counts
        return None

    def replace(
        self,
        rows: DataFrame,
        written_at: datetime | None = None,
        *,
        sources: Mapping[str, UpstreamVersionRange] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. Empty input truncates it."""
        empty_version = Version(self._latest_number())
        self._merge_into(
            empty_version, rows, written_at or utc_now(), None, sources or {}
        )

    def rewrite(self) -> None:
        """Compact the table, merging all patches and dropping references to external files."""
        current = self.version()
        empty_df = empty_frame(self.spark, self.spec.schema)
        existing_df = self.read(version=current)
        number = current.number + 1
        sizes = self._day_sizes(existing_df)
        written = self._write(merge(existing_df, empty_df, self.spec, sizes), number)
        self.commit(
            _with_sizes(
                Version(number, written, sources=current.sources), written, sizes
            )
        )

    def unused_folders(self) -> list[str]:
        """List directories of superseded or failed writes, safe to delete once no job uses them.

        A prepared write that can still be committed is listed only after another supersedes it.
        """
        data_dirs = self.folder.subfolders("data")
        if self.spec.day_column:
            data_dirs = [
                day_dir
                for write_dir in data_dirs
                for day_dir in self.folder.subfolders(write_dir)
            ]
        current = self.version()
        unused = set(data_dirs).difference(
            current.folders.values(), *current.patches.values()
        )
        for prepared in self._prepared(current.number + 1):
            unused.difference_update(prepared.version.written.values())
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def commit(self, version: Version) -> None:
        """Publish a version to readers. Fails if another writer already committed that number."""
        self.folder.write_text(
            _version_file(version.number), json.dumps(asdict(version), indent=1)
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.spec.schema)

    def _scan(self, data_dirs: Collection[str]) -> DataFrame:
        reader = self._reader().option("basePath", f"{self.folder.path}/data")
        return reader.parquet(
            *(f"{self.folder.path}/{name}" for name in sorted(data_dirs))
        )

    def _unpatched(self, days: Collection[str], version: Version) -> DataFrame:
        dfs = []
        if managed_dirs := [
            version.folders[day] for day in days if version.folders[day]
        ]:
            dfs.append(self._scan(managed_dirs))
        if external_days := [
            date.fromisoformat(day) for day in sorted(days) if not version.folders[day]
        ]:
            external_df = self._reader().parquet(version.adopted)
            dfs.append(
                external_df.filter(is_in_dates(self.spec.day_column, external_days))
            )
        if not dfs:
            return empty_frame(self.spark, self.spec.schema)
        return reduce(
            DataFrame.union, (df.select(self.spec.schema.names) for df in dfs)
        )

    def _patches(self, days: Collection[str], version: Version) -> DataFrame:
        patch_dirs = [name for day in days for name in version.patches.get(day, ())]
        if not patch_dirs:
            return empty_frame(self.spark, self.spec.schema).withColumn(
                WRITE_ID, F.lit(0)
            )
        # The version number is enough to order writes and much cheaper to shuffle than the full ID.
        version_number = F.substring(WRITE_ID, 2, 10).cast("int").alias(WRITE_ID)
        return self._scan(patch_dirs).select(*self.spec.schema.names, version_number)

    def _patched(self, days: Collection[str], version: Version) -> DataFrame:
        """Read `days` with their patches applied.

        If a partition has a single patch, only that patch's keys are shuffled, not its full rows.
        """
        join_keys = list(self.spec.key)
        columns = self.spec.schema.names
        base_df = self._unpatched(days, version)
        patch_df = self._patches(days, version)
        multi_patch_days = [day for day in days if len(version.patches[day]) > 1]
        if self.spec.day_column:
            candidate_df, unaffected_df = sift(base_df, patch_df, self.spec)
            row_count = version.size_of(
                [name for day in days for name in version.patches[day]]
            )
            num_tasks = estimate_task_count(
                self.spark, patch_df.count() if row_count is None else row_count
            )
            candidate_df, shuffled_patch_df = (
                df.repartition(num_tasks, *join_keys) for df in (candidate_df, patch_df)
            )
            # Keys compress so well that Spark would broadcast patches with many millions of rows.
            unmatched_df = candidate_df.join(
                shuffled_patch_df.hint("shuffle_hash"), join_keys, "left_anti"
            )
            unchanged_df = unaffected_df.unionByName(unmatched_df)
            is_multi_patch = is_in_dates(
                self.spec.day_column, map(date.fromisoformat, sorted(multi_patch_days))
            )
        else:
            unchanged_df = base_df.join(patch_df, join_keys, "left_anti")
            shuffled_patch_df = patch_df
            is_multi_patch = F.lit(bool(multi_patch_days))
        dfs = [unchanged_df, patch_df.filter(~is_multi_patch)]
        if multi_patch_days:
            dfs.append(
                get_latest_rows(shuffled_patch_df.filter(is_multi_patch), self.spec)
            )
        return reduce(DataFrame.union, (df.select(columns) for df in dfs))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; numbers are contiguous, so skip listing."""
        number, step = 0, 1
        while step:
            if self.folder.exists(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _day_sizes(self, rows: DataFrame) -> Counter[date] | None:
        return (
            rows_per_day(rows, self.spec.day_column) if self.spec.day_column else None
        )

    def _merge_into(
        self,
        base: Version,
        rows: DataFrame,
        written_at: datetime,
        days: Collection[date] | None,
        sources: Mapping[str, UpstreamVersionRange],
        counts: Mapping[str, int] | None = None,
    ) -> None:
        sizes = Counter(days) if isinstance(days, Mapping) else self._day_sizes(rows)
        days = sizes if days is None else days
        existing_days = (
            base.folders.keys()
            if days is None
            else base.folders.keys() & map(str, days)
        )
        days_to_patch = {
            day for day in existing_days if len(base.patches.get(day, ())) < MAX_PATCHES
        }

        def read_partitions(partitions: Collection[str]) -> DataFrame:
            folders = {day: base.folders[day] for day in partitions}
            return self.read(version=replace(base, folders=folders))

        affected_df = read_partitions(existing_days - days_to_patch)
        incoming_df, patch_dates = conform_to_spec(rows, self.spec, written_at), []
        if self.spec.day_column and existing_days - days_to_patch:
            sizes = sizes + self._day_sizes(affected_df)
        shuffle_sizes = sizes
        if self.spec.day_column and days_to_patch:
            # Drop the constraints on non-key columns so reading the keys does not compute them.
            keys_df = conform_to_spec(
                rows, replace(self.spec, required=(), max_lengths={}), written_at
            )
            patch_dates = sorted(map(date.fromisoformat, days_to_patch))
            candidate_df, _ = sift(
                self.read_unresolved(patch_dates, base), keys_df, self.spec
            )
            affected_df = affected_df.unionByName(
                candidate_df, allowMissingColumns=True
            )
            # An incoming key can match a row in its partition's base data and in each patch.
            estimated_matches = {
                day: sizes[day] * len(base.parts([day])) for day in patch_dates
            }
            shuffle_sizes = sizes + Counter(estimated_matches)
        elif days_to_patch:
            matched_df = read_partitions(days_to_patch).join(
                incoming_df, list(self.spec.key), "left_semi"
            )
            affected_df = affected_df.unionByName(matched_df)
        if existing_days:
            merged_df = merge(
                affected_df, incoming_df, self.spec, shuffle_sizes, patch_dates
            )
        else:
            merged_df = insert(incoming_df, self.spec, sizes)
        written = self._write(merged_df, base.number + 1)
        if days is not None and not written.keys() <= set(map(str, days)):
            raise ValueError(f"rows for {self.spec.name} lie outside the days given")

        folders = dict(base.folders)
        patches = dict(base.patches)
        for day, name in written.items():
            if day in days_to_patch:
                patches[day] = [*patches.get(day, ()), name]
            else:
                folders[day] = name
                patches.pop(day, None)
        version = replace(
            base,
            number=base.number + 1,
            folders=folders,
            patches=patches,
            sources={**base.sources, **sources},
            written=written,
            written_at=written_at.isoformat(),
        )
        version = _with_sizes(version, written, sizes)
        if counts:
            self._prepare(version, counts)
        self.commit(version)

    def _prepare(self, version: Version, counts: Mapping[str, int]) -> None:
        record_path = _prepared_file(
            version.number, len(self._prepared(version.number))
        )
        file_bytes = self._written_bytes(version)
        record = {
            "version": asdict(version),
            "file_bytes": file_bytes,
            "counts": dict(counts),
        }
        self.folder.write_text(record_path, json.dumps(record, indent=1))

    def _prepared(self, number: int) -> list[PreparedWrite]:
        """Load the prepared writes for version `number`."""
        paths = takewhile(
            self.folder.exists, (_prepared_file(number, n) for n in count())
        )
        records = [json.loads(self.folder.read_text(path)) for path in paths]
        return [
            PreparedWrite(Version(**record.pop("version")), **record)
            for record in records
        ]

    def _written_bytes(self, version: Version) -> int:
        return sum(map(self.folder.bytes_in, version.written.values()))

    def _write(self, rows: DataFrame, number: int) -> dict[str, str]:
        """Write rows to new, uncommitted directories and return their paths by partition.

        Each `write_id` starts with the version number, which determines patch order.
        """
        write_dir = f"data/write_id=w{number:010d}-{uuid.uuid4().hex}"
        day_column = self.spec.day_column
        if day_column:
            rows = rows.sortWithinPartitions(self.spec.storage_order)
        rows.write.parquet(f"{self.folder.path}/{write_dir}", partitionBy=day_column)
        if not day_column:
            return {_WHOLE_TABLE: write_dir}
        return {
            day_dir.rpartition("=")[2]: day_dir
            for day_dir in self.folder.subfolders(write_dir)
        }


def _with_sizes(
    version: Version, written: Mapping[str, str], day_sizes: Counter[date] | None
) -> Version:
    """Add row counts for the newly `written` directories and drop those of unreferenced ones."""
    if day_sizes is None:
        return version
    new_sizes = {
        name: day_sizes[date.fromisoformat(day)] for day, name in written.items()
    }
    sizes = version.sizes | new_sizes
    active_parts = version.parts(version.folders)
    return replace(
        version, sizes={name: sizes[name] for name in active_parts if name in sizes}
    )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _prepared_file(number: int, attempt: int) -> str:
    return f"prepared/{number:010d}-{attempt}.json"


def _write_schema(folder: Folder, schema: StructType) -> None:
    """Write the table's schema next to its data, for tools that read it without this library."""
    if not folder.exists("schema.json"):
        folder.write_text("schema.json", schema.json())


class LogTable:
    """An append-only table made of named entries, each of which is written at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def create(self) -> None:
        """Create an empty log table if it does not exist."""
        _write_schema(self.folder, self.schema)

    def has(self, entry: str) -> bool:
        """Return whether `entry`, or a nested entry such as `entry/part`, has been written."""
        return self.folder.exists(f"data/{entry}")

    def read(self, entry: str = "") -> DataFrame:
        """Read the whole log, or only `entry` and its nested entries."""
        if not self.has(entry):
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self.folder.path}/data/{entry}")

    def append(self, rows: DataFrame, entry: str) -> None:
        """Append `rows` as `entry`. An existing entry is skipped, so retries are idempotent."""
        if self.has(entry):
            return
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        fit_schema(rows, self.schema).write.parquet(f"{self.folder.path}/{staging_dir}")
        self.folder.publish(staging_dir, f"data/{entry}")
