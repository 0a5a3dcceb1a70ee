"""A versioned table store on shared storage, written and read with Spark only.

Every write goes to a new folder `<root>/<name>/version=<v>`; it becomes
visible only after its data is complete, when commit records are appended to
`<root>/_commits`. Readers take what is committed, so a job stopped mid-write
leaves the previous table in force. Nothing is overwritten in place, so a
table can be read and replaced in the same job.

A table may be split into parts, by a column's values (such as days) or by a hash
of its key. A write can then replace some parts: its records name these, and
readers take each part from the last version that wrote it. Other parts keep
their files.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: How long streams leave replaced files to readers that began before.
READERS_HAVE = dt.timedelta(hours=1)

_COMMITS = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        # The replaced part as its folder's name; null for the table as a whole.
        T.StructField("part", T.StringType()),
        # Whether the part has rows, and so a folder.
        T.StructField("filled", T.BooleanType()),
        T.StructField("schema", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Parts:
    """How a table is split: by a column of its own, or by one derived from its key (`value` is SQL)."""

    column: str
    value: str

    @classmethod
    def by_column(cls, column: str) -> Parts:
        return cls(column, column)

    @classmethod
    def by_key(cls, key: str, n: int = 64) -> Parts:
        """`n` parts by a hash of `key`. A stored table must always be written with the same number."""
        return cls("key_part", f"cast(pmod(xxhash64({key}), {n}) as int)")

    def of(self, rows: DataFrame) -> list[str]:
        """The parts that `rows` belong to, as folder names: one for each day or hash value."""
        value = F.coalesce(F.expr(self.value).cast("string"), F.lit(NO_VALUE)).alias("value")
        return sorted(f"{self.column}={row.value}" for row in rows.select(value).distinct().collect())


@dataclass
class _State:
    """What a table consists of: the version that holds all of it, or that of each part."""

    schema: T.StructType | None = None
    whole: str | None = None
    parts: dict[str, str] = field(default_factory=dict)
    empty: set[str] = field(default_factory=set)

    def folders(self, only: list[str] | None = None) -> list[str]:
        if not self.parts:
            return [f"version={self.whole}"] if self.whole else []
        return [f"version={v}/{part}" for part, v in sorted(self.parts.items()) if part not in self.empty and (only is None or part in only)]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: dict[str, tuple[T.StructType, Parts | None]] = {}
        self._made: dict[str, dt.datetime | None] = {}  # folders this store object committed, and since when they are replaced
        self._held: list[str] = []

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMITS).parquet(self.commits_path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def _state(self, name: str) -> _State:
        """The table as committed, from one record for each part."""
        commits = self._commits()
        if commits is None:
            return _State()
        last = F.max(F.struct("version", "filled", "schema")).alias("last")
        rows = {r.part: r["last"] for r in commits.where(F.col("name") == name).groupBy("part").agg(last).collect()}
        if not rows:
            return _State()
        schema = max(rows.values(), key=lambda r: r.version).schema
        whole = rows.pop(None).version if None in rows else None
        rows = {part: r for part, r in rows.items() if whole is None or r.version >= whole}
        return _State(T.StructType.fromJson(json.loads(schema)), whole, {p: r.version for p, r in rows.items()}, {p for p, r in rows.items() if not r.filled})

    def latest_version(self, name: str) -> str | None:
        state = self._state(name)
        return max([*state.parts.values(), *filter(None, [state.whole])], default=None)

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The table, or those of `parts` that it has."""
        state = self._state(name)
        if state.schema is None:
            raise KeyError(f"table {name} has no committed version in {self.root}")
        return self._read(name, state.schema, state.folders(parts))

    def _read(self, name: str, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{x}" for x in folders)).select(*schema.names)

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        return self.read(name) if self.exists(name) else default

    def read_staged(self, name: str, version: str) -> DataFrame:
        """A version of this store object that is not committed yet."""
        return self._read(name, self._staged[version][0], [f"version={version}"])

    def stage(self, df: DataFrame, name: str, parts: Parts | None = None) -> str:
        """Write `df` as a new version of `name` that readers do not see before `commit`; returns the version."""
        version = f"{time.time_ns():020d}"
        if parts:  # rows are dealt by part first, large parts to several tasks, which keeps files few
            df.withColumn(parts.column, F.expr(parts.value)).hint("rebalance", parts.column).write.partitionBy(parts.column).parquet(self.table_path(name, version))
        else:
            df.write.parquet(self.table_path(name, version))
        self._staged[version] = (df.schema, parts)
        return version

    def commit(self, name: str, version: str, replaced: list[str] | None = None) -> None:
        """Make a staged version the table, or with `replaced` the new content of these parts (and of others that it has rows for)."""
        schema, parts = self._staged[version]
        filled = parts.of(self.read_staged(name, version)) if parts else []
        records = [(part, part in filled) for part in sorted({*filled, *(replaced or [])})]
        if replaced is None:
            records.append((None, True))
        if not records:
            return
        now, text = dt.datetime.now(), schema.json()
        rows = [(name, version, now, part, has_rows, text) for part, has_rows in records]
        self.spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(self.commits_path)
        self._made |= {f"{name}/version={version}/{part}" if part else f"{name}/version={version}": None for part in filled or [None]}

    def write(self, df: DataFrame, name: str, parts: Parts | None = None) -> str:
        """Write `df` as the whole of `name` and commit it; returns the version."""
        version = self.stage(df, name, parts)
        self.commit(name, version)
        return version

    def replace_parts(self, df: DataFrame, name: str, parts: Parts, replaced: list[str]) -> str:
        """Make `df` the content of the parts `replaced`; the files of all other parts stay as they are."""
        version = self.stage(df, name, parts)
        self.commit(name, version, replaced)
        return version

    def update_parts(self, name: str, parts: Parts, touched: list[str], change: Callable[[DataFrame], DataFrame], initial: DataFrame) -> str:
        """Replace the rows of the parts `touched` by `change` of them; returns the version.

        A table that is not split yet is changed and written whole, starting from
        `initial` where there is none.
        """
        state = self._state(name)
        if state.parts:
            return self.replace_parts(change(self._read(name, state.schema, state.folders(touched))), name, parts, touched)
        return self.write(change(self.read_or(name, initial)), name, parts)

    @contextmanager
    def reading(self, name: str) -> Iterator[DataFrame]:
        """The table as it is now; its files stay until the block ends, also when `drop_replaced` is called meanwhile."""
        state = self._state(name)
        held = [f"{name}/{x}" for x in state.folders()]
        self._held += held
        try:
            yield self._read(name, state.schema, state.folders())
        finally:
            for folder in held:
                self._held.remove(folder)

    def drop_replaced(self, name: str, grace: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Delete what this store object wrote of `name` and has replaced since; returns the folders.

        Folders that a `reading` block uses stay. Readers elsewhere have `grace` from
        the first call that finds a folder replaced. Files of earlier runs are never deleted.
        """
        current, now, dropped = {f"{name}/{x}" for x in self._state(name).folders()}, dt.datetime.now(), []
        for folder in [x for x in self._made if x.startswith(f"{name}/version=") and x not in current]:
            self._made[folder] = self._made[folder] or now
            if now - self._made[folder] >= grace and folder not in self._held:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                del self._made[folder]
                dropped.append(folder)
        return dropped

    def publish_view(self, name: str, view: str, columns: list[str]) -> None:
        """Let all clients of the catalog read `columns` (SQL) of the table as it is now as `view`."""
        by_version: dict[str, list[str]] = {}
        for folder in self._state(name).folders():
            version, _, part = folder.partition("/")
            by_version.setdefault(version, []).append(part)
        reads = [f"SELECT {', '.join(columns)} FROM parquet.`{self.root}/{name}/{version}`{_only(parts)}" for version, parts in by_version.items()]
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(reads)}")


def _only(parts: list[str]) -> str:
    """The SQL condition that a version's rows lie in `parts`."""
    if parts == [""]:
        return ""
    column, values = parts[0].partition("=")[0], [x.partition("=")[2] for x in parts]
    listed = ", ".join(f"'{x}'" for x in values if x != NO_VALUE)
    tests = [f"{column} IN ({listed})"] * bool(listed) + [f"{column} IS NULL"] * (NO_VALUE in values)
    return f" WHERE {' OR '.join(tests)}"
