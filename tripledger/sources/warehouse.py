"""Versioned Parquet tables with all-or-nothing publishing, and the audit event log.

Each publish writes every table of a step into a new version folder, runs the
step's checks on what was written, and only then records the new versions in
an append-only pointer log with a single file append.  Readers resolve a table
through the log, so they always see one complete version: the previous one
until the new one is fully written and checked.  One writer per warehouse is
assumed.  Earlier versions are kept; removing them is left to the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger import schemas as S
from tripledger.session import scratch_folder

_POINTER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("commit_number", T.LongType()),
])


# How the folder of one day's rows is named, and of rows without a day.
_DAY, _NO_DAY = "/day=", "__HIVE_DEFAULT_PARTITION__"

# Tables of one publish written at the same time, at most.
MAX_CONCURRENT_WRITES = 8


def utc_now() -> dt.datetime:
    """Current UTC time without zone, the form stored in the warehouse."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was written to its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _new_id() -> int:
    return uuid.uuid4().int >> 65


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows held by the Spark driver as a one-partition DataFrame of JVM literals.

    Written out, it becomes exactly one file, which makes a small append
    (an audit event, a pointer commit) a single-file, all-or-nothing write.
    """
    def value(v, dtype: T.DataType):
        if isinstance(dtype, T.ArrayType):
            return F.array(*[F.lit(x) for x in v]).cast(dtype) if v else F.array().cast(dtype)
        return F.lit(v).cast(dtype)

    structs = [F.struct(*[value(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _day_of(path: str) -> str | None:
    day = path.rsplit(_DAY, 1)[-1]
    return None if day == _NO_DAY or _DAY not in path else day


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the declared default of each column that it omits; columns that are there stay, NULLs too."""
    spec = S.TABLES.get(table)
    omitted = {c: F.lit(v) for c, v in (spec.defaults if spec else {}).items() if c not in df.columns}
    if not omitted:
        return df
    return df.withColumns(omitted).select([c for c in spec.schema.fieldNames() if c in df.columns or c in omitted])


class Warehouse:
    """Tables named ``layer.table`` stored as versioned Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, list[str]] | None = None
        # Versions are ordered by a rising number, so a machine whose clock lags can publish too.
        self._commits = 0

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
        """A new, empty warehouse below the cluster's shared folder."""
        warehouse = cls(spark, scratch_folder(spark, purpose))
        warehouse._current = {}
        return warehouse

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/_published"

    def _read_pointers(self) -> dict[str, list[str]]:
        try:
            log = self.spark.read.schema(_POINTER_SCHEMA).parquet(self.pointer_path)
            latest = log.groupBy("table_name").agg(
                F.max_by("paths", F.struct("commit_number", "published_at", "commit_id")).alias("paths"),
                F.max("commit_number").alias("commit_number"),
            ).collect()  # One row per table: a bounded result.
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return {}
        self._commits = max([r["commit_number"] or 0 for r in latest], default=0)
        return {r["table_name"]: list(r["paths"]) for r in latest}

    def current(self) -> dict[str, list[str]]:
        """Table name to the folders of its published version."""
        if self._current is None:
            self._current = self._read_pointers()
        return dict(self._current)

    def has(self, table: str) -> bool:
        return table in self.current()

    def read(self, table: str) -> DataFrame:
        """The published version of a table; an unpublished declared table reads as empty."""
        paths = self.current().get(table)
        if paths is None:
            spec = S.TABLES.get(table)
            if spec is None:
                raise KeyError(f"table {table} has not been published")
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.parquet(*paths)

    def register_views(self) -> list[str]:
        """Register each published table as a temporary view named ``layer_table``, for SQL users.

        ``spark.sql("SELECT * FROM gold_daily_trip_summary")`` then reads the
        current version; call again after a publish to follow it.
        """
        names = []
        for table in sorted(self.current()):
            view = table.replace(".", "_")
            self.read(table).createOrReplaceTempView(view)
            names.append(view)
        return names

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}/{version}"

    def publish(
        self,
        frames: Mapping[str, DataFrame],
        tag: str = "build",
        checks: Callable[[dict[str, DataFrame]], None] | None = None,
        append: Collection[str] = (),
        once: bool = False,
    ) -> dict[str, int]:
        """Write tables as new versions, check them, then switch all of them at once.

        A table named in ``append`` keeps its current folders and gains the
        new one, so appending never rewrites earlier rows.  With ``once``, the
        new folder takes the place of one appended before under the same tag.  Omitted columns get
        their declared defaults.  Returns rows written
        per table, counted while writing.  If a write or a check raises, no
        pointer moves and the previous versions stay current.
        """
        version = f"{tag}-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        current = self.current()
        written: dict[str, list[str]] = {}
        counts: dict[str, int] = {}

        def write(name: str, df: DataFrame) -> int:
            seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
                self.version_path(name, version))
            return int(seen.get["rows"])

        frames = {name: with_defaults(df, name) for name, df in frames.items()}
        # The tables of one step are independent jobs; submitting them together
        # lets small tables share the cluster instead of running one after another.
        with ThreadPoolExecutor(max_workers=max(1, min(len(frames), MAX_CONCURRENT_WRITES))) as pool:
            futures = {name: pool.submit(write, name, df) for name, df in frames.items()}
            for name, future in futures.items():
                counts[name] = future.result()
        for name in frames:
            earlier = current.get(name, []) if name in append else []
            if once:
                earlier = [p for p in earlier if not p.rsplit("/", 1)[-1].startswith(f"{tag}-")]
            written[name] = [*earlier, self.version_path(name, version)]
        if checks is not None:
            checks({name: self.spark.read.parquet(*p) for name, p in written.items()})
        self._commit(written)
        return counts

    def replace_days(self, table: str, rows: DataFrame, day: Column, first: dt.date, last: dt.date) -> int:
        """Put ``rows`` in the place of a table's rows of the days from ``first`` to ``last``.

        The table is kept in one folder for each ``day`` (a date computed from
        its columns), so other days' files aren't touched. Folders written
        without days are laid out by day the first time. Rows without a day
        stay. ``rows`` must lie in these days; returns how many were written.
        """
        within = lambda value: value is not None and first.isoformat() <= value <= last.isoformat()
        paths = self.current().get(table, [])
        mixed = [p for p in paths if _DAY not in p]
        kept = [p for p in paths if _DAY in p and not within(_day_of(p))]
        if mixed:
            outside = F.coalesce(~day.between(F.lit(first), F.lit(last)), F.lit(True))
            new = self.spark.read.parquet(*mixed).where(outside).unionByName(rows)
        else:
            new = rows
        folder = self.version_path(table, f"days-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
        # Rebalancing gathers a day's rows in few files and splits a day that is too large for one.
        new.withColumn("day", day.cast("string")).hint("rebalance", "day").write.partitionBy("day").parquet(folder)
        # One row for each day.
        written = self.spark.read.schema("day string").parquet(folder).select("day").distinct().collect()
        paths = [*kept, *[f"{folder}{_DAY}{r['day'] or _NO_DAY}" for r in written]]
        if paths:
            self._commit({table: paths})
        else:
            self.publish({table: rows.limit(0)}, tag="empty")
        return self.read_days(table, first, last).count()

    def read_days(self, table: str, first: dt.date, last: dt.date) -> DataFrame:
        """A table's rows of some days, read from those days' folders only; :meth:`replace_days` must have laid it out."""
        paths = [p for p in self.current()[table] if first.isoformat() <= (_day_of(p) or "") <= last.isoformat()]
        return self.spark.read.parquet(*paths) if paths else self.read(table).limit(0)

    @contextmanager
    def together(self) -> Iterator[Warehouse]:
        """A view of this warehouse whose changes take effect at once, when the block ends without an error.

        Inside the block the view reads its own changes; everyone else, and a later run after a failure, reads
        the tables as they were before.
        """
        draft = _Draft(self)
        yield draft
        if draft.changed:
            self._commit(draft.changed)

    def _commit(self, written: Mapping[str, list[str]]) -> None:
        now = utc_now()
        commit = uuid.uuid4().hex
        current = self.current()
        self._commits += 1
        rows = [(name, list(paths), now, commit, self._commits) for name, paths in written.items()]
        literal_rows(self.spark, rows, _POINTER_SCHEMA).write.mode("append").parquet(self.pointer_path)
        current.update(written)
        self._current = current

    def ensure_tables(self, specs, reset: bool = False) -> list[str]:
        """Declared tables are readable (empty) before their first publish; ``reset`` empties them.

        Without ``reset`` nothing is written: kept tables stay as they are.
        """
        if not reset:
            return []
        empty = {s.name: self.spark.createDataFrame([], s.schema) for s in specs}
        self.publish(empty, tag="init")
        return sorted(empty)

    @property
    def audit(self) -> AuditLog:
        return AuditLog(self.spark, f"{self.root}/audit/load_audit_events")


class _Draft(Warehouse):
    """Changes of several tables that aren't published yet."""

    def __init__(self, base: Warehouse):
        super().__init__(base.spark, base.root)
        self._current = base.current()
        self.changed: dict[str, list[str]] = {}

    def _commit(self, written: Mapping[str, list[str]]) -> None:
        self.changed.update(written)
        self._current.update(written)


@dataclass
class Attempt:
    """One stage attempt being audited."""

    audit_id: int
    run_id: str
    stage: str
    object_name: str
    rows_affected: int = 0
    message: str | None = None


class AuditLog:
    """Append-only audit events; the audit table is their reduction per attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, attempt: Attempt, status: str, rows: int | None, message: str | None,
                at: dt.datetime | None = None) -> None:
        row = (_new_id(), attempt.audit_id, attempt.run_id, attempt.stage, attempt.object_name,
               status, rows, message, at or utc_now())
        literal_rows(self.spark, [row], S.AUDIT_EVENT_SCHEMA).write.mode("append").parquet(self.path)

    def start(self, run_id: str, stage: str, object_name: str) -> Attempt:
        """Record a STARTED event for a new attempt; a retry gets a new audit id."""
        attempt = Attempt(_new_id(), run_id, stage, object_name)
        self._append(attempt, "STARTED", None, None)
        return attempt

    def success(self, attempt: Attempt, rows_affected: int = 0, message: str | None = None) -> None:
        self._append(attempt, "SUCCESS", int(rows_affected), message)

    def failure(self, attempt: Attempt, error: str) -> None:
        self._append(attempt, "FAILED", None, error)

    def events(self) -> DataFrame:
        try:
            return self.spark.read.schema(S.AUDIT_EVENT_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return self.spark.createDataFrame([], S.AUDIT_EVENT_SCHEMA)
