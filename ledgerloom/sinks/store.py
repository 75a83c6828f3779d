"""Stored tables with one-step replace and append on plain Parquet.

Parquet folders support neither MERGE nor an atomic overwrite, and overwriting a
folder that the same query reads destroys its input. A stored table here is a list
of Parquet segments named by its latest committed manifest:

    <root>/<table>/data/<segment>/          Parquet written by one job
    <root>/<table>/log/version=<n>/         one JSON row: the segments of version n

A job writes its segment first and commits a new manifest only after the segment's
write job succeeded, so readers see either the old or the new version, never a
partial one, and a failed write leaves the previous version readable. Manifests
are written by Spark's own commit protocol, so a manifest folder only becomes visible
once complete. An existing Parquet dataset can be registered as a table's starting
content without copying it; it is only read, never modified.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerloom.session import shared_dir

_MANIFEST_ROW = "segments array<string>, columns array<string>, schema string"
_MANIFEST_SCHEMA = "segments array<string>, columns array<string>, schema string, version int"


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    # Starting content of tables with no committed version yet (never written to).
    bases: dict[str, tuple[str, list[str] | None]] = field(default_factory=dict)
    # Manifests this instance has read or committed, so metadata is read once per job.
    _known: dict[str, tuple[int, list[str], list[str] | None]] = field(default_factory=dict)
    # Schema of each table's rows, used when every segment of a version is empty.
    _schemas: dict[str, str | None] = field(default_factory=dict)

    def _table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _log(self, name: str) -> str:
        return f"{self._table_dir(name)}/log"

    def current(self, name: str) -> tuple[int, list[str], list[str] | None] | None:
        """(version, segments, columns) of the latest committed version, or None.

        A registered base counts as version -1 until the first commit.
        """
        if name in self._known:
            return self._known[name]
        try:
            log = self.spark.read.schema(_MANIFEST_SCHEMA).json(self._log(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        else:
            row = log.orderBy(F.col("version").desc()).first()
        if row is None:
            if name in self.bases:
                path, columns = self.bases[name]
                return -1, [path], columns
            return None
        state = int(row.version), list(row.segments), (list(row.columns) if row.columns else None)
        self._known[name] = state
        self._schemas[name] = row.schema
        return state

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The latest committed version: its segments, projected on its columns."""
        state = self.current(name)
        if state is None:
            raise KeyError(f"no stored table {name!r} under {self.root}")
        return self.read_segments(name, state[1])

    def read_segments(self, name: str, segments: list[str]) -> DataFrame:
        """Some segments of ``name``'s latest version, projected on its columns."""
        state = self.current(name)
        columns = state[2] if state else None
        schema = self._schemas.get(name)
        # Own segments are read in one scan, by the recorded schema, since one without rows may
        # hold no data file. A segment that is missing altogether is an error.
        own = [s for s in segments if schema and s.startswith(self._table_dir(name) + "/")]
        scans = [self.spark.read.parquet(s) for s in segments if s not in set(own)]
        if own:
            reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
            scans.append(reader.option("recursiveFileLookup", "true").parquet(*own))
        out = reduce(DataFrame.unionByName, [rows.select(*columns) if columns else rows for rows in scans]) if scans else None
        if out is None:
            if schema is None:
                raise KeyError(f"stored table {name!r} has no rows and no recorded schema")
            out = self.spark.createDataFrame([], StructType.fromJson(json.loads(schema)))
            out = out.select(*columns) if columns else out
        return out

    def segments_with(self, name: str, condition: Column) -> list[str]:
        """Segments of ``name``'s latest version that hold a row that meets ``condition``."""
        segments = self.current(name)[1]
        data = f"{self._table_dir(name)}/data/"
        own = [s for s in segments if s.startswith(data)]
        found = {s for s in segments if s not in own and not self.read_segments(name, [s]).where(condition).isEmpty()}
        if own:
            # One scan for all: a row's file tells its segment.
            folder = F.regexp_extract(F.input_file_name(), r"/data/([0-9a-f]{32}.*)/[^/]*$", 1)
            folders = [r[0] for r in self.read_segments(name, own).where(condition).select(folder).distinct().collect()]
            found.update(s for s in own if any(f"{f}/".startswith(f"{s[len(data):]}/") for f in folders))
        return [s for s in segments if s in found]

    def _commit(self, name: str, version: int, segments: list[str],
                columns: list[str] | None = None, schema: str | None = None) -> None:
        schema = schema or self._schemas.get(name)
        manifest = self.spark.createDataFrame([(segments, columns, schema)], _MANIFEST_ROW)
        (manifest.coalesce(1).write.mode("errorifexists")
         .json(f"{self._log(name)}/version={version}"))
        self._known[name] = (version, list(segments), columns)
        self._schemas[name] = schema

    def register(self, name: str, path: str, columns: list[str] | None = None) -> None:
        """Use an existing Parquet dataset as the content of ``name`` until the first
        commit (read-only, no copy, no job)."""
        self.bases[name] = (path, columns)

    def commit_segment(self, name: str, segment: str, columns: list[str] | None = None,
                       append: bool = False, schema: StructType | None = None) -> DataFrame:
        """Commit an already written Parquet folder as the new content of ``name`` (or,
        with ``append``, as an added segment). Used after a job staged and checked it.
        ``schema`` (of the segment's rows) lets an empty table be read back."""
        state = self.current(name)
        schema_json = schema.json() if schema is not None else None
        if state is None:
            self._commit(name, 0, [segment], columns, schema_json)
        elif state[0] < 0:
            self._commit(name, 0, (state[1] + [segment]) if append else [segment],
                         columns or state[2], schema_json)
        elif append:
            self._commit(name, state[0] + 1, state[1] + [segment], columns or state[2], schema_json)
        else:
            self._commit(name, state[0] + 1, [segment], columns, schema_json)
        return self.read(name)

    def commit_segments(self, name: str, segments: list[str], columns: list[str] | None = None,
                        schema: StructType | None = None) -> None:
        """Make exactly ``segments`` (already written) the new version of ``name``."""
        state = self.current(name)
        version = 0 if state is None or state[0] < 0 else state[0] + 1
        self._commit(name, version, list(segments), columns or (state[2] if state else None),
                     schema.json() if schema is not None else None)

    def staging_path(self, name: str) -> str:
        """A fresh folder for a job to stage ``name``'s next segment in."""
        return f"{self._table_dir(name)}/data/{uuid.uuid4().hex}"

    def _write_segment(self, name: str, df: DataFrame) -> str:
        segment = self.staging_path(name)
        df.write.mode("errorifexists").parquet(segment)
        return segment

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole content of ``name`` in one step; returns the new version."""
        segment = self._write_segment(name, df)
        return self.commit_segment(name, segment, schema=df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to ``name``; earlier rows stay. Returns the new version."""
        segment = self._write_segment(name, df)
        return self.commit_segment(name, segment, append=True, schema=df.schema)


def job_store(spark: SparkSession, job: str, root: str | None = None) -> TableStore:
    """A store for one job run in the cluster's shared folder (or under ``root``)."""
    base = root or f"{shared_dir(spark).rstrip('/')}/ledgerloom"
    return TableStore(spark, f"{base}/{job}-{uuid.uuid4().hex[:12]}")
