"""A versioned Parquet table with atomic commits.

Plain Parquet does not support updates, and overwriting a directory loses the table if the job fails midway.
Here each commit writes to a new subdirectory and records its metadata in the name of an empty marker file.
A commit becomes visible only once it has claimed its version by creating a file named after that number.
Only one concurrent writer can claim a version; the others fail. Files are never overwritten or deleted,
so a DataFrame read earlier stays valid.
"""

import uuid
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadtone.schemas import TableSchema
from threadtone.sources import filesystem

_SNAPSHOT = "snapshot"
_APPEND = "append"
_UPSERT = "upsert"
_EXCHANGE = "exchange"


class _Commit(NamedTuple):
    """Commit metadata, stored as the dot-separated parts of a marker file name."""

    version: str
    attempt: str
    tag: str
    kind: str

    @property
    def rows_folder(self) -> str:
        return f"{self.version}.{self.attempt}"

    @property
    def keys_folder(self) -> str | None:
        """The directory of keys whose earlier rows this commit replaces or deletes, if any."""
        return {_UPSERT: self.rows_folder, _EXCHANGE: f"{self.rows_folder}.keys"}.get(
            self.kind
        )


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored at ``path``; it reads as empty until its first commit.

    A write with a ``tag`` is idempotent: it is skipped if that tag is already committed, so it is
    safe to retry after a failure. Keyed commits write only the affected rows; after
    ``rewrite_after`` of them the table is compacted and clustered by key to keep reads fast.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    rewrite_after: int = 32

    def read(self) -> DataFrame:
        commits = _commits_since_snapshot(self._history())
        if not commits:
            return self.layout.empty(self.spark)
        df = self._scan([commit.rows_folder for commit in commits]).alias("stored")
        if keys_folders := [
            commit.keys_folder for commit in commits[1:] if commit.keys_folder
        ]:
            key_condition = " AND ".join(
                f"stored.{name} <=> later.{name}" for name in self._require_key()
            )
            is_superseded = expr(
                f"{key_condition} AND stored._version < later._version"
            )
            df = df.join(
                self._scan(keys_folders).alias("later"), is_superseded, "left_anti"
            )
        return df.select(*self.layout.columns)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((int(commit.version) for commit in self._history()), default=0)

    def added_since(self, version: int) -> DataFrame:
        """Return the rows written by non-snapshot commits after ``version``, even if later superseded."""
        newer_commits = (
            commit for commit in self._history() if int(commit.version) > version
        )
        folders = [
            commit.rows_folder for commit in newer_commits if commit.kind != _SNAPSHOT
        ]
        return (
            self._scan(folders).select(*self.layout.columns)
            if folders
            else self.layout.empty(self.spark)
        )

    def exists(self) -> bool:
        return bool(self._history())

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return any(commit.tag == _escape_tag(tag) for commit in self._history())

    def create(self, df: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"There is a table at {self.path} already.")
        self.replace(df)

    def append(self, df: DataFrame, tag: str = "") -> None:
        self._commit(_APPEND, df, tag)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        self._commit(_SNAPSHOT, df, tag)

    def truncate(self) -> None:
        self.replace(self.layout.empty(self.spark))

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Insert the rows of ``df``, replacing all existing rows with a matching key."""
        self._require_key()
        self._commit(_UPSERT, df, tag)

    def exchange(self, keys: DataFrame, df: DataFrame, tag: str = "") -> None:
        """Atomically delete all existing rows matching ``keys`` and insert ``df``."""
        self._commit(_EXCHANGE, df, tag, keys.select(*self._require_key()))

    def delete(self, keys: DataFrame) -> None:
        self.exchange(keys, self.layout.empty(self.spark))

    def _commit(
        self, kind: str, df: DataFrame, tag: str, keys: DataFrame | None = None
    ) -> None:
        history = self._history()
        if tag and any(commit.tag == _escape_tag(tag) for commit in history):
            return
        version = int(history[-1].version) + 1 if history else 1
        commit = _Commit(
            f"{version:010d}", uuid.uuid4().hex[:12], _escape_tag(tag), kind
        )

        self._write(self.layout.conform(df), commit.rows_folder, version)
        if keys is not None:
            self._write(keys, commit.keys_folder, version)
        filesystem.create_empty_file(
            self.spark.sparkContext, f"{self.path}/_changes/{'.'.join(commit)}"
        )
        if not filesystem.claim(
            self.spark.sparkContext,
            f"{self.path}/_changes/{commit.version}",
            commit.attempt,
        ):
            raise RuntimeError(
                f"Another job changed the table at {self.path} meanwhile; this change was not made."
            )

        if (
            sum(
                bool(entry.keys_folder)
                for entry in _commits_since_snapshot([*history, commit])
            )
            >= self.rewrite_after
        ):
            self.replace(
                self.read()
                .hint("rebalance", *self.layout.key)
                .sortWithinPartitions(*self.layout.key)
            )

    def _require_key(self) -> tuple[str, ...]:
        if not self.layout.key:
            raise ValueError(
                f"The layout given for {self.path} has no key to tell changed rows by."
            )
        return self.layout.key

    def _history(self) -> list[_Commit]:
        context = self.spark.sparkContext
        log_dir = f"{self.path}/_changes"
        file_names = {
            name
            for name in filesystem.list_child_names(context, log_dir)
            if name[0].isdigit()
        }
        attempts = (
            _Commit(*name.split(".")) for name in sorted(file_names) if "." in name
        )
        history = []
        for version, (commit, *conflicts) in groupby(
            attempts, key=lambda attempt: attempt.version
        ):
            if version in file_names:
                owner = (
                    filesystem.read_claim_owner(context, f"{log_dir}/{version}")
                    if conflicts
                    else None
                )
                history.append(
                    next(
                        (
                            candidate
                            for candidate in conflicts
                            if candidate.attempt == owner
                        ),
                        commit,
                    )
                )
        return history

    def _write(self, df: DataFrame, folder: str, version: int) -> None:
        df.selectExpr("*", f"{version}L AS _version").write.parquet(
            f"{self.path}/{folder}"
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.layout.ddl}, _version bigint")
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


def _commits_since_snapshot(history: list[_Commit]) -> list[_Commit]:
    start = max(
        (index for index, commit in enumerate(history) if commit.kind == _SNAPSHOT),
        default=0,
    )
    return history[start:]


def _escape_tag(tag: str) -> str:
    return quote(tag, safe="").replace(".", "%2E")
