"""Versioned outputs with atomic commits.

Overwriting a directory in place leaves nothing readable if the job fails midway. Instead, every
write goes to a new numbered subdirectory, an *edition*, which is committed by writing its marker
file. Committed editions are never deleted, since a running job may still be reading them;
``obsolete`` lists those that new readers no longer need.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any, ClassVar
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedmill.operators.frames import empty_dataframe, union_all
from deedmill.operators.versions import current_rows
from deedmill.sources.locations import Location
from deedmill.sources.schemas import DOCUMENT_ID

FINISHED_MARKER = "_FINISHED"
MAX_PATCHES = 8
MAX_PATCHED_SHARE = 0.5

_EDITION_NAME = r"(?P<number>\d+)-(?P<kind>full|patch)(?:-(?P<label>.*))?"


class EditionAborted(Exception):
    """Raised during a write to discard the uncommitted edition."""


@dataclass(frozen=True)
class Edition:
    """A committed write. ``label`` identifies its input, such as a data date."""

    folder: Location
    number: int
    label: str
    is_patch: bool

    @cached_property
    def notes(self) -> dict[str, Any]:
        """The commit metadata stored in the marker file."""
        return json.loads((self.folder / FINISHED_MARKER).read_text() or "{}")


@dataclass(frozen=True)
class Output:
    """A directory of editions, in any file format."""

    folder: Location
    edition_prefix: ClassVar[str] = ""

    def editions(self) -> Iterator[Edition]:
        """Yield the committed editions, newest first."""
        for match in self._attempts():
            folder = self.folder / match.string
            if (folder / FINISHED_MARKER).exists():
                label = unquote(match["label"] or "")
                yield Edition(
                    folder, int(match["number"]), label, match["kind"] == "patch"
                )

    def in_use(self) -> list[Edition]:
        """Return the latest full edition and later patches not yet compacted away, newest first."""
        active, merged_from = [], None
        for edition in self.editions():
            if merged_from is None or edition.number < merged_from:
                active.append(edition)
                if not edition.is_patch:
                    break
                merged_from = edition.notes.get("merged_from")
        return active

    def newest(self) -> Edition | None:
        return next(self.editions(), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def label(self) -> str | None:
        """Return the label of the latest edition, or None if nothing has been committed."""
        latest = self.newest()
        return latest.label if latest else None

    def obsolete(self) -> list[Location]:
        """Return the directories of superseded editions, committed or not."""
        active = [edition.number for edition in self.in_use()]
        return [
            self.folder / match.string
            for match in self._attempts()
            if int(match["number"]) < max(active, default=0)
            and int(match["number"]) not in active
        ]

    @contextmanager
    def new_edition(
        self,
        label: str = "",
        *,
        is_patch: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> Iterator[Location]:
        """Yield a new directory to write to, and commit it if the block exits without error.

        ``notes`` is serialized to the marker on exit, so it includes updates made in the block.
        """
        number = (
            max((int(match["number"]) for match in self._attempts()), default=0) + 1
        )
        parts = [
            f"{number:06d}",
            "patch" if is_patch else "full",
            quote(label, safe=""),
        ]
        folder = self.folder / (self.edition_prefix + "-".join(filter(None, parts)))
        rollback = folder.reserve()
        try:
            yield folder
        except EditionAborted:
            rollback()
            raise
        (folder / FINISHED_MARKER).write_text(json.dumps(notes) if notes else "")

    def _attempts(self) -> list[re.Match]:
        """Return the parsed directory names of all editions, committed or not, newest first."""
        pattern = re.compile(self.edition_prefix + _EDITION_NAME)
        matches = filter(None, map(pattern.fullmatch, self.folder.names()))
        return sorted(matches, key=lambda match: -int(match["number"]))


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order, used for partition pruning and data skipping.

    Attributes:
        folders: Partition column names mapped to their SQL expressions. A partition column that
            is not in the table's schema is typed as a string and hidden from readers.
        order: The columns by which each file is sorted, for Parquet's page statistics.
    """

    folders: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()


@dataclass(frozen=True)
class StoredTable(Output):
    """A Parquet table that supports overwrites and upserts by key, from one writer at a time."""

    keys: Sequence[str] = (DOCUMENT_ID,)

    def read(
        self,
        schema: StructType | None = None,
        folders: Column | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest full edition and apply later patches by key (merge-on-read).

        ``folders`` is a predicate on the partition columns, used only for partition pruning:
        rows that do not match it may still be returned. ``key_filter`` filters on the key columns
        and is applied before the shuffle that merges in the patches.
        """
        if not (editions := self.in_use()):
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        *patches, snapshot = editions
        base = key_filter(_rows_of(snapshot, schema, folders))
        if not (
            patches := [patch for patch in patches if patch.notes.get("rows") != 0]
        ):
            return base
        updates = key_filter(self._merged(patches, schema))
        unchanged = base.join(
            updates.select(*self.keys).distinct(), list(self.keys), "left_anti"
        )
        return unchanged.unionByName(updates).select(*base.columns)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(schema)
            if self.exists()
            else empty_dataframe(self.folder.spark, schema)
        )

    def as_sql(self) -> str:
        """Return SQL equivalent to ``read`` on the current files, for use without this library."""
        columns, keys = (
            ", ".join(f"`{name}`" for name in names)
            for names in (self.read().columns, self.keys)
        )
        selects, newer_keys = [], []
        for edition in self.in_use():
            relation = f"parquet.`{edition.folder.qualified().replace('`', '``')}`"
            anti_join = (
                f" ANTI JOIN ({' UNION '.join(newer_keys)}) USING ({keys})"
                if newer_keys
                else ""
            )
            selects.append(f"SELECT {columns} FROM {relation}{anti_join}")
            newer_keys.append(f"SELECT {keys} FROM {relation}")
        return " UNION ALL ".join(selects)

    def row_count(self) -> int:
        """Return the row count, using the commit metadata if there are no patches."""
        latest = self.newest()
        has_stored_count = not latest.is_patch and "rows" in latest.notes
        return latest.notes["rows"] if has_stored_count else self.read().count()

    def revision(self) -> str:
        """Return a token that changes whenever the table's data changes."""
        latest = self.newest()
        return latest.notes.get("revision", str(latest.number))

    def sources(self) -> dict[str, str]:
        """Return the revisions of the upstream tables that this table was last built from."""
        return self.newest().notes.get("sources", {})

    def replace(
        self,
        rows: DataFrame,
        *,
        label: str = "",
        layout: Layout = Layout(),
        sources: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        self._write(rows, label, _new_revision(sources), layout=layout)
        return self.read()

    def replace_if(self, rows: DataFrame, should_commit: Callable[[], bool]) -> bool:
        """Write ``rows``, then commit them as an overwrite only if ``should_commit()`` is true."""
        return self._write(
            rows, "", _new_revision(None), wanted=lambda _: should_commit()
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        label: str = "",
        sources: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace all stored rows for the keys in ``rows`` and return the upserted rows as stored.

        Only ``rows`` are written, as a patch; an empty patch is discarded unless ``sources``
        changed. Above ``MAX_PATCHES``, the newest patches are compacted. The table is fully
        rewritten only when its patches reach ``MAX_PATCHED_SHARE`` of its rows, so write volume and
        the storage used by old editions scale with the changes rather than the table size.
        """
        if not self.exists():
            return self.replace(rows, label=label, sources=sources)
        notes = _new_revision(sources)
        sources_changed = notes["sources"] != self.sources()
        if self._write(
            rows, label, notes, is_patch=True, wanted=lambda n: n or sources_changed
        ):
            patch = self.newest()
            self._compact(rows.schema, label, notes)
            return _rows_of(patch, rows.schema)
        return empty_dataframe(rows.sparkSession, rows.schema)

    def _compact(self, schema: StructType, label: str, notes: dict[str, Any]) -> None:
        *patches, snapshot = self.in_use()
        if len(patches) <= MAX_PATCHES:
            return
        sizes = [patch.notes.get("rows", 0) for patch in patches]
        if sum(sizes) >= MAX_PATCHED_SHARE * snapshot.notes.get("rows", 0):
            layout = Layout(**snapshot.notes.get("layout", {}))
            self._write(self.read(schema), label, notes, layout=layout)
            return
        # Size-tiered compaction: include an older patch only once newer ones add up to its size.
        num_to_merge = 2
        while num_to_merge < len(sizes) and sizes[num_to_merge] <= sum(
            sizes[:num_to_merge]
        ):
            num_to_merge += 1
        notes = notes | {
            "merged_from": (patches[num_to_merge:] or [snapshot])[0].number + 1
        }
        self._write(
            self._merged(patches[:num_to_merge], schema), label, notes, is_patch=True
        )

    def _write(
        self,
        rows: DataFrame,
        label: str,
        notes: Mapping[str, Any],
        *,
        is_patch: bool = False,
        layout: Layout = Layout(),
        wanted: Callable[[int], object] = lambda _: True,
    ) -> bool:
        """Write an edition, commit it if ``wanted(row_count)``, and return whether it committed."""
        notes = {**notes, "schema": rows.schema.jsonValue(), "layout": asdict(layout)}
        write_metrics = Observation()
        output_df = rows.observe(write_metrics, F.count("*").alias("rows"))
        if layout.folders or layout.order:
            output_df = output_df.withColumns(
                {name: F.expr(sql_expr) for name, sql_expr in layout.folders.items()}
            ).sortWithinPartitions(*layout.folders, *layout.order)
        with suppress(EditionAborted):
            with self.new_edition(label, is_patch=is_patch, notes=notes) as folder:
                output_df.write.partitionBy(*layout.folders).parquet(folder.path)
                notes["rows"] = write_metrics.get["rows"]
                if not wanted(notes["rows"]):
                    raise EditionAborted
                if not notes["rows"] and layout.folders.keys() - set(rows.columns):
                    # Readers that do not use the marker need a Parquet file for schema inference.
                    empty_dataframe(rows.sparkSession, rows.schema).write.parquet(
                        folder.path, "append"
                    )
            return True
        return False

    def _merged(
        self, newest_first: Sequence[Edition], schema: StructType | None
    ) -> DataFrame:
        updates = union_all(
            _rows_of(patch, schema).withColumn("_recency", F.lit(-index))
            for index, patch in enumerate(newest_first)
        )
        if len(newest_first) > 1:
            updates = current_rows(updates, keys=self.keys, version="_recency")
        return updates.drop("_recency")


def _new_revision(sources: Mapping[str, str] | None) -> dict[str, Any]:
    return {"revision": uuid.uuid4().hex, "sources": dict(sources or {})}


def _rows_of(
    edition: Edition, schema: StructType | None, folders: Column | None = None
) -> DataFrame:
    if schema is None and "schema" in edition.notes:
        schema = StructType.fromJson(edition.notes["schema"])
    partition_columns = edition.notes.get("layout", {}).get("folders", {})
    hidden_columns = [name for name in partition_columns if name not in schema.names]
    for name in hidden_columns:
        schema = StructType(list(schema)).add(name, "string")
    df = edition.folder.spark.read.load(
        edition.folder.path, format="parquet", schema=schema
    )
    if partition_columns and folders is not None:
        df = df.filter(folders)
    return df.drop(*hidden_columns) if hidden_columns else df
