"""A Parquet table with exactly-once batch upserts for incremental and streaming jobs.

Plain Parquet does not support MERGE, so this module implements it with standard Spark reads, joins and writes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.functions.dates import MONTH, Grain, literal
from playtally.functions.expressions import exprs
from playtally.sources.storage import CommitLog, Folder, cached, generate_unique_name

log = logging.getLogger(__name__)


@dataclass
class _Commit:
    """A commit log entry: a full snapshot of the table's metadata at one version.

    For each partition, `layers` lists its layers, oldest first, `writes` counts the writes to it, and `written` holds
    the layer added by the latest write. `batches` holds the committed batch IDs as inclusive [first, last] ranges.
    """

    number: int = 0
    layers: dict[str, list[str]] = field(default_factory=dict)
    writes: dict[str, int] = field(default_factory=dict)
    written: dict[str, str] = field(default_factory=dict)
    batches: list[list[int]] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self.batches
        )

    def add_batch(self, batch: int) -> None:
        if self.batches and batch == self.batches[-1][1] + 1:
            self.batches[-1][1] = batch
        else:
            self.batches.append([batch, batch])


class StoredTable:
    """A merge-on-read table, upserted by `keys` and partitioned into `grain` periods of the `dated_by` column.

    Each commit writes only the incoming rows, as a new layer (a set of delta files) in the affected partitions, and
    atomically records its batch ID. Compaction is tiered: every `fan_in` writes are compacted into one layer, every
    `fan_in` of those into one, and so on. Each row is therefore rewritten a logarithmic number of times.
    Keys must not be null, and a row must never move to another partition. Without keys the table is append-only.
    Rows are rebalanced by period to avoid small files; with `gather=False` they keep their existing partitioning,
    unless a merge has already shuffled them by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        dated_by: str | None = None,
        grain: Grain = MONTH,
        fan_in: int = 8,
        gather: bool = True,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._period = grain.start(dated_by) if dated_by else literal(date(1970, 1, 1))
        self._partition = f"stored_{grain.name}"
        self._dated = dated_by is not None
        self._gather = gather and self._dated
        self._fan_in = fan_in
        self._commits = CommitLog(spark, folder)

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if nothing has been committed."""
        return self._commit().number

    @property
    def periods(self) -> list[date]:
        """The start dates of the partitions that contain committed rows."""
        return sorted(map(date.fromisoformat, self._commit().layers))

    @property
    def notes(self) -> dict:
        """Custom metadata that writers have attached to their commits."""
        return self._commit().notes

    @property
    def last_written_periods(self) -> list[date]:
        """The start dates of the partitions affected by the latest write."""
        return list(map(date.fromisoformat, self._commit().written))

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write."""
        return self._resolved(
            {period: [layer] for period, layer in self._commit().written.items()}
        )

    def periods_changed_since(self, version: int) -> list[date]:
        previous = self._commit(version).layers
        current = self._commit().layers
        return [
            date.fromisoformat(period)
            for period in current
            if current[period] != previous.get(period)
        ]

    def has_batch(self, batch: int | None) -> bool:
        return self._commit().has_batch(batch)

    def periods_of(self, df: DataFrame) -> list[date]:
        """Return the start dates of the partitions that `df` would be written to."""
        return [
            period for (period,) in df.selectExpr(self._period).distinct().collect()
        ]

    def read(
        self, periods: Iterable[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of `periods` (default: all) at `version` (default: latest), isolated from later commits."""
        layers = self._commit(version).layers
        selected = (
            layers.keys()
            if periods is None
            else layers.keys() & {period.isoformat() for period in periods}
        )
        return self._resolved({period: layers[period] for period in sorted(selected)})

    def write(
        self, df: DataFrame, batch: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Upsert `df`, which must not contain duplicate keys. An already committed batch is skipped."""
        self._write(df, batch, notes, self._gather)

    def write_changes(
        self, df: DataFrame, batch: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Upsert only the new or changed rows of `df`. This requires a full table scan."""
        self.write(
            (
                df.selectExpr(*self._schema.names).subtract(self.read())
                if self.periods
                else df
            ),
            batch,
            notes,
        )

    def merge(
        self,
        updates_df: DataFrame,
        agg_exprs: Sequence[str],
        batch: int | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Like `write`, but first combine each row with the existing row for its key using the SQL `agg_exprs`."""
        if self.has_batch(batch):
            return
        if not self.periods:
            self.write(updates_df, batch, notes)
            return
        with cached(updates_df.selectExpr(*self._schema.names)) as incoming_df:
            existing_df = self._matching(incoming_df)
            # A union runs in its left side's session, and the micro-batch session has shuffles tuned for the batch.
            merged_df = (
                incoming_df.unionByName(existing_df)
                .groupBy(*self._keys)
                .agg(*exprs(*agg_exprs))
            )
            self._write(merged_df, batch, notes, gather=self._dated)

    def unused_paths(self) -> list[str]:
        """Return paths superseded by compaction or never committed. They can be deleted once all jobs have finished."""
        commit = self._commit()
        return [
            self._path(layer, period)
            for layer in Folder(self._spark, f"{self._folder}/layers").names()
            for period in self._periods_in(layer)
            if layer not in (commit.written.get(period), *commit.layers.get(period, []))
        ]

    def _write(
        self, df: DataFrame, batch: int | None, notes: Mapping | None, gather: bool
    ) -> None:
        commit = self._commit()
        if commit.has_batch(batch):
            return
        commit.number += 1
        commit.written = self._write_layer(df, commit.number, gather)
        for period, layer in commit.written.items():
            commit.layers.setdefault(period, []).append(layer)
            commit.writes[period] = commit.writes.get(period, 0) + 1
        self._fold_newest_layers(commit)
        if batch is not None:
            commit.add_batch(batch)
        commit.notes.update(notes or {})
        self._commits.add(commit.number, asdict(commit))
        log.info(
            "%s: commit %d wrote to %d periods",
            self._folder,
            commit.number,
            len(commit.written),
        )

    def _fold_newest_layers(self, commit: _Commit) -> None:
        to_compact = {}
        for period in commit.written:
            full_tiers = 0
            while commit.writes[period] % self._fan_in ** (full_tiers + 1) == 0:
                full_tiers += 1
            if full_tiers:
                to_compact[period] = commit.layers[period][
                    -full_tiers * (self._fan_in - 1) - 1 :
                ]
        if to_compact:
            for period, layer in self._write_layer(
                self._resolved(to_compact), commit.number, gather=True
            ).items():
                commit.layers[period][-len(to_compact[period]) :] = [layer]

    def _resolved(self, layers: Mapping[str, list[str]]) -> DataFrame:
        """Return the latest row for each key across the given layers of each partition."""
        path_groups = [
            [self._path(layer, period) for layer in names]
            for period, names in layers.items()
        ]
        groups_to_merge = [
            group for group in path_groups if self._keys and len(group) > 1
        ]
        passthrough_df = self._scan(
            [
                path
                for group in path_groups
                if group not in groups_to_merge
                for path in group
            ]
        )
        if not groups_to_merge:
            return passthrough_df.drop("commit")

        # The base layer usually holds most of a partition, so anti-join it with the updates instead of ranking it.
        updates_df = self._scan(
            [path for group in groups_to_merge for path in group[1:]]
        )
        unchanged_df = self._scan([group[0] for group in groups_to_merge]).join(
            updates_df, self._keys, "left_anti"
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY commit DESC) AS update_age"
        latest_df = (
            updates_df.selectExpr("*", rank_expr)
            .filter("update_age = 1")
            .drop("update_age")
        )
        return (
            passthrough_df.unionByName(unchanged_df)
            .unionByName(latest_df)
            .drop("commit")
        )

    def _matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `df`, using one scan and one join for any number of layers."""
        layers = self._commit().layers
        affected_periods = sorted(
            layers.keys() & {period.isoformat() for period in self.periods_of(df)}
        )
        paths = [
            self._path(layer, period)
            for period in affected_periods
            for layer in layers[period]
        ]
        matched_df = self._scan(paths).join(df, self._keys, "left_semi")
        if any(len(layers[period]) > 1 for period in affected_periods):
            latest_commit_expr = f"max(commit) OVER (PARTITION BY {', '.join(self._keys)}) AS newest_commit"
            matched_df = matched_df.selectExpr("*", latest_commit_expr).filter(
                "commit = newest_commit"
            )
        return matched_df.select(*self._schema.names)

    def _write_layer(self, df: DataFrame, version: int, gather: bool) -> dict[str, str]:
        """Write `df` as a new uncommitted layer, and return a mapping from each written partition to the layer name."""
        layer = generate_unique_name()
        casts = (
            f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self._schema
        )
        df = df.selectExpr(
            *casts, f"{version}L AS commit", f"{self._period} AS {self._partition}"
        )
        if gather:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint("rebalance", self._partition)
        df.write.partitionBy(self._partition).parquet(f"{self._folder}/layers/{layer}")
        return dict.fromkeys(self._periods_in(layer), layer)

    def _commit(self, version: int | None = None) -> _Commit:
        return _Commit(
            **(
                self._commits.latest()[1]
                if version is None
                else self._commits.entry(version)
            )
        )

    def _periods_in(self, layer: str) -> list[str]:
        names = Folder(self._spark, f"{self._folder}/layers/{layer}").names()
        prefix = f"{self._partition}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _path(self, layer: str, period: str) -> str:
        return f"{self._folder}/layers/{layer}/{self._partition}={period}"

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(
            StructType(list(self._schema)).add("commit", "long")
        ).parquet(*paths)
