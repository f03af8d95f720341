"""Tables kept as a snapshot plus the changes since, merged when they are read.

An update appends only its own rows and then one small record that names them. Readers
take the last snapshot and the changes recorded after it, so an update that is
interrupted at any point has no effect, and running it again gives the full result.
Updates carry the number of their batch, and a batch that was applied before is skipped.

* merge_latest: last write wins per key (largest arrival number).
* merge_additive: counters and sums add up per key.
* append: rows are kept as they come; the caller takes care that none comes twice.
* correct: changes to sums that no batch brought, once per named run.

`compact` folds the changes into a new snapshot and records it; updates do so themselves
once many changes have gathered. One run at a time may compact or correct a table, also
while a batch is being written. Written files are never changed; old ones stay until the
storage's own retention removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardpulse.operators.ranking import latest_per_key

# Recorded changes that are folded into a snapshot at the latest.
MOST_CHANGES = 100
RECORD = "batch bigint, folders array<string>, schema string, rule string, run string, number bigint"


@dataclass(frozen=True)
class Rule:
    """How rows of one key become one: the latest, the sums of some columns, or not at all.

    Rows are stored in folders by the columns of `folders`, which readers can skip.
    """

    kind: str
    keys: tuple[str, ...] = ()
    by: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()

    def reduce(self, rows: DataFrame) -> DataFrame:
        if self.kind == "latest":
            return latest_per_key(rows, self.keys, self.by[0])
        if self.kind == "sum":
            types = dict(rows.dtypes)
            return rows.groupBy(*self.keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in self.by])
        return rows

    def write(self, rows: DataFrame, path: str) -> str:
        """Write rows to a new folder of the table."""
        folder = f"{path}/rows/{uuid.uuid4().hex}"
        if self.folders:
            rows.hint("rebalance", *map(F.col, self.folders)).write.partitionBy(*self.folders).parquet(folder)
        else:
            rows.write.parquet(folder)
        return folder


@dataclass(frozen=True)
class State:
    """What readers see: the snapshot's folders and the folders of newer changes, by batch and run."""

    number: int
    last_batch: int
    schema: StructType
    rule: Rule
    snapshot: list[str]
    changes: dict[tuple[int, str | None], list[str]]

    @property
    def changed_folders(self) -> list[str]:
        return [folder for folders in self.changes.values() for folder in folders]


def _records(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema(RECORD).parquet(path).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def current_state(spark: SparkSession, path: str) -> State | None:
    """The last snapshot and the changes recorded since, or None before the first update."""
    last = max(_records(spark, f"{path}/snapshots"), key=lambda r: r["number"], default=None)
    number, upto = (last["number"], last["batch"]) if last else (0, -1)
    newer = _records(spark, f"{path}/changes/{number}")
    if last:
        # A batch that was being written during the compaction is recorded beside the older ones.
        newer += [r for r in _records(spark, f"{path}/changes/{number - 1}") if r["batch"] > upto and not r["run"]]
    known = last or next(iter(newer), None)
    if known is None:
        return None
    rule = Rule(**{name: v if name == "kind" else tuple(v) for name, v in json.loads(known["rule"]).items()})
    schema = StructType.fromJson(json.loads(known["schema"]))
    changes = {(r["batch"], r["run"]): r["folders"] for r in sorted(newer, key=lambda r: (r["batch"], r["run"] or ""))}
    return State(number, max((batch for batch, _ in changes), default=upto), schema, rule, last["folders"] if last else [], changes)


def _record(
    spark: SparkSession, path: str, batch: int, folders: list[str], schema: StructType, rule: Rule, run: str | None = None, number: int | None = None
) -> None:
    """Publish rows. A single file, so the record appears as a whole or not at all."""
    row = (batch, folders, schema.json(), json.dumps(asdict(rule)), run, number)
    spark.createDataFrame([row], RECORD).coalesce(1).write.mode("append").parquet(path)


def _read(spark: SparkSession, state: State, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], state.schema)
    # Folders that are split by columns have to be read one by one.
    reads = [[f] for f in folders] if state.rule.folders else [folders]
    return reduce(DataFrame.unionAll, [spark.read.schema(state.schema).parquet(*paths).select(*state.schema.names) for paths in reads])


def _merged(spark: SparkSession, state: State) -> DataFrame:
    """The rows as they stand. Snapshot rows whose key did not change are passed on as they are."""
    folders = state.changed_folders
    if state.rule.kind == "append":
        return _read(spark, state, [*state.snapshot, *folders])
    changes = _read(spark, state, folders)
    if not state.snapshot:
        return state.rule.reduce(changes)
    if not folders:
        return _read(spark, state, state.snapshot)
    old, changed = _read(spark, state, state.snapshot), changes.select(*state.rule.keys).distinct()
    same = [old[k].eqNullSafe(changed[k]) for k in state.rule.keys]
    return old.join(changed, same, "left_anti").unionByName(state.rule.reduce(old.join(changed, same, "left_semi").unionByName(changes)))


def _update(spark: SparkSession, path: str, changes: DataFrame, rule: Rule, batch_id: int | None, run: str | None = None) -> None:
    state = current_state(spark, path)
    if state and (run is None and batch_id is not None and batch_id <= state.last_batch or run and run in _runs(spark, path, state)):
        return
    if run:
        batch = state.last_batch if state else -1
    else:
        batch = batch_id if batch_id is not None else state.last_batch + 1 if state else 0
    folder = rule.write(rule.reduce(changes), path)
    _record(spark, f"{path}/changes/{state.number if state else 0}", batch, [folder], changes.schema, rule, run)
    if state and len(state.changes) >= MOST_CHANGES:
        compact(spark, path)


def _runs(spark: SparkSession, path: str, state: State) -> set[str]:
    """Names of all corrections applied so far."""
    return {r["run"] for log in range(state.number + 1) for r in _records(spark, f"{path}/changes/{log}")}


def merge_latest(
    spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str], seq: str, batch_id: int | None = None
) -> None:
    """Upsert rows into a keyed table: per key the row with the largest seq wins.

    Without a batch number every call counts as new, which is harmless for repeated rows.
    """
    _update(spark, path, changes, Rule("latest", tuple(keys), (seq,)), batch_id)


def merge_additive(
    spark: SparkSession, path: str, delta: DataFrame, keys: Sequence[str], values: Sequence[str], batch_id: int, folders: Sequence[str] = ()
) -> None:
    """Add one batch's per-key deltas to a keyed table, at most once per batch."""
    _update(spark, path, delta.select(*keys, *values), Rule("sum", tuple(keys), tuple(values), tuple(folders)), batch_id)


def correct(spark: SparkSession, path: str, delta: DataFrame, run: str) -> None:
    """Add per-key deltas that belong to no batch to an existing table of sums, at most once per run name."""
    state = current_state(spark, path)
    _update(spark, path, delta.select(*state.schema.names), state.rule, None, run)


def append(spark: SparkSession, path: str, rows: DataFrame, batch_id: int) -> None:
    """Add one batch's rows, at most once per batch."""
    _update(spark, path, rows, Rule("append"), batch_id)


def compact(spark: SparkSession, path: str) -> None:
    """Fold all changes into a new snapshot; later reads start from it.

    Appended rows are final, so only the changes are rewritten, next to the older part of
    the snapshot.
    """
    state = current_state(spark, path)
    if state is None or not state.changes:
        return
    if state.rule.kind == "append":
        # Few rows can come in many small files.
        folders = [*state.snapshot, state.rule.write(_read(spark, state, state.changed_folders).hint("rebalance"), path)]
    else:
        folders = [state.rule.write(_merged(spark, state).hint("rebalance"), path)]
    _record(spark, f"{path}/snapshots", state.last_batch, folders, state.schema, state.rule, number=state.number + 1)


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current rows of a table, in the given column order."""
    state = current_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"nothing was written to {path}")
    return _merged(spark, state).select(*(columns or state.schema.names))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows that one batch wrote, or None if it was not applied."""
    state = current_state(spark, path)
    if state is None or batch_id > state.last_batch:
        return None
    for log in range(state.number, -1, -1):
        for record in _records(spark, f"{path}/changes/{log}"):
            if record["batch"] == batch_id and not record["run"]:
                return _read(spark, state, record["folders"])
    return None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last snapshot alone."""
    state = current_state(spark, path)
    if state is None or not state.snapshot:
        raise FileNotFoundError(f"no snapshot of {path}")
    return _read(spark, state, state.snapshot)
