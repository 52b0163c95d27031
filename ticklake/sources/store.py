"""Retry-safe tick, reject and candle stores on Parquet, append-only.

A *load* is one unit of ingestion: a streaming micro-batch (its epoch id) or
a batch of feed batches. Each try at a load is an *attempt*: its files are
appended under ``load_id=N/attempt=A`` partitions, and once all of its
writes are done (ticks, rejects, batch metrics, then candles) a commit marker
names the attempt. Readers take only committed attempts, so a crash between
two writes is invisible, and a rerun writes a new attempt instead of
touching the old one. Nothing is ever overwritten or deleted; files of
abandoned attempts stay unread.

The first attempt at a load is called ``a0`` and later ones get a unique
name, so the reader's filter is a range of load ids on ``a0`` plus the few
loads that needed a retry. Many loads written by one job share one attempt:
its rows lie under the first of them, and one marker commits them all.

Candles are kept as a base table plus one set of *partial* candles per load,
carrying their order keys. Reading merges them with the upsert rule (stored
open kept, incoming close wins, volumes added), which is associative, so the
result does not depend on how ticks were split into loads.
:meth:`CandleStore.compact` writes the merged state as a new base, and
:meth:`Store.fold_loads` keeps the number of loads that readers open small.

Layout under ``root``::

    ticks/trade_date=YYYY-MM-DD/load_id=N/attempt=A/
    rejects/load_id=N/attempt=A/
    batch_metrics/load_id=N/attempt=A/
    candle_partials/trade_date=YYYY-MM-DD/load_id=N/attempt=A/
    candles_compacted/N.NAME/{rows,loads}/
    ticks_compacted/N.NAME/{rows/trade_date=YYYY-MM-DD,loads}/
    ticks_from/YYYY-MM-DD   (the oldest date kept)
    _attempts/N.A   _commits/N.A   {candles,ticks}_compacted/_done/N.NAME   (empty markers)
    _together/A/   (the loads that share attempt A)   _commits_together/N.A   (an empty marker)
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schema
from ticklake.functions.time import utc_date
from ticklake.operators import candles as candle_ops

LOAD_ID = "load_id"
ATTEMPT = "attempt"
FIRST_ATTEMPT = "a0"
#: Begins the names of attempts that several loads share.
TOGETHER = "g"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_path(spark, path)
    fs.create(p, False).close()


def _parse_markers(statuses) -> list[tuple[int, str]]:
    out = []
    for status in statuses or []:
        name = status.getPath().getName()
        load, _, attempt = name.partition(".")
        if load.lstrip("-").isdigit() and attempt:
            out.append((int(load), attempt))
    return out


def _markers(spark: SparkSession, folder: str, load_id: int | None = None) -> list[tuple[int, str]]:
    """``(load_id, attempt)`` of the ``N.A`` marker files in ``folder``.

    With ``load_id`` only that load's markers are listed, through a glob on
    its ``N.`` prefix, so a per-batch check does not list every marker.
    """
    if load_id is not None:
        fs, p = _hadoop_path(spark, f"{folder}/{int(load_id)}.*")
        return _parse_markers(fs.globStatus(p))
    fs, p = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return _parse_markers(fs.listStatus(p))


def append_attempt(df: DataFrame, path: str, partition_cols: list[str], load_id: int, attempt: str) -> None:
    """Appends ``df`` as one attempt of a load under ``partition_cols + [load_id, attempt]``."""
    (
        df.withColumn(LOAD_ID, F.lit(int(load_id)).cast("long"))
        .withColumn(ATTEMPT, F.lit(attempt))
        .write.mode("append")
        .partitionBy(*partition_cols, LOAD_ID, ATTEMPT)
        .parquet(path)
    )


def _runs(ids: list[int]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for n in sorted(set(ids)):
        if runs and n == runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], n)
        else:
            runs.append((n, n))
    return runs


def _any_of(conds: list[Column]) -> Column:
    """True where one of the conditions is; nested in halves, so that thousands of them stay shallow."""
    if len(conds) == 1:
        return conds[0]
    half = len(conds) // 2
    return _any_of(conds[:half]) | _any_of(conds[half:])


def committed_only(df: DataFrame, committed: dict[int, str]) -> DataFrame:
    """Rows of committed attempts, as a partition filter.

    Loads committed on their first attempt become ranges of ``load_id`` on
    ``attempt = 'a0'`` (normally a single range); retried loads and those
    written together are found by their attempt name.
    """
    if not committed:
        return df.where(F.lit(False))
    firsts = [n for n, a in committed.items() if a == FIRST_ATTEMPT]
    retried = sorted({a for a in committed.values() if a != FIRST_ATTEMPT})
    conds: list[Column] = []
    if firsts:
        runs = _runs(firsts)
        ranges = [F.col(LOAD_ID).between(lo, hi) for lo, hi in runs if lo < hi]
        if single := [lo for lo, hi in runs if lo == hi]:
            ranges.append(F.col(LOAD_ID).isin(single))
        conds.append((F.col(ATTEMPT) == F.lit(FIRST_ATTEMPT)) & _any_of(ranges))
    if retried:
        conds.append(F.col(ATTEMPT).isin(retried))
    return df.where(_any_of(conds))


class CommitLog:
    """Attempt and commit markers of the loads of one store."""

    _RUNS = "first long, last long, attempt string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self, load_id: int) -> str:
        """Names a new attempt at ``load_id``: ``a0`` the first time, a unique name after."""
        tried = _markers(self.spark, f"{self.root}/_attempts", load_id)
        attempt = FIRST_ATTEMPT if not tried else f"r{len(tried):06d}{uuid.uuid4().hex[:16]}"
        _touch(self.spark, f"{self.root}/_attempts/{int(load_id)}.{attempt}")
        return attempt

    def begin_all(self, loads: list[int]) -> str:
        """Names one new attempt at several loads, whose rows are all written as those of the first."""
        if len(loads) == 1:
            return self.begin(loads[0])
        attempt = f"{TOGETHER}{uuid.uuid4().hex}"
        _touch(self.spark, f"{self.root}/_attempts/{int(loads[0])}.{attempt}")
        return attempt

    def commit(self, load_id: int, attempt: str) -> None:
        """Makes ``attempt`` the visible content of ``load_id``; call after all of its writes."""
        _touch(self.spark, f"{self.root}/_commits/{int(load_id)}.{attempt}")

    def commit_all(self, loads: list[int], attempt: str) -> None:
        """Makes an attempt of :meth:`begin_all` the visible content of all its loads at once."""
        if len(loads) == 1:
            self.commit(loads[0], attempt)
            return
        runs = self.spark.createDataFrame([(first, last, attempt) for first, last in _runs(loads)], self._RUNS)
        runs.coalesce(1).write.parquet(f"{self.root}/_together/{attempt}")
        _touch(self.spark, f"{self.root}/_commits_together/{int(loads[0])}.{attempt}")

    def committed_together(self) -> dict[int, str]:
        """Committed loads that share an attempt with others."""
        shared = [attempt for _, attempt in _markers(self.spark, f"{self.root}/_commits_together")]
        if not shared:
            return {}
        runs = self.spark.read.schema(self._RUNS).parquet(*[f"{self.root}/_together/{a}" for a in shared]).collect()
        return {n: r["attempt"] for r in runs for n in range(r["first"], r["last"] + 1)}

    def committed(self) -> dict[int, str]:
        """Committed loads and their attempts (the latest attempt of a load wins)."""
        return self.committed_together() | dict(sorted(_markers(self.spark, f"{self.root}/_commits")))

    def is_committed(self, load_id: int) -> bool:
        return bool(_markers(self.spark, f"{self.root}/_commits", load_id)) or load_id in self.committed_together()

    def abandoned(self) -> list[tuple[int, str]]:
        """Attempts that were begun but are not the committed attempt of their load.

        Their files are never read. The library deletes nothing; this list is
        for an operator's housekeeping once no writer can still be running them.
        """
        committed = self.committed()
        return sorted((n, a) for n, a in _markers(self.spark, f"{self.root}/_attempts") if committed.get(n) != a)

    def fix_load_kind(self, kind: str) -> None:
        """Records what load ids mean in this store, or checks it against the recorded meaning.

        ``kind`` is ``stream`` (load ids are a stream's epoch ids) or
        ``batches-N`` (load ``k`` holds feed batches ``k*N`` to ``k*N + N - 1``).
        Mixing kinds in one store would give the same messages two load ids
        and store them twice, or skip new ones as already committed.
        """
        fs, p = _hadoop_path(self.spark, f"{self.root}/_load_kind")
        known = sorted(s.getPath().getName() for s in (fs.listStatus(p) if fs.exists(p) else []))
        if not known:
            _touch(self.spark, f"{self.root}/_load_kind/{kind}")
        elif known != [kind]:
            raise ValueError(f"store {self.root} holds loads of kind {known[0]!r}; this run uses {kind!r}")


class Compactions:
    """Tables that loads of a store were folded into, each with the list of exactly these loads and attempts.

    A whole table takes the place of all before it; any other adds to them.
    """

    WHOLE, ADDED = "w", "c"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def live(self) -> tuple[list[str], dict[int, str]]:
        """The tables to read, the oldest first, and the loads they cover with their latest attempts."""
        done = sorted(_markers(self.spark, f"{self.folder}/_done"))
        done = done[max((i for i, (_, name) in enumerate(done) if name.startswith(self.WHOLE)), default=0):]
        if not done:
            return [], {}
        paths = [f"{self.folder}/{number}.{name}" for number, name in done]
        rows = self.spark.read.schema("number long, first long, last long, attempt string").parquet(*[f"{p}/loads" for p in paths]).collect()
        covered = {n: r["attempt"] for r in sorted(rows, key=lambda r: r["number"]) for n in range(r["first"], r["last"] + 1)}
        return [f"{p}/rows" for p in paths], covered

    def has_whole(self, paths: list[str]) -> bool:
        return bool(paths) and paths[0].rsplit("/", 2)[1].partition(".")[2].startswith(self.WHOLE)

    def write(self, rows: DataFrame, loads: dict[int, str], partition_by: list[str], options: dict[str, int], whole: bool) -> None:
        """Writes a table that covers ``loads``; readers switch to it once it is complete."""
        done = _markers(self.spark, f"{self.folder}/_done")
        number = max(done)[0] + 1 if done else 0
        name = f"{number}.{self.WHOLE if whole else self.ADDED}{uuid.uuid4().hex[:16]}"
        rows.write.options(**options).partitionBy(*partition_by).parquet(f"{self.folder}/{name}/rows")
        covered = [(number, first, last, attempt) for attempt in sorted(set(loads.values())) for first, last in _runs([n for n, a in loads.items() if a == attempt])]
        self.spark.createDataFrame(covered, "number long, first long, last long, attempt string").coalesce(1).write.parquet(f"{self.folder}/{name}/loads")
        _touch(self.spark, f"{self.folder}/_done/{name}")


class TickStore:
    """Typed ticks partitioned by UTC date, load and attempt, optionally over a base table."""

    STORED = T.StructType(list(schema.TICK.fields) + [
        T.StructField("trade_date", T.DateType()),
        T.StructField(LOAD_ID, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/ticks"
        self.base_path = base_path
        self.log = CommitLog(spark, self.root)
        self.compactions = Compactions(spark, f"{self.root}/ticks_compacted")

    def write(self, ticks: DataFrame, load_id: int, attempt: str) -> None:
        """Appends one attempt's ticks; cancels and unknown types included."""
        out = ticks.select(*schema.TICK_COLUMNS).withColumn("trade_date", utc_date(F.col("ts")))
        append_attempt(out, self.path, ["trade_date"], load_id, attempt)

    def append(self, ticks: DataFrame, load_id: int) -> None:
        """Stores ``ticks`` as load ``load_id`` in one call, in place of what was stored as that load.

        A load that was written together with others can't be replaced alone.
        """
        if load_id in self.log.committed_together():
            raise ValueError(f"load {load_id} of {self.root} was written together with others")
        attempt = self.log.begin(load_id)
        self.write(ticks, load_id, attempt)
        self.log.commit(load_id, attempt)

    def loads(self, committed: dict[int, str] | None = None) -> DataFrame:
        """Rows of the given ``{load: attempt}`` (default: all committed loads), with ``trade_date``."""
        committed = self.log.committed() if committed is None else committed
        return self._rows(committed).drop(LOAD_ID, ATTEMPT)

    def _rows(self, committed: dict[int, str]) -> DataFrame:
        if not committed or not _path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.STORED)
        return committed_only(self.spark.read.schema(self.STORED).parquet(self.path), committed)

    def drop_before(self, day: date) -> None:
        """Removes the ticks of all dates before ``day``, for good: late ones too, whenever they arrive.

        Readers pass over them from now on and compactions leave them out; no file is deleted.
        """
        marker = f"{self.root}/ticks_from/{day.isoformat()}"
        if not _path_exists(self.spark, marker):
            _touch(self.spark, marker)

    def _kept(self, rows: DataFrame) -> DataFrame:
        fs, folder = _hadoop_path(self.spark, f"{self.root}/ticks_from")
        days = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return rows.where(F.col("trade_date") >= F.lit(max(days)).cast("date")) if days else rows

    def read(self) -> DataFrame:
        """The base table (if any), the compacted loads and every other committed load, from the oldest date kept."""
        stored = self._stored(self.log.committed())
        if self.base_path is None:
            return self._kept(stored)
        base = self.spark.read.schema(schema.TICK).parquet(self.base_path)
        return self._kept(base.withColumn("trade_date", utc_date(F.col("ts"))).unionByName(stored))

    def _stored(self, committed: dict[int, str]) -> DataFrame:
        paths, covered = self.compactions.live()
        rest = self.loads({n: a for n, a in committed.items() if covered.get(n) != a})
        if not paths:
            return rest
        # A load written again after its compaction is read from its own files; its old rows are passed over.
        current = {n: a for n, a in committed.items() if covered.get(n) == a}
        folded = [committed_only(self.spark.read.schema(self.STORED).parquet(p), current) for p in paths]
        return reduce(DataFrame.unionByName, folded).drop(LOAD_ID, ATTEMPT).unionByName(rest)

    def compact(self, rows_per_file: int = 5_000_000) -> int | None:
        """Rewrites the loads committed since the last compaction as few large files per date.

        Frequent triggers leave small files per load and date; this folds
        them into one set, partitioned by ``trade_date``. Loads committed or
        written again meanwhile or later stay as they are. Nothing is deleted
        and nothing rewritten twice. Returns the last load id covered.
        """
        committed = self.log.committed()
        covered = self.compactions.live()[1]
        new = {n: a for n, a in committed.items() if covered.get(n) != a}
        if new:
            # No shuffle: each scan split (small files packed up to maxPartitionBytes)
            # writes its own larger files, sorted so row groups prune symbol and time.
            rows = self._kept(self._rows(new)).sortWithinPartitions("trade_date", "symbol", "ts")
            self.compactions.write(rows, new, ["trade_date"], {"maxRecordsPerFile": int(rows_per_file)}, whole=False)
        return max(committed, default=None)


class RejectStore:
    """Quarantined messages with their reason, partitioned by load and attempt."""

    STORED = T.StructType(list(schema.REJECT.fields) + [
        T.StructField(LOAD_ID, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/rejects"
        self.log = CommitLog(spark, root)

    def write(self, rejects: DataFrame, load_id: int, attempt: str) -> None:
        out = rejects.select(*[f.name for f in schema.REJECT.fields])
        append_attempt(out, self.path, [], load_id, attempt)

    def read(self) -> DataFrame:
        if not _path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema.REJECT)
        rows = self.spark.read.schema(self.STORED).parquet(self.path)
        return committed_only(rows, self.log.committed()).drop(LOAD_ID, ATTEMPT)


_KEY = T.StructType([
    T.StructField("rank", T.IntegerType(), False),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])


class CandleStore:
    """One-second candle state: a base table plus partial candles per load, merged on read."""

    #: Tables of merged loads that readers open beside the base.
    MAX_ADDED = 32

    PARTIALS = T.StructType(list(schema.CANDLE.fields) + [
        T.StructField("open_key", _KEY),
        T.StructField("close_key", _KEY),
        T.StructField("trade_date", T.DateType()),
        T.StructField(LOAD_ID, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None, width=1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/candle_partials"
        self.base_path = base_path
        self.width = width
        self.log = CommitLog(spark, self.root)
        self.compactions = Compactions(spark, f"{self.root}/candles_compacted")

    def write(self, ticks: DataFrame, load_id: int, attempt: str) -> None:
        """Appends the partial candles of one attempt's non-cancel ticks."""
        partials = candle_ops.incoming_partials(ticks, self.width)
        out = partials.withColumn("trade_date", utc_date(F.col("ts_bucket")))
        append_attempt(out, self.path, ["trade_date"], load_id, attempt)

    def apply(self, ticks: DataFrame, load_id: int) -> None:
        """Merges ``ticks`` as load ``load_id`` in one call; a load already committed is left as it is."""
        if self.log.is_committed(load_id):
            return
        attempt = self.log.begin(load_id)
        self.write(ticks, load_id, attempt)
        self.log.commit(load_id, attempt)

    def apply_loads(self, ticks: DataFrame, load_id: str) -> None:
        """Merges many loads in one job; the column ``load_id`` tells each tick's load. Committed loads are left as they are."""
        ticks = ticks.where(F.col(load_id).isNotNull())
        present = {r[0] for r in ticks.select(load_id).distinct().collect()}
        known = present & set(self.log.committed())
        new = sorted(present - known)
        if not new:
            return
        if known:
            ticks = ticks.join(self.spark.createDataFrame([(n,) for n in known], f"{load_id} long"), load_id, "left_anti")
        attempt = self.log.begin_all(new)
        self.write(ticks, new[0], attempt)
        self.log.commit_all(new, attempt)

    def _partials(self, loads: dict[int, str], since=None) -> list[DataFrame]:
        if not loads or not _path_exists(self.spark, self.path):
            return []
        rows = committed_only(self.spark.read.schema(self.PARTIALS).parquet(self.path), loads)
        if since is not None:
            rows = rows.where(F.col("trade_date") >= F.lit(since.date()))
        return [rows.drop(LOAD_ID, ATTEMPT, "trade_date")]

    def _merged(self, committed: dict[int, str], since=None) -> DataFrame:
        """Base and committed partials, merged but with their order keys."""
        paths, covered = self.compactions.live()
        parts = [candle_ops.stored_as_partials(self.spark.createDataFrame([], schema.CANDLE))]
        columns = T.StructType([f for f in self.PARTIALS.fields if f.name not in ("trade_date", LOAD_ID, ATTEMPT)])
        if paths:
            parts.append(self.spark.read.schema(columns).parquet(*paths))
        if self.base_path is not None and not self.compactions.has_whole(paths):
            parts.append(candle_ops.stored_as_partials(self.spark.read.schema(schema.CANDLE).parquet(self.base_path)))
        parts += self._partials({n: a for n, a in committed.items() if n not in covered}, since)
        if since is not None:
            parts = [p.where(F.col("ts_bucket") >= F.lit(since)) for p in parts]
        return candle_ops.merge_candles(*parts)

    def read(self, since=None) -> DataFrame:
        """Merged candles: one row per ``(ts_bucket, symbol)``.

        ``since`` (a UTC datetime) keeps buckets at or after it and prunes
        partial-candle partitions of earlier dates before the merge.
        """
        return candle_ops.as_candles(self._merged(self.log.committed(), since))

    def compact(self) -> int | None:
        """Folds all committed loads into a new base, order keys included; returns the last load id covered.

        Readers see the same candles before and after, also when loads with
        lower ids are committed later.
        """
        committed = self.log.committed()
        paths, covered = self.compactions.live()
        if set(committed) - set(covered) or len(paths) > 1:
            self.compactions.write(self._merged(committed), committed, [], {}, whole=True)
        return max(committed, default=None)

    def fold(self) -> None:
        """Merges the loads committed since the last compaction with each other, but not into the base.

        After ``MAX_ADDED`` times, the base is written anew.
        """
        committed = self.log.committed()
        paths, covered = self.compactions.live()
        if len(paths) > self.MAX_ADDED:
            self.compact()
            return
        new = {n: a for n, a in committed.items() if n not in covered}
        if new and (parts := self._partials(new)):
            self.compactions.write(candle_ops.merge_candles(*parts), new, [], {}, whole=False)

    def replace(self, candles: DataFrame) -> None:
        """Puts ``candles`` in place of the whole table; loads committed later are merged into them."""
        committed = self.log.committed()
        self.compactions.write(candle_ops.stored_as_partials(candles), committed, [], {}, whole=True)


class MetricsStore:
    """Per-feed-batch ingest metrics, partitioned by load and attempt."""

    STORED = T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("cancels", T.LongType()),
        T.StructField("candles", T.LongType()),
        T.StructField(LOAD_ID, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/batch_metrics"
        self.log = CommitLog(spark, root)

    def write(self, metrics: DataFrame, load_id: int, attempt: str) -> None:
        out = metrics.select(*[f.name for f in self.STORED.fields if f.name not in (LOAD_ID, ATTEMPT)])
        append_attempt(out, self.path, [], load_id, attempt)

    def read(self) -> DataFrame:
        """Metrics of every committed load, one row per feed batch and load."""
        if not _path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.STORED).drop(LOAD_ID, ATTEMPT)
        rows = self.spark.read.schema(self.STORED).parquet(self.path)
        return committed_only(rows, self.log.committed()).drop(LOAD_ID, ATTEMPT)


class Store:
    """The consumer's tables (ticks, rejects, candles, batch metrics) and their shared commit log."""

    def __init__(self, spark: SparkSession, root: str, base_ticks: str | None = None,
                 base_candles: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ticks = TickStore(spark, self.root, base_ticks)
        self.rejects = RejectStore(spark, self.root)
        self.candles = CandleStore(spark, self.root, base_candles)
        self.metrics = MetricsStore(spark, self.root)
        self.log = CommitLog(spark, self.root)

    def begin(self, load_id: int, *also: int) -> str:
        """Starts an attempt at a load, or at several that are written as the first; pass the returned name to each write and to :meth:`commit`."""
        return self.log.begin_all([load_id, *also])

    def append_ticks(self, ticks: DataFrame, load_id: int, attempt: str) -> None:
        """Stores one attempt's decoded ticks (cancels included)."""
        self.ticks.write(ticks, load_id, attempt)

    def quarantine(self, rejects: DataFrame, load_id: int, attempt: str) -> None:
        """Stores one attempt's rejected messages with their reasons."""
        self.rejects.write(rejects, load_id, attempt)

    def upsert_candles(self, ticks: DataFrame, load_id: int, attempt: str) -> None:
        """Merges one attempt's non-cancel ticks into the candle state (as partials, merged on read)."""
        self.candles.write(ticks, load_id, attempt)

    def record_metrics(self, metrics: DataFrame, load_id: int, attempt: str) -> None:
        """Stores one attempt's per-feed-batch counts (see ``operators.metrics``)."""
        self.metrics.write(metrics, load_id, attempt)

    def commit(self, load_id: int, attempt: str, *also: int) -> None:
        """Makes the attempt visible to readers; call after all of its writes."""
        self.log.commit_all([load_id, *also], attempt)

    def fold_loads(self) -> None:
        """Folds the loads committed since the last time, so that readers open few files."""
        self.ticks.compact()
        self.candles.fold()
