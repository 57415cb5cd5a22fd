"""Incremental bucket features (and optional predictions) over arriving snapshot files.

Snapshot files arrive in any order; rows may be late (a bucket gets more
snapshots after it was first seen) or redelivered (copies of a snapshot, same
``seq``). A bucket's features depend on its own snapshots and on the last
snapshot of the stock's previous bucket, so a new row changes its own bucket
and possibly the next bucket of the same stock.

Each micro-batch (``foreachBatch``) does, with batch id ``N``:

1. store the batch's rows under ``snapshots/batch_id=N``, partitioned by a
   ``time_id`` block so that step 2 reads only the blocks it needs;
2. recompute the summaries (sum of squared inner returns, first and last
   log-WAP; see :mod:`tickvol.operators.book`) of every bucket the batch
   touched, from all stored rows of those buckets, and store them under
   ``summaries/batch_id=N`` (by time block), with the touched
   ``(stock_id, block)`` pairs under ``blocks/batch_id=N``, a small index;
3. link the latest summaries of the touched blocks and of each stock's
   nearest non-empty blocks around them, and store the features of the
   touched buckets and of their successors under ``features/batch_id=N``
   (and, with a scorer, their predictions under ``outputs/batch_id=N``).

The stores are append-only and versioned by batch id; reading takes the latest
version of each key, which is an upsert by key.

:meth:`BucketFeatureStream.compact` writes a base: all tables together, snapshots
included, with one version of each key and one copy of each snapshot. Every attempt
writes a folder of its own, and the base counts from the moment its ``_COMPLETE``
mark exists, so all tables switch at once and an interrupted attempt is never read.
From then on readers and later batches take the newest base plus the batches after
it, so neither their work nor the files they open grow with the number of batches.
What a base replaces is no longer read; it can be deleted once no reader that
started earlier is running.

Structured Streaming's checkpoint records which files each batch read; after a stop,
the restarted query replays an unfinished batch with the same id and files. A batch
write whose folder is already complete is skipped, so a replay neither loses nor
doubles rows, and the result does not depend on how rows were grouped into
files or batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvol import schemas
from tickvol.operators import book as B
from tickvol.session import create_mark, matching_paths, path_exists
from tickvol.sources.tables import normalise_nan

KEYS = ["stock_id", "time_id"]
BLOCK = "_tblk"
TABLES = ("snapshots", "summaries", "blocks", "features", "outputs")
#: Marks a base as complete.
COMPLETE = "_COMPLETE"


def _block(width: int):
    return F.floor(F.col("time_id") / F.lit(width)).cast("long")


def latest_by_key(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The row with the highest version per key (merge-on-read upsert)."""
    others = [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(*keys, "_row.*")


def model_scorer(model_path: str, target: str = "target") -> Callable[[DataFrame], DataFrame]:
    """A scorer for :class:`BucketFeatureStream`: the saved model, loaded once, predicts ``row_id, target``."""
    model = PipelineModel.load(model_path)

    def score(features: DataFrame) -> DataFrame:
        return model.transform(features).select("row_id", F.col("prediction").alias(target))

    return score


class BucketFeatureStream:
    """Keeps bucket features (and predictions) current while snapshot files arrive.

    ``compact_every`` compacts the stored tables after every that many
    batches; without it, call :meth:`compact` now and then.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        scorer: Callable[[DataFrame], DataFrame] | None = None,
        output_keys: list[str] | None = None,
        block_width: int = B.DEFAULT_BLOCK_WIDTH,
        max_files_per_trigger: int = 64,
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.scorer = scorer
        self.output_keys = output_keys or ["row_id"]
        self.block_width = block_width
        self.max_files_per_trigger = max_files_per_trigger
        self.compact_every = compact_every

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _batches(self, name: str, mark: str = "/_SUCCESS") -> list[int]:
        """Ids of the completely stored batches of a table, in order."""
        marks = matching_paths(self.spark, f"{self._path(name)}/batch_id=*{mark}")
        return sorted(int(m.removesuffix(mark).rsplit("batch_id=", 1)[1]) for m in marks)

    def _base(self) -> tuple[str | None, int]:
        """The newest complete base and the last batch that it covers."""
        marks = matching_paths(self.spark, f"{self._path('base')}/upto=*/*/{COMPLETE}")
        found = max(((int(m.rsplit("/", 3)[1].removeprefix("upto=")), m.removesuffix(f"/{COMPLETE}")) for m in marks), default=None)
        return (found[1], found[0]) if found else (None, -1)

    def versions(self, name: str) -> DataFrame:
        """Every stored version of a table: the newest base plus the batches after it."""
        base, upto = self._base()
        root = self._path(name)
        folders = [f"{root}/batch_id={n}" for n in self._batches(name) if n > upto]
        parts = [self.spark.read.option("basePath", root).parquet(*folders)] if folders else []
        if base and path_exists(self.spark, f"{base}/{name}"):
            parts.insert(0, self.spark.read.parquet(f"{base}/{name}"))
        if not parts:
            raise ValueError(f"no {name} are stored under {self.state_dir}")
        return reduce(lambda a, b: a.unionByName(b), parts)

    def _current(self, name: str, upto: int) -> DataFrame:
        """One row per key of a table, as of batch ``upto``."""
        stored = self.versions(name).where(F.col("batch_id") <= upto)
        if name == "snapshots":
            # The largest table moves once: ordered by time block and bucket, copies meet and a block's rows lie together.
            stored = stored.repartitionByRange(BLOCK, *KEYS)
        keys = {"snapshots": [BLOCK, *KEYS, "seq"], "blocks": ["stock_id", BLOCK], "outputs": self.output_keys}.get(name, KEYS)
        if name in ("snapshots", "blocks"):  # rows with equal keys are copies
            current = stored.drop("batch_id").dropDuplicates(keys)
        else:
            current = latest_by_key(stored, keys)
        return current.withColumn("batch_id", F.lit(upto))

    def compact(self) -> None:
        """Stores all tables anew as one base, up to the last batch that is complete in all of them.

        It can run between batches or beside the stream. Without a new batch it does nothing.
        """
        upto = max(self._batches("done", mark=""), default=-1)
        if upto <= self._base()[1]:
            return
        folder = f"{self._path('base')}/upto={upto}/{uuid.uuid4().hex[:12]}"
        for name in TABLES:
            if not self._batches(name):
                continue
            current = self._current(name, upto)
            if name == "snapshots":
                current.write.partitionBy(BLOCK).parquet(f"{folder}/{name}")
            elif name == "summaries":
                # Files by size within each time block, also where one block holds most rows.
                current.hint("rebalance", F.col(BLOCK)).write.partitionBy(BLOCK).parquet(f"{folder}/{name}")
            else:
                current.write.parquet(f"{folder}/{name}")
        create_mark(self.spark, f"{folder}/{COMPLETE}")

    def _write_once(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
        """Writes a batch folder unless a complete one is already there."""
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = normalise_nan(batch.select(*[f.name for f in schemas.BOOK.fields]))
        if rows.isEmpty():  # an empty file brings nothing, and a folder without data has no schema to read back
            return
        self._write_once(
            rows.withColumn(BLOCK, _block(self.block_width)),
            f"{self._path('snapshots')}/batch_id={batch_id}",
            [BLOCK],
        )
        touched = (
            spark.read.parquet(f"{self._path('snapshots')}/batch_id={batch_id}")
            .select(*KEYS, BLOCK)
            .distinct()
        )
        blocks = [r[BLOCK] for r in touched.select(BLOCK).distinct().collect()]  # few: a block spans many windows
        stored = self.versions("snapshots").where(F.col(BLOCK).isin(blocks)).drop("batch_id")
        bucket_rows = stored.join(touched, [*KEYS, BLOCK], "left_semi").drop(BLOCK)
        summaries = B.bucket_summaries(bucket_rows).withColumn(BLOCK, _block(self.block_width))
        self._write_once(summaries, f"{self._path('summaries')}/batch_id={batch_id}", [BLOCK])
        self._write_once(
            touched.select("stock_id", BLOCK).distinct(), f"{self._path('blocks')}/batch_id={batch_id}"
        )

        # Relink only the touched blocks and each stock's nearest non-empty block on
        # either side: enough to give every touched bucket and its successor the
        # right predecessor, without reading the other blocks' summaries.
        index = self.versions("blocks").select("stock_id", F.col(BLOCK).cast("long").alias(BLOCK)).distinct()
        around = Window.partitionBy("stock_id").orderBy(BLOCK)
        index = index.select(
            "stock_id",
            BLOCK,
            F.lag(BLOCK).over(around).alias("_before"),
            F.lead(BLOCK).over(around).alias("_after"),
        )
        hit = index.join(touched.select("stock_id", BLOCK).distinct(), ["stock_id", BLOCK], "left_semi")
        needed = (
            hit.select("stock_id", F.explode(F.array(BLOCK, "_before", "_after")).alias(BLOCK))
            .where(F.col(BLOCK).isNotNull())
            .distinct()
        )
        stored_summaries = self.versions("summaries")
        if BLOCK not in stored_summaries.columns:
            stored_summaries = stored_summaries.withColumn(BLOCK, _block(self.block_width))
        versions = stored_summaries.join(needed, ["stock_id", BLOCK], "left_semi")
        current = latest_by_key(versions.drop(BLOCK), KEYS)
        linked = B.previous_bucket(current, ["last_lw1", "last_lw2", "time_id"], self.block_width)
        linked = linked.withColumns(
            {f"entry_r{k}": B.return_between(f"first_lw{k}", f"prev_last_lw{k}") for k in B.LEVELS}
        )
        keys = touched.select(*KEYS).withColumn("_hit", F.lit(True))
        prev_keys = keys.select(F.col("stock_id"), F.col("time_id").alias("prev_time_id"), F.col("_hit").alias("_prev_hit"))
        affected = (
            linked.join(keys, KEYS, "left")
            .join(prev_keys, ["stock_id", "prev_time_id"], "left")
            .where(F.col("_hit") | F.col("_prev_hit"))
        )
        features = B.volatility_from_summaries(affected)
        self._write_once(features, f"{self._path('features')}/batch_id={batch_id}")
        if self.scorer is not None:
            stored_features = spark.read.parquet(f"{self._path('features')}/batch_id={batch_id}")
            self._write_once(self.scorer(stored_features), f"{self._path('outputs')}/batch_id={batch_id}")
        create_mark(spark, f"{self._path('done')}/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def start(self, available_now: bool = True, interval: str = "10 seconds"):
        """Starts the query; with ``available_now`` it stops once every present file is processed,
        otherwise it keeps running and checks for new files every ``interval``."""
        source = (
            self.spark.readStream.schema(schemas.BOOK)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.source_dir)
        )
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self._path("checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def run_available(self) -> None:
        """Processes every file present now, then stops."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception():
            raise q.exception()

    def features(self) -> DataFrame:
        """The current features table: the latest version of every bucket."""
        return latest_by_key(self.versions("features"), KEYS).select("time_id", "stock_id", "vol", "vol2", "row_id")

    def outputs(self) -> DataFrame:
        """The current scorer outputs: the latest version per output key."""
        return latest_by_key(self.versions("outputs"), self.output_keys)
