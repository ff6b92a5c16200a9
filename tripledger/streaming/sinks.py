"""Exactly-once micro-batch output without deleting anything.

Each attempt of a micro-batch writes its rows into a new folder and then
appends one ledger row (batch id, folder, rows).  Readers take, per batch id,
the folder of the latest ledger row, so a batch replayed after a restart
supersedes its earlier attempt instead of adding to it, and a crashed attempt
that never reached the ledger is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


class BatchTable:
    """Output of a streaming job: one folder per batch attempt, resolved through a ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Write one batch attempt, then record it; returns the rows written."""
        from tripledger.sources.warehouse import literal_rows, utc_now

        path = f"{self.root}/batch-{int(batch_id):012d}-{uuid.uuid4().hex[:8]}"
        seen = Observation(f"batch_{batch_id}_{uuid.uuid4().hex[:8]}")
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
        rows = int(seen.get["n"])
        entry = [(int(batch_id), path, rows, utc_now())]
        literal_rows(self.spark, entry, LEDGER_SCHEMA).write.mode("append").parquet(self.ledger_path)
        return rows

    def _latest(self) -> DataFrame | None:
        from tripledger.sources.warehouse import nothing_there

        try:
            ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return None
        return ledger.groupBy("batch_id").agg(
            F.max_by(F.struct("path", "rows"), F.struct("written_at", "path")).alias("a")
        ).select("batch_id", "a.path", "a.rows")

    def rows_before(self, batch_id: int) -> int:
        """Rows committed by batches before ``batch_id``: the id offset of this batch.

        The ledger holds one tiny row per attempt, so this does not grow with
        the rows the stream has written.
        """
        if batch_id == 0:
            return 0
        latest = self._latest()
        if latest is None:
            return 0
        total = latest.filter(F.col("batch_id") < batch_id).agg(F.sum("rows")).first()[0]
        return int(total or 0)

    def read(self, schema: T.StructType) -> DataFrame:
        """Every committed batch, latest attempt only."""
        latest = self._latest()
        # One row per batch: a bounded list of folders.
        paths = [r["path"] for r in latest.select("path").collect()] if latest is not None else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

