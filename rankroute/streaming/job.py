"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankroute.plans.scratch import scratch_scope
from rankroute.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    A job recreated on the same folder resumes from the checkpoint. No job sets a watermark,
    so late-arriving rows are never dropped.
    """

    input_table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``foreachBatch``. A no-op by default."""
        return stream_df

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and write its output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the latest batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on any streaming DataFrame with the columns of ``input_table``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._process_and_tidy)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process the Parquet files added to ``landing_dir`` since the last run, then stop."""
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        self.start(reader.parquet(landing_dir), availableNow=True).awaitTermination()

    def backfill(
        self, history_df: DataFrame, order_expr: str, n_chunks: int = 3
    ) -> DataFrame:
        """Replay historical data through a new job and return its ``result``.

        ``order_expr`` is an integer SQL expression that defines the arrival order. Rows are split
        into ``n_chunks`` roughly equal chunks, and the query is started and stopped for each.
        """
        quantiles = [i / n_chunks for i in range(n_chunks)]
        bounds = (
            history_df.agg(F.percentile_approx(F.expr(order_expr), quantiles)).first()[
                0
            ]
            or []
        )
        chunk_expr = " + ".join(
            ["0", *(f"if({order_expr} > {b}, 1, 0)" for b in bounds[1:])]
        )
        landing_dir = f"{self.folder}/landing"
        for i in range(n_chunks):
            chunk_df = history_df.filter(f"{chunk_expr} = {i}")
            chunk_df.write.mode("append" if i else "errorifexists").parquet(landing_dir)
            self.catch_up(landing_dir)
        return self.result()

    def _process_and_tidy(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(df, batch_id)
