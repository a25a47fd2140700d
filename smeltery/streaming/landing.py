"""Streaming jobs that ingest CSV export lines into daily partitions and deduplicate redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.functions.parsing import leading_day
from smeltery.ingest.job import with_timestamps
from smeltery.operators.columns import with_columns_evaluated_once
from smeltery.sources.csv_exports import parse_lines
from smeltery.streaming.job import (
    StreamJob,
    drain,
    foreach_batch_writer,
    write_batch_once,
    track_keys,
)


class LandOrderLines(StreamJob):
    """Ingests each export line exactly once into orders/dt=<creation date>, routing invalid lines to quarantine/."""

    streamed = ("order_csv_lines",)

    def writers(self, lines_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_lines(lines_df, schemas.ORDER_COLUMNS)
        dated_df = with_columns_evaluated_once(
            parsed_df,
            dt=F.when(
                F.col("reason").isNull(), leading_day(F.col("record.created_at"))
            ),
        )
        valid_df = with_timestamps(
            dated_df.where(F.col("dt").isNotNull()).select("line_id", "record.*", "dt")
        )
        # Write one file per date in each micro-batch, unless the partition is large enough for Spark to split it.
        valid_df = valid_df.hint("rebalance", "dt")
        reason = F.coalesce("reason", F.lit("no_creation_date")).alias("reason")
        rejected_df = dated_df.where(F.col("dt").isNull()).select(
            *lines_df.columns, reason
        )
        return {
            "orders": valid_df.writeStream.format("parquet")
            .partitionBy("dt")
            .option("path", self.folder("orders")),
            "quarantine": rejected_df.writeStream.format("parquet").option(
                "path", self.folder("quarantine")
            ),
        }

    def read(self) -> DataFrame:
        schema = StructType([schemas.CSV_LINES["line_id"], *schemas.RAW_ORDERS])
        return self.spark.read.schema(schema).parquet(self.folder("orders"))


class DeduplicateOrders(StreamJob):
    """Appends each distinct order record exactly once, no matter how late its duplicates arrive."""

    state_grows_with_rows = True

    def writers(self, raw_orders_df: DataFrame) -> dict[str, DataStreamWriter]:
        records_df = track_keys(raw_orders_df, schemas.ORDER_COLUMNS)
        return {"records": foreach_batch_writer(records_df, self._append)}

    def read(self) -> DataFrame:
        return self.table("records").read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("records")
        new_records_df = batch_df.where("is_new").drop("is_new")
        if not write_batch_once(
            table, batch_id, lambda metadata: table.append(new_records_df, metadata)
        ):
            drain(batch_df)
