"""Streaming cleaning: route each invoice line to the sales, returns or quarantine table exactly once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillwise import schemas
from tillwise.functions.exact import money_sum
from tillwise.functions.literals import create_empty_df
from tillwise.operators.cleaning import classify_line, line_revenue
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.session import concurrent_partition_writers
from tillwise.sources import files
from tillwise.streaming.runner import start_query

OUTPUT_TABLES = ("sales", "returns", "quarantine")
ROUTED_LINES_SCHEMA = {
    **schemas.INVOICE_LINES_SCHEMA,
    "revenue": "decimal(38,4)",
    "outcome": "string",
    "batch": "bigint",
}


class LineRouter:
    """Maintains the ``table=sales``, ``table=returns`` and ``table=quarantine`` partitions under ``<folder>/lines``."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.policy = policy

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw invoice lines."""
        classified_df = line_revenue(lines).withColumn(
            "outcome", classify_line(self.policy)
        )
        target_table = expr(
            "CASE outcome WHEN 'sale' THEN 'sales' WHEN 'return' THEN 'returns' ELSE 'quarantine' END"
        )
        return start_query(
            classified_df.withColumn("table", target_table),
            self.folder,
            self._apply,
            every,
        )

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        """Write all three tables in one pass. A replayed micro-batch overwrites only its own partitions."""
        writer = lines.withColumn("batch", lit(batch_id)).write.partitionBy(
            "table", "batch"
        )
        with concurrent_partition_writers(lines.sparkSession, len(OUTPUT_TABLES)):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(f"{self.folder}/lines")

    def table(self, name: str) -> DataFrame:
        """Read the lines in one of the ``OUTPUT_TABLES``, including their ``outcome`` column."""
        path = f"{self.folder}/lines/table={name}"
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, ROUTED_LINES_SCHEMA)
        return self.spark.read.schema(schemas.to_ddl(ROUTED_LINES_SCHEMA)).parquet(path)

    def result(self) -> DataFrame:
        """Return the line count and amount per load date and outcome across all three tables."""
        return (
            reduce(DataFrame.union, map(self.table, OUTPUT_TABLES))
            .groupBy("loaded_on", "outcome")
            .agg(expr("count(*) AS line_count"), money_sum("revenue").alias("amount"))
        )
