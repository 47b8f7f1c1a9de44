"""Default playbook and plan for teams that have not written their own yet."""

from __future__ import annotations

import tomllib
from importlib import resources

from pyspark.sql import SparkSession

from tillwise.functions.literals import create_literal_df
from tillwise.sources.tables import INPUT_TABLES, get_table_path


def write_starter_tables(spark: SparkSession, data_dir: str) -> None:
    """Seed a data directory with the ``playbook`` and ``plan_steps`` tables, skipping any that already exist."""
    seed_data = tomllib.loads(
        resources.files(__name__).joinpath("advice.toml").read_text(encoding="utf-8")
    )
    for table_name, records in seed_data.items():
        schema = INPUT_TABLES[table_name]
        df = create_literal_df(
            spark, [[record[column] for column in schema] for record in records], schema
        )
        df.write.mode("ignore").parquet(get_table_path(data_dir, table_name))
