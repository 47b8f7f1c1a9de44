"""Read corpus tables and deduplicate documents by id.

Documents are keyed by ``doc_id``. Rows with a null id are dropped because no result could reference
them. When several rows share an id, the one with the lexicographically greatest text is kept. A
null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.scratch import drop_materialized, materialize
from tillwise.sources.tables import get_table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def documents(df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns. Full rows are aggregated only for duplicate ids."""
    valid_df = df.filter("doc_id IS NOT NULL")
    duplicate_ids_df = materialize(
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if duplicate_ids_df.isEmpty():
        drop_materialized(duplicate_ids_df)
        return valid_df
    versions_df = only(valid_df, duplicate_ids_df).selectExpr(
        "doc_id", "struct(*) AS version"
    )
    deduped_df = versions_df.groupBy("doc_id").agg(
        expr("max_by(version, (version.text, to_json(version))) AS version")
    )
    return without(valid_df, duplicate_ids_df).union(deduped_df.select("version.*"))


def select_texts(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id`` cast to long, a non-null ``text``, and ``extra_cols``."""
    docs_df = documents(df.select("doc_id", "text", *extra_cols))
    return docs_df.withColumns(
        {"doc_id": expr("bigint(doc_id)"), "text": expr("coalesce(text, '')")}
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, plus one per row. Operators use it to choose their shard count."""
    return docs_df.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()[0]


def _join_on_doc_id(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    keys_df = broadcast_if_small(ids_df.select(col("doc_id").alias("chosen_id")))
    return df.join(keys_df, df["doc_id"] == keys_df["chosen_id"], how)


def only(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join to a materialized table on ``doc_id``. Texts are shuffled only if the ids are too large to broadcast."""
    return _join_on_doc_id(df, ids_df, "left_semi")


def without(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join to a materialized table on ``doc_id``."""
    return _join_on_doc_id(df, ids_df, "left_anti")
