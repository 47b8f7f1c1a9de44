"""Export the recipient lists for the next mailing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.jobs.layout import OutputFolder
from tillwise.operators.campaigns import select_next_campaigns
from tillwise.sources.scratch import short_lived_scratch
from tillwise.sources.tables import save_table, create_table_writer

# Titles can be empty, very long or differ only by case, so use a slug plus a hash as the partition directory name.
_LIST_NAME_EXPR = "concat(left(regexp_replace(lower(title), '[^a-z0-9]+', '-'), 60), '_', left(sha2(title, 256), 16))"


def save_send_lists(
    customers: DataFrame,
    playbook: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    outputs: OutputFolder,
) -> DataFrame:
    """Overwrite the ``send_decisions`` table and the entire ``send_lists`` CSV export, partitioned by campaign."""
    with short_lived_scratch(customers.sparkSession):
        decisions = save_table(
            select_next_campaigns(customers, playbook, events, sales),
            outputs.table("send_decisions"),
        )
    recipients = decisions.filter("status = 'send'").selectExpr(
        "* EXCEPT (status)", f"{_LIST_NAME_EXPR} AS list"
    )
    output_path = outputs.table("send_lists")
    create_table_writer(recipients, output_path).partitionBy("list").csv(
        output_path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return decisions
