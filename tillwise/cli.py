"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise import plans, schemas
from tillwise.jobs.full_run import STAGES, StageFailedError, run_stages
from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.preparation import RunSettings
from tillwise.jobs.refresh import FeatureRefresh
from tillwise.operators.features import customer_features
from tillwise.operators.tiled_rfm import rfm_base
from tillwise.plans import inputs
from tillwise.plans.deliverables import policy_change_impact
from tillwise.policy import Policy
from tillwise.session import build_session
from tillwise.sources.saved import load_features
from tillwise.sources.tables import read_parquet, save_table
from tillwise.sources.views import register_views
from tillwise.starter import write_starter_tables
from tillwise.streaming.conversions import CampaignConversions
from tillwise.streaming.daily_revenue import DailyRevenue
from tillwise.streaming.routing import LineRouter
from tillwise.streaming.runner import read_parquet_stream
from tillwise.streaming.silence import InactivityAlerts
from tillwise.streaming.totals import RunningTotals

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    "clean-lines": LineRouter,
    "customer-totals": RunningTotals,
    "daily-revenue": DailyRevenue,
    "silence-alerts": InactivityAlerts,
    "conversions": CampaignConversions,
}


def _preview(df: DataFrame) -> None:
    df.show(truncate=40)


def _get_data_dir(args: argparse.Namespace) -> str:
    if not (args.data or args.features):
        raise SystemExit("Give a data folder, --features, or both")
    return args.data or "."


def _build_settings(args: argparse.Namespace) -> RunSettings:
    service_codes = tuple(code.upper() for code in args.service_codes)
    return RunSettings(
        args.sheets,
        Policy(service_codes=service_codes, promo_months=tuple(args.promo_months)),
    )


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in plans.get_queries_by_name().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    query = plans.get_queries_by_name()[args.name]
    query_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    with inputs.saved_features(args.features):
        result_df = query(
            build_session(args.master), _get_data_dir(args), **query_kwargs
        )
    _preview(
        save_table(result_df, OutputFolder(args.output).table(f"results/{args.name}"))
        if args.output
        else result_df
    )


def _cmd_sql(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    data_dir = _get_data_dir(args)
    lines_df = None
    if args.data:
        lines_df = inputs.lines(spark, data_dir)
        rfm_base(lines_df).createOrReplaceTempView("rfm_base")
    register_views(
        (
            load_features(spark, args.features)
            if args.features
            else customer_features(lines_df)
        ),
        lines_df,
    )
    result_df = spark.sql(args.statement)
    _preview(save_table(result_df, args.output) if args.output else result_df)


def _cmd_init(args: argparse.Namespace) -> None:
    write_starter_tables(build_session(args.master), args.data)


def _cmd_run(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    _preview(
        run_stages(
            spark,
            args.input,
            OutputFolder(args.output),
            args.stages,
            _build_settings(args),
        )
    )


def _cmd_compare(args: argparse.Namespace) -> None:
    impact_df = policy_change_impact(
        build_session(args.master), args.input, args.output, _build_settings(args)
    )
    _preview(
        save_table(
            impact_df, OutputFolder(args.output).table("comparison/impact")
        ).filter("changed")
    )


def _cmd_refresh(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    refresh = FeatureRefresh(spark, OutputFolder(args.output))
    if args.name not in refresh.applied():
        refresh.apply(
            args.name, read_parquet(spark, args.lines, schemas.INVOICE_LINES_SCHEMA)
        )
    _preview(refresh.publish())


def _cmd_stream(args: argparse.Namespace) -> None:
    if (args.job == "conversions") != (args.events is not None):
        raise SystemExit(
            "--events is needed for the job 'conversions', and for no other"
        )
    spark = build_session(args.master)
    job = STREAMING_JOBS[args.job](spark, args.output)
    event_streams = (
        [read_parquet_stream(spark, args.events, schemas.CAMPAIGN_EVENTS_SCHEMA)]
        if args.events
        else []
    )
    job.start(
        *event_streams,
        read_parquet_stream(spark, args.lines, schemas.INVOICE_LINES_SCHEMA),
        every=args.every,
    ).awaitTermination()
    _preview(job.result())


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data", nargs="?", help="folder of input tables")
    parser.add_argument(
        "--features",
        help="saved feature table, CSV or Parquet, to use instead of rebuilding it",
    )


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    defaults = RunSettings()
    parser.add_argument(
        "--sheets",
        nargs="+",
        default=defaults.sheets,
        help="sheets to read; else a file's first",
    )
    parser.add_argument(
        "--service-codes",
        nargs="*",
        default=defaults.policy.service_codes,
        help="stock codes to drop",
    )
    parser.add_argument(
        "--promo-months",
        nargs="*",
        type=int,
        choices=range(1, 13),
        default=defaults.policy.promo_months,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer segmentation and retention analytics"
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_cmd_list
    )

    query = subparsers.add_parser("query", help="run one query on a data folder")
    query.add_argument("name", choices=plans.get_queries_by_name(), metavar="name")
    _add_source_args(query)
    query.add_argument(
        "--output",
        help="folder in which to save the result and whatever the query writes",
    )
    query.set_defaults(command=_cmd_query)

    sql = subparsers.add_parser(
        "sql",
        help="run SQL on the views v_rfm, rfm_features, rfm_base and invoice_lines",
    )
    _add_source_args(sql)
    sql.add_argument("statement")
    sql.add_argument("--output", help="Parquet table in which to save the whole answer")
    sql.set_defaults(command=_cmd_sql)

    init = subparsers.add_parser(
        "init", help="add a starter playbook and plan to a folder that lacks them"
    )
    init.add_argument("data")
    init.set_defaults(command=_cmd_init)

    run = subparsers.add_parser(
        "run", help="go from workbooks to features, profile, playbook and brief"
    )
    run.add_argument(
        "input", help="folder with the workbooks and the tables playbook and plan_steps"
    )
    run.add_argument("output")
    run.add_argument(
        "--stages", type=int, nargs="+", choices=STAGES, default=list(STAGES)
    )
    _add_settings_args(run)
    run.set_defaults(command=_cmd_run)

    compare = subparsers.add_parser(
        "compare", help="show which customers would move under other sheets or rules"
    )
    compare.add_argument("input", help="folder with the workbooks")
    compare.add_argument("output")
    _add_settings_args(compare)
    compare.set_defaults(command=_cmd_compare)

    refresh = subparsers.add_parser(
        "refresh", help="merge one batch of lines and publish the features"
    )
    refresh.add_argument(
        "name", help="name of the batch; one that was applied before is skipped"
    )
    refresh.add_argument("lines", help="Parquet table of the batch's invoice lines")
    refresh.add_argument("output")
    refresh.set_defaults(command=_cmd_refresh)

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "lines", help="folder in which Parquet files of invoice lines land"
    )
    stream.add_argument("output", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--events", help="folder in which Parquet files of campaign events land"
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; by default catch up and end",
    )
    stream.set_defaults(command=_cmd_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        args.command(args)
    except StageFailedError as exc:
        log.error("%s: %s", exc, exc.__cause__)
        return 1
    return 0
