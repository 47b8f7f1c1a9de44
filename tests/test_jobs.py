"""Tests for batch job outputs, reruns and failure recovery."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import shops
from tests.support.compare import (
    assert_same_rows,
    collect_column_by_key,
    collect_rows,
    run_reference_sql,
)
from tests.support.tables import day, make_df, make_line, write_input_tables
from tests.support.workbooks import HEADER, build_workbook
from tillwise import cli, customer_features, schemas
from tillwise.jobs import full_run
from tillwise.jobs import refresh as refresh_job
from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.preparation import RunSettings
from tillwise.jobs.refresh import FeatureRefresh
from tillwise.operators.questions import RETENTION_ORDER
from tillwise.plans import deliverables, inputs, steps
from tillwise.policy import SEGMENTS
from tillwise.sources import files, saved, tables
from tillwise.sources.workbooks import DEFAULT_SHEET


@pytest.fixture
def uploads(tmp_path):
    """Create an input directory with XLSX files for three customers and the playbook and plan_steps tables."""
    input_dir = tmp_path / "uploads"
    input_tables = shops.single_sale()
    write_input_tables(input_dir, ["playbook", "plan_steps"], **input_tables)
    north_rows = [
        [1, "A", 2, 40544.5, 10, 1],
        [2, "A", 1, 40600, 5, 2],
        ["C3", "A", -1, 40601, 5, 2],
        [4, "A", "two"],
    ]
    south_rows = [[5, "B", 1, 40870, 7, 1], [6, "B", 1, 40871, 7, 3]]
    (input_dir / "north.xlsx").write_bytes(
        build_workbook({"Till": [HEADER, *north_rows]})
    )
    (input_dir / "south.xlsx").write_bytes(
        build_workbook({"Till": [HEADER, *south_rows]})
    )
    (input_dir / "junk.xlsx").write_bytes(b"no workbook")
    return str(input_dir)


def test_full_run_writes_all_outputs_from_xlsx_directory(spark, uploads, tmp_path):
    output_dir = tmp_path / "out"
    manifest = collect_rows(deliverables.full_run(spark, uploads, str(output_dir)))
    segment_count = saved.read_profile(spark, str(output_dir / "profile")).count()
    assert [
        (row["output_name"], row["stage"], row["record_count"]) for row in manifest
    ] == [
        ("features", 1, 3),
        ("profile", 2, segment_count),
        ("playbook", 3, 8),
        ("summary", 3, 1),
    ]
    assert all(row["size_bytes"] > 0 for row in manifest)
    assert json.loads((output_dir / "line_counts.json").read_text()) == {
        "raw_rows": 5,
        "sale_rows": 4,
        "return_rows": 1,
    }
    quarantine_df = spark.read.parquet(
        str(output_dir / "workbook_lines" / "outcome=quarantined")
    )
    assert collect_column_by_key(quarantine_df, "file_name", "reason") == {
        "junk.xlsx": "unreadable",
        "north.xlsx": "bad_quantity",
    }

    playbook_lines = (output_dir / "playbook.md").read_text().splitlines()
    expected_segments = [row["segment"] for row in shops.single_sale()["playbook"]][
        ::-1
    ]
    assert [
        line.removeprefix("## ") for line in playbook_lines if line.startswith("## ")
    ] == expected_segments
    assert r"1. **First look**: Open each range \| early" in playbook_lines
    summary = (output_dir / "summary.md").read_text()
    assert "| Revenue | 39.00 |" in summary
    assert summary.index("Say thanks") < summary.index("week 1")


def test_failed_run_reports_stage_and_can_resume(spark, uploads, tmp_path, monkeypatch):
    outputs = OutputFolder(str(tmp_path / "out"))
    with monkeypatch.context() as patch:
        patch.setattr(full_run, "save_profile", lambda *_: 1 / 0)
        with pytest.raises(
            full_run.StageFailedError, match=r"Stage 2 \(segmentation\)"
        ):
            full_run.run_stages(spark, uploads, outputs)
    assert [
        row.output_name for row in full_run.list_outputs(spark, outputs).collect()
    ] == ["features"]
    assert cli.main(["run", uploads, outputs.root, "--stages", "3"]) == 1

    resumed_manifest = collect_rows(
        full_run.run_stages(spark, uploads, outputs, stages=[2, 3]).drop("size_bytes")
    )
    assert_same_rows(
        full_run.run_stages(spark, uploads, outputs).drop("size_bytes"),
        resumed_manifest,
    )


def test_final_stage_rejects_stale_profile(spark, uploads, tmp_path):
    outputs = OutputFolder(str(tmp_path / "out"))
    full_run.run_stages(spark, uploads, outputs, stages=[1, 2])
    assert (
        cli.main(
            [
                "run",
                uploads,
                outputs.root,
                "--stages",
                "1",
                "--service-codes",
                "b",
                "--promo-months",
                "1",
            ]
        )
        == 0
    )
    features_df = saved.read_features(spark, outputs.table("features"))
    assert collect_column_by_key(features_df, "customer_id", "promo_orders") == {
        1: 1,
        2: 0,
    }
    with pytest.raises(full_run.StageFailedError) as exc_info:
        full_run.run_stages(spark, uploads, outputs, stages=[3])
    assert "older than the features" in str(exc_info.value.__cause__)


def test_policy_change_reads_each_configured_sheet_with_its_own_header(spark, tmp_path):
    prior_rows = [
        HEADER[::-1],
        ["Norvale", 1, 5, 40544.5, 1, "A", 2],
        ["Norvale", 3, 9, 40600, 1, "A", 3],
    ]
    current_rows = [HEADER, [1, "A", 1, 40700, 10, 1], [4, "wrap", 1, 40700, 2, 2]]
    sheets_by_file = {
        "both": {
            "Notes": [HEADER, [9, "A", 1, 40700, 99, 9]],
            "Prior year": prior_rows,
            DEFAULT_SHEET: current_rows,
        },
        "one is unusable": {
            "Prior year": [["no header"], [1]],
            DEFAULT_SHEET: current_rows[:2],
        },
    }
    uploads = [
        {"file_name": name, "file_bytes": build_workbook(sheets)}
        for name, sheets in sheets_by_file.items()
    ]
    input_dir = write_input_tables(tmp_path / "data", ["workbooks"], workbooks=uploads)
    impact_df = deliverables.policy_change_impact(
        spark, input_dir, str(tmp_path / "out")
    )
    metrics_df = impact_df.select(
        "customer_id", "old_monetary", "new_monetary", "new_dependency_score"
    )
    assert sorted(metrics_df.collect()) == [
        (1, 20, 25, 0.5),
        (2, 2, None, None),
        (3, None, 9, 0.0),
    ]
    assert impact_df.filter("customer_id > 1 AND changed").count() == 2
    assert not (tmp_path / "out" / "features").exists()
    assert (
        deliverables.policy_change_impact(spark, input_dir, settings=RunSettings())
        .filter("changed")
        .isEmpty()
    )


def test_ledger_reconciles_lines_from_all_channels(spark, sample_dir, tmp_path):
    deliverables.all_channel_ledger(spark, sample_dir, str(tmp_path / "out"))
    workbook = build_workbook(
        {
            "Till": [
                HEADER,
                [1, "A", 2, 40544.5, 10, 1],
                [1, "POST", 1, 40544.5, 3, 1],
                [2, "A", "two"],
            ]
        }
    )
    csv_lines = [",".join(HEADER), "C7,A,-1,2/3/2011 9:05,4,8,", "too,short"]
    input_dir = write_input_tables(
        tmp_path / "data",
        invoice_lines=[
            make_line(1),
            make_line(1),
            make_line(None),
            make_line(2, unit_price=None, invoice_date=None),
        ],
        workbooks=[
            {"file_name": name, "file_bytes": data}
            for name, data in [("a", workbook), ("b", workbook), ("c", b"")]
        ],
        export_rows=[
            {"file_name": "x", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines, 1)
        ],
    )
    assert set(
        deliverables.all_channel_ledger(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
    ) == {
        ("web", "2011-01", 3, 0, 1, 2, 0, 1, 20, 0),
        ("web", None, 1, 0, 0, 1, 0, 1, 0, 0),
        ("store", "2011-01", 4, 2, 1, 1, 0, 1, 20, 0),
        ("reseller", "2011-02", 1, 0, 0, 0, 1, 0, 0, -4),
    }
    ledger_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("ledger", "ledger_quarantine")
    )
    assert (
        ledger_df.columns == [*schemas.BASE_LINE_SCHEMA, "kind", "revenue", "channel"]
        and ledger_df.count() == 5
    )
    reasons = [
        "anonymous",
        "bad_quantity",
        "bad_quantity",
        "copy",
        "copy",
        "service_code",
        "unreadable",
    ]
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        *reasons,
        "wrong_field_count",
    ]


def test_init_seeds_all_segments_without_overwriting_existing_tables(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, ["plan_steps"])
    assert cli.main(["init", input_dir]) == 0
    playbook_df = tables.read_table(spark, input_dir, "playbook").dropna()
    assert collect_column_by_key(playbook_df, "segment", "retention_priority") == {
        name: n for n, name in enumerate(RETENTION_ORDER, 1)
    }
    assert tables.read_table(spark, input_dir, "plan_steps").isEmpty()


def test_profile_is_written_as_single_csv_in_segment_order(spark, sample_dir, tmp_path):
    for _ in range(2):
        steps.write_profile(spark, sample_dir, str(tmp_path))
    (part_file,) = (tmp_path / "profile").glob("*.csv")
    header, *rows = part_file.read_text().splitlines()
    assert header.split(",") == [*list(schemas.PROFILE_SCHEMA)[:-1], "revenue_share_%"]
    assert [row.split(",")[0] for row in rows] == [
        segment for segment in SEGMENTS if segment != "Can't Lose Them"
    ]


def test_integer_columns_accept_only_zero_fractional_part(spark, tmp_path):
    def load_promo_orders(raw_value):
        row = dict.fromkeys(schemas.FEATURES_SCHEMA, "") | {
            "customer_id": "17850.0",
            "promo_orders": raw_value,
        }
        (tmp_path / f"{raw_value}.csv").write_text(
            f"{','.join(row)}\n{','.join(row.values())}\n"
        )
        return collect_column_by_key(
            saved.load_features(spark, str(tmp_path / f"{raw_value}.csv")),
            "customer_id",
            "promo_orders",
        )

    assert load_promo_orders("1.0") == {17850: 1}
    with pytest.raises(Exception, match="Not a valid promo_orders"):
        load_promo_orders("1.5")


def test_save_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        tables.save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_missing_column_raises_error(spark, awkward_dir, tmp_path):
    (tmp_path / "short.csv").write_text("customer_id,recency\n1,2\n")
    with pytest.raises(schemas.MissingColumnsError, match="frequency"):
        saved.read_features(spark, str(tmp_path / "short.csv"))
    inputs.lines(spark, awkward_dir).drop("unit_price").write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    with pytest.raises(schemas.MissingColumnsError, match="unit_price"):
        tables.read_table(spark, str(tmp_path), "invoice_lines")


def test_backfill_ingests_all_lines_added_to_open_quarter(spark, tmp_path, monkeypatch):
    copied_row_counts = []
    original_laid_out = refresh_job.laid_out

    def spy_laid_out(df, delivery):
        assert (
            "GreaterThanOrEqual(loaded_on"
            in df._jdf.queryExecution().executedPlan().toString()
        )
        copied_row_counts.append(df.count())
        return original_laid_out(df, delivery)

    monkeypatch.setattr(refresh_job, "laid_out", spy_laid_out)
    lines = []
    # Covers new days, no new data, late data for an already processed day, and a new quarter.
    for run_id, day_offsets in enumerate([[-40, 0, 5], [6, 7], [], [7], [120]]):
        lines += [
            make_line(offset % 4, f"{run_id}", invoice_date=day(offset))
            for offset in day_offsets
        ]
        input_dir = write_input_tables(
            tmp_path / f"run{run_id}", ["invoice_lines"], invoice_lines=lines
        )
        published_df = deliverables.incremental_feature_refresh(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_same_rows(
            published_df.drop("last_loaded_on"),
            collect_rows(customer_features(inputs.lines(spark, input_dir))),
        )
    assert copied_row_counts == [3, 2, 3, 1]


def test_incremental_refresh_writes_only_affected_keys_and_customers(spark, tmp_path):
    refresh = FeatureRefresh(spark, OutputFolder(str(tmp_path)))
    refresh.apply(
        "history",
        make_df(spark, [make_line(customer_id) for customer_id in range(2_000)]),
    )
    refresh.apply("today", make_df(spark, [make_line(5, "2")]))
    row_counts = [
        spark.read.parquet(str(tmp_path / "refresh" / name / "batch=1")).count()
        for name in ("keys", "totals")
    ]
    assert row_counts == [1, 1]
    assert refresh.totals().filter("frequency > 1").select(
        "customer_id", "n_items"
    ).collect() == [(5, 1)]


def test_markdown_reports_do_not_truncate_large_tables(spark, tmp_path):
    row_ids = range(10_001)
    input_dir = write_input_tables(
        tmp_path / "data",
        workbooks=shops.single_sale()["workbooks"],
        playbook=[{"segment": f"Group {i}", "playbook_order": -i} for i in row_ids],
        plan_steps=[{"plan_name": "recommendation", "step_no": i} for i in row_ids],
    )
    manifest_df = deliverables.full_run(spark, input_dir, str(tmp_path / "out"))
    assert collect_column_by_key(manifest_df, "output_name", "record_count")[
        "playbook"
    ] == len(row_ids)
    headings = [
        line
        for line in (tmp_path / "out" / "playbook.md").read_text().splitlines()
        if line.startswith("## ")
    ]
    assert headings == [f"## Group {i}" for i in reversed(row_ids)]
    assert spark.read.parquet(
        str(tmp_path / "out" / "summary")
    ).first().recommendations == len(row_ids)
    assert (
        (tmp_path / "out" / "summary.md")
        .read_text()
        .endswith("| 10000 | n/a | n/a | n/a |\n")
    )


def test_cli_saves_query_result_and_runs_sql(spark, awkward_dir, tmp_path, capsys):
    assert (
        cli.main(["query", "cleaning_audit", awkward_dir, "--output", str(tmp_path)])
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "results" / "cleaning_audit"))
    assert_same_rows(result_df, run_reference_sql(awkward_dir, "cleaning_audit"))
    assert (
        cli.main(
            [
                "sql",
                awkward_dir,
                "SELECT DISTINCT segment FROM v_rfm JOIN rfm_base USING (customer_id)",
            ]
        )
        == 0
    )
    assert "Champions" in capsys.readouterr().out
