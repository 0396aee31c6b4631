"""End-to-end tests for the review pipeline: outputs, resuming interrupted runs, and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfshare import cli
from shelfshare.config import (
    PageLayout,
    ReallocationPolicy,
    ReportConfig,
    SegmentationConfig,
    Settings,
)
from shelfshare.plans.chain import Chain
from shelfshare.sources.inputs import read_raw_table
from shelfshare.sources.outputs import OutputFolder
from tests.comparing import collect_sorted_rows


def list_data_files(output: OutputFolder, *names: str) -> set[Path]:
    return {file for name in names for file in Path(output.path(name)).rglob("part-*")}


def test_completed_step_is_skipped_only_for_same_run_and_settings(spark, output):
    chain = Chain(spark, "in")
    other_chain = Chain(
        spark, "in", Settings(policy=ReallocationPolicy(over_index=130))
    )
    executed = []
    for attempt, run_key in enumerate(
        [chain.run_key("a")] * 2
        + [other_chain.run_key("a"), chain.run_key("a"), None, None]
    ):
        output.run_once("step", run_key, lambda: executed.append(attempt))
    assert executed == [0, 2, 3, 4, 5]


def test_cli_accepts_settings_file(spark, worked_example, tmp_path, output):
    (tmp_path / "review.toml").write_text(
        '[policy]\npriority_brand = "Ac me"\nprotected_brands = ["b"]\n[aliases]\nB = "BOLT"\n[segmenting]\nk = 2\n'
    )
    cli.main(
        [
            "reports",
            "--input",
            worked_example,
            "--output",
            output.root,
            "--settings",
            f"{tmp_path}/review.toml",
        ]
    )
    assert collect_sorted_rows(
        output.read("recommendations"), "dollar_opportunity"
    ) == [(450,), (550,), (600,), (1400,)]


def test_cli_ask_accepts_settings_only_for_configurable_queries(
    spark, worked_example, tmp_path, output
):
    (tmp_path / "review.toml").write_text('[policy]\npriority_brand = "ACME"\n')
    options = [
        "--input",
        worked_example,
        "--output",
        output.root,
        "--settings",
        f"{tmp_path}/review.toml",
    ]
    cli.main(["ask", "store_cohorts", *options])
    cohorts = collect_sorted_rows(
        read_raw_table(spark, output.report_path("store_cohorts")),
        "store_number",
        "cohort",
    )
    assert cohorts == [
        ("1", "priority"),
        ("2", "priority"),
        ("3", "other"),
        ("4", "other"),
    ]
    with pytest.raises(SystemExit, match="takes no settings"):
        cli.main(["ask", "unit_totals", *options])


def test_cli_reports_missing_columns_before_writing_output(spark, odd_chain, output):
    invalid_table_arg = f"store_planograms={odd_chain}/item_master.parquet"
    with pytest.raises(SystemExit, match="lacks the columns"):
        cli.main(
            [
                "review",
                "--input",
                odd_chain,
                "--table",
                invalid_table_arg,
                "--output",
                output.root,
            ]
        )
    assert not Path(output.root).exists()


@pytest.mark.parametrize(
    "text", ["[polcy]", "[policy]\nover = 1", '[policy]\nprotected_brands = "BOLT"']
)
def test_rejects_invalid_settings_file(tmp_path, text):
    (tmp_path / "bad.toml").write_text(text)
    with pytest.raises(ValueError):
        Settings.from_toml(tmp_path / "bad.toml")


@pytest.mark.parametrize(
    "kind, values",
    [
        (ReallocationPolicy, {"under_index": 120}),
        (PageLayout, {"cuts": (9, 3)}),
        (SegmentationConfig, {"k": 0}),
        (ReportConfig, {"countings": ("cohort", "net")}),
    ],
)
def test_rejects_invalid_config_values(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
