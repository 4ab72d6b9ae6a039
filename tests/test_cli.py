"""End-to-end CLI tests covering configuration loading, command execution and exit codes."""

from pathlib import Path

import pytest

from rulesieve import cli
from rulesieve.queries import catalogue
from rulesieve.sinks.catalog import replace_table
from rulesieve.sources.config import write_toml
from rulesieve.sources.tables import PARTITION_COLUMNS
from tests.helpers import make_df, message, rows, make_rule, make_rule_text

EXAMPLE_RULES_PATH = Path(__file__).parent.parent / "examples" / "rules.tsv"


@pytest.fixture
def command(spark, workspace, tmp_path_factory):
    """Return a CLI runner using synthetic messages and the example rules. Its keyword arguments override or remove settings."""
    texts = {
        "2021-11-01": "订单已发货",
        "2021-11-02": "Order shipped, delayed by 2 days",
        "2021-11-03": "Refund of 5",
    }
    source_df = make_df(
        spark, "sms_messages", (message(text, day) for day, text in texts.items())
    )
    source_df.write.saveAsTable(
        workspace.table("source"), partitionBy=PARTITION_COLUMNS
    )
    defaults = {
        name: workspace.table(name.removesuffix("_table"))
        for name in ("source_table", "target_table")
    }

    def run_command(command_line, **overrides):
        path = f"{tmp_path_factory.mktemp('config')}/c.toml"
        settings = {"rule_file": EXAMPLE_RULES_PATH, **defaults, **overrides}
        write_toml(
            spark, path, {name: str(value) for name, value in settings.items() if value}
        )
        return cli.main([*command_line.split(), "--config", path])

    return run_command


def test_workflow_from_table_creation_to_delivery_withdrawal(
    spark, workspace, command, tmp_path
):
    assert command(f"create-table --output {tmp_path}/table.sql") == 0
    assert "PARTITIONED BY (the_date, file_no)" in (tmp_path / "table.sql").read_text()
    assert all(
        column.description
        for column in spark.catalog.listColumns(workspace.table("target"))
    )

    assert command("label --the_date 2021-11-01 --file_no f") == 0
    assert command("backfill --start 2021-11-02 --end 2021-11-03") == 0
    assert command("audit --draws 2 --first 2021-11-03 --last 2021-11-03") == 0
    assert command("compact") == 0
    expected_labels = {
        ("shipment",): 1,
        ("late_shipment,shipment",): 1,
        ("money_in,refund",): 1,
    }
    assert rows(spark.table(workspace.table("target")), "rule_hit") == expected_labels

    tables = {
        "master_table": "target",
        "cohort_table": "cohorts",
        "target_table": "delivered",
    }
    tables = {setting: workspace.table(name) for setting, name in tables.items()}
    member = {"mobile_id": "p", "back_date": "2021-11-01", "pt": "c1"}
    replace_table(make_df(spark, "cohort_members", [member]), tables["cohort_table"])
    assert command("deliver --file_no c1", **tables) == 0
    assert rows(spark.table(tables["target_table"]), "rule_hit") == expected_labels

    replace_table(
        make_df(spark, "cohort_members", [member | {"pt": "c2"}]),
        tables["cohort_table"],
    )
    assert command("deliver-all", **tables) == 0
    assert command("withdraw", **tables) == 0
    assert rows(spark.table(tables["target_table"]), "file_no") == {("c2",): 3}


def test_ad_hoc_run_needs_no_config_and_supports_undo_and_erase(
    spark, workspace, command, capsys
):
    source = workspace.table("source")
    target = workspace.table("target")
    common_args = f"--source_table {source} --target_table {target} --rule_file {EXAMPLE_RULES_PATH} --file_no all"
    assert cli.main(f"label {common_args} --the_date 01$".split()) == 0
    assert cli.main(f"label-recorded {common_args} --the_date $".split()) == 0
    assert spark.table(target).count() == 3
    assert command(f"undo --run_id {capsys.readouterr().out.split()[-1]}") == 0
    assert spark.table(target).count() == 1
    assert (
        command("undo --run_id 9")
        == cli.main("label --the_date $ --file_no all".split())
        == 1
    )
    assert (
        command(
            f"erase --request_table {source} --log_table {workspace.table('erased')}"
        )
        == 0
    )
    assert spark.table(target).count() == 0


def test_invalid_argument_setting_or_rule_writes_no_output(
    spark, workspace, command, tmp_path
):
    (tmp_path / "broken.tsv").write_text(make_rule_text(make_rule("r", "(")))
    (tmp_path / "short.tsv").write_text(make_rule_text("1\tr"))
    with pytest.raises(SystemExit, match="2"):
        command("label --the_date 2021")
    assert command("label --the_date 2021 --file_no all", source_table=None) == 1
    for rule_file in ("broken.tsv", "short.tsv", "missing.tsv"):
        assert (
            command(
                "label --the_date 2021 --file_no all", rule_file=tmp_path / rule_file
            )
            == 1
        )
    assert not spark.catalog.tableExists(workspace.table("target"))


def test_lint_prints_errors_and_exits_nonzero(command, tmp_path, capsys):
    assert command("lint") == 0
    (tmp_path / "broken.tsv").write_text(make_rule_text(make_rule("r", "(")))
    assert command("lint", rule_file=tmp_path / "broken.tsv") == 1
    assert capsys.readouterr().out.endswith("2\tbad_pattern\n")


def test_evaluates_rules_on_sample_table(spark, workspace, command, capsys):
    sample_table = workspace.table("sample")
    assert (
        command(
            f"sample --the_date 2021-11-03 --file_no f1 --sample_table {sample_table}"
        )
        == 0
    )
    assert (
        command(
            "label --the_date $ --file_no unused --is_test 1", source_table=sample_table
        )
        == 0
    )
    assert rows(spark.table(workspace.table("target")), "msg") == {("Refund of 5",): 1}
    assert (
        command("preview", source_table=sample_table)
        == command("funnel", source_table=sample_table)
        == 0
    )
    assert {"Refund of 5\tmoney_in,refund", "REFUND\t1\t1\t1\t1\t1"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_streaming_preserves_partition_values_as_strings(spark, workspace, command):
    input_dir = workspace.path("inbox")
    progress_dir = workspace.path("progress")
    for the_date in ("2021-11-6", "2021-11-07"):
        batch_df = make_df(
            spark, "sms_messages", [message("Refund of 5", the_date, "007")]
        )
        batch_df.write.parquet(input_dir, mode="append", partitionBy=PARTITION_COLUMNS)
        assert command(f"stream --inbox {input_dir} --progress {progress_dir}") == 0
    target_df = spark.table(workspace.table("target"))
    assert rows(target_df, *PARTITION_COLUMNS) == {
        ("2021-11-6", "007"): 1,
        ("2021-11-07", "007"): 1,
    }


def test_catalogue_lists_queries_and_runs_them_by_name(
    spark, workspace, small_dir, capsys
):
    catalogue.main([])
    assert len(capsys.readouterr().out.splitlines()) == len(catalogue.all_queries())
    catalogue.main(["cohort_spans", small_dir, "--output", workspace.path("spans")])
    expected = catalogue.all_queries()["cohort_spans"](spark, small_dir)
    assert rows(spark.read.parquet(workspace.path("spans"))) == rows(expected)
