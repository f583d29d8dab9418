"""Test the command-line interface."""

import json

import pytest

from tests.comparison import assert_same_rows
from viewrank.cli import build_parser, main
from viewrank.jobs import JOBS
from viewrank.plans.ranking import show_popularity
from viewrank.sources.files import read_as_stored


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    assert (
        parse(["decayed_popularity", "data", "--half-life-days", "3.5"]).half_life_days
        == 3.5
    )
    assert parse(["daily_plays_table", "data", "--days", "a", "b"]).days == ["a", "b"]


def test_save_option_writes_job_result(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "ranking")
    main(
        [
            "show_popularity",
            tiny_dir,
            "--dma-id",
            "501",
            "--limit",
            "3",
            "--save",
            output_path,
        ]
    )
    expected_df = show_popularity(spark, tiny_dir, dma_id=501, limit=3)
    assert_same_rows(spark.read.parquet(output_path), expected_df)


@pytest.mark.usefixtures("spark")
def test_invalid_argument_exits_with_error_message(tiny_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["show_popularity", tiny_dir, "--start", "yesterday"])
    assert "YYYY-MM-DD" in capsys.readouterr().err


def test_sql_script_and_edit_commands_run_on_arbitrary_table(
    spark, tmp_path, output_dir
):
    # Simulate a SQL injection attempt.
    injection_payload = "'; DROP TABLE numbers; -- {x}"
    spark.range(4).write.parquet(str(tmp_path / "numbers.parquet"))
    script_path = tmp_path / "script.sql"
    commands_path = tmp_path / "commands.json"
    script_path.write_text(
        "SELECT 1; SELECT id, '{}' AS note FROM numbers WHERE id >= :least"
    )
    script_options = [
        "--script-file",
        str(script_path),
        "--tables",
        "numbers",
        "--parameters",
        '{"least": 1}',
    ]
    main(["run_sql_script", str(tmp_path), "--output-dir", output_dir, *script_options])

    def run_edit_table(*commands):
        commands_path.write_text(json.dumps(commands))
        edit_options = ["--table", "result", "--commands-file", str(commands_path)]
        main(["edit_table", output_dir, "--output-dir", output_dir, *edit_options])

    update = {
        "verb": "update",
        "where": "id < 3 AND note = '{}'",
        "parameters": {"note": injection_payload},
    }
    deletes = [
        {"verb": "delete", "where": w}
        for w in ("id = 10", "id = 20", "1 / (id - 3) > 0")
    ]
    run_edit_table({**update, "values": {"id": "id * 10", "note": ":note"}}, deletes[0])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_edit_table(*deletes[1:])
    assert_same_rows(
        read_as_stored(spark, output_dir, "result"),
        [(20, injection_payload), (3, "{}")],
    )
