from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from touchline import cli
from touchline.sources.database import Database
from touchline.sources.tables import SEASON_PLAYERS


def test_options_are_derived_from_job_parameters():
    argv = [
        "squad_picks",
        "in",
        "--teams",
        "5",
        "--pick",
        "highest",
        "--as-of",
        "2025-03-01 09:30",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.teams, options.pick, options.days) == (5, "highest", 15)
    assert options.as_of == datetime(2025, 3, 1, 9, 30)


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["run_ingestion", "in"])
    assert "--output" in capsys.readouterr().err


def test_save_option_writes_result_as_parquet(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "leaders")
    cli.main(["attacking_leaders", sample_dir, "--leaders", "2", "--save", output_path])
    assert {row.place for row in spark.read.parquet(output_path).collect()} == {1, 2}


def test_export_reads_connection_from_properties_file(
    spark, sample_dir, tmp_path, capsys
):
    database = Database.embedded(spark)
    properties_path = tmp_path / "database.properties"
    properties_path.write_text(f"url = {database.url}\nbatchsize = 50\n")
    cli.main(
        ["export_form_to_database", sample_dir, "--database", str(properties_path)]
    )
    assert "opponents" in capsys.readouterr().out
    assert all(database.count(spark, name) > 0 for name in ("team_form", "player_form"))


def test_warehouse_tables_are_read_only_with_ingested_flag(
    spark, sample_dir, warehouse, capsys
):
    warehouse.table("player").replace(SEASON_PLAYERS.read(spark, sample_dir))
    with pytest.raises(AnalysisException, match="season_players.parquet"):
        cli.main(["attacking_leaders", warehouse.root])
    cli.main(["attacking_leaders", warehouse.root, "--ingested"])
    assert "attacking_rating" in capsys.readouterr().out
