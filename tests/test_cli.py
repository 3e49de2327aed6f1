"""End-to-end CLI tests, from ingesting landed polls to syncing a mirror."""

import json

import pytest

from carrylens.catalog import QUERIES
from carrylens.cli import main
from carrylens.sources.history import History
from carrylens.sources.inputs import Inputs
from carrylens.sources.landing import land_polls
from carrylens.statements import statement
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import create_funding_df, make_apy_row, values


def test_collect_compact_mirror_and_sql_commands(spark, awkward_dir, tmp_path, capsys):
    inputs = Inputs(spark, awkward_dir)
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(
        f'data_dir = "{tmp_path}/data"\nvenues = {list(inputs.enabled_venues())}'
    )
    land_polls(inputs.read("polls"), f"{tmp_path}/landing")
    # Inject corrupt records: a line truncated by a poller crash, and a record with no timestamp.
    record_without_ts = {
        "exchange": "alpha",
        "rates": json.dumps({"S": {"symbol": "S", "fundingRate": 1}}),
    }
    (tmp_path / "landing/damaged.json").write_text(
        f'{{"exchange": "alp\n{json.dumps(record_without_ts)}\n'
    )

    for command in (
        ["collect", f"{tmp_path}/landing"],
        ["collect", f"{tmp_path}/landing"],
        ["compact"],
        ["mirror", f"{tmp_path}/mirror"],
        [
            "sql",
            "SELECT DISTINCT exchange FROM latest_funding(5)",
            "--now",
            "2024-11-04T00:02",
        ],
    ):
        main([*command, "--config", str(config_path)])

    mirrored_df = (
        History(spark, tmp_path / "mirror").read().drop("year", "month", "day")
    )
    assert_same_rows(
        mirrored_df, query_duckdb(statement("collect_polls_to_lake"), awkward_dir)
    )
    assert "|alpha" in capsys.readouterr().out
    quarantined_df = spark.read.parquet(f"{tmp_path}/data/poll_quarantine")
    assert (
        quarantined_df.where(
            "reason = 'bad_record' AND contains(payload, 'alp')"
        ).count()
        == 2
    )


def test_feed_alert_and_report_commands_produce_output(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(
        f'data_dir = "{tmp_path}/data"\nvenues = {list(inputs.enabled_venues())}'
    )
    for command in (
        ["board", sample_dir],
        ["join-feeds", sample_dir],
        ["cycle", sample_dir],
        ["watch", "breakeven_alerts"],
        ["deliver"],
        ["backfill", sample_dir],
        ["report"],
        ["dashboard", sample_dir, "--max-age-min", "60"],
        ["dataset"],
    ):
        output_path = f"{tmp_path}/{command[0]}"
        main([*command, "--config", str(config_path), "--output", output_path])
        assert not spark.read.parquet(output_path).isEmpty(), command


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    main(["query", "breakeven_epochs", sample_dir, "--output", f"{tmp_path}/result"])
    expected = query_duckdb(statement("breakeven_epochs"), sample_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_query_applies_and_validates_symbol_venues_and_max_age_options(spark, tmp_path):
    rows = [make_apy_row("12:00", 1.0, "a", "BUSY")] * 3
    rows += [
        make_apy_row("11:00", 2.0, "a", "RARE"),
        make_apy_row("11:00", 3.0, "b", "RARE"),
    ]
    create_funding_df(spark, *rows).write.parquet(f"{tmp_path}/funding.parquet")

    def run_query(name: str, *options: str) -> list[float]:
        main(["query", name, str(tmp_path), "--output", f"{tmp_path}/{name}", *options])
        return sorted(values(spark.read.parquet(f"{tmp_path}/{name}"), "apy_norm"))

    assert run_query("symbol_history", "--symbol", "RARE", "--venues", "b", "c") == [
        3.0
    ]
    assert run_query("latest_funding", "--max-age-min", "60") == [1.0, 2.0, 3.0]
    with pytest.raises(SystemExit, match="takes no symbol"):
        run_query("venue_outages", "--symbol", "RARE")
    with pytest.raises(SystemExit):
        run_query("liquid_spreads", "--max-age-min", "721")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(QUERIES)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ('venues = ["a"]\n[gates]\nmin_volume = 5', "min_volume"),
        ("", "at least one venue"),
    ],
)
def test_invalid_config_exits_with_error(tmp_path, capsys, settings, complaint):
    (tmp_path / "bad.toml").write_text(f'data_dir = "x"\n{settings}')
    with pytest.raises(SystemExit):
        main(["compact", "--config", str(tmp_path / "bad.toml")])
    assert complaint in capsys.readouterr().err
