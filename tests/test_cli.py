import pytest

from skyledger import cli
from tests.builders import make_response_body, date, make_responses, stations, utc


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Run a CLI command with the test Spark session and a temporary warehouse; return stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: str) -> str:
        cli.main([*args, "--warehouse", str(tmp_path / "ware house")])
        return capsys.readouterr().out

    return run_command


def test_refresh_populates_all_views(spark, tmp_path, run):
    responses = (
        {
            "fetched_at": utc(f"{date(n)}T05:00"),
            "body": make_response_body(temperature_2m=n, weather_code=45),
        }
        for n in range(1, 13)
    )
    make_responses(spark, *responses).write.parquet(
        str(tmp_path / "api_responses.parquet")
    )
    stations(spark).write.parquet(str(tmp_path / "stations.parquet"))
    run("refresh", "--data", str(tmp_path), "--wmo-codes")
    run("tables")
    run("catch-up")
    run("rebuild")

    view_outputs = {view: run("show", view) for view in cli.VIEWS}
    assert "Fog" in view_outputs["current"]
    assert str(date(13)) in view_outputs["forecast"]
    assert str(date(19)) in view_outputs["week"]
    assert "loaded" in view_outputs["landing"]
    for view in cli.CITY_VIEWS:
        assert str(date(3)) in run("show", view, "--city", "Alder", "--city", "L'Isle")
        assert str(date(3)) not in run("show", view, "--city", "alder")
    assert "Alder" not in run("show", "current", "--city", "Birch")
    assert "|  12|" in run(
        "sql", "SELECT sum(sample_count) AS days FROM gold_weather_daily"
    )


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="has not been written yet"):
        run("train")
