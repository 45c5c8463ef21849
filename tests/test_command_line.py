import pytest

from reelwright.__main__ import build_parser, main
from reelwright.jobs import discover_jobs
from tests.builders import ago
from tests.comparison import values


def test_runs_job_with_cli_options(spark, make_source, tmp_path):
    source = make_source(
        user_events=[{"client_time": ago(days=days)} for days in (5, 9, 30)]
    )
    options = [
        "--source-dir",
        source,
        "--as-of",
        "2025-03-10T03:00+03:00",
        "--days",
        "7",
    ]
    main(["weekend_weekday_split", *options, "--result-dir", str(tmp_path / "result")])
    assert values(
        spark.read.parquet(str(tmp_path / "result")), "day_type", "views"
    ) == [("weekday", 1), ("weekend", 1)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert [name for name in discover_jobs() if name not in help_words] == []


def test_boolean_flags_default_to_false():
    arguments = ["rule_run_winback", "--source-dir", "tables", "--as-of", "2025-03-10"]
    assert build_parser().parse_args(arguments).dry_run is False
    assert build_parser().parse_args([*arguments, "--dry-run"]).dry_run is True


def test_time_dependent_job_requires_as_of(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["rules_live_tick", "--source-dir", "tables"])
    assert "required: --as-of" in capsys.readouterr().err
