"""Test settings files and the command-line interface."""

import json
from dataclasses import asdict
from pathlib import Path

import pytest

from rarecast import DEFAULTS, Settings
from rarecast.__main__ import JOBS, main
from rarecast.sources.outputs import read_published

ROOT = Path(__file__).parents[1]


def test_example_settings_match_defaults():
    example = Settings.from_file(ROOT / "settings.example.toml")
    assert json.dumps(asdict(example)) == json.dumps(asdict(DEFAULTS))


@pytest.mark.parametrize(
    "line",
    ["test_shares = 0.1", "test_share = 1.5", "folds = 1", "grids.perceptron.c = [1]"],
)
def test_rejects_invalid_settings(tmp_path, line):
    (tmp_path / "settings.toml").write_text(line)
    with pytest.raises(ValueError):
        Settings.from_file(tmp_path / "settings.toml")


def test_job_applies_settings_and_publishes_result(spark, odd_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('age_edges = [0, 50, 200]\nage_labels = ["young", "old"]')
    assert (
        main(
            [
                "age_group_target_counts",
                odd_dir,
                str(tmp_path),
                f"--settings={settings_path}",
            ]
        )
        == 0
    )
    rows = read_published(
        spark, f"{tmp_path}/results/age_group_target_counts"
    ).collect()
    assert {row.age_group for row in rows} == {"young", "old", "none"}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in JOBS.items():
        assert f"{name}\n      {job.__doc__.splitlines()[0]}" in help_text
