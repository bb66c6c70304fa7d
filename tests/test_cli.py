"""Tests for the command-line interface."""

import pytest

from shelfcast import StoredTable
from shelfcast.cli import JOBS, main


def test_job_applies_store_filter_and_setting_and_writes_output(
    spark, awkward_chain, tmp_path, capsys
):
    options = ["--store", "13", "--set", "n_items=2", "--output", str(tmp_path)]
    main(["top_items", awkward_chain, *options])
    output_df = (
        StoredTable(spark, f"{tmp_path}/top_items")
        .read()
        .select("store_nbr", "item_rank")
    )
    assert sorted(output_df.collect()) == [(13, 1), (13, 2)]
    assert "sale_days" in capsys.readouterr().out


def test_rejects_unknown_setting_before_running_job(capsys):
    with pytest.raises(SystemExit):
        main(["top_items", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
