from datetime import datetime

import pytest

from tests.support import assert_rows
from tillscope import cli
from tillscope.sources.exports import ACTIONS
from tillscope.sources.stored import StoredTable
from tillscope.streaming.live import StreamingJobStore


@pytest.fixture
def run(spark):
    return lambda command, *args: cli.main([*command.split(), *args], spark)


def test_missing_path_is_reported_without_traceback(run, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        run(f"publish top-brands --actions {tmp_path}/absent.csv --sink {tmp_path}/out")


def test_stream_text_files(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "inbox" / name).write_text(
            ",".join(ACTIONS.columns)
            + "\n2019-11-12 09:30:00,purchase,,,,2.50,,,2019-11-12\n"
        )
    run(
        f"stream hourly-revenue --inbox {tmp_path}/inbox --live-path {tmp_path}/live --files-per-batch 1"
    )
    assert_rows(
        StreamingJobStore(spark, f"{tmp_path}/live").read(),
        [(datetime(2019, 11, 12, 9), 2, 5.0)],
    )


def test_query_writes_or_prints_result(spark, run, data_dirs, tmp_path, capsys):
    run(
        f"query top-cities-by-sales --data-dir {data_dirs['sf0.001']} --output-path {tmp_path}/cities"
    )
    assert spark.read.parquet(f"{tmp_path}/cities").count() == 5
    for dataset, expected in [("sf0.001", "true"), ("empty", "false")]:
        run(
            f"query sql --data-dir {data_dirs[dataset]} --statement",
            "SELECT count(*) > 0 AS any_sales FROM sales",
        )
        assert expected in capsys.readouterr().out


def test_accepts_query_specific_options(spark, run, data_dirs, tmp_path):
    run(
        f"query approx-active-users --data-dir {data_dirs['sf0.001']} --sketch-path {tmp_path}/sketches"
    )
    assert "users" in StoredTable(spark, tmp_path / "sketches").read().columns
