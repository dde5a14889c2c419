from datetime import date
from pathlib import Path

import pytest
from tests.support import (
    assert_rows,
    make_failing_df,
    get_file_mtimes,
    measured_work,
    make_raw_df,
)
from tillscope.sources.exports import ACTIONS, PAYMENTS
from tillscope.sources.stored import StoredTable
from tillscope.sources.typed import typed_actions
from tillscope.warehouse import merges
from tillscope.warehouse.quality import (
    DataCheckError,
    require_row_count,
    require_unique,
)


@pytest.fixture
def outputs(tmp_path):
    return f"{tmp_path}/table", f"{tmp_path}/second"


@pytest.fixture
def actions(spark):
    return lambda *rows: typed_actions(
        make_raw_df(spark, ACTIONS, "user_id event_time event_type price", *rows)
    )


def test_merge_user_totals_handles_late_data_replays_and_failures(actions, outputs):
    path = outputs[0]
    merges.merge_user_totals(
        actions(("u1", "2019-11-20", "purchase", "1.004"), ("u2", "junk", "view", "5")),
        "one",
        path,
    )
    late_df = actions(
        ("u1", "2019-11-02", "purchase", "1.004"),
        ("u3", "2019-11-21", "purchase", "n/a"),
        (None, "", "", ""),
    )
    with pytest.raises(Exception, match="made-up failure"):
        merges.merge_user_totals(make_failing_df(late_df), "two", path)
    merges.merge_user_totals(late_df, "two", path)
    assert_rows(
        merges.merge_user_totals(late_df, "two", path),
        [
            ("u1", date(2019, 11, 20), 2, 2.01, 2),
            ("u2", None, 0, None, 1),
            ("u3", date(2019, 11, 21), 1, None, 1),
        ],
    )


def test_refresh_writes_only_affected_partitions(spark, actions, outputs):
    path = outputs[0]
    merges.refresh_daily_summary(
        actions(("u", "2019-11-01", "view", "1"), ("u", "2019-11-02", "purchase", "2")),
        "one",
        path,
    )
    late_df = actions(
        ("u", "2019-11-02", "purchase", "3"),
        ("u", "2019-11-03", "view", "4"),
        ("u", "junk", "purchase", "5"),
    )
    expected = [
        (date(2019, 11, 1), 1, 0, None, 0, "kept"),
        (date(2019, 11, 2), 2, 2, 5.0, 1, "rewritten"),
        (date(2019, 11, 3), 1, 0, None, 1, "new"),
    ]
    assert_rows(merges.refresh_daily_summary(late_df, "two", path), expected)
    latest_dir = Path(StoredTable(spark, path).live_folders()[-1]).parent
    assert sorted(p.name for p in latest_dir.glob("event_day=*")) == [
        "event_day=2019-11-02",
        "event_day=2019-11-03",
    ]

    mtimes_before = get_file_mtimes(path)
    assert_rows(merges.refresh_daily_summary(late_df, "two", path), expected)
    assert get_file_mtimes(path) == mtimes_before


def test_repeated_refreshes_do_not_rewrite_unaffected_partitions(actions, outputs):
    path = outputs[0]
    late_df = actions(("u", "2019-11-02", "view", "1")).coalesce(1).cache()
    merges.refresh_daily_summary(
        actions(("u", "2019-11-01", "view", "1")), "first", path
    )
    for i in range(20):
        summary_df = merges.refresh_daily_summary(late_df, f"late {i}", path)
    assert_rows(
        summary_df.select("event_day", "action_count"),
        [(date(2019, 11, 1), 1), (date(2019, 11, 2), 20)],
    )
    assert len(list(Path(path).rglob("event_day=2019-11-01"))) == 1


def test_small_merge_does_not_shuffle_target_table(spark, actions, outputs, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids = [str(i) for i in range(1000)]
    totals_path = f"{outputs[0]}-totals"
    merges.merge_payments(
        make_raw_df(spark, PAYMENTS, "transaction_id", *zip(ids)), "all", *outputs
    )
    merges.merge_user_totals(
        actions(*((user, "2019-11-01", "view", "1") for user in ids)),
        "all",
        totals_path,
    )
    with measured_work(spark) as metrics:
        merges.merge_payments(
            make_raw_df(spark, PAYMENTS, "transaction_id", ("7",), ("new",)),
            "few",
            *outputs,
        )
        merges.merge_user_totals(
            actions(("7", "2019-11-02", "purchase", "1")), "few", totals_path
        )
    assert 0 < metrics["shuffled"] < 50


def test_merge_payments_replaces_entire_row_with_latest_version(spark, outputs):
    columns = "transaction_id payment_method"
    first_df = make_raw_df(
        spark,
        PAYMENTS,
        columns,
        ("t1", "card"),
        ("t2", "card"),
        ("t1", "bank"),
        ("", "lost"),
    )
    second_df = make_raw_df(
        spark,
        PAYMENTS,
        columns,
        ("t2", "bank"),
        ("t2", None),
        ("t3", "card"),
        (None, "lost too"),
    )
    merges.merge_payments(first_df, "one", *outputs)
    merges.merge_payments(second_df, "two", *outputs)
    merged_df = merges.merge_payments(second_df, "two", *outputs).select(
        *columns.split(), "merge_action"
    )
    assert_rows(
        merged_df,
        [("t1", "bank", "kept"), ("t2", None, "updated"), ("t3", "card", "inserted")],
    )
    assert_rows(
        StoredTable(spark, outputs[1]).read().select("payment_method"),
        [("lost",), ("lost too",)],
    )


def test_quality_checks_fail_on_duplicates_and_row_count_mismatch(spark):
    duplicated_df = spark.range(2).union(spark.range(1))
    with pytest.raises(DataCheckError):
        require_unique(duplicated_df, "id")
    with pytest.raises(DataCheckError):
        require_row_count(duplicated_df, 2)
