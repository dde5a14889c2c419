"""Test the product, SKU and brand jobs on synthetic rows against hand-computed results."""

from math import sqrt

from tests.support import assert_rows, get_file_mtimes, make_raw_df, collect_rows
from tillscope.sources.exports import ACTIONS, ORDER_LINES
from tillscope.sources.stored import StoredTable
from tillscope.sources.typed import typed_actions
from tillscope.warehouse.mart import build_sales_mart
from tillscope.warehouse.price_history import update_price_history
from tillscope.warehouse.spellings import unify_brand_spellings


def test_late_arriving_rows_split_and_merge_price_periods(spark, tmp_path):
    def apply_batch(batch_id, *rows):
        dated_rows = [
            (product, f"2019-11-0{day}", price) for product, day, price in rows
        ]
        actions_df = typed_actions(
            make_raw_df(spark, ACTIONS, "product_id event_time price", *dated_rows)
        ).coalesce(1)
        history = collect_rows(
            update_price_history(actions_df, batch_id, str(tmp_path))
        )
        return [
            (product, start.day, end and end.day, *rest)
            for product, start, end, *rest in history
        ]

    initial_rows = [
        ("split", 1, "5"),
        ("split", 5, "5.00"),
        ("merge", 1, "5"),
        ("merge", 2, "10"),
        ("merge", 3, "5"),
    ]
    assert (
        len(
            apply_batch(
                "one", *initial_rows, ("kept", 1, "2"), ("kept", 2, "0"), (None, 1, "2")
            )
        )
        == 5
    )
    late_rows = [("split", 3, "4"), ("merge", 2, "5")]
    expected = [
        ("split", 1, 3, 5.0, 1),
        ("split", 3, 5, 4.0, 1),
        ("split", 5, None, 5.0, 1),
    ]
    expected += [("merge", 1, None, 5.0, 3), ("kept", 1, None, 2.0, 1)]
    assert_rows(apply_batch("two", *late_rows), expected)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(apply_batch("two", *late_rows), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_mart_preserves_surrogate_keys_without_duplicating_facts(spark, tmp_path):
    def build_mart(*lines):
        (tmp_path / "o.tsv").write_text("\n".join([header, *lines]).replace(",", "\t"))
        return build_sales_mart(
            spark, f"{tmp_path}/o.tsv", f"{tmp_path}/c.csv", f"{tmp_path}/mart"
        )

    header = "item_sku_id,brandname,sale_qtty,after_prefr_unit_price,user_site_city_id,user_site_province_id"
    cities_csv = "dim_city_id,dim_city_name,dim_province_id,dim_province_name\n7,青岛,1,山东\n7,济南,1,山东\n"
    (tmp_path / "c.csv").write_text(cities_csv, encoding="gbk")
    lines = [
        "m,bolt,1,2,7,1",
        "m,bolt,1,2,7,1",
        header,
        "m,acme,2,2,07,1",
        ",core,x,3,,1",
    ]
    assert_rows(
        build_mart(*lines).quarantine.select("line_no", "reason"),
        [(2, "redelivered"), (3, "header")],
    )
    assert_rows(
        build_mart(*lines, "a,,1,9,7,1").joined().drop("order_day"),
        [
            (1, 1, 2.0, 1, "m", "acme", 1, "7", "青岛", "山东"),
            (4, 2, 2.0, 1, "m", "acme", 0, None, None, None),
            (5, None, 3.0, 0, None, None, 0, None, None, None),
            (6, 1, 9.0, 2, "a", None, 1, "7", "青岛", "山东"),
        ],
    )


def test_brand_spellings_are_standardized_per_table(spark, tmp_path):
    brands = ["Café (A)", " CAFÉ\t（a） ", " CAFÉ\t（a） ", "Cafe (A)", None, ""]
    tables = {
        "actions": make_raw_df(spark, ACTIONS, "brand", *zip(brands)),
        "order_lines": make_raw_df(
            spark, ORDER_LINES, "brandname", ("café (a)",), ("Café (A)",)
        ),
    }
    assert_rows(
        unify_brand_spellings(tables, str(tmp_path)),
        [
            ("actions", brands[0], brands[1], 1, 3),
            ("actions", brands[1], brands[1], 2, 3),
            ("actions", brands[3], brands[3], 1, 1),
            ("order_lines", "café (a)", "Café (A)", 1, 2),
            ("order_lines", "Café (A)", "Café (A)", 1, 2),
        ],
    )
    output_df = (
        StoredTable(spark, tmp_path / "actions").read().select("brand", "standard_name")
    )
    assert_rows(
        output_df, zip(brands, [brands[1], brands[1], brands[1], brands[3], None, None])
    )
