import pytest

from tests.support import assert_rows, collect_rows
from tillscope.operators.first_row import mark_row_copies, without_first_row_copies
from tillscope.sources.delimited import (
    MissingColumnsError,
    first_data_row,
    read_delimited,
    read_export,
    write_delimited,
)
from tillscope.sources.exports import (
    ACTIONS,
    CITIES,
    CSV,
    GBK_CSV,
    MULTILINE_CSV,
    PAYMENTS,
    TSV,
)
from tillscope.sources.tables import import_export, read_raw

# Synthetic edge cases for CSV parsing. In GBK, the second byte of 診 is a backslash.
SINGLE_LINE_VALUES = [
    None,
    " padded ",
    "a,b",
    "a\tb",
    '27"',
    '"quoted"',
    '""',
    "back\\slash\\",
    '\\"',
    "#1",
    "NULL",
    "山东",
    "診,",
]
MULTILINE_VALUES = ["a\nb", "a\r\nb", '"\n"', "\n", "ends,\n", 'x\n\n\n"y",z']


@pytest.mark.parametrize("text_format", [CSV, TSV, GBK_CSV, MULTILINE_CSV])
def test_write_read_round_trip_preserves_values(spark, tmp_path, text_format):
    values = (
        SINGLE_LINE_VALUES
        + (MULTILINE_VALUES if text_format.multiline else [])
        + ["long " * 5000]
    )
    rows = [(value, str(i), value) for i, value in enumerate(values)]
    write_delimited(
        spark.createDataFrame(rows, "a string, b string, c string"),
        f"{tmp_path}/text",
        text_format,
    )
    assert_rows(read_delimited(spark, f"{tmp_path}/text", text_format), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_and_unescaped_quotes(spark, tmp_path, line_end):
    records = [
        "a,b",
        '"one\r\ntwo",27" screen',
        'plain,"one\ntwo"',
        '"say ""hi""","ends\r\n"',
        'x,""',
        "y,",
    ]
    (tmp_path / "text.csv").write_bytes(
        "".join(record + line_end for record in records).encode()
    )
    assert_rows(
        read_delimited(spark, str(tmp_path), MULTILINE_CSV).select("a", "b"),
        [
            ("one\r\ntwo", '27" screen'),
            ("plain", "one\ntwo"),
            ('say "hi"', "ends\r\n"),
            ("x", None),
            ("y", None),
        ],
    )


def test_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "USER_ID,extra.note,Price,brand,event_type,event_time\nu1,hi,9.50,acme,view,2019-11-12\n"
    )
    raw_df = read_export(spark, str(tmp_path), ACTIONS)
    assert collect_rows(raw_df, "user_id", "price", "product_id", "`extra.note`") == [
        ("u1", "9.50", None, "hi")
    ]
    assert raw_df.select(*ACTIONS.columns).dtypes == [
        (f.name, f.dataType.simpleString()) for f in ACTIONS.schema
    ]


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("brand,event_type\nacme,view\n")
    with pytest.raises(
        MissingColumnsError, match=r"\['event_time', 'price', 'user_id'\]"
    ):
        read_export(spark, str(tmp_path), ACTIONS)
    assert read_export(spark, str(tmp_path), ACTIONS, needed=["brand"]).count() == 1


def test_column_mapping_overrides_default_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Transaction_Hour,trans_hour\n1,2\n")
    raw_df = read_export(
        spark,
        str(tmp_path),
        PAYMENTS,
        ["transaction_hour"],
        {"transaction_hour": "trans_hour"},
    )
    assert collect_rows(raw_df, "transaction_hour") == [("2",)]


def test_mismatched_headers_across_files_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("brand,price\nacme,1\n")
    (tmp_path / "b.csv").write_text("price,brand\n2,bolt\n")
    with pytest.raises(Exception, match="header"):
        read_delimited(spark, str(tmp_path), CSV).collect()


def test_first_data_row_has_lowest_line_no(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "line_no,dim_province_id,dim_province_name\n10,1,x\n9,2,\n11,2,\n12,2.0,\n"
    )
    raw_df = read_export(spark, str(tmp_path), CITIES)
    assert_rows(
        without_first_row_copies(
            mark_row_copies(raw_df, first_data_row(raw_df, CITIES))
        ).select("line_no"),
        [(10,), (12,)],
    )


def test_first_data_row_falls_back_to_file_order_without_line_no(spark, tmp_path):
    header = "dim_province_id,dim_province_name,note\n"
    (tmp_path / "0.csv").write_text(header)
    (tmp_path / "a [1].csv").write_text(header + "5,x,first\n")
    (tmp_path / "b.csv").write_text(
        header + "1,y,larger file\n5,x,first\n5,x,no copy\n"
    )
    raw_df = read_export(spark, str(tmp_path), CITIES)
    filtered_df = without_first_row_copies(
        mark_row_copies(raw_df, first_data_row(raw_df, CITIES))
    )
    assert_rows(filtered_df.select("note"), [("larger file",), ("no copy",)])


def test_import_assigns_sequential_line_no_across_files_and_splits(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "text").mkdir()
    for name, province_ids in {"a.csv": range(1, 40), "b.csv": range(40, 600)}.items():
        records = "".join(f"{province_id},山东\n" for province_id in province_ids)
        (tmp_path / "text" / name).write_text(
            f"dim_province_id,dim_province_name\n{records}", encoding="gbk"
        )
    import_export(spark, f"{tmp_path}/text", f"{tmp_path}/data", CITIES)
    imported_df = read_raw(spark, f"{tmp_path}/data", CITIES).select(
        "line_no", *CITIES.required
    )
    assert_rows(
        imported_df, [(line_no, str(line_no), "山东") for line_no in range(1, 600)]
    )


def test_gbk_replaces_unencodable_character_with_question_mark(spark, tmp_path):
    write_delimited(
        spark.createDataFrame([("山😀东",)], "name string"), f"{tmp_path}/text", GBK_CSV
    )
    assert_rows(read_delimited(spark, f"{tmp_path}/text", GBK_CSV), [("山?东",)])
