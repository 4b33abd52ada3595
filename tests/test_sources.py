"""Raw readers: CSV with awkward quoting round-trips; columns bind by name; shapes count every row."""

import os
import tempfile
from decimal import Decimal

import pytest
from orderlens.sources.raw import SCHEMAS, TABLE_NAMES, RawTables, csv_scan, load_tables, read_table, table_shapes, write_csv_export
from tests.conftest import data_root


def test_awkward_csv_round_trip(spark):
    # made-up review rows for the test: quoted commas, doubled quotes, a line break, NA tokens,
    # columns in another order and one extra column
    text = (
        'order_id,extra,review_score,review_id,review_comment_message,review_creation_date,'
        'review_comment_title,review_answer_timestamp\n'
        'o1,x,5,r1,"great, fast",2018-01-02 00:00:00,NA,2018-01-03 10:00:00\n'
        'o2,y,NA,r2,"he said ""ok""",2018-01-04 00:00:00,Title,\n'
        'o3,z,2,r3,"two\nlines",2018-01-05 00:00:00,,N/A\n'
    )
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "order_reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    df = csv_scan(spark, path, "order_reviews", multi_line=True)
    assert df.columns == [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ]
    rows = {r.order_id: r for r in df.collect()}
    assert rows["o1"].review_comment_message == "great, fast" and rows["o1"].review_score == 5
    assert rows["o2"].review_comment_message == 'he said "ok"' and rows["o2"].review_score is None
    assert rows["o3"].review_comment_message == "two\nlines" and rows["o3"].review_answer_timestamp is None
    assert rows["o1"].review_comment_title is None and rows["o3"].review_comment_title is None


def test_parquet_binds_by_name_and_keeps_types(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    path = os.path.join(folder, "order_items.parquet")
    spark.createDataFrame(
        [(Decimal("1.50"), "s1", "o1", 1, "p1", "2018-01-01 00:00:00", Decimal("0.20"), "extra")],
        "price decimal(12,2), seller_id string, order_id string, order_item_id int, product_id string, "
        "shipping_limit_date string, freight_value decimal(12,2), other string",
    ).write.parquet(path)
    row = read_table(spark, path, "order_items").first()
    assert row.asDict() == {
        "order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
        "shipping_limit_date": "2018-01-01 00:00:00", "price": Decimal("1.50"), "freight_value": Decimal("0.20"),
    }


def test_shapes_count_every_row(spark):
    d = os.path.join(data_root(), "odd")
    shapes = {r.table_name: (r.n_rows, r.n_cols) for r in table_shapes(load_tables(spark, d)).collect()}
    assert set(shapes) == set(TABLE_NAMES)
    import pyarrow.parquet as pq

    for t in TABLE_NAMES:
        assert shapes[t][0] == pq.ParquetFile(os.path.join(d, f"{t}.parquet")).metadata.num_rows


def test_a_missing_column_is_named(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pq-"), "state_regions.parquet")
    spark.createDataFrame([("SP",)], "customer_state string").write.parquet(path)
    with pytest.raises(ValueError, match="region"):
        read_table(spark, path, "state_regions")


def test_csv_export_keeps_every_value(spark, tmp_path):
    # made-up texts that a CSV file could lose or change
    texts = [None, "", " ", '"', '""', 'a "b", c', "N/A", "nan", "null", "two\nlines", "r\r\nn\r", "\\", '\\"', "é😀 ", "\ttab ", ",", "#x", "\n"]
    reviews = [(f"r{i}", "o", None if i % 2 else 3, a, b, "2018-01-01 00:00:00", None) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLE_NAMES}
    tables["order_reviews"] = spark.createDataFrame(reviews, SCHEMAS["order_reviews"]).repartition(3)
    tables["products"] = spark.createDataFrame([("p1", "", 1, None, 2, 3), ("p1", "nan", 1, None, 2, 3), ("p1", None, 1, None, 2, 3)], SCHEMAS["products"])
    write_csv_export(RawTables(tables), str(tmp_path))
    again = load_tables(spark, str(tmp_path))
    for name in TABLE_NAMES:
        assert sorted(map(repr, again[name].collect())) == sorted(map(repr, tables[name].collect()))


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_may_start_with_a_byte_order_mark(spark, tmp_path, multi_line):
    path = tmp_path / "state_regions.csv"
    path.write_bytes("\ufeffregion,customer_state\nSouth,RS\n".encode())
    row = csv_scan(spark, str(path), "state_regions", multi_line).collect()
    assert [tuple(r) for r in row] == [("RS", "South")]
