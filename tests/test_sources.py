"""Readers of raw files and small operators."""

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import monitoring, transactions
from cardwatch.sources import raw_files
from cardwatch.sources.tables import read_table


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_reader_and_listing(spark, tmp_path):
    # Daily files made up for the test: a comment header, a good row, a row with an hour of 24 and text in a number.
    feed = tmp_path / "landing" / "feed-001"
    _write(str(feed), "2024-03-01.txt", "# header\n1,2024-03-01 10:00:00,5,7,10.50,36000,0,0,0\n"
           "2,2024-03-01 24:00:00,5,x,1.0,1,0,0,0\n")
    _write(str(feed), "2024-03-02.txt", "# header\n3,2024-03-02 01:00:00,6,8,2.25,90000,1,1,2\n")
    df = raw_files.read_transactions_csv(spark, str(feed))
    rows = {r["transaction_id"]: r for r in df.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["tx_amount"] == 10.5 and rows[2]["terminal_id"] is None
    listing = raw_files.list_input_files(spark, str(tmp_path / "landing")).collect()
    assert sorted(r["stem"] for r in listing) == ["2024-03-01", "2024-03-02"]
    assert {r["feed"] for r in listing} == {"feed-001"}
    lines = raw_files.read_raw_lines(spark, str(feed / "*.txt"))
    assert lines.count() == 5


def test_tables_with_times_need_a_utc_session(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        with pytest.raises(RuntimeError, match="UTC"):
            read_table(spark, sf001, "card_tx")
        assert not read_table(spark, sf001, "documents").isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_header_csv_with_dates(spark, tmp_path):
    _write(str(tmp_path), "day.csv", "dteday,hr,cnt\n2024-03-01,1,5\n2024-03-02,2,7\n")
    df = raw_files.read_csv_with_header(spark, str(tmp_path / "day.csv"), ("dteday",))
    assert dict(df.dtypes)["dteday"] == "date" and dict(df.dtypes)["cnt"] == "int"


def test_small_operators(spark):
    df = spark.createDataFrame(
        [(3, 1, "2024-03-02 00:00:00"), (1, 0, "2024-03-01 00:00:00"), (2, 1, "2024-03-03 00:00:00")],
        "transaction_id long, tx_fraud long, t string",
    ).withColumn("ts", F.to_timestamp("t"))
    assert [r["transaction_id"] for r in transactions.filter_by_label(df, 1).collect()] in ([3, 2], [2, 3])
    assert [r["transaction_id"] for r in transactions.limit_rows(df, 2).collect()] == [1, 2]
    assert transactions.limit_rows(df, None).count() == 3
    assert [r["transaction_id"] for r in monitoring.sort_by_time(df, "ts").collect()] == [1, 3, 2]
    roles = monitoring.ColumnRoles("tx_fraud", None, ["transaction_id"], [])
    assert monitoring.select_by_role(df, roles, keep=["ts"]).columns == ["ts", "transaction_id", "tx_fraud"]


def test_demand_files_are_imported_with_their_types(spark, tmp_path):
    from cardwatch.plans.monitoring import import_demand_csv
    from cardwatch.schemas import DEMAND_SCHEMA

    names = ",".join(part.split()[0] for part in DEMAND_SCHEMA.split(", "))
    lines = ["1,2024-03-01,23,1,1,3,0,5,1,,0.25,1e-3,,0.1,0,7,7,", "1,2024-03-01,23,1,1,3,0,5,1,,0.25,1e-3,,0.1,0,7,7,"]
    (tmp_path / "in").mkdir()
    for i, line in enumerate(lines):
        (tmp_path / "in" / f"{i}.csv").write_text(f"{names}\n{line}\n")
    (tmp_path / "in" / "empty.csv").write_text(names + "\n")
    found = import_demand_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert found.drop("ts").schema.simpleString() == spark.createDataFrame([], DEMAND_SCHEMA).schema.simpleString()
    first, second = found.collect()
    assert first == second and str(first["ts"]) == "2024-03-01 23:00:00"
    assert (first["weathersit"], first["atemp"], first["hum"], first["cnt"], first["forecast_cnt"]) == (None, 0.001, None, 7, None)


@pytest.mark.parametrize("text", ["{other}\n{line}\n", "{names}\n{line}x\n"])
def test_files_with_other_columns_or_types_are_refused(spark, tmp_path, text):
    from cardwatch.sources.raw_files import read_typed_csv

    (tmp_path / "a.csv").write_text(text.format(names="a,b", other="b,a", line="1,2"))
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_typed_csv(spark, str(tmp_path), "a long, b long").collect()
