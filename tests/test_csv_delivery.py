"""Customer base from CSV files: quoted fields, files that differ in their columns, and values that do not fit."""

from __future__ import annotations

from churnwise.plans.csv_delivery import BASE_FROM_CSV_SQL, base_from_csv
from churnwise.sources.csv_io import read_csv_table, write_csv_table
from tests.conftest import assert_rows_match, duck_connection, rows_of_duck, rows_of_spark, sf_dir


def _file(folder, name: str, text: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_fields_survive_quotes_breaks_and_other_column_orders(spark, tmp_path):
    _file(tmp_path / "accounts", "a.csv", 'id,activity_new,channel_sales,date_end,has_gas,cons_12m\n" x1 "," a,""b""\r\nç\t",NA,2015-02-30,true,1e3\nx2,,  ,2016-03-01,maybe,12kWh\n')
    _file(tmp_path / "accounts", "b.csv", "cons_12m,unknown,id,has_gas\n-5.5,1,x3,FALSE\n,2,x2,\n")
    _file(tmp_path / "price_history", "a.csv", "id,price_date,price_p1_fix\nx3,2015-01-01,2\nx3,2015-01-01,2\nx3,2015-02-01,\n")
    _file(tmp_path / "price_history", "b.csv", "price_p1_fix,id,price_date\n2,x3,2015-01-01\n4,x3,2015-03-01\nfour,x3,2015-04-01\n")
    _file(tmp_path / "churn_outcomes", "a.csv", "churn,id\n1,x3\nNA,x2\n")
    got = {r.id: tuple(r)[1:] for r in base_from_csv(spark, str(tmp_path)).collect()}
    assert got[" x1 "] == ('a,"b"\r\nç', None, None, True, 1000.0, None, None, None)
    assert got["x2"][-3:] == (None, None, None)
    assert got["x3"] == (None, None, None, False, -5.5, 1, 3.0, 4)
    assert len(got) == 3


def test_a_written_delivery_gives_the_same_base(spark, tmp_path):
    d = sf_dir("sf0.001")
    for name in ("accounts", "price_history", "churn_outcomes"):
        write_csv_table(spark.read.parquet(f"{d}/{name}.parquet").repartition(3), f"{tmp_path}/{name}", missing="")
    assert_rows_match(rows_of_spark(base_from_csv(spark, str(tmp_path))), rows_of_duck(duck_connection(d), BASE_FROM_CSV_SQL), ["id"])


def test_text_columns_without_a_schema(spark, tmp_path):
    table = spark.createDataFrame([("a", None, 1.5), ('"b"\n', " x ", None)], "key string, note string, n double")
    write_csv_table(table, f"{tmp_path}/t")
    assert sorted(map(tuple, read_csv_table(spark, f"{tmp_path}/t").collect())) == [('"b"\n', " x ", None), ("a", None, "1.5")]
