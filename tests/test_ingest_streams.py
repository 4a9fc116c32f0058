"""Incremental file ingest on small files the tests write: rescue, corrupt records, schema evolution."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidewater.streaming import config_ingest as ci


def write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


# Made-up order records for the test, with one extra field, one mistyped value and one cut line.
ORDERS = "\n".join([
    '{"order_number": 7, "customer_name": "Ana", "order_datetime": "1791000000"}',
    '{"order_number": "x8", "customer_name": "Bo", "order_datetime": "1791000001", "coupon_code": "Z"}',
    '{"order_number": 9, "customer_name": "Cy"',
    "",
])


def test_json_rescue_and_corrupt_records(spark):
    base = tempfile.mkdtemp(prefix="ingest-json-")
    landing, tables = os.path.join(base, "landing"), os.path.join(base, "tables")
    write(os.path.join(landing, "landing/raw/orders/2026/10/01/a.json"), ORDERS, 1_790_000_000)
    cfg = {"name": "orders", "format": "JSON", "source_path": "/landing/raw/orders/",
           "format_options": [{"key": "multiLine", "value": "false"}, {"key": "bogus", "value": "1"}],
           "schema_hints": "order_number bigint, customer_name string, order_datetime string",
           "schema_evolution_mode": "rescue"}
    status, _ = ci.ingest_target(spark, cfg, landing, tables)
    assert status == "ok"
    rows = {(r["customer_name"], r["order_number"]): r for r in ci.read_target(spark, tables, "orders").collect()}
    assert len(rows) == 3
    assert rows[("Ana", 7)]["rescued_data"] is None
    assert rows[("Bo", None)]["rescued_data"] == '{"coupon_code":"Z","order_number":"x8"}'
    bad = rows[(None, None)]
    assert bad["corrupt_record"].startswith('{"order_number": 9')
    assert bad["source_file"] == "/landing/raw/orders/2026/10/01/a.json"
    # Re-running with no new file adds nothing.
    ci.ingest_target(spark, cfg, landing, tables)
    assert ci.read_target(spark, tables, "orders").count() == 3


def test_fail_on_new_columns(spark):
    base = tempfile.mkdtemp(prefix="ingest-strict-")
    landing, tables = os.path.join(base, "landing"), os.path.join(base, "tables")
    write(os.path.join(landing, "landing/raw/orders/a.json"), ORDERS, 1_790_000_000)
    cfg = {"name": "strict", "format": "json", "source_path": "/landing/raw/orders/", "format_options": None,
           "schema_hints": "order_number bigint", "schema_evolution_mode": "failOnNewColumns"}
    with pytest.raises(Exception, match="NewFieldsFound|failOnNewColumns"):
        ci.ingest_target(spark, cfg, landing, tables)


def test_empty_source_gets_placeholder_then_picks_up_files(spark):
    base = tempfile.mkdtemp(prefix="ingest-empty-")
    landing, tables = os.path.join(base, "landing"), os.path.join(base, "tables")
    cfg = {"name": "late", "format": "json", "source_path": "/landing/raw/late/", "format_options": None,
           "schema_hints": "order_number bigint", "schema_evolution_mode": "rescue"}
    status, _ = ci.ingest_target(spark, cfg, landing, tables)
    assert status == "empty"
    t = ci.read_target(spark, tables, "late")
    assert t.count() == 0
    assert t.columns == ["order_number", "rescued_data", "corrupt_record"]
    write(os.path.join(landing, "landing/raw/late/a.json"), '{"order_number": 1}\n', 1_790_000_000)
    ci.ingest_target(spark, cfg, landing, tables)
    assert [r["order_number"] for r in ci.read_target(spark, tables, "late").collect()] == [1]


def target(name, fmt, folder, hints=None, mode=None, **options):
    return {"name": name, "format": fmt, "source_path": folder, "schema_hints": hints, "schema_evolution_mode": mode,
            "format_options": [{"key": k, "value": v} for k, v in options.items()]}


def rows_of(spark, tables, name, *columns):
    return sorted(map(tuple, ci.read_target(spark, tables, name).select(*columns).collect()), key=repr)


def test_csv_options_are_those_of_the_reader(spark, tmp_path):
    landing, tables = str(tmp_path / "in"), str(tmp_path / "tables")
    write(f"{landing}/csv/a.csv", "id|note|n\r\n1|'a|b'|5\r\n2|'two\nlines'|NA\r\n3||x\r\n", 1_790_000_000)
    write(f"{landing}/csv/b.csv", "n|id\n7|4\n8\n9|5|more|\n", 1_790_000_100)
    cfg = target("t", "csv", "/csv/", "id int, n int", "rescue", Delimiter="|", quote="'", multiLine="true", nullValue="NA")
    assert ci.ingest_target(spark, cfg, landing, tables) == ("ok", None)
    assert rows_of(spark, tables, "t", "id", "n", "rescued_data", "corrupt_record") == sorted([
        (1, 5, '{"note":"a|b"}', None), (2, None, '{"note":"two\\nlines"}', None), (3, None, '{"n":"x"}', None),
        (4, 7, None, None), (None, 8, None, None), (5, 9, '{"_extra_1":"more"}', "9|5|more|")], key=repr)


def test_every_format_gains_new_columns(spark, tmp_path):
    """Each further file has a new column, also when there are more of them than a few; hinted types hold."""
    landing, tables = str(tmp_path / "in"), str(tmp_path / "tables")
    names = [f"c{i}" for i in range(6)]
    for i in range(1, len(names) + 1):
        values = {c: i * 10 + j for j, c in enumerate(names[:i])}
        write(f"{landing}/json/{i}.json", str(values).replace("'", '"') + "\n", 1_790_000_000 + i)
        write(f"{landing}/csv/{i}.csv", ",".join(values) + "\n" + ",".join(map(str, values.values())) + "\n", 1_790_000_000 + i)
        spark.createDataFrame([tuple(values.values())], list(values)).coalesce(1).write.parquet(f"{landing}/parquet/{i}")
    expected = sorted([tuple([float(i * 10)] + [i * 10 + j if j < i else None for j in range(1, len(names))]) for i in range(1, len(names) + 1)], key=repr)
    for fmt in ("json", "csv", "parquet"):
        cfg = target(fmt, fmt, f"/{fmt}/", "c0 double", "addNewColumns", maxFilesPerTrigger="1")
        ci.ingest_target(spark, cfg, landing, tables)
        assert rows_of(spark, tables, fmt, *names) == expected, fmt
        ci.ingest_target(spark, cfg, landing, tables)
        assert ci.read_target(spark, tables, fmt).count() == len(names)


def test_lists_of_records_and_columns_that_do_not_fit(spark, tmp_path):
    landing, tables = str(tmp_path / "in"), str(tmp_path / "tables")
    write(f"{landing}/json/a.json", '[{"a": 1,\n "b": "x"}, {"a": "y"}]', 1_790_000_000)
    write(f"{landing}/json/b.json", '{"a": 3}', 1_790_000_001)
    ci.ingest_target(spark, target("j", "json", "/json/", "a int", "rescue", multiLine="true"), landing, tables)
    assert rows_of(spark, tables, "j", "a", "rescued_data") == [(1, '{"b":"x"}'), (3, None), (None, '{"a":"y"}')]
    spark.createDataFrame([("5", 1), ("z", None)], "a string, other int").write.parquet(f"{landing}/parquet/1")
    ci.ingest_target(spark, target("p", "parquet", "/parquet/", "a int", "rescue"), landing, tables)
    assert rows_of(spark, tables, "p", "a", "rescued_data") == [(5, '{"other":1}'), (None, '{"a":"z"}')]
    with pytest.raises(Exception, match="NewFieldsFound"):
        ci.ingest_target(spark, target("f", "parquet", "/parquet/", "a int", "failOnNewColumns"), landing, tables)
    ci.ingest_target(spark, target("n", "parquet", "/parquet/", "a string", "none"), landing, tables)
    assert ci.read_target(spark, tables, "n").columns == ["a", "source_file"]
