"""CSV readers on small files written by the tests, including odd rows."""

import os

from ledgerline.sources.csv import BOM, column_profile, read_csv_export, read_csv_null_tokens, read_text_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_text_csv_keeps_everything_as_text(spark, scratch):
    # Made up for the test: an access log with quoted commas and odd statuses.
    path = os.path.join(scratch, "log.csv")
    _write(path, 'timestamp,ip,path,status\n2025-01-01 10:00:00,10.0.0.1,"/search?q=a,b", 200\n,,/x,\n')
    rows = read_text_csv(spark, path, ["timestamp", "ip", "path", "status"]).collect()
    assert rows[0]["path"] == "/search?q=a,b" and rows[0]["status"] == " 200"
    assert rows[1]["timestamp"] is None and rows[1]["status"] is None


def test_export_with_byte_order_mark(spark, scratch):
    # Made up for the test: a UTF-8 export with a byte-order mark and Hangul text.
    path = os.path.join(scratch, "txn.csv")
    _write(path, BOM + "order_date,region,amount\n2025-01-01,서울,100.5\n2025-01-02,,7\n")
    df = read_csv_export(spark, path)
    assert df.columns == ["order_date", "region", "amount"]
    prof = {r["column_name"]: r["non_null"] for r in column_profile(df).collect()}
    assert prof == {"order_date": 2, "region": 1, "amount": 2}
    assert [r["region"] for r in df.orderBy("order_date").collect()] == ["서울", None]


def test_null_tokens_and_inferred_types(spark, scratch):
    # Made up for the test: a subscriber export with missing-value tokens.
    path = os.path.join(scratch, "telco.csv")
    _write(path, "id,tenure,charges,contract\nC1,12,54.2,NA\nC2,N/A,$3,One year\nC3,null, ,Two year\n")
    df = read_csv_null_tokens(spark, path)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"id": "string", "tenure": "bigint", "charges": "string", "contract": "string"}
    rows = {r["id"]: r for r in df.collect()}
    assert rows["C1"]["contract"] is None and rows["C2"]["tenure"] is None and rows["C3"]["charges"] is None
