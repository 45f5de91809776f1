from staylens.sources import files
from staylens.sources.sinks import describe_tables, store_table
from staylens.sources.tables import SCHEMAS


def test_listings_csv_quoted_newlines_and_tokens(spark, tmp_path):
    cols = [f.name for f in SCHEMAS["listings"].fields]
    values = {c: "" for c in cols}
    values.update({"id": "7", "name": '"Loft, ""sunny""\nwith view"', "host_response_time": "N/A",
                   "price": '"$1,250.00"', "description": '"line one<br />line two\nline three"'})
    line = ",".join(values[c] for c in cols)
    path = tmp_path / "listings.csv"
    path.write_text(",".join(cols) + "\n" + line + "\n", encoding="utf-8")
    rows = files.read_listings_csv(spark, str(path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.id == 7 and r.name == 'Loft, "sunny"\nwith view' and r.price == "$1,250.00"
    assert r.host_response_time is None and r.description == "line one<br />line two\nline three"


def test_store_replace_and_describe(spark, tmp_path):
    wh = str(tmp_path)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store_table(df, wh, "t") == 2
    assert store_table(df.limit(1), wh, "t") == 1
    d = {r.column_name: r.data_type for r in describe_tables(spark, wh, ["t"]).collect()}
    assert d == {"k": "bigint", "v": "string"}
