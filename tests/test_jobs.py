import json
import os

from staylens.config import DatasetConfig
from staylens.plans import jobs
from staylens.sources.sinks import read_stored
from staylens.sources.tables import read_table


def test_stages_store_and_publish(spark, sf01, tmp_path):
    wh, out = str(tmp_path / "wh"), str(tmp_path / "reports")
    counts = jobs.ingest(spark, sf01, wh)
    assert counts["calendar"] == read_table(spark, sf01, "calendar").count()
    assert counts["reviews"] == read_table(spark, sf01, "reviews").count()
    jobs.profile(spark, sf01, out, DatasetConfig(city="Varnholm", snapshot_date="2026-03-14"))
    report_dir = os.path.join(out, "data_quality_report")
    doc = json.loads(open(os.path.join(report_dir, [f for f in os.listdir(report_dir) if f.endswith(".json")][0])).read())
    assert doc["city"] == "Varnholm" and len(doc["profiles"]) == 94 and len(doc["rules"]) == 4
    sizes = {t["table_name"]: (t["n_rows"], t["n_columns"]) for t in doc["tables"]}
    assert sizes["listings"] == (read_table(spark, sf01, "listings").count(), 79)
    assert len(doc["samples"]) > 0
    model = jobs.model(spark, sf01, wh, DatasetConfig())
    fact = read_stored(spark, wh, "fact_listing")
    assert model["fact_listing"] == fact.count() == read_table(spark, sf01, "listings").select("id").distinct().count()
    assert model["null_neighbourhood_key"] == fact.where("neighbourhood_key is null").count()
    # rerun replaces rather than appends
    jobs.model(spark, sf01, wh, DatasetConfig())
    assert read_stored(spark, wh, "fact_listing").count() == model["fact_listing"]
    assert spark.sql("select count(*) from dim_date").collect()[0][0] == 365
    jobs.analyse(spark, wh, out)
    for name in ("hypothesis_test_results", "ci_by_room_type", "correlation_matrix", "regression_results"):
        assert any(f.startswith("part-") for f in os.listdir(os.path.join(out, name)))


def test_predict_stage_keeps_predictions_and_models(spark, sf01, tmp_path):
    wh, out = str(tmp_path / "wh"), str(tmp_path / "reports")
    jobs.ingest(spark, sf01, wh)
    jobs.model(spark, sf01, wh, DatasetConfig())
    jobs.predict(spark, wh, out)
    preds = read_stored(spark, wh, "cv_predictions")
    n_rows = preds.where("model = 'ridge'").count()
    assert preds.count() == 3 * n_rows and n_rows > 0
    for name in ("ridge", "random_forest", "boosted_trees"):
        assert os.path.isdir(os.path.join(wh, "models", name, "stages"))
    assert any(f.startswith("part-") for f in os.listdir(os.path.join(out, "model_comparison")))
