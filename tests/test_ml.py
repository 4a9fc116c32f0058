"""Fare model: split counts, held-out accuracy against a mean predictor, scoring of every row, versions."""

import datetime as dt
import math
import os
import random
import tempfile

from pyspark.ml import PipelineModel

from tidewater.plans import ml

TRIPS_SCHEMA = ("tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
                "fare_amount double, pickup_zip int, dropoff_zip int")


def made_up_trips():
    """Made-up trips whose fare grows with distance, plus odd rows: null fare, null features, repeats."""
    rnd = random.Random(11)
    zips = [10001, 10002, 10003, 11201, 11211]
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        d = round(rnd.uniform(0.3, 20.0), 2)
        pu, do = rnd.choice(zips), rnd.choice(zips)
        fare = round(3.0 + 2.5 * d + (1.5 if pu == 11201 else 0.0) + rnd.gauss(0, 0.8), 2)
        start = t0 + dt.timedelta(minutes=7 * i)
        rows.append((start, start + dt.timedelta(minutes=5 + int(d * 3)), d, fare, pu, do))
    rows += [
        (t0, t0, 2.0, None, 10001, 10002),          # no label: not trained on, still scored
        (t0, t0, None, 12.0, 10001, 10002),         # null distance
        (t0, t0, 4.0, 14.0, None, None),            # null zips
        (t0, t0, None, None, None, None),           # nothing known
    ]
    rows += rows[:3]                                # repeated rows
    return rows


def test_training_beats_mean_and_scoring_keeps_every_row(spark):
    trips = spark.createDataFrame(made_up_trips(), TRIPS_SCHEMA)
    features = ml.build_training_features(trips).cache()
    model_dir = tempfile.mkdtemp(prefix="fare-models-")
    info = ml.train_fare_model(features, model_dir).first()

    split = {r["split"]: r["count"] for r in features.groupBy("split").count().collect()}
    labelled = sum(1 for r in made_up_trips() if r[3] is not None)
    assert info["n_train"] == split["train"] and info["n_test"] == split["test"]
    assert info["n_train"] + info["n_test"] == labelled
    assert info["model_id"]

    pdf = features.toPandas()
    train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    mean_rmse = math.sqrt(((test.fare_amount - train.fare_amount.mean()) ** 2).mean())
    assert info["test_rmse"] < mean_rmse / 2

    model = PipelineModel.load(info["model_path"])
    scored = ml.score_batch(trips, model, "fare_gbt/test", "2027-01-01 00:00:00")
    assert scored.columns == trips.columns + ["prediction", "model_id", "timestamp"]
    out = scored.collect()
    assert len(out) == trips.count()
    assert all(r["prediction"] is not None and math.isfinite(r["prediction"]) for r in out)
    assert {r["model_id"] for r in out} == {"fare_gbt/test"}
    assert {r["timestamp"] for r in out} == {dt.datetime(2027, 1, 1)}


def test_latest_version_skips_unfinished_and_other_folders(spark):
    trips = spark.createDataFrame(made_up_trips()[:60], TRIPS_SCHEMA)
    model_dir = tempfile.mkdtemp(prefix="fare-models-")
    assert ml.latest_model_version(spark, model_dir) is None
    assert ml.next_model_version(spark, model_dir) == "1"
    info = ml.train_fare_model(ml.build_training_features(trips), model_dir, max_iter=2).first()
    assert info["model_path"] == os.path.join(model_dir, "1")
    os.makedirs(os.path.join(model_dir, "7", "stages"))   # an interrupted save
    os.makedirs(os.path.join(model_dir, "notes"))
    assert ml.latest_model_version(spark, model_dir) == "1"
    assert ml.next_model_version(spark, model_dir) == "8"
