import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from centrum.operators.model import CentroidModel
from centrum.plans.uploads import classify_uploads
from centrum.sources import paths
from centrum.sources.models import check_model_rows, load_model, save_model


def test_model_round_trip_and_checks(spark, scratch):
    m = CentroidModel(np.array([2, 1]), np.array([[3.0, 4.0], [1.0, 2.0]]))
    save_model(spark, m, f"{scratch}/model")
    back = load_model(spark, f"{scratch}/model", k=2, dim=2)
    assert back.clusters.tolist() == [1, 2] and back.centroids.tolist() == [[1.0, 2.0], [3.0, 4.0]]
    assert check_model_rows([(1, [1.0]), (1, [2.0])])[2] == "bad_ids"
    assert check_model_rows([(1, [1.0]), (2, None)])[2] == "null_centroid"
    assert check_model_rows([(1, [1.0]), (2, [1.0, 2.0])])[2] == "mixed_dims"
    assert check_model_rows([(1, [float("nan")])])[2] == "bad_value"
    with pytest.raises(ValueError):
        load_model(spark, f"{scratch}/model", k=3)


def test_overlapping_paths(spark, scratch):
    assert paths.overlaps(spark, f"{scratch}/a", f"{scratch}/a/b")
    assert not paths.overlaps(spark, f"{scratch}/a", f"{scratch}/ab")


def test_upload_statuses(spark):
    # Made-up upload lines for the test: a header, a BOM, another separator, text and odd numbers.
    rows = [
        "Country,City,AccentCity,Region,Population,Latitude,Longitude",
        "﻿qa,x,X,01,,1.5,2",
        "qa;x;X;01;;1;2",
        "qa,x,X,01,,n/a,2",
        "qa,x,X,01,,1d,0x1p3\r",
        "qa,x,X,01,,NaN,2",
        "qa,x,X,01,,,2",
        "qa,x,X,01,,12km,",
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "upload_line_id long, line string")
    got = {r.upload_line_id: (r.status, r.features) for r in classify_uploads(df).collect()}
    assert got[0][0] == "malformed" and got[1] == ("usable", [1.5, 2.0]) and got[2][0] == "incomplete"
    assert got[3][0] == "malformed" and got[4] == ("usable", [1.0, 8.0]) and got[5][0] == "incomplete"
    assert got[6][0] == "incomplete" and got[7][0] == "malformed"


CITY = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int32()),
                  ("exported_at", pa.timestamp("us", tz="UTC")), ("arrived_at", pa.timestamp("us", tz="UTC")),
                  ("line", pa.string())])


def _land(landing, name, rows):
    os.makedirs(landing, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, CITY), f"{landing}/{name}.parquet")
