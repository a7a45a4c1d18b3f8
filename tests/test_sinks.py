"""Round trips through the file, topic and relational sinks."""

import json
import os
import uuid

from cardwatch.operators.columns import mask_columns, unmask_columns
from cardwatch.sources.files import (
    append_csv_archive,
    export_json_records,
    read_csv_archive,
    read_json_records,
    read_training_csv,
    write_training_csv,
)

ROWS = "trx_id long, trx_datetime timestamp, client_id long, terminal_id long, trx_amount double, trx_seconds int, is_fraud double, on_night int"


def sample(spark):
    from datetime import datetime, timezone

    t = datetime(2024, 7, 2, 6, 59, 59, tzinfo=timezone.utc)
    return spark.createDataFrame([(7, t, 12, 34, 310.5, 25199, 1.0, 1), (8, t, 12, None, None, 25199, 0.0, 0)], ROWS)


def test_csv_archive_appends(spark, workdir):
    archive = f"{workdir}/archive"
    append_csv_archive(sample(spark), archive)
    append_csv_archive(sample(spark), archive)
    rows = read_csv_archive(spark, archive).collect()
    assert sorted(r.TRX_ID for r in rows) == [7, 7, 8, 8]
    assert {r.TRX_DATETIME for r in rows} == {1719903599000}
    assert all(r.TERMINAL_ID is None for r in rows if r.TRX_ID == 8)


def test_json_export_omits_nulls(spark, workdir):
    folder = f"{workdir}/json"
    export_json_records(sample(spark), folder)
    lines = [json.loads(line) for f in os.listdir(folder) if f.endswith(".json") for line in open(os.path.join(folder, f))]
    by_id = {d["V0"]: d for d in lines}
    assert by_id[7] == {"V0": 7, "V1": 1719903599000, "V2": 12, "V3": 34, "V4": 310.5, "V5": 25199, "V6": 1.0, "V7": 1}
    assert "V3" not in by_id[8] and "V4" not in by_id[8]
    assert read_json_records(spark, folder).count() == 2


def test_training_csv_binds_by_position(spark, workdir):
    folder = f"{workdir}/training"
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        # the header names are wrong on purpose: columns bind by position
        fh.write("a,b,c,d,e,f,g,h,i,j,k\n")
        fh.write("7,2024-07-02 06:59:59,12,34,310.5,25199,0,1.0,1,,1\n")
        fh.write("8,not a time,12,,x,25199,0,0.0,0,,0\n")
    back = {r.TRX_ID: r for r in read_training_csv(spark, folder).collect()}
    assert set(back) == {7, 8}
    assert (back[7].TRX_AMOUNT, back[7].FRAUD_SCENARIO, back[7].ON_NIGHT, back[7].ON_WEEKEND) == (310.5, 1, 1, None)
    assert back[7].TRX_DATETIME.strftime("%H:%M:%S") == "06:59:59"
    assert back[8].TRX_DATETIME is None and back[8].TRX_AMOUNT is None and back[8].TRX_SECONDS == 25199
    write_training_csv(spark.createDataFrame([(9, 1.5)], "trx_id long, trx_amount double"), f"{workdir}/written")
    assert [r.TRX_AMOUNT for r in read_training_csv(spark, f"{workdir}/written").collect()] == [1.5]


def test_mask_round_trip(spark):
    df = sample(spark)
    masked = mask_columns(df)
    assert masked.columns == [f"V{i}" for i in range(8)]
    assert unmask_columns(masked).collect() == df.collect()
