"""File sources: station-list JSON, report CSV, report spreadsheets via a decoder, loose images."""

from __future__ import annotations

import io
import json
import os

import pandas as pd

from milpa.operators import stations as st
from milpa.sources import files


def test_station_catalog_json(spark, scratch):
    # Made-up station list for the test.
    entries = [
        {"station_id": 67, "name": "Finca Ñandú", "latitude": 14, "longitude": -91.5,
         "altitude": 120.7, "stratum": "Litoral"},
        {"station_id": 68, "name": "O'Brien (norte)", "latitude": "14.2", "longitude": -91.1,
         "altitude": 900, "stratum": None},
        {"station_id": 67, "name": "Repetida", "latitude": 14, "longitude": -91, "altitude": 1,
         "stratum": "Bajo"},
    ]
    path = os.path.join(scratch, "stations.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(entries, fh, ensure_ascii=False)
    df = files.read_station_catalog(spark, path)
    rows = sorted(df.collect(), key=lambda r: r.entry_no)
    assert [r.entry_no for r in rows] == [1, 2, 3]
    assert rows[0].name == "Finca Ñandú" and rows[0].latitude == 14.0
    table = {r.station_id: r for r in st.station_table(df).collect()}
    assert table[67].name == "Finca Ñandú" and table[67].altitude == 120
    assert table[68].latitude == 14.2


HEADER = "Estacion,Fecha,temperatura,radiacion,humedad relativa,precipitacion,velocidad viento," \
         "mojadura,direccion viento,eto,indice calor"


def test_report_csv(spark, scratch):
    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    lines = [HEADER, "Uno,2024-10-01 00:00,18.5,0,95,0,2.5,3,120,0.05,19.1",
             "Uno,2024-10-01 00:15,NaN,0,95,0,2.5,3,120,0.05,19.1"]
    with open(os.path.join(folder, "67_01-10.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = files.read_report_csv(spark, folder)
    rows = sorted(df.collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == [1, 2]
    assert rows[0].estacion == "Uno" and rows[1].temperatura == "NaN"
    assert rows[0].file_name.endswith("67_01-10.csv")


def test_report_files_with_decoder(spark, scratch):
    folder = os.path.join(scratch, "xls")
    os.makedirs(folder)
    body = HEADER + "\nUno,1/10/24 0:00,18.5,0,95,0,2.5,3,120,0.05,19.1\n"
    with open(os.path.join(folder, "67_01-10.xls"), "wb") as fh:
        fh.write(body.encode())

    def decode(data: bytes) -> pd.DataFrame:
        return pd.read_csv(io.BytesIO(data), dtype=str)
    rows = files.read_report_xls(spark, folder, decode).collect()
    assert len(rows) == 1 and rows[0].fecha == "1/10/24 0:00" and rows[0].row_no == 1


def test_image_files(spark, scratch):
    root = os.path.join(scratch, "bucket")
    os.makedirs(os.path.join(root, "Norte", "ndvi"))
    with open(os.path.join(root, "Norte", "ndvi", "2024-05-03.tif"), "wb") as fh:
        fh.write(b"II*\x00 imagen de prueba")
    rows = files.read_image_files(spark, root).collect()
    assert [(r.object_key, r.size) for r in rows] == [("Norte/ndvi/2024-05-03.tif", 21)]
