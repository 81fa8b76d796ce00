"""A small hand-written feed with the dirt the loader must handle (made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import io

from starmart import schemas

GOLDEN_CSV = """id,br,ci,ct,ge,pl,up,qt,tx,sa,da,ti,pa,co,gm,gi,ra
INV-001,north, lakeside ,member,female,home and garden,10.00,2,1.00,21.00,1/5/2019,5:59:59 AM,e-wallet,20.00,4.761904762,1.00,9.0
INV-002,NORTH,Lakeside,Member,MALE,HOME AND GARDEN,40.00,1,2.00,42.00,2019-01-05,06:00:00,E-WALLET,40.00,4.761904762,2.00,7.0
INV-003,north,hilltop,normal,male,men's wear,20.00,4,4.00,84.00,1/6/2019,11:59,cash,80.00,4.761904762,4.00,5.0
INV-004,south,bayview,normal,NA,toys,20.00,5,5.00,105.00,2/28/2019,12:00:00 PM,credit card,100.00,4.761904762,5.00,
INV-005,south,bayview,member,female,books,10.00,3,1.50,31.50,2/28/2019,16:59:59,cash,30.00,4.761904762,1.50,8.0
INV-006,south,bayview,normal,female,food,30.00,1,1.50,31.50,3/1/2019,5:00 PM,cash,30.00,4.761904762,1.50,6.0
INV-007,east,"port, old town",member,male,music,30.00,1,1.50,N/A,3/1/2019,20:59:59,cash,30.00,4.761904762,1.50,4.0
INV-008,north,lakeside,normal,male,toys,10.00,1.0,0.50,10.50,3/2/2019,21:00:00,credit card,10.00,4.761904762,0.50,8.5
INV-001,south,bayview,normal,male,toys,100.00,9,45.00,945.00,3/2/2019,00:00:00,cash,900.00,4.761904762,45.00,1.0
INV-009,north,lakeside,member,male,toys,10.00,1,0.50,10.50,3/2/2019,,cash,10.00,4.761904762,0.50,5.0
INV-010,north,lakeside,member,male,toys,10.00,1,0.50,10.50,3/2/2019,06:00:00,,10.00,4.761904762,0.50,5.0
,north,lakeside,member,male,toys,10.00,1,0.50,10.50,3/2/2019,06:00:00,cash,10.00,4.761904762,0.50,5.0
INV-011,north,lakeside,member,male,toys,10.00,1,0.50,10.50,3/2/2019,10:00:00.5,cash,10.00,4.761904762,0.50,5.0
INV-012,north,lakeside,member,male,toys,10.00,1,0.50,10.50,,06:00:00,cash,10.00,4.761904762,0.50,5.0
"""

GOLDEN_PATH = "incoming/golden.csv"
ARRIVED = dt.datetime(2019, 3, 3, 8, 0, 0, tzinfo=dt.timezone.utc)

LINE_DDL = "file_path string, line_no bigint, " + ", ".join(
    f"{c} string" for c in [*schemas.RAW_FIELDS, schemas.EXTRA_FIELD]
)
FILES_DDL = "file_path string, folder string, file_name string, arrived_at timestamp, size_bytes bigint, header_line string"


def golden_lines(path: str = GOLDEN_PATH) -> list[tuple]:
    records = list(csv.reader(io.StringIO(GOLDEN_CSV)))[1:]
    return [(path, i + 2, *r, None) for i, r in enumerate(records)]


def write_source(spark, folder: str, lines: list[tuple], files: list[tuple]) -> str:
    """Write a source folder with ``pos_rows`` and ``feed_files`` tables."""
    spark.createDataFrame(lines, LINE_DDL).write.mode("overwrite").parquet(f"{folder}/pos_rows.parquet")
    spark.createDataFrame(files, FILES_DDL).write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")
    return folder


def golden_file(path: str = GOLDEN_PATH, arrived: dt.datetime = ARRIVED) -> tuple:
    folder, name = path.rsplit("/", 1)
    return (path, folder, name, arrived, 1000, "id,br,ci")
