"""A hand-sized retail data set, landed as CSV files, with written-out answers.

The rows are made up for the test. They cover ties, nulls, zero and missing
CPI, negative and cancelling markdowns, an impossible date, a re-sent file, an
unknown store and both spellings of the holiday flag. Ingestion reads real
CSV files from nested folders and must skip objects that are not CSV files.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

SALES_A = """Store,Dept,Date,Weekly_Sales,IsHoliday
1,1,06/04/2012,100.00,False
2,1,06/04/2012,300.00,False
2,2,06/04/2012,-50.00,False
3,1,06/04/2012,250.00,False
2,1,13/04/2012,400.00,False
3,1,13/04/2012,80.00,False
"""
# A re-sent copy (one line of file A again, written differently) plus new lines.
SALES_B = """Store,Dept,Date,Weekly_Sales,IsHoliday
 1,1,6/4/2012,100,false
1,1,11/02/2011,500.00,TRUE
2,1,11/02/2011,200.00,True
9,1,11/02/2011,10.00,False
1,2,31/02/2011,70.00,False
"""
FEATURES = """Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday
1,06/04/2012,50.1,3.50,10.00,NA,NA,NA,NA,200,8.0,FALSE
2,06/04/2012,51.0,3.40,NA,NA,NA,NA,NA,125,10.2,FALSE
3,06/04/2012,52.3,3.40,5.00,-5.00,NA,NA,NA,250,7.9,FALSE
2,13/04/2012,49.9,3.60,NA,-3.00,NA,NA,NA,0,9.5,FALSE
3,13/04/2012,NA,NA,NA,NA,NA,NA,20.00,NA,NA,FALSE
1,11/02/2011,30.0,3.00,NA,NA,NA,NA,NA,190,7.5,TRUE
"""


def D(s):
    return dt.date.fromisoformat(s)


def M(v):
    return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_leap_year_rule(spark):
    from storeweek.functions import is_leap_year

    df = spark.createDataFrame([(y,) for y in (2000, 2012, 1900, 2011, 2100)], "y int").select(
        "y", is_leap_year(F.make_date("y", F.lit(1), F.lit(1))).alias("leap")
    )
    assert {r["y"]: r["leap"] for r in df.collect()} == {2000: True, 2012: True, 1900: False, 2011: False, 2100: False}
