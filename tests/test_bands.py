"""Ages, integer readings and band boundaries."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tierlake.functions.bands import age_band, age_years, credit_band, lenient_int, vehicle_band

AS_OF = date(2024, 1, 1)


@pytest.mark.parametrize("birth,age,band", [
    (date(1962, 12, 31), 61, "senior"),
    (date(1963, 1, 1), 60, "adult"),
    (date(1992, 12, 31), 31, "adult"),
    (date(1993, 1, 1), 30, "young"),
    (date(2008, 1, 1), 16, "young"),
    (date(2008, 1, 2), 15, "child"),
    (date(2024, 1, 2), -1, "child"),
    (None, None, "child"),
])
def test_age_and_band(spark, birth, age, band):
    df = spark.createDataFrame([(birth,)], "b date")
    got = df.select(age_years("b", AS_OF).alias("a"), age_band(age_years("b", AS_OF)).alias("band")).first()
    assert (got.a, got.band) == (age, band)


@pytest.mark.parametrize("text,reading,band", [
    ("801", 801, "very_high"), (" 801 ", 801, "very_high"), ("801.9", 801, "very_high"),
    ("800", 800, "high"), ("800.5", 800, "high"), ("551", 551, "high"),
    ("550", 550, "medium"), ("351", 351, "medium"),
    ("350", 350, "low"), ("151", 151, "low"),
    ("150", 150, "very_low"), ("abc", None, "very_low"), ("", None, "very_low"),
    ("1e3", None, "very_low"), ("99999999999", None, "very_low"), (None, None, "very_low"),
    ("+663", 663, "high"), ("-5", -5, "very_low"), (".5", None, "very_low"),
    ("712.0", 712, "high"), ("\t712\n", 712, "high"), ("n/a", None, "very_low"),
])
def test_credit_reading_and_band(spark, text, reading, band):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(lenient_int("s").alias("r"), credit_band("s").alias("band")).first()
    assert (got.r, got.band) == (reading, band)


@pytest.mark.parametrize("year,band", [
    (2023, "current"), (2022, "recent"), (2011, "recent"), (2010, "aging"),
    (2001, "aging"), (2000, "old"), (None, "old"),
])
def test_vehicle_band(spark, year, band):
    df = spark.createDataFrame([(year,)], "y int")
    assert df.select(vehicle_band("y")).first()[0] == band


def test_age_is_computed_once_per_row(spark):
    df = spark.range(3).select(F.lit(date(1980, 5, 5)).alias("b"))
    ages = {r[0] for r in df.select(age_years("b", AS_OF)).collect()}
    assert ages == {43}
