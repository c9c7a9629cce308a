"""Dates in text are read strictly and without a format parser."""

from __future__ import annotations

from storelens.functions.dates import ORDER_DATE_FORMATS, parse_date


def test_only_whole_and_possible_dates_are_read(spark):
    texts = ["29/02/2024", "29/02/2023", "31/04/2023", "00/01/2023", "01/13/2023", "1/02/2023", "01/02/2023\n", " 01/02/2023", "01-02-2023", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", parse_date("text", "dd/MM/yyyy").alias("day")).where("day IS NOT NULL").collect()
    assert [(r.text, str(r.day)) for r in found] == [("29/02/2024", "2024-02-29")]


def test_every_format_finds_its_parts(spark):
    written = {"dd": "05", "MM": "11", "yyyy": "2023"}
    for fmt in ORDER_DATE_FORMATS:
        text = fmt
        for token, digits in written.items():
            text = text.replace(token, digits)
        day = spark.createDataFrame([(text,)], "text string").select(parse_date("text", fmt).alias("day"))
        assert str(day.first().day) == "2023-11-05"
        assert "timestamp" not in day._jdf.queryExecution().optimizedPlan().toString().lower()
