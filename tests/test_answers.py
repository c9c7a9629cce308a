"""Answers to questions against a plain filter of the order lines for each question."""

from __future__ import annotations

from datetime import datetime

import pytest

from storelens.operators import answers
from storelens.operators.answers import answer_questions
from storelens.sources.tables import chat_turns, order_lines
from storelens.plans import questions as jobs

SCHEMA = ("row_id long, order_id string, order_date string, customer_id string, region string, category string, product_name string, "
          "sales double, quantity long, profit double")
LINES = [
    (1, "o1", "03/01/2023", "c1", "West", "Technology", "Lamp", 10.0, 2, 1.0), (2, "o1", "03/01/2023", "c1", "WEST", "Furniture", "Desk", 30.0, 1, -4.0),
    (3, "o2", "05/06/2024", "c2", "West", "Technology", "Lamp", None, None, None), (4, "o3", "06/06/2024", None, "East", "Technology", "Pen", 5.0, 9, 2.0),
    (5, "o4", "bad", "c3", None, "Furniture", None, 7.0, 1, 1.0)]
# Questions made up for the test, with what each should get: status, lines, label, value.
QUESTIONS = {
    "total sales": ("number", 5, None, 52.0),
    "average sales in west in 2023": ("number", 2, None, 20.0),
    "max sales in west in 2024": ("number", 1, None, None),
    "total sales in west in 2024": ("number", 1, None, 0.0),
    "highest region": ("group", 5, "WEST", 30.0),
    "lowest category in 2023": ("group", 2, "Technology", 10.0),
    "average category in west": ("group", 3, "Furniture", 30.0),
    "count orders": ("distinct", 5, None, 4.0),
    "total customer in west": ("distinct", 3, None, 2.0),
    "count sales in 2024": ("rows", 2, None, 2.0),
    "how many records": ("rows", 5, None, 5.0),
    "how many rows in south": ("no_data", 0, None, None),
    "which columns are there": ("other", 5, None, None),
    "show me the sales for technology please": ("slice", 5, "technology", 15.0),
    "show me the profit for furniture in 2023": ("slice", 2, "furniture", -4.0),
    "tell me something nice about this shop": ("unclear", 5, None, None),
}


def test_each_question_gets_its_answer(spark):
    turns = [(k, 1, "user", q, datetime(2024, 1, 1)) for k, q in enumerate(QUESTIONS)]
    turns += turns[:3] + [(99, 2, "assistant", "total sales", datetime(2024, 1, 1))]
    lines = spark.createDataFrame(LINES, SCHEMA)
    found = {r.conv_id: tuple(r)[2:] for r in answer_questions(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, sent_at timestamp"), lines, lines.columns).collect()}
    assert {q: found[k] for k, q in enumerate(QUESTIONS)} == QUESTIONS and len(found) == len(QUESTIONS)


def test_columns_that_are_only_mentioned_or_counted_are_not_summed(spark, monkeypatch):
    summed, totals = [], answers.line_totals
    monkeypatch.setattr(answers, "line_totals", lambda lines, columns: summed.extend(columns) or totals(lines, columns))
    asked = ["tell me about the customer", "count sales in 2024", "highest region", "average profit"]  # made up for the test
    turns = [(k, 1, "user", q, datetime(2024, 1, 1)) for k, q in enumerate(asked)]
    lines = spark.createDataFrame(LINES, SCHEMA)
    answer_questions(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, sent_at timestamp"), lines, lines.columns)
    assert sorted(summed) == ["profit", "region"]


def test_numbers_equal_filtered_lines(spark, sf001):
    found = {(r.conv_id, r.turn): r for r in jobs.answer_questions(spark, sf001).collect()}
    tags = jobs.tag_questions(spark, sf001).dropDuplicates(["conv_id", "turn"]).collect()
    assert len(found) == len(tags) == chat_turns(spark, sf001).where("role = 'user'").select("conv_id", "turn").distinct().count()
    lines = order_lines(spark, sf001).toPandas()
    region, year = lines.region.str.lower(), lines.order_date.str.extract(r"^\d\d/\d\d/(\d{4})$")[0]
    valid = lines.order_date.isin([r[0] for r in order_lines(spark, sf001).selectExpr("order_date").where(
        "try_to_timestamp(order_date, 'dd/MM/yyyy') IS NOT NULL").distinct().collect()])
    checked = 0
    for t in tags:
        own, r = lines[((region == t.region) if t.region else True) & ((valid & (year == t.year)) if t.year else lines.row_id.notna())], found[t.conv_id, t.turn]
        assert r.n_rows == len(own)
        if r.status == "number" and t.metric in ("Sales", "Profit", "Quantity") and t.operation in ("sum", "average"):
            values = own[t.metric.lower()].dropna()
            expected = values.sum() if t.operation == "sum" else values.mean()
            assert r.value == pytest.approx(expected)
            checked += 1
    assert checked > 0
