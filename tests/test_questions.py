"""Question tagging, greetings, entities, column and value matching.

The chat turns and order lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.operators import questions

COLUMNS = ["order_id", "order_date", "region", "category", "product_name", "sales", "profit", "quantity"]
AT = dt.datetime(2024, 5, 1, 9)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 1, "user", "Hello there"),
        (1, 2, "assistant", "Total profit for the selection is 10."),
        (1, 3, "user", "what about west?"),
        (2, 1, "user", "How many rows are in the data?"),
        (2, 2, "assistant", None),
        (2, 3, "user", "top 5 prodcts by sales in 2024 and 2031"),
        (3, 1, "user", "show total revenue for Technology"),
        (3, 1, "user", "show total revenue for Technology"),
        (4, 1, "user", "desk lamb sales north"),
        (5, 1, "user", None),
        (6, 1, "user", "Quantities?"),
        (6, 2, "assistant", "Total sales for the selection is 3."),
        (6, 3, "user", "what about?"),
    ]
    return spark.createDataFrame([(c, t, r, x, AT) for c, t, r, x in rows],
                                 "conv_id long, turn long, role string, text string, sent_at timestamp_ntz")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("O1", "01/02/2024", "West", "Technology", "Desk Lamp", 10.0, 1.0, 1),
            ("O2", "01/02/2024", "east", "Furniture", "Oak Table", 30.0, -2.0, 2),
            ("O3", "05/03/2024", "West", "technology", "Desk Lamp", 20.0, 5.0, 1)]
    return spark.createDataFrame(rows, "order_id string, order_date string, region string, category string, "
                                       "product_name string, sales double, profit double, quantity long")


def test_tags(turns):
    got = {(r.conv_id, r.turn): r for r in questions.tag_questions(turns, COLUMNS).collect()}
    assert len(got) == 9
    assert (got[(2, 1)].intent, got[(2, 1)].operation, got[(2, 1)].metric) == ("aggregation", "count", "records")
    assert (got[(3, 1)].operation, got[(3, 1)].metric) == ("sum", "Sales")
    assert got[(2, 3)].year == "2024" and got[(1, 3)].region == "west"


def test_greetings_and_data_terms(turns):
    got = {(r.conv_id, r.turn): (r.is_greeting, r.has_data_terms)
           for r in questions.flag_chat_messages(turns, COLUMNS).collect()}
    assert got[(1, 1)] == (True, False)
    assert got[(3, 1)] == (False, True)


def test_entities(turns, lines):
    got = {(r.conv_id, r.turn): r for r in questions.extract_entities(turns, lines.select("product_name")).collect()}
    r = got[(2, 3)]
    assert (list(r.years), r.top_n, list(r.metrics)) == (["2024"], 5, ["sales"])
    assert list(got[(4, 1)].regions) == ["north"]
    assert got[(5, 1)].found is False


def test_product_names_are_found_like_by_comparing_all(spark):
    # Made-up words: edits at the start, in the middle and at the end of made-up product names.
    names = ["Bookcase", "Stapler", "Telephones", "Extraordinarily-long-product", "Desk"]
    words = ["bookcase", "bokcase", "xbookcase", "bookcasse", "stapler", "staplr", "telephonse", "elephones", "telephone",
             "extraordinarly-long-produkt", "xextraordinarily-lng-productt", "desk", "desks", "lamp"]
    turns = spark.createDataFrame([(k, 1, "user", w) for k, w in enumerate(words)], "conv_id long, turn int, role string, text string")
    found = questions.extract_entities(turns, spark.createDataFrame([(n,) for n in names], "product_name string"))
    scores = spark.createDataFrame([(k, w, n) for k, w in enumerate(words) for n in names], "k long, w string, n string").select(
        "k", "n", questions.similarity(questions.F.col("w"), questions.F.lower("n")).alias("s"))
    expected = {r.k: [r.n] for r in scores.where("s > 85").collect()}
    assert {r.conv_id: r.products for r in found.collect() if r.products} == expected and len(expected) > 8


def test_similarity(spark):
    row = spark.range(1).select(questions.similarity(questions.F.lit("lamb"), questions.F.lit("lamp")).alias("s")).first()
    assert row.s == pytest.approx(75.0)


def test_match_columns(turns):
    got = {(r.conv_id, r.turn): (r.column_name, r.how) for r in questions.match_columns(turns, COLUMNS).collect()}
    assert got[(2, 3)] == ("sales", "contains")
    assert got[(6, 1)] == ("quantity", "prefix")
    assert got[(3, 1)] == (None, None) and got[(5, 1)] == (None, None)


def test_follow_up_values(turns, lines):
    got = {(r.conv_id, r.turn): r for r in questions.match_dimension_values(turns, lines, COLUMNS).collect()}
    follow = got[(1, 3)]
    assert (follow.follow_up, follow.dimension, follow.matched, follow.measure) == (True, "region", "west", "profit")
    assert (follow.total, follow.n_rows) == (6.0, 2)
    direct = got[(3, 1)]
    assert (direct.follow_up, direct.dimension, direct.matched, direct.measure) == (False, "category", "technology",
                                                                                   "sales")
    assert (direct.total, direct.n_rows) == (30.0, 2)
    empty = got[(6, 3)]
    assert (empty.follow_up, empty.dimension, empty.matched) == (True, "category", "furniture")


def test_matching_equals_plain_search(turns, lines):
    frame, values = questions.question_frame(turns, COLUMNS), questions.dimension_values(lines)
    listed = sorted((r.o, r.v, r.dimension) for r in values.collect())
    expected = {}
    for r in frame.collect():
        if r.follow_up:
            hits = [v for v in listed if v[1] in r.f or r.f in v[1]]
        else:
            hits = [v for v in listed if r.connector and v[1] in r.q]
        expected[r.conv_id, r.turn] = (hits[0][2], hits[0][1]) if hits else (None, None)
    got = {(r.conv_id, r.turn): (r.dimension, r.matched) for r in questions.match_values(frame, values).collect()}
    assert got == expected and any(dimension for dimension, _ in got.values())
