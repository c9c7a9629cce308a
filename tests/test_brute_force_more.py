"""More jobs checked against direct pandas computations over the same table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from storelens.plans import quality as quality_jobs, retail

TEXT_KEY = "utf-8"


@pytest.fixture(scope="module")
def frame(sf01) -> pd.DataFrame:
    return pd.read_parquet(f"{sf01}/order_lines.parquet")


def _clean(frame):
    out = frame.copy()
    for c in ("sales", "discount", "profit"):
        out[c] = out[c].where(~out[c].isna(), None)
    return out


def _best(items):
    """Largest value, ties to the smallest label (code-point order)."""
    return sorted(items, key=lambda kv: (-kv[1], kv[0].encode(TEXT_KEY)))[0]


def test_profile_columns(spark, sf01, frame):
    got = {r.column_name: r for r in quality_jobs.profile_columns(spark, sf01).collect()}
    for i, c in enumerate(frame.columns):
        r = got[c]
        assert r.position == i + 1
        assert r.missing_count == int(frame[c].isna().sum())
        assert r.n_distinct == int(frame[c].dropna().nunique())
        if c in ("sales", "quantity", "discount", "profit", "row_id"):
            v = frame[c].astype(float).dropna()
            assert r.mean == pytest.approx(round(v.mean(), 4), abs=1e-4)
            assert (r.min, r.max) == (round(v.min(), 4), round(v.max(), 4))


def test_profile_overview(spark, sf01, frame):
    r = quality_jobs.profile_overview(spark, sf01).first()
    assert (r.n_rows, r.n_columns) == frame.shape
    assert r.missing_cells == int(frame.isna().sum().sum())
    assert r.duplicate_rows == int(frame.duplicated().sum())
    text = frame.select_dtypes(include="object")
    assert r.text_bytes == int(sum(len(v.encode("utf-8")) for c in text for v in text[c].dropna()))


def test_missing_matrix(spark, sf01, frame):
    got = {r.row_id: r for r in quality_jobs.missing_matrix(spark, sf01).collect()}
    for _, row in frame.dropna(subset=["row_id"]).head(300).iterrows():
        names = [c for c in frame.columns if pd.isna(row[c])]
        if names:
            assert list(got[row["row_id"]].missing_columns) == names


def test_leaders(spark, sf01, frame):
    f = _clean(frame)
    got = {r.leader_kind: (r.label, r.value) for r in retail.leaders(spark, sf01).collect()}
    for dim in ("category", "region"):
        for m in ("sales", "profit"):
            sums = f.dropna(subset=[dim]).groupby(dim)[m].sum(min_count=0).fillna(0.0)
            label, value = _best(list(sums.items()))
            assert got[f"{dim}_by_{m}"][0] == label
            assert got[f"{dim}_by_{m}"][1] == pytest.approx(value)


def test_group_impacts(spark, sf01, frame):
    f = _clean(frame)
    got = {(r.text_column, r.numeric_column): r for r in retail.group_impacts(spark, sf01).collect()}
    for t in ("order_date", "ship_date", "ship_mode"):
        for n in ("row_id", "sales", "quantity", "discount", "profit"):
            means = f.dropna(subset=[t]).groupby(t)[n].mean().dropna()
            if len(means) < 2:
                assert (t, n) not in got
                continue
            top = _best(list(means.items()))
            bottom = sorted(means.items(), key=lambda kv: (kv[1], kv[0].encode(TEXT_KEY)))[0]
            r = got[(t, n)]
            assert (r.top_group, r.bottom_group) == (top[0], bottom[0])
            assert r.top_mean == pytest.approx(top[1]) and r.bottom_mean == pytest.approx(bottom[1])


def test_leaderboards(spark, sf01, frame):
    f = _clean(frame)
    prod = f.dropna(subset=["product_id"]).groupby(["product_id", "product_name"], dropna=False)[["sales", "profit"]] \
        .sum(min_count=0).fillna(0.0).reset_index()
    got = retail.product_leaderboards(spark, sf01).collect()
    for board in ("sales", "profit"):
        expected = prod.sort_values([board, "product_id"], ascending=[False, True], kind="stable").head(10)
        mine = sorted((r for r in got if r.board == board), key=lambda r: r.rank)
        assert [r.product_id for r in mine] == list(expected["product_id"])
    losers = prod[prod["profit"] < 0].sort_values(["profit", "product_id"], kind="stable").head(10)
    assert [r.product_id for r in retail.loss_products(spark, sf01).orderBy("rank").collect()] == \
        list(losers["product_id"])


def test_generic_kpis(spark, sf01, frame):
    from storelens.plans import reports

    cards = [(r.card, r.label, r.value) for r in reports.generic_kpis(spark, sf01).orderBy("position").collect()]
    f = _clean(frame)
    assert cards[0] == ("records", None, float(len(frame)))
    expected = []
    for c in ("sales", "quantity", "profit"):
        expected += [("sum", c, f[c].sum()), ("mean", c, f[c].mean())]
    expected += [("mean", "discount", f["discount"].mean()),
                 ("range", "discount", f["discount"].max() - f["discount"].min())]
    for (card, label, value), (e_card, e_label, e_value) in zip(cards[1:9], expected):
        assert (card, label) == (e_card, e_label) and value == pytest.approx(e_value)
    counts = frame["order_id"].dropna().value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert cards[-2] == ("mode", top[0], float(top[1]))
    assert cards[-1] == ("span", "loaded_at", (frame["loaded_at"].max() - frame["loaded_at"].min()).days)
