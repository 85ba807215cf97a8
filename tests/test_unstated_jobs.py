"""Jobs whose result SQL cannot state in full (clocks, generated keys, layouts,
approximations), checked against brute-force Python or exact laws."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_rows, sql_rows
from strata.plans import customers, devices, flights, pharmacy
from strata.workspace import read_table


def test_feed_clean_equals_sql_apart_from_load_time(spark, small, duck):
    out = customers.run_customer_feed_clean(spark, small)
    assert out.filter(F.col("processing_time").isNull()).count() == 0
    assert same_rows(rows_of(out.drop("processing_time")), sql_rows(duck, customers.CUSTOMER_FEED_CLEAN_SQL))


def test_summary_shares_one_refresh_time(spark, small, duck):
    out = customers.run_customer_summary(spark, small)
    assert out.select("last_refreshed").distinct().count() == 1
    want = sql_rows(duck, f"SELECT customer_id, name, state, city FROM ({customers.CUSTOMER_CDC_SCD1_SQL})")
    assert same_rows(rows_of(out.drop("last_refreshed")), want)


def test_surrogate_keys_are_unique(spark, small, duck):
    out = customers.run_customer_surrogate_keys(spark, small)
    ids = [r[0] for r in sql_rows(duck, f"SELECT customer_id FROM ({customers.CUSTOMER_CDC_SCD1_SQL})")]
    assert sorted(r["customer_id"] for r in out.collect()) == sorted(ids)
    agg = out.agg(F.count_distinct("surrogate_key"), F.count_if(F.col("surrogate_key").isNull())).first()
    assert agg[0] == len(ids) and agg[1] == 0


def _rescue_by_hand(value):
    """The rescued-data rule written out in plain Python, for comparison."""
    kinds = {"user_id": "int", "calories_burnt": "num", "num_steps": "int", "miles_walked": "num",
             "time_stamp": "str", "device_id": "str"}
    try:
        obj = json.loads(value) if value else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None if not value else value
    def fits(kind, v):
        if kind == "int":
            return isinstance(v, int) and not isinstance(v, bool)
        if kind == "num":
            return isinstance(v, (int, float)) and not isinstance(v, bool)
        return isinstance(v, str)
    rest = {k: v for k, v in obj.items() if k not in kinds or (v is not None and not fits(kinds[k], v))}
    return rest or None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rescued_data_matches_hand_rule(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    out = {r["msg_offset"]: r["_rescued_data"] for r in devices.run_device_readings_rescued(spark, src).collect()}
    raw = read_table(spark, src, "device_readings").select("msg_offset", "value").collect()
    for r in raw:
        want = _rescue_by_hand(r["value"])
        got = out[r["msg_offset"]]
        if isinstance(want, dict):
            assert json.loads(got) == want
        else:
            assert got == want


def test_discovered_pivot_equals_sums_by_hand(spark, small, duck):
    wide = pharmacy.run_category_pivot_discovered(spark, small)
    assert len({c.lower() for c in wide.columns}) == len(wide.columns)
    exact = {f.name: f.metadata.get("comment") for f in wide.schema}
    sums = {}
    for anio, mes, cat, total in duck.execute(
            f"SELECT anio, mes, category, SUM(total_mount) FROM ({pharmacy.SALES_FACT_SQL}) GROUP BY ALL").fetchall():
        sums[(anio, mes, "null" if cat is None else cat)] = total
    cats = [c for c in wide.columns if c not in ("anio", "mes")]
    for r in wide.collect():
        for c in cats:
            want = sums.get((r["anio"], r["mes"], exact[c]))
            assert (r[c] is None and want is None) or r[c] == pytest.approx(want, rel=1e-9)


def test_approximate_quartiles_stay_within_rank_error(spark, small):
    approx = {r["column_name"]: r for r in flights.run_flight_delay_profile_approx(spark, small).collect()}
    typed = flights.run_flights_typed(spark, small)
    for col in ("delay", "distance"):
        vals = np.sort(np.array([r[0] for r in typed.select(col).collect() if r[0] is not None], dtype=float))
        n = len(vals)
        row = approx[col]
        assert row["count"] == n and row["min"] == vals[0] and row["max"] == vals[-1]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = np.nonzero(vals == row[name])[0]
            assert len(ranks) and np.min(np.abs(ranks - q * (n - 1))) <= 0.01 * n
