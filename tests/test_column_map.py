"""Column maps proposed from values, on small tables made for each case."""

import pytest

from parcelscope.operators.column_map import _sketches, propose_column_map
from parcelscope.sources.schema import SCHEMAS


@pytest.fixture(scope="module")
def known(spark):
    returns = [(f"K{i}", f"S{i % 9}", f"2023-07-{i % 28 + 1:02} 10:{i % 60:02}:00", f"S{i * 7 % 11 % 9}") for i in range(300)]
    rows = spark.createDataFrame(returns, "waybill string, site string, t string, pickup_site string")
    rows = rows.selectExpr("waybill", "site", "cast(t as timestamp_ntz) return_time", "cast(t as date) return_date", "pickup_site")
    sites = spark.createDataFrame([(f"S{i}", "D2" if i % 2 else None) for i in range(9)], SCHEMAS["site"])
    return {"return_scans": rows, "site": sites}


def proposed(found):
    return {(r.table_name, r.column_name): (r.user_table, r.user_column, r.verdict) for r in found.collect()}


def test_columns_with_the_same_values_are_told_apart_by_parcel(known):
    # Half of the parcels are new to the model, times are text, and one column is the user's own.
    mine = known["return_scans"].selectExpr(
        "pickup_site `from hub`", "cast(return_date as string) d", "if(substr(waybill, 2) % 2 = 0, waybill, concat('N', waybill)) awb",
        "site hub", "cast(return_time as string) t", "'x' note",
    )
    places = known["site"].toDF("hub", "kind")
    assert proposed(propose_column_map(known, {"back": mine, "places": places})) == {
        ("return_scans", "waybill"): ("back", "awb", "sure"),
        ("return_scans", "site"): ("back", "hub", "sure"),
        ("return_scans", "return_time"): ("back", "t", "sure"),
        ("return_scans", "return_date"): ("back", "d", "sure"),
        ("return_scans", "pickup_site"): ("back", "from hub", "sure"),
        ("site", "site"): ("places", "hub", "sure"),
        ("site", "type"): ("places", "kind", "sure"),
    }


def test_doubt_is_reported(known):
    twice = known["return_scans"].selectExpr("waybill a", "site b", "site c", "return_time d")
    found = proposed(propose_column_map(known, {"back": twice}))
    assert found["return_scans", "waybill"] == ("back", "a", "sure")
    assert found["return_scans", "site"] == ("back", "b", "doubtful")
    assert found["return_scans", "return_time"] == ("back", "d", "sure")
    assert found["return_scans", "return_date"] == (None, None, "none")
    assert found["site", "type"] == (None, None, "none")


def test_nothing_in_common_gives_no_proposal(known, spark):
    strange = spark.createDataFrame([("other", 1.5), (None, None)], "a string, b double")
    for user in ({"t": strange}, {"t": strange.where("false")}):
        assert set(proposed(propose_column_map(known, user)).values()) == {(None, None, "none")}


def test_values_are_summed_up_before_columns_become_rows(known):
    for keys in (None, {"return_scans": "waybill", "site": "site"}):
        plan = _sketches(known, keys)._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.index("Generate") < plan.index("Aggregate")  # the plan's first lines are its last steps


def test_types_and_spaces_do_not_matter(known):
    """Numbers may be text, whole numbers or decimals."""
    spark = known["site"].sparkSession
    amount = spark.range(400).selectExpr("concat('K', id) waybill", "cast(id as double) cod")
    for cod in ("cast(cast(cod as int) as string)", "cast(cod as bigint)", "cast(cod as decimal(9, 2))", "concat(' ', cod, ' ')"):
        mine = amount.selectExpr("concat(waybill, ' ') a", f"{cod} b")
        assert proposed(propose_column_map({"amount": amount}, {"dues": mine})) == {
            ("amount", "waybill"): ("dues", "a", "sure"),
            ("amount", "cod"): ("dues", "b", "sure"),
        }
