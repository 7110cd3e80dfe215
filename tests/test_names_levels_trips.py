"""Station names, ridership levels and trips between stations. All rows are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from transitlens.plans.names import resolve_station_names
from transitlens.plans.trips import station_trip_table, trip_weights

from helpers import rows_of, table
from test_reports_by_hand import rail_row, rows_of_list


def test_misspelled_names_find_their_station(spark):
    names = ["ELM-PARK", "Elm  Park ", "ELMS PORK", "ELM PARKWAY", "TEST GATE", "OAK", "OK", "ELM PARK", "BAY 1", ""]
    rail = table(spark, "rail_ridership", [{"station": n} for n in [*names, "OAK"]])
    dim = table(spark, "station_dim", [{"id": "M1", "name_od": "ELM PARK"}, {"id": "M2", "name_od": "OAK"}])
    geo = table(spark, "station_geo", [{"mstn_id": "M3", "name": "BAY 2"}, {"mstn_id": "M4", "name": "BAY 3"}])
    known = table(spark, "station_names", [{"id": "M1", "name_rr": "Elm-Park"}])
    assert rows_of(resolve_station_names(rail, dim, geo, known)) == rows_of_list([
        ("ELM-PARK", "M1", "near", 0, 1), ("Elm  Park ", "M1", "near", 0, 1), ("ELMS PORK", "M1", "near", 2, 1),
        ("ELM PARKWAY", None, "none", None, 1), ("TEST GATE", None, "none", None, 1), ("OAK", "M2", "exact", 0, 2),
        ("OK", "M2", "near", 1, 1), ("ELM PARK", "M1", "exact", 0, 1), ("BAY 1", None, "none", None, 1),
        ("", None, "none", None, 1)])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_near_name_is_missed(spark):
    rng = random.Random(6)
    known = sorted({"".join(rng.choice("AB") for _ in range(rng.randint(1, 7))) for _ in range(40)})
    asked = sorted({"".join(rng.choice("ABC") for _ in range(rng.randint(1, 8))) for _ in range(60)} - set(known))
    out = resolve_station_names(
        table(spark, "rail_ridership", [{"station": n} for n in asked]),
        table(spark, "station_dim", [{"id": f"M{i}", "name_od": n} for i, n in enumerate(known)]),
        table(spark, "station_geo", []), table(spark, "station_names", []))
    for r in out.collect():
        near = sorted((edits(r.station, k), i) for i, k in enumerate(known))
        clear = near[0][0] <= 2 and near[1][0] > near[0][0]
        assert (r.id, r.edits) == ((f"M{near[0][1]}", near[0][0]) if clear else (None, None))


@pytest.mark.parametrize("seed", range(20))
def test_trips_meet_boardings_and_exits(seed):
    rng = np.random.default_rng(seed)
    n = 3 + seed
    boardings, exits = (rng.integers(1, 1000, n).astype(float) for _ in range(2))
    if seed % 3 == 0:  # one station takes part in most trips
        boardings[0], exits[0] = boardings[1:].sum() * 0.9, exits[1:].sum() * 0.9
    boardings[-1] = 0
    exits *= boardings.sum() / exits.sum()
    found = trip_weights(boardings, exits)
    if (boardings + exits).max() >= boardings.sum():
        assert found is None
        return
    trips = np.outer(*found)
    np.fill_diagonal(trips, 0)
    assert np.allclose(trips.sum(1), boardings, rtol=1e-7, atol=1e-7) and np.allclose(trips.sum(0), exits, rtol=1e-7)
    assert (trips >= 0).all()


def test_trip_table_of_three_stations(spark):
    def day(station, entries, exits):
        return [rail_row(x, station, "Midday", entries / 2, 0, exits / 2) for x in ("2021-09-07", "2021-09-08")]

    # All three are alike, so every ordered pair has a sixth of the month's 120 trips.
    rows = [r | {c: int(r[c]) for c in ("entry_cnt", "exit_cnt")} for s in "ABC" for r in day(s, 40, 80)]
    rows += [rail_row("2019-10-02", "A", "Midday", 5, 0, 5), rail_row("2021-09-07", "Ghost", "Midday", 500, 0, 5)]
    dim = table(spark, "station_dim", [{"id": s.lower(), "name_od": s} for s in "ABC"])
    out = {(r.yearmo, r.from_id, r.to_id): r.trips for r in station_trip_table(table(spark, "rail_ridership", rows), dim).collect()}
    assert out == {(202109, a, b): pytest.approx(10) for a, b in itertools.permutations("abc", 2)}
