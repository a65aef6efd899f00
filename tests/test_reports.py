"""Reports and lookups on small made-up rows with the awkward cases."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from weft.operators.nearby import EARTH_RADIUS, neighbours
from weft.plans import catalog, estimates, history, monitoring, registry, search, venues


def _metres(a, b):
    """The great circle by vectors, a formula of its own."""
    x, y = [(math.cos(t) * math.cos(n), math.cos(t) * math.sin(n), math.sin(t)) for t, n in (map(math.radians, p) for p in (a, b))]
    cross = (x[1] * y[2] - x[2] * y[1], x[2] * y[0] - x[0] * y[2], x[0] * y[1] - x[1] * y[0])
    return EARTH_RADIUS * math.atan2(math.hypot(*cross), sum(p * q for p, q in zip(x, y)))


@pytest.mark.parametrize("metres", [250.0, 40_000.0, 9_000_000.0])
def test_neighbours_match_a_search_through_all_pairs(spark, metres):
    draw, points = random.Random(3), [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (12.0, 12.0), (12.0, 12.0)]
    near = math.degrees(metres / EARTH_RADIUS)
    for lat in (0.0, 35.8, -64.0, 89.9, -89.999, 89.9999):
        for lon in (-78.6, 180.0, -180.0):
            for _ in range(6):
                north = max(-90.0, min(90.0, lat + draw.uniform(-1.2, 1.2) * near))
                east = lon + draw.uniform(-1.2, 1.2) * near / max(math.cos(math.radians(north)), 1e-9)
                points.append((north, (east + 180) % 360 - 180))
    expected = {}
    for i, a in enumerate(points):
        for j, b in enumerate(points):
            if i != j:
                expected[i, j] = _metres(a, b)
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, latitude double, longitude double")
    got = neighbours(rows, metres).collect()
    found = {(r["id"], r["neighbour"]): r["metres"] for r in got}
    assert len(found) == len(got) and all(found[j, i] == far for (i, j), far in found.items())
    edge = 0.001
    assert {pair for pair, far in expected.items() if far < metres - edge} <= set(found)
    assert all(expected[pair] <= metres + edge and abs(expected[pair] - far) < 0.5 for pair, far in found.items())


def test_unlocated_venues_have_no_neighbours(spark):
    places = [("1", " 10.0 ", "20"), ("2", "10", "20.0"), ("3", "0", "0"), ("4", "0", "0"), ("5", None, "20"), ("6", "x", "20"), ("7", "10", "91")]
    flat = spark.createDataFrame(places, "OBJECTID string, X string, Y string")
    assert {tuple(r) for r in neighbours(venues.located(flat), 10).collect()} == {("1", "2", 0.0), ("2", "1", 0.0)}


def _nested(spark, rows):
    fields = "struct<id: string, premise_name: string, seats: bigint, status: string, geolocation: array<double>>"
    return spark.createDataFrame(rows, f"recordid string, record_timestamp string, fields {fields}")


HISTORY = [
    ("a", "2026-01-31T23:30:00-01:00", ("7", "Fig", 4, "open", [1.0])),
    ("b", "2026-03-05T00:00:00+00:00", ("7", "Fig ", None, "open", [2.0])),
    ("c", "2026-03-05T02:00:00+02:00", ("7", "FIG", None, "", None)),
    ("d", "2026-02-10T00:00:00Z", ("8", None, 0, None, None)),
    ("e", None, ("7", "No time", 1, "open", None)),
    ("f", "2026-02-10T00:00:00Z", (None, "No id", 1, "open", None)),
]


def test_records_valid_on_a_date(spark):
    found = history.records_as_of(_nested(spark, HISTORY), [dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 3, 5)]).collect()
    # The first record begins at half past midnight UTC on 1 February, so it is not valid yet at the start of that day.
    assert {(r["as_of"].month, r["facility_id"], r["recordid"], r["valid_to"]) for r in found} == {(3, "7", "c", None), (3, "8", "d", None)}
    found = history.records_as_of(_nested(spark, HISTORY), [dt.date(2026, 2, 2)]).collect()
    assert [tuple(r)[1:] for r in found] == [("7", "a", "Fig", "open", dt.datetime(2026, 2, 1, 0, 30), dt.datetime(2026, 3, 5))]


def test_changes_field_by_field(spark):
    found = {tuple(r)[1:2] + tuple(r)[3:] for r in history.record_changes(_nested(spark, HISTORY)).collect()}
    assert found == {
        ("b", "premise_name", "Fig", "Fig "), ("b", "seats", "4", None),
        ("c", "premise_name", "Fig ", "FIG"), ("c", "status", "open", ""),
    }


def test_search_ranks_rare_words_and_short_titles_first(spark):
    titles = ["Salt", "Salt and Rope", "Salt, salt and more of it", "The Rope", "Rope", None, "...", "Marées", "MAREES"]
    books = spark.createDataFrame([(i, t) for i, t in enumerate(titles)] + [(0, "Salt")], "id long, title string")
    found = search.search_titles(books, ["salt ROPE salt", "marées", "absent", ""], k=3).collect()
    ranked = {phrase: [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["phrase"] == phrase] for phrase in ("salt ROPE salt", "marées")}
    assert ranked == {"salt ROPE salt": [1, 0, 4], "marées": [7]} and len(found) == 4
    # Seven titles with words, three of them with "salt", 15 words in all.
    rarity, mean = math.log(1 + 4.5 / 3.5), 15 / 7
    score = next(r["score"] for r in found if r["id"] == 0)
    assert score == pytest.approx(rarity * 2.2 / (1.3 + 0.9 / mean), abs=1e-6)


def _estimates(spark, rows):
    return spark.createDataFrame(
        rows, "year string, state_fips_code string, combined_fips_code string, birth_rate string, "
        "lower_confidence_limit string, upper_confidence_limit string"
    )


def test_pooled_rates_weigh_by_precision(spark):
    rows = [
        ("2001", "01", "01001", "10", "9", "11"), ("2001", "01", "01003", " 20 ", "18", "22"), ("2001", "02", "02001", "5", "6", "6"),
        ("2001", "02", "02001", "n/a", "1", "2"), ("2001", "02", "02002", "1e999", "1", "2"), ("2002", "01", "01001", "7", None, "8"),
    ]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in estimates.pooled_rates(_estimates(spark, rows)).collect()}
    # Weights of 1 and 1/4.
    state = (2, pytest.approx(12.0), pytest.approx(1 / math.sqrt(1.25)))
    assert found["2001", "state", "01"] == found["2001", "nation", None] == state
    assert found["2001", "county", "01001"] == (1, 10.0, 1.0)
    assert found["2001", "state", "02"] == found["2001", "county", "02001"] == found["2002", "nation", None] == (0, None, None)
    assert len(found) == 10


def test_quantiles_keep_their_rank(spark, tables):
    draw = random.Random(1)
    values = {("01", str(year)): [draw.gauss(year, 5) for _ in range(n)] for year, n in ((2001, 1), (2002, 30), (2003, 20_000))}
    rows = [(year, state, state + "001", repr(v), "1", "2") for (state, year), own in values.items() for v in own] + [("2001", "02", "02001", "x", "1", "2")]
    found = estimates.quantiles_of(estimates.rate_summaries(_estimates(spark, rows))).collect()
    values["01", None] = sum(values.values(), [])
    assert len(found) == 4 * len(estimates.QUANTILES)
    for r in found:
        own = values[r["state_fips_code"], r["year"]]
        n = len(own)
        assert r["estimates"] == n and r["rate"] in own
        assert sum(v <= r["rate"] for v in own) >= (r["p"] - 0.01) * n and sum(v >= r["rate"] for v in own) >= (1 - r["p"] - 0.01) * n
    whole = estimates.rate_quantiles(spark, tables)
    yearly = whole.where("year IS NOT NULL").groupBy("state_fips_code", "p").agg(F.sum("estimates").alias("n"))
    assert yearly.join(whole.where("year IS NULL"), ["state_fips_code", "p"]).where("n != estimates").isEmpty()


def test_author_summary(spark):
    rows = [(1, 7, "Old", "1/2/99"), (1, 7, "Old", "1/2/99"), (2, 7, "New", "3/4/20"), (3, 7, "Same day", "3/4/20"), (4, 7, "Later?", "TBA"), (5, None, "Lone", None)]
    found = catalog.books_by_author(spark.createDataFrame(rows, "id long, authorId long, title string, releaseDate string"), dt.date(2026, 7, 1))
    assert {tuple(r) for r in found.collect()} == {
        (7, 4, 1, dt.date(1999, 1, 2), dt.date(2020, 3, 4), "Same day"), (None, 1, 1, None, None, None)
    }


def test_latest_record_of_each_venue(spark):
    found = {r["recordid"] for r in venues.latest_records(_nested(spark, HISTORY)).collect()}
    assert found == {"c", "d", "f"}


def test_files_that_came_after_later_ones(spark):
    day = dt.datetime(2026, 1, 1)
    arrivals = [("contact_1.txt", 1), ("contact_2.txt", 9), ("contact_3.txt", 2), ("contact_3.txt", 20), ("contact_4.txt", 30)]
    lines = spark.createDataFrame([(name, 1, "x", day + dt.timedelta(hours=h)) for name, h in arrivals], "file_name string, line_no int, value string, arrived_at timestamp_ntz")
    found = [r["file_name"] for r in monitoring.late_files(lines).collect()]
    assert found == ["contact_2.txt"]


def test_register_of_both_feeds(spark, scratch):
    flat = [
        ("1", "07", " Fig \t Leaf ", "1  Elm", "alder ", "00101-2345", "+1 555 010 0199", "2015-04-01", "-10.5", "20"),
        ("2", "07", "Newer", "1 Elm", None, "101", "555-0101", "04/02/2015", "0", "0"),
        ("3", "07", "No date", "1 Elm", " ", "00101", "", "2015-02-30", "1", "91"),
        ("4", None, "Nameless", "2 Elm", None, None, None, None, None, None),
    ]
    names = "OBJECTID HSISID NAME ADDRESS1 CITY POSTALCODE PHONENUMBER RESTAURANTOPENDATE X Y".split()
    members = "id premise_name premise_address1 premise_city premise_zip premise_phone opening_date closing_date".split()
    fields = f"struct<{', '.join(f'{m}: string' for m in members)}, geolocation: array<double>>"
    nested = [
        ("a", "2026-01-01T00:00:00+00:00", ("07", "Old", "9 Ash", "birch", None, None, "2011-02-03T10:00:00Z", None, [1.0, 2.0])),
        ("b", "2026-01-01T00:30:00+01:00", ("07", "Older", "9 Ash", "birch", None, None, None, None, None)),
        ("c", "2026-01-01T00:00:00Z", ("07", "", "9 Ash", "birch", None, "(555) 010-0199", "2011-02-03", "2019-06-30", [1.0])),
    ]
    found, aside = registry.register_venues(
        spark.createDataFrame(flat, ", ".join(f"{n} string" for n in names)),
        spark.createDataFrame(nested, f"recordid string, record_timestamp string, fields {fields}"),
        f"{scratch}/register",
    )
    assert {tuple(r) for r in found.collect()} == {
        ("North", "07", "2", "Newer", "1 Elm", None, None, None, dt.date(2015, 4, 2), None, None, None),
        ("South", "07", "c", None, "9 Ash", "BIRCH", None, "5550100199", dt.date(2011, 2, 3), dt.date(2019, 6, 30), None, None),
    }
    assert [(r["record_id"], r["reason"]) for r in aside.collect()] == [("4", "no facility id")]
    cleaned = registry.clean_venues(spark.createDataFrame(flat[:1], ", ".join(f"{n} string" for n in names)), spark.createDataFrame([], f"recordid string, record_timestamp string, fields {fields}"))
    assert tuple(cleaned.select("name", "address", "city", "zip", "tel", "latitude").first()) == ("Fig Leaf", "1 Elm", "ALDER", "00101", "5550100199", 20.0)
