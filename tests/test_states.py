"""Uptime, readings at events, thinned records and overwritten values on small made-up rows."""

import random
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pytest

from eavtide.functions.values import VALUE_TYPE
from eavtide.operators.publish import value_changes
from eavtide.operators.retention import thin_readings
from eavtide.operators.states import monthly_uptime, readings_at_events

KEY = "datetime string, entity_uuid string, attribute_uuid string"


def tagged(value):
    kind, field = {bool: ("bool", "b"), int: ("int", "i"), float: ("float", "f"), str: ("str", "s")}[type(value)]
    return {name: None for name in VALUE_TYPE.fieldNames()} | {"kind": kind, field: value}


def records(spark, rows, more=""):
    """``rows`` of datetime, entity, attribute, value and further columns."""
    data = [(*row[:3], tagged(row[3]), *row[4:]) for row in rows]
    return spark.createDataFrame(data, f"{KEY}, record_value {VALUE_TYPE.simpleString()}{more}").repartition(3)


def test_states_last_until_the_next_record(spark):
    draw, start = random.Random(3), datetime(2023, 11, 1)
    moments = sorted({start + timedelta(minutes=draw.randrange(600_000)) for _ in range(60)} | {start, datetime(2024, 3, 1)})
    rows = [(f"{m:%Y-%m-%d %H:%M:%S}", "e", "online", draw.random() < 0.5) for m in moments]
    want = {}
    for (begin, end), row in zip(zip(moments, moments[1:]), rows):
        while begin < end:
            border = min(end, (begin.replace(day=1) + timedelta(days=32)).replace(day=1, hour=0, minute=0))
            known, online = want.get(f"{begin:%Y-%m}", (0, 0))
            seconds = int((border - begin).total_seconds())
            want[f"{begin:%Y-%m}"] = known + seconds, online + seconds * row[3]
            begin = border
    # The same moment in a coarser text gives way; impossible days and lone records have no part.
    odd = [("2024-03-01", "e", "online", not rows[moments.index(datetime(2024, 3, 1))][3]), ("2024-02-30", "e", "online", True), ("2024-01-01", "lone", "online", True)]
    found = monthly_uptime(records(spark, rows + odd)).collect()
    assert {r.month: (r.known_seconds, r.online_seconds) for r in found} == want
    assert sum(r.known_seconds for r in found) == (moments[-1] - moments[0]).total_seconds()
    assert monthly_uptime(records(spark, [])).count() == 0


@pytest.mark.parametrize("factor, offset", [(1.0, 0.0), (0.5, 1e7)])
def test_last_readings_at_events_do_not_depend_on_units(spark, factor, offset):
    draw = random.Random(4)
    level = {f"2024-{m:02}-{d:02}": draw.gauss(5, 1) for m in (1, 2, 5) for d in range(1, 29, 3)}
    events = ["2023-12-31", "2024-01-01", "2024-02-02 10:00", "2024-04-15", "2024-05-01", "2025"]
    rows = [(d, "e", "level", factor * v + offset) for d, v in level.items()]
    rows += [("2024-03", "e", "still", 7), ("2024-04", "e", "still", 7), ("2024-01-01", "other", "level", 1.0), ("2024-06-01", "e", "level", float("nan"))]
    asked = spark.createDataFrame([(e, "e") for e in events + events[:2]], "datetime string, entity_uuid string")
    found = {(r.event_datetime, r.attribute_uuid): r for r in readings_at_events(records(spark, rows), asked).collect()}
    mean, spread = fmean(level.values()), pstdev(level.values())
    last = {e: max(d for d in level if d <= e) for e in events[1:]}
    assert {e: r.reading_datetime for (e, name), r in found.items() if name == "level"} == last
    for event, day in last.items():
        assert found[event, "level"].deviation == pytest.approx((level[day] - mean) / spread, abs=1e-6)
    assert {e: (r.reading_datetime, r.deviation) for (e, name), r in found.items() if name == "still"} == {e: ("2024-04", None) for e in events[3:]}


def test_thinning_again_changes_nothing(spark):
    rows = [("2023-05-01", "e", "a", 1.0), ("2023-05-02 10:00", "e", "a", 4), ("2023-06-01", "e", "a", 5.0), ("2023-06", "e", "a", "dry")]
    rows += [("2023-05-03", "e", "a", "fault"), ("2023-05-04", "e", "a", float("inf")), ("2023", "e", "a", 2.0), ("2024-01-01", "e", "a", 3.0)]
    once = thin_readings(records(spark, rows), "2024-01-01")
    got = {r.datetime: (r.record_value.f, r.readings) for r in once.collect()}
    assert got.pop("2023-05") == (2.5, 2)
    assert got.keys() == {row[0] for row in rows[2:]} and sum(n for _, n in got.values()) == len(rows) - 2
    again = thin_readings(once.drop("readings"), "2024-01-01")
    assert sorted(map(str, again.drop("readings").collect())) == sorted(map(str, once.drop("readings").collect()))


def test_overwritten_values_name_both_jobs(spark):
    stored = records(spark, [("2024", "e", "a", 5), ("2024", "e", "b", "x"), ("2024", "e", "untouched", 1)])
    jobs = [("2024", "e", "a", 5.0, 2, 0, 0, 0), ("2024", "e", "a", 5.0, 3, 0, 0, 0), ("2024", "e", "a", 6.0, 10, 0, 0, 0)]
    jobs += [("2024", "e", "b", "y", 2, 0, 0, 0), ("2024", "e", "b", "x", 2, 0, 1, 0), ("2024", "e", "b", "X", 3, 0, 0, 0), ("2025", "e", "a", 1, 2, 0, 0, 0)]
    changes = value_changes(stored, records(spark, jobs, ", job_id long, source_index int, chunk_no int, row_no long")).collect()
    assert sorted((r.attribute_uuid, r.source_job, r.previous_job) for r in changes) == [("a", 2, None), ("a", 10, 3), ("b", 3, 2)]
