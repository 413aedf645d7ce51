"""The queue's cycles on made-up tasks, and over whole tables."""

from datetime import datetime, timedelta

from leadflow.operators.cycles import portal_answers, verification_cycles
from leadflow.plans.queue import verification_cycle
from leadflow.schemas import CUSTOMERS, SCREEN_CAPTURES, TASKS, UNITS
from leadflow.sources.tables import Tables

NOW = datetime(2024, 7, 1)


def test_each_task_has_its_cycle_and_each_answer_is_used_once(spark):
    def task(i, unit, status, hours_ago):
        at = NOW - timedelta(hours=hours_ago)
        return (i, 1, unit, 4, None, status, False, at, at, None)

    tasks = [
        task(1, 1, "pending", 9), task(2, 2, "pending", 8), task(3, 1, "pending", 7), task(4, None, "pending", 6),
        task(5, 3, "pending", 5), task(6, 4, "processing", 4), task(7, 5, "processing", 1), task(8, 6, "active", 9),
        task(9, 6, "pending", 3), task(10, 7, "pending", 2),
    ]
    units = [(i, 1, f"{i:010d}", None, NOW) for i in range(1, 8)]
    captures = [("b1", "1", f"{i:010d}", cell3, "Active") for i, cell3 in ((1, "77"), (3, "no such holder"), (4, "88"), (5, "99"))]
    rows = verification_cycles(
        spark.createDataFrame(tasks, TASKS), spark.createDataFrame([(1, "1", None, None, NOW, NOW)], CUSTOMERS),
        spark.createDataFrame(units, UNITS), spark.createDataFrame(captures, SCREEN_CAPTURES), NOW, 2, timedelta(seconds=60),
    ).collect()
    # places: 1 2 | 3 5 | 9 10 | 6, whose claim has expired
    minute = timedelta(minutes=1)
    assert sorted(tuple(r) for r in rows) == [
        (0, NOW, 2, 1, 1), (1, NOW + minute, 2, 1, 0), (2, NOW + 2 * minute, 2, 0, 0), (3, NOW + 3 * minute, 1, 1, 1),
    ]


def test_cycles_without_answers(spark, sf001):
    t = Tables(spark, sf001)
    none = t.screen_captures.limit(0)
    assert verification_cycles(t.tasks, t.customers, t.units, none, NOW, 500, timedelta(seconds=60)).count() == 0


def test_cycles_over_whole_tables(spark, sf001):
    rows = sorted(verification_cycle(spark, sf001).collect())
    assert [r.cycle for r in rows] == list(range(len(rows))) and rows[-1].answered > 0
    assert all(r.claimed == 500 for r in rows[:-1])
    assert sum(r.answered for r in rows) <= portal_answers(Tables(spark, sf001).screen_captures).count()
