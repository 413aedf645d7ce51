"""Queue and load edge cases on small frames built here (all ids and keys made up)."""

from datetime import datetime

from leadflow.operators import load, queue
from leadflow.schemas import CUSTOMERS, TASKS, UNITS
from leadflow.session import ts

T0 = datetime(2024, 1, 1, 8, 0)


def frames(spark, task_rows):
    customers = spark.createDataFrame([(1, "00000000001", "A", None, T0, T0), (2, "00000000002", "B", None, T0, T0)], CUSTOMERS)
    units = spark.createDataFrame([(10, 1, "0000000010", None, T0), (20, 2, "0000000020", None, T0)], UNITS)
    tasks = spark.createDataFrame(
        [(i, c, u, r, None, s, False, T0, at, None) for i, c, u, r, s, at in task_rows], TASKS
    )
    return customers, units, tasks


def test_open_tasks_block_requeue_finished_do_not(spark):
    customers, units, tasks = frames(
        spark,
        [
            (1, 1, 10, 1, "active", datetime(2024, 1, 2)),
            (2, 2, 20, 4, "processing", datetime(2024, 1, 2)),
            (3, 2, None, 4, "pending", datetime(2024, 1, 2)),
        ],
    )
    pairs = spark.createDataFrame([("00000000001", "0000000010"), ("00000000002", "0000000020")], "tax_id string, unit_no string")
    queued = [(r.tax_id, r.unit_no) for r in load.enqueue(pairs, customers, units, tasks).collect()]
    assert queued == [("00000000001", "0000000010")]


def test_pending_view_and_claims(spark):
    customers, units, tasks = frames(
        spark,
        [
            (1, 1, 10, 4, "pending", datetime(2024, 1, 2, 9)),
            (2, 1, 10, 4, "pending", datetime(2024, 1, 2, 10)),
            (3, 2, None, 4, "pending", datetime(2024, 1, 2, 8)),
            (4, 2, 20, 1, "active", datetime(2024, 1, 3)),
            (5, 2, 20, 4, "pending", datetime(2024, 1, 2, 11)),
        ],
    )
    view = sorted((r.task_id, r.unit_no) for r in queue.latest_pending(tasks, customers, units).collect())
    assert view == [(2, "0000000010"), (3, None), (5, "0000000020")]
    batch = [r.task_id for r in queue.next_batch(tasks, customers, units, 10).orderBy("rank_no").collect()]
    assert batch == [1, 2, 5]
    top1 = [r.task_id for r in queue.next_batch(tasks, customers, units, 1).collect()]
    assert top1 == [1]
    distinct = [r.task_id for r in queue.next_batch_distinct(tasks, customers, units, 0).orderBy("rank_no").collect()]
    assert distinct == [3, 2, 5]


def test_claims_exactly_two_hours_old_stay(spark):
    customers, units, tasks = frames(
        spark,
        [
            (1, 1, 10, 4, "processing", datetime(2024, 1, 1, 10, 0, 0)),
            (2, 2, 20, 4, "processing", datetime(2024, 1, 1, 9, 59, 59)),
        ],
    )
    expired = [r.task_id for r in queue.expired_claims(tasks, ts(datetime(2024, 1, 1, 12, 0))).collect()]
    assert expired == [2]


def lead_frame(spark, rows):
    from leadflow.schemas import LEAD_ROWS

    full = [(f, i, t, u, n, None, None, st, pc, *([None] * 14)) for f, i, t, u, n, st, pc in rows]
    return spark.createDataFrame(full, LEAD_ROWS)


def test_new_customer_name_from_earliest_file_last_line(spark):
    customers, _, _ = frames(spark, [])
    lines = lead_frame(
        spark,
        [
            ("b.csv", 0, "777", "1", "Later file", None, None),
            ("a.csv", 0, "777", "1", "First line", None, None),
            ("a.csv", 5, "777", "2", None, None, None),
            ("a.csv", 9, "777", "1", "Repeat of a pair", None, None),
        ],
    )
    got = [(r.tax_id, r.name) for r in load.new_customers(load.kept_lines(lines), customers).collect()]
    assert got == [("00000000777", None)]


def test_address_keys_treat_null_and_blank_postcode_alike(spark):
    customers, units, _ = frames(spark, [])
    addresses = spark.createDataFrame(
        [(1, 1, 10, "Rua", None, None, None, T0)],
        "id long, customer_id long, unit_id long, street string, city string, state string, postcode string, created_at timestamp_ntz",
    )
    lines = lead_frame(
        spark,
        [
            ("a.csv", 0, "1", "10", "A", "Rua Nova", "  "),
            ("a.csv", 1, "2", "20", "B", "  ", "13000-000"),
            ("a.csv", 2, "2", "21", "B", "Rua C", "13000-000"),
        ],
    )
    got = [(r.tax_id, r.unit_no, r.postcode) for r in load.new_addresses(load.kept_lines(lines), customers, units, addresses).collect()]
    assert got == [("00000000002", "0000000021", "13000-000")]


def test_summary_total_row_rules_and_file_report_labels(spark):
    from datetime import date

    from leadflow.operators import reports
    from leadflow.schemas import DAILY_AGG

    one_day = spark.createDataFrame([(date(2024, 5, 1), "active", "m", "active", 1), (date(2024, 5, 1), "inactive", "m", "inactive", 15)], DAILY_AGG)
    rows = reports.daily_summary(one_day).collect()
    assert [(r.day, r.total, r.pct_active, r.pct_inactive) for r in rows] == [("2024-05-01", 16, "6.2%", "93.8%")]
    assert reports.daily_summary(one_day.limit(0)).count() == 0
    files = spark.createDataFrame(
        [(1, "a.csv", date(2024, 5, 1), 3, 2, 0, 0, 0), (2, "b.csv", date(2024, 5, 1), 3, 1, 3, 2, 1)],
        "import_id long, file string, load_date date, rows_in_file long, pairs long, processed long, active long, inactive long",
    )
    rep = {r.import_id: r for r in reports.file_report(files).collect()}
    assert (rep[1].pending, rep[1].pct_active, rep[1].pct_inactive) == (2, "-", "-")
    assert (rep[2].pending, rep[2].pct_active, rep[2].pct_inactive) == (0, "66.7%", "33.3%")
