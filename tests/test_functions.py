"""Edge cases of the column functions, on small frames built here.

All tax ids, installation numbers, phones and messages below are made up for
the tests.
"""

from pyspark.sql import functions as F

from leadflow.functions.answers import classify_cells, interpret
from leadflow.functions.keys import match_key, normalize_tax_id, normalize_unit
from leadflow.functions.numbers import allocate, percent_2dp, percent_label
from leadflow.functions.phones import keep_phone, phone_kind, phone_text
from leadflow.functions.text import clean_text, normalize_state, strip


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tax_id_normalisation(spark):
    raw = ["1234567890", "222.0", "123.456.789-09", "abc", "-", "12345678000199", None, " 00123 ", "123456789012"]
    assert one_col(spark, raw, normalize_tax_id) == [
        "01234567890",
        "00000000222",
        "00000000123",
        "00000000000",
        "00000000000",
        None,
        None,
        "00000000123",
        None,
    ]


def test_unit_normalisation(spark):
    raw = ["4001", "40-01.0", "abc", "12345678901", None, " 0004001 ", "-"]
    assert one_col(spark, raw, normalize_unit) == ["0000004001", "0000004001", None, "12345678901", None, "0000004001", None]


def test_match_key_keeps_every_digit(spark):
    assert one_col(spark, ["123.456.789-09", "382413328", None, "123456789012"], lambda c: match_key(c, 11)) == [
        "12345678909",
        "00382413328",
        None,
        "123456789012",
    ]


def test_clean_text_strips_all_outer_white_space(spark):
    raw = ["  Rua Um  ", "\tRua Dois ", "   ", None, "x" * 300, " Inner  spaces　"]
    out = one_col(spark, raw, lambda c: clean_text(c, 255))
    assert out[:4] == ["Rua Um", "Rua Dois", None, None]
    assert out[4] == "x" * 255
    assert out[5] == "Inner  spaces"


def test_strip_keeps_inner_text(spark):
    assert one_col(spark, [" \n 700123 \n"], strip) == ["700123"]


def test_state_two_letters(spark):
    raw = ["sp", "S.P.", "São Paulo", "S", None, " rj "]
    assert one_col(spark, raw, normalize_state) == ["SP", "SP", "SO", None, None, "RJ"]


def test_phone_slots(spark):
    df = spark.createDataFrame(
        [("11", "98765-4321"), (None, "3234-5678"), ("11", "12345"), ("(11)", "9 8765 4321"), ("00", "000000")],
        "area string, phone string",
    )
    rows = df.select(phone_text(F.col("area"), F.col("phone")).alias("t")).select(
        "t", keep_phone(F.col("t")).alias("keep"), phone_kind(F.col("t")).alias("kind")
    ).collect()
    assert [(r.t, r.keep) for r in rows] == [
        ("1198765432" + "1", True),
        ("32345678", True),
        ("1112345", False),
        ("11987654321", True),
        ("00000000", False),
    ]
    assert rows[0].kind == "mobile" and rows[1].kind == "landline"


def test_phone_kind_rule(spark):
    vals = ["11987654321", "1132345678", "1932345678", "98765432"]
    assert one_col(spark, vals, phone_kind) == ["mobile", "landline", "mobile", "landline"]
    assert one_col(spark, ["12345678901234", "1234567"], keep_phone) == [False, False]


def test_interpret_rules(spark):
    df = spark.createDataFrame(
        [
            (" s ", None),
            ("N", "ENTERED DATA DOES NOT BELONG TO THE CURRENT HOLDER"),
            ("n", "timeout"),
            ("N", None),
            ("X", "whatever"),
            (None, None),
            ("", ""),
        ],
        "flag string, error string",
    )
    out = [tuple(r[0]) for r in df.select(interpret(F.col("flag"), F.col("error"))).collect()]
    assert out == [(1, "active"), (3, "inactive"), (2, "inactive"), (2, "inactive"), (4, "pending"), (4, "pending"), (4, "pending")]


def test_classify_cells(spark):
    df = spark.createDataFrame(
        [(" 700123 ", "anything"), ("", "INACTIVE"), ("", "Inativo"), ("Other text", None), (None, None), ("12a", "Active")],
        "c3 string, c4 string",
    )
    out = [tuple(r[0]) for r in df.select(classify_cells(F.col("c3"), F.col("c4"))).collect()]
    assert out == [
        ("700123", "S", ""),
        ("", "N", "Installation inactive"),
        ("", "N", ""),
        ("", "N", "Other text"),
        ("", "N", ""),
        ("", "N", "12a"),
    ]


def test_percent_labels_are_exact(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 16), (3, 16), (0, 5), (0, 0), (2, 3)], "a long, b long")
    labels = [r[0] for r in df.select(percent_label("a", "b", "-")).collect()]
    assert labels == ["33.3%", "100.0%", "6.2%", "18.8%", "0.0%", "-", "66.7%"]


def test_allocation_half_up(spark):
    df = spark.createDataFrame([(1, 4, 2), (3, 4, 2), (1, 0, 5), (1, 2, 1)], "share long, total long, amount long")
    assert [r[0] for r in df.select(allocate("share", "total", "amount")).collect()] == [1, 2, 0, 1]
    pct = [str(r[0]) for r in df.select(percent_2dp("amount", "total")).collect()]
    assert pct == ["50.00", "50.00", "0.00", "50.00"]
