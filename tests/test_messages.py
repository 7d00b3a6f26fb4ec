from pyspark.sql import functions as F

from faultline.functions import formatting as X
from faultline.functions import messages as M


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr("v").alias("r")).first()["r"]


def test_head_cuts_at_backslash_n_not_newline(spark):
    assert one(spark, M.message_head, "Fix A\\nbody") == "fix a"
    assert one(spark, M.message_head, "Fix A\nClose B") == "fix a\nclose b"
    assert one(spark, M.message_head, "ESCAPE \\N upper") == "escape "
    assert one(spark, M.message_head, None) is None


def test_subject_cuts_at_first_newline(spark):
    assert one(spark, M.message_subject, "Tidy\r\n\r\nCloses #7") == "tidy\r"
    assert one(spark, M.message_subject, "one line") == "one line"


def test_words_are_ascii_letter_runs(spark):
    got = one(spark, lambda c: M.words(M.message_head(c)), "Don't fix café_v2!")
    assert got == ["don", "t", "fix", "caf", "v"]
    assert one(spark, lambda c: M.words(M.message_head(c)), "１２３ ＦＵＬＬ") == []


def test_fix_patterns(spark):
    rows = [("Add config loader",), ("Rename prefix option",), ("Disclose",), (None,), ("REVERT it",), ("plain",)]
    df = spark.createDataFrame(rows, "message string").select(
        "message", M.report_fix().alias("r"), M.export_fix().alias("e"), M.opt_in_fix().alias("w")
    )
    got = {r["message"]: (r["r"], r["e"], r["w"]) for r in df.collect()}
    assert got["Add config loader"] == (True, False, False)
    assert got["Rename prefix option"] == (True, True, False)
    assert got["Disclose"] == (True, True, False)
    assert got[None] == (False, False, False)
    assert got["REVERT it"] == (True, True, True)
    assert got["plain"] == (False, False, False)


def test_custom_keywords_empty_never_match(spark):
    df = spark.createDataFrame([("fix",)], "message string")
    assert df.select(M.fix_predicate("message", [])).first()[0] is False


def test_float_text_shortest(spark):
    vals = [1.0, 0.8, 0.5, 2 / 3, 0.6, 1 / 3, 0.001, 1 / 30000, None]
    df = spark.createDataFrame([(v,) for v in vals], "v float").select(X.float_text("v").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got == ["1", "0.8", "0.5", "0.6666667", "0.6", "0.33333334", "0.001", "3.3333334e-05", None]


def test_rfc3339_to_utc(spark):
    df = spark.createDataFrame(
        [("2024-01-02T12:00:00+02:00",), ("2024-01-02T10:00:00Z",), ("2024-01-01T22:15:00-11:45",), ("bad",)], "s string"
    )
    got = [r[0] for r in df.select(X.rfc3339_to_utc("s")).collect()]
    assert [str(g) if g else None for g in got] == [
        "2024-01-02 10:00:00",
        "2024-01-02 10:00:00",
        "2024-01-02 10:00:00",
        None,
    ]


def test_export_time_text(spark):
    df = spark.createDataFrame([("2024-01-02T12:00:00+02:00",)], "s string")
    assert df.select(X.export_time_text(X.rfc3339_to_utc("s"))).first()[0] == "2024-01-02 10:00:00 +0000 UTC"


def test_ratio_guards_zero(spark):
    df = spark.createDataFrame([(1, 0), (2, 3)], "a long, b long").select(X.ratio("a", "b").alias("r"))
    assert [round(r["r"], 6) for r in df.collect()] == [0.0, round(2 / 3, 6)]
    assert dict(df.dtypes)["r"] == "float"


def test_epoch_seconds(spark):
    df = spark.createDataFrame([("1970-01-02T00:00:00Z",)], "s string")
    assert df.select(X.epoch_seconds(X.rfc3339_to_utc("s"))).first()[0] == 86400
