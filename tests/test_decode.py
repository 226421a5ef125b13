from tiltwatch.operators.decode import CONSOLIDATED_COLUMNS, consolidate
from tiltwatch.sources.tables import GAME_LOG_COLUMNS, LOG_CODES_SCHEMA, LOG_TYPES_SCHEMA

LOG_TYPES = [
    (1, "Die", None),
    (2, "LeaveWorld", None),
    (3, "ResultOfTransform", "SuccessOrFailCode"),
    (4, "DuelEnd(PC)", "DuelResultCode"),
    (5, "DuelEnd(Team)", "DuelResultCode"),
]
LOG_CODES = [
    ("DuelResultCode", 0, "none"),
    ("DuelResultCode", 1, "Win"),
    ("DuelResultCode", 2, "Lose"),
    ("DuelResultCode", 3, "tie, draw"),
    ("DuelResultCode", 4, "Disconnected"),
    ("SuccessOrFailCode", 0, "none"),
    ("SuccessOrFailCode", 1, "success"),
    ("SuccessOrFailCode", 2, "fail"),
]
# (seq, logid, log_detail_code)
RAW = [
    ("1", "3", "2"),  # ordinary match
    ("2", "4", "2"),  # same code in another category
    ("3", "3", "3"),  # code missing from the dictionary
    ("4", "1", "2"),  # event type without a category
    ("5", "9999", "2"),  # unknown log id is dropped
    ("6", "05", "02"),  # keys compare as numbers
    ("7", "x", "2"),  # malformed log id is dropped
    ("8", "4", "x"),  # malformed code stays undecoded
    ("9", " 4 ", "2 "),  # blanks around a whole number
]


def _raw(spark, rows):
    full = [(s, "2016-01-01 00:00:00", lid, "A", code, "e", "t", "a", "l") for s, lid, code in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in GAME_LOG_COLUMNS))


def test_decoding_fixture(spark):
    types = spark.createDataFrame(LOG_TYPES, LOG_TYPES_SCHEMA)
    codes = spark.createDataFrame(LOG_CODES, LOG_CODES_SCHEMA)
    out = consolidate(_raw(spark, RAW), types, codes)
    assert tuple(out.columns) == CONSOLIDATED_COLUMNS
    got = {r["seq"]: (r["LogName_EN"], r["Code"], r["Code_Description"]) for r in out.collect()}
    assert got == {
        "1": ("ResultOfTransform", 2, "fail"),
        "2": ("DuelEnd(PC)", 2, "Lose"),
        "3": ("ResultOfTransform", None, None),
        "4": ("Die", None, None),
        "6": ("DuelEnd(Team)", 2, "Lose"),
        "8": ("DuelEnd(PC)", None, None),
        "9": ("DuelEnd(PC)", 2, "Lose"),
    }
    row = out.where("seq = '1'").first()
    assert row["log_detail_code"] == "2" and row["Log_Detail_Name"] == "SuccessOrFailCode"


def test_repeated_dictionary_rows_and_lines_multiply(spark):
    types = spark.createDataFrame(LOG_TYPES + [LOG_TYPES[0]], LOG_TYPES_SCHEMA)
    codes = spark.createDataFrame(LOG_CODES, LOG_CODES_SCHEMA)
    raw = _raw(spark, [("1", "1", None), ("1", "1", None), (None, "2", None)])
    out = consolidate(raw, types, codes)
    assert out.where("seq = '1'").count() == 4
    assert out.where("seq IS NULL").count() == 1
