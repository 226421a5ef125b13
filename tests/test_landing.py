"""Archive routing and shard reading on archives built by the test (made-up log lines)."""

import datetime as dt
import gzip
import io
import tarfile
import zipfile

import pytest

from tiltwatch.sources import landing
from tiltwatch.sources.tables import LANDING_FILES_SCHEMA

HEADER = "seq,time,logid,actor_account_id,log_detail_code,entity_code,target_code,actor_code,link_id"


def gz(text: str) -> bytes:
    return gzip.compress(text.encode())


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def tar_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as t:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


SHARD_A = HEADER + "\n1,2017-01-02 10:00:00.000,1010,AAA,,1,2,1,\n2,2017-01-02 10:00:01.000,1017,AAA,0,1,2,1,\"x,y\"\n"
# Same columns in another order, and a value with a trailing blank that must stay.
SHARD_B = "time,seq,actor_account_id,logid,log_detail_code,link_id,entity_code,target_code,actor_code\n" \
          "2017-01-02 11:00:00.000,3,BBB,1010,2 ,L,1,2,1\n"
# An extra column is ignored; a missing one is NULL.
SHARD_C = HEADER + ",server_id\n4,2017-01-02 12:00:00.000,1010,CCC,,1,2,1,,s9\n"
SHARD_D = "seq,time,logid,actor_account_id\n5,2017-01-02 13:00:00.000,1010,DDD\n"
LABELS = "actor_account_id,churn_yn,survival_time\nAAA,1,3\nBBB,0,\nAAA,1,3\n"


@pytest.fixture(scope="module")
def files(spark):
    when = dt.datetime(2017, 3, 28)
    rows = [
        ("file:/land/traindata_1.zip", zip_bytes({
            "shard_a.csv.gz": gz(SHARD_A), "shard_b.csv.gz": gz(SHARD_B), "notes.txt": b"not a shard",
            ".placeholder": b"", "../escape.csv.gz": gz(SHARD_A), "/abs.csv.gz": gz(SHARD_A),
        })),
        ("file:/land/traindata_2.tar.gz", tar_bytes({"dir/shard_c.csv.gz": gz(SHARD_C), "shard_d.csv.gz": gz(SHARD_D)})),
        ("file:/land/labels_1.zip", zip_bytes({"train_labeld.csv": LABELS.encode(), "other.csv": b"a,b\n1,2\n"})),
        ("file:/land/.placeholder", b""),
        ("file:/land/.traindata_hidden.zip", zip_bytes({"shard_h.csv.gz": gz(SHARD_A)})),
    ]
    data = [(p, when, len(c), bytearray(c)) for p, c in rows]
    return spark.createDataFrame(data, LANDING_FILES_SCHEMA)


def test_routing(files):
    got = {r["path"].rsplit("/", 1)[-1]: r["route"] for r in landing.route(files).collect()}
    assert got == {
        "traindata_1.zip": "events", "traindata_2.tar.gz": "events", "labels_1.zip": "labels",
        ".placeholder": None, ".traindata_hidden.zip": None,
    }


def test_event_shards_aligned_by_name(files):
    rows = landing.read_event_shards(files).collect()
    by_seq = {r["seq"]: r for r in rows}
    assert sorted(by_seq) == ["1", "2", "3", "4", "5"]
    assert len(rows) == 5  # escaping and hidden members give nothing
    assert by_seq["1"]["shard"] == "shard_a" and by_seq["1"]["log_detail_code"] is None
    assert by_seq["2"]["link_id"] == "x,y"
    assert by_seq["3"]["shard"] == "shard_b" and by_seq["3"]["actor_account_id"] == "BBB"
    assert by_seq["3"]["log_detail_code"] == "2 " and by_seq["3"]["link_id"] == "L"
    assert by_seq["4"]["shard"] == "shard_c" and by_seq["4"]["actor_account_id"] == "CCC"
    assert by_seq["5"]["entity_code"] is None


def test_member_report(files):
    got = {(r["member"], r["status"], r["lines"]) for r in landing.shard_report(files).collect()}
    assert got == {
        ("shard_a.csv.gz", "ok", 2), ("shard_b.csv.gz", "reordered", 1), ("notes.txt", "not_shard", None),
        (".placeholder", "not_shard", None), ("../escape.csv.gz", "rejected_path", None),
        ("/abs.csv.gz", "rejected_path", None), ("dir/shard_c.csv.gz", "extra_columns", 1),
        ("shard_d.csv.gz", "missing_columns", 1),
    }


def test_labels(files):
    got = sorted(tuple(r) for r in landing.read_delivered_labels(files).collect())
    assert got == [("AAA", "1", "3"), ("AAA", "1", "3"), ("BBB", "0", None)]


def test_escape_rule():
    assert landing.escapes_folder("../x.csv.gz")
    assert landing.escapes_folder("a/../../x.csv.gz")
    assert landing.escapes_folder("/x.csv.gz")
    assert not landing.escapes_folder("a/b.csv.gz")
    assert not landing.escapes_folder("..x.csv.gz")


@pytest.mark.parametrize("long_line", [1, 2])
def test_fields_beyond_the_header_are_ignored(long_line):
    """Made-up lines of which one ends in a comma and an extra field."""
    lines = [HEADER] + [f"{n},2017-01-02 10:00:00.000,1010,AAA,0,1,2,3,L" for n in (1, 2)]
    lines[long_line] += ",,x"
    chunks = landing._read_csv_chunks(io.StringIO("\n".join(lines)), landing.GAME_LOG_COLUMNS)
    rows = [row for chunk, header in chunks for row in chunk.itertuples(index=False, name=None)]
    assert [(r[0], r[1][:4]) for r in rows] == [("1", "2017"), ("2", "2017")] and {r[-1] for r in rows} == {"L"}
