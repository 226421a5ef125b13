"""Erased accounts are gone from every stored file, all else stays, and a stopped erasure can be run again."""

import glob
import shutil

import pytest
from tiltwatch.plans import erasure

# Made-up events; the account "A " differs from "A", and one event has no account.
EVENTS = [
    (str(n), account, f"2017-01-0{day} 10:00:0{n % 10}.000", name, None)
    for n, (account, day, name) in enumerate(
        (account, day, name) for account in ("A", "A ", "B", "C", None) for day in (1, 3) for name in ("Die", "LeaveWorld", "LeaveWorld")
    )
]


def _rows(spark, root, name):
    return sorted(map(str, spark.read.parquet(f"{root}/{name}").collect()))


def _stored_accounts(spark, root):
    """Accounts in any file below ``root``, whatever folder it lies in."""
    found = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        found |= {r[0] for r in spark.read.parquet(path).select("actor_account_id").collect()}
    for path in glob.glob(f"{root}/**/*.csv", recursive=True):
        found |= {r[0] for r in spark.read.csv(path, header=True).select("actor_account_id").collect()}
    return found


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame([("A",), ("A",), ("C",), (None,), ("nobody",)], "actor_account_id string")


def test_incomplete_table_without_a_copy_is_refused(spark, out_dir, requests):
    with pytest.raises(ValueError, match="not completely stored"):
        erasure.erase_accounts(requests, out_dir)
