"""Writers: capped files, replaceable tables, CSV export."""

import glob
from types import SimpleNamespace

import pytest

from tiltwatch.sources import sinks


def test_capped_parquet_files(spark, out_dir):
    df = spark.range(25).coalesce(1)
    path = f"{out_dir}/capped"
    sinks.write_parquet_capped(df, path, max_rows_per_file=10)
    assert len(glob.glob(f"{path}/*.parquet")) == 3
    assert spark.read.parquet(path).count() == 25


def test_replace_table_keeps_only_latest(spark, out_dir):
    loc = f"{out_dir}/t"
    sinks.replace_table(spark.range(5), "tw_test_table", loc)
    again = sinks.replace_table(spark.range(3), "tw_test_table", loc)
    assert again.count() == 3
    assert spark.table("tw_test_table").count() == 3


def test_export_csv_has_header(spark, out_dir):
    path = f"{out_dir}/csv"
    sinks.export_csv(spark.createDataFrame([(1, "a")], "n int, s string").coalesce(1), path)
    text = open(glob.glob(f"{path}/*.csv")[0]).read().splitlines()
    assert text == ["n,s", "1,a"]


@pytest.mark.parametrize("master, settings, root", [
    ("local", {}, "file:/home/me/spark-warehouse/tiltwatch"),
    ("local[4]", {"spark.checkpoint.dir": "/shared"}, "file:/home/me/spark-warehouse/tiltwatch"),
    ("yarn", {"spark.checkpoint.dir": "hdfs://store/shared/"}, "hdfs://store/shared/tiltwatch"),
    ("yarn", {"spark.sql.warehouse.dir": "hdfs://store/spark-warehouse"}, "hdfs://store/spark-warehouse/tiltwatch"),
    ("local-cluster[2,1,1024]", {"spark.sql.warehouse.dir": "/mnt/tables"}, "/mnt/tables/tiltwatch"),
    ("yarn", {"tiltwatch.output.dir": "hdfs://store/out/"}, "hdfs://store/out"),
    ("yarn", {}, None),
])
def test_outputs_go_where_all_machines_find_them(master, settings, root):
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"} | settings
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))
    if root is None:
        with pytest.raises(ValueError, match="share"):
            sinks.output_root(session)
    else:
        assert sinks.output_root(session) == root
