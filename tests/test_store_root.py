"""Where stored tables go when no root is given."""

import os

import pytest

from touchcredit.plans import jobs as J
from touchcredit.sources.store import default_root
from conftest import data_dir


@pytest.fixture()
def on_cluster(spark, monkeypatch):
    """Lets the session look like one on a cluster, with the given settings."""

    def settings(**found):
        known = {f"spark.{name.replace('_', '.')}": value for name, value in found.items()}
        get = type(spark.conf).get
        monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
        monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: known[key] if key in known else get(conf, key, *default))

    return settings


def unset_warehouse():
    return f"file:{os.getcwd()}/spark-warehouse"


def test_chosen_warehouse_is_used_whatever_its_name(spark, on_cluster):
    on_cluster(sql_warehouse_dir="file:/shared/spark-warehouse")
    assert default_root(spark) == "file:/shared/spark-warehouse/touchcredit"


def test_without_a_warehouse_jobs_store_under_the_checkpoint_folder(spark, on_cluster, scratch_dir):
    on_cluster(sql_warehouse_dir=unset_warehouse(), checkpoint_dir=scratch_dir)
    assert J.stitch_events(spark, data_dir("sf0.001")).count() > 0
    assert os.listdir(os.path.join(scratch_dir, "touchcredit")) == ["stitch_events"]


def test_without_any_shared_folder_jobs_stop(spark, on_cluster, monkeypatch):
    on_cluster(sql_warehouse_dir=unset_warehouse(), checkpoint_dir=None)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda context: None)
    with pytest.raises(ValueError, match="all machines share"):
        default_root(spark)
