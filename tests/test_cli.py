import pytest
from pyspark.sql import functions as F

from loginpulse.cli import REPORTS, main, parser
from loginpulse.sources.workspace import job_folder


def test_streaming_stages_chain_through_folders(spark, sf0001):
    work = job_folder(spark, "cli-chain")
    raw = spark.read.parquet(f"{sf0001}/login_topic.parquet")
    raw.write.parquet(f"{work}/raw")
    assert main(["clean", "--source-folder", f"{work}/raw", "--sink-folder", f"{work}/clean", "--checkpoint", f"{work}/ck1", "--once"], spark=spark) == 0
    assert spark.read.parquet(f"{work}/clean").count() == raw.count()
    assert main(["stats", "--source-folder", f"{work}/clean", "--sink-folder", f"{work}/stats", "--checkpoint", f"{work}/ck2", "--once"], spark=spark) == 0
    states = f"{work}/states"
    spark.read.parquet(f"{sf0001}/us_states.parquet").write.parquet(states)
    assert main(["dashboard", "--source-folder", f"{work}/stats", "--states", states, "--tables-out", f"{work}/tables", "--checkpoint", f"{work}/ck3", "--once"], spark=spark) == 0
    from loginpulse.streaming.jobs import DashboardTables

    state_map = DashboardTables(f"{work}/tables").read(spark, "map")
    assert state_map.count() == 50 and state_map.agg(F.sum("visits")).first()[0] > 0


def test_stream_needs_a_source():
    with pytest.raises(SystemExit):
        parser().parse_args(["clean"])


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_every_report_runs(spark, sf0001, name):
    out = job_folder(spark, f"cli-{name}")
    assert main(["report", name, "--tables", sf0001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() >= 0
