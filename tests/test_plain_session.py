"""Check that an externally created SparkSession gets the same scratch handling and state store."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession
from shelfledger.plans.streams import stream_run_progress

landed, warehouse = sys.argv[1:]
settings = {
    "spark.ui.enabled": "false",
    "spark.driver.host": "127.0.0.1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.warehouse.dir": warehouse,
}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
written = stream_run_progress(spark, landed).inputFiles()
assert written and all(warehouse in path for path in written)
assert list(Path(warehouse).rglob("*.changelog"))
assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
assert spark.sparkContext.getCheckpointDir() is None
spark.stop()
"""


def test_scratch_files_use_warehouse_dir_and_are_deleted_on_exit(awkward_dir, tmp_path):
    command = [sys.executable, "-c", SCRIPT, awkward_dir, str(tmp_path)]
    env_without_defaults = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=env_without_defaults,
        check=True,
        timeout=300,
    )
    assert list(tmp_path.iterdir()) == []
