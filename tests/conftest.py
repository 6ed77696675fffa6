from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from finmart.session import get_session
from finmart.storage.scratch import Scratch
from tests.rough_export import write_edge_case_export
from tests.support import export_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, to check that no result depends on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("finmart-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that runs a job and measures its shuffle files in bytes.

    Spark can delete shuffle files at any time, so their sizes are recorded after each Parquet write.
    """
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    file_sizes = {}
    write_parquet = DataFrameWriter.parquet

    def record_shuffle_bytes():
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum([*file_sizes.values()])

    def measure_shuffle_bytes(job):
        bytes_before = record_shuffle_bytes()
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameWriter,
                "parquet",
                lambda *args, **kwargs: write_parquet(*args, **kwargs)
                or record_shuffle_bytes(),
            )
            job()
        return record_shuffle_bytes() - bytes_before

    return measure_shuffle_bytes


@pytest.fixture(scope="session")
def rough_export(tmp_path_factory):
    """Return the path to a copy of the smallest export with nulls, duplicates, ties and a hot card key added."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_export(export_dir("sf0.001"), output_dir)
    return str(output_dir)
