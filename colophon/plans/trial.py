"""Sandbox helpers that isolate a run's output from the catalogue and from other runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.catalogue import Catalogue
from colophon.sources.dump import write_dump
from colophon.sources.workspace import create_work_dir
from colophon.streaming.files import stream_records
from colophon.streaming.summaries import read_drop_summaries, update_drop_summaries


@dataclass(frozen=True)
class Sandbox:
    """An isolated database and working directory for a single run."""

    database: str
    folder: str

    @property
    def table(self) -> str:
        return f"{self.database}.books"

    @property
    def location(self) -> str:
        return f"{self.folder}/books"

    @property
    def state(self) -> str:
        return f"{self.folder}/state"


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Sandbox]:
    """Yield a sandbox with a temporary database that is dropped on exit.

    Its tables are external, so their files persist and DataFrames read from them remain usable.
    """
    sandbox = Sandbox(f"colophon_trial_{uuid4().hex}", create_work_dir(spark, "trial"))
    sql_params = {"name": sandbox.database, "folder": f"{sandbox.folder}/database"}
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :folder", sql_params)
    try:
        yield sandbox
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", sql_params)


def stage_dump_files(catalogue: Catalogue) -> str:
    """Write the catalogue's archived lines as dump files in a new directory and return its path."""
    landing_dir = f"{create_work_dir(catalogue.spark, 'dump')}/landing"
    write_dump(catalogue.lines(), landing_dir)
    return landing_dir


def build_drop_summaries(catalogue: Catalogue) -> DataFrame:
    """Stream the catalogue's records from an empty checkpoint and return the per-drop summaries."""
    spark = catalogue.spark
    work_dir = create_work_dir(catalogue.spark, "summaries")
    records = stream_records(spark, catalogue.records_path)
    update_drop_summaries(records, f"{work_dir}/target", f"{work_dir}/checkpoint")
    return read_drop_summaries(spark, f"{work_dir}/target")
