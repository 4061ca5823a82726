"""A resumable workflow that runs all four jobs, from raw files to serving tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans.ingestion.load import DEFAULT_YEAR, LineReader, ingest_year
from moodwire.plans.rankings.lists import SOURCES, THEMES, Ranking
from moodwire.plans.serving.analysis import load_serving_table, run_analysis
from moodwire.plans.serving.theme_tone import THEME_SOURCE_TABLE
from moodwire.sources.archive import read_archive
from moodwire.sources.database import Database
from moodwire.sources.files import read_files
from moodwire.sources.folders import HadoopFolder
from moodwire.sources.tables import read_table, write_result
from moodwire.workspace import make_unique_path

log = logging.getLogger(__name__)


def run_workflow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    year: int,
    to_database: bool = False,
    cut_at_comma: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    """Ingest a year, rank themes and sources, and run the analysis; return the executed stages.

    Each stage reads upstream output under ``output_dir`` (``tables``, ``lists``, ``serving``) and
    writes a completion marker so that a restart skips it. Stages overwrite their own output, so
    they are safe to retry after a partial failure. With ``to_database`` the serving tables are
    written to the database configured by ``spark.moodwire.jdbc.*``.
    """
    read_lines = partial(read_files, spark, input_dir)
    return _run_stages(
        spark, read_lines, output_dir, year, to_database, cut_at_comma, stop_after
    )


def _run_stages(
    spark: SparkSession,
    read_lines: LineReader,
    output_dir: str,
    year: int,
    to_database: bool = False,
    cut_at_comma: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    tables_dir = f"{output_dir}/tables"
    lists_dir = f"{output_dir}/lists"
    if to_database:
        write_table = partial(
            load_serving_table, Database.required(spark), replace=True
        )
    else:
        write_table = partial(write_result, output_dir=f"{output_dir}/serving")

    def publish_ranking(ranking: Ranking) -> None:
        counts = ranking.counts(read_table(spark, tables_dir, ranking.feed))
        ranking.publish(counts, lists_dir, edition=str(year))

    ingest = partial(ingest_year, spark, read_lines, tables_dir, year)
    stages: dict[str, Callable[[], object]] = {
        "ingestion": partial(ingest, replace=True, cut_at_comma=cut_at_comma),
        "themes": partial(publish_ranking, THEMES),
        "sources": partial(publish_ranking, SOURCES),
        "analysis": partial(run_analysis, spark, tables_dir, lists_dir, write_table),
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"stop_after must be one of {', '.join(stages)}")

    markers = HadoopFolder(spark, f"{output_dir}/finished/{year}")
    already_completed = markers.names()
    executed_stages = []
    for name, run_stage in stages.items():
        if name in already_completed:
            log.info("skipping %s of %d, which an earlier run finished", name, year)
        else:
            log.info("running %s of %d", name, year)
            run_stage()
            markers.touch(name)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def feeds_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the whole workflow on the archived feed files and return serving table ``agg2``."""
    output_dir = output_dir or make_unique_path(spark, "workflow")
    _run_stages(spark, partial(read_archive, spark, data_dir), output_dir, year)
    return spark.read.parquet(f"{output_dir}/serving/{THEME_SOURCE_TABLE}")
