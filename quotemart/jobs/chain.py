"""End-to-end batch pipeline, from landed source data to the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from quotemart.jobs.extraction import run_extraction
from quotemart.jobs.staging import load_staging
from quotemart.jobs.warehouse import LoadReport, load_warehouse


@dataclass(frozen=True)
class PipelineLayout:
    """Output directories of the pipeline stages. Each also holds its stage's rejected records."""

    cache: str
    exports: str
    staging: str
    warehouse: str

    @classmethod
    def under(cls, base_dir: str) -> PipelineLayout:
        return cls(
            f"{base_dir}/cache",
            f"{base_dir}/exports",
            f"{base_dir}/staging",
            f"{base_dir}/warehouse",
        )


def run_pipeline(
    spark: SparkSession,
    landing_root: str,
    layout: PipelineLayout,
    run_date: date,
    rebuild: bool = False,
) -> LoadReport:
    """Extract, stage and load. Each stage is idempotent and reads the previous stage's published
    output, so a run that fails at any point can be recovered by rerunning it."""
    run_extraction(spark, landing_root, layout.cache, layout.exports)
    load_staging(spark, layout.exports, layout.staging)
    return load_warehouse(spark, layout.staging, layout.warehouse, run_date, rebuild)
