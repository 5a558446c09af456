"""Build scratch lakehouses from a delivery directory, for testing jobs without affecting production."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyhouse.plans import bronze, gold, silver
from tallyhouse.scope import DEFAULT_SCOPE
from tallyhouse.sources.datasets import DATASETS, Dataset
from tallyhouse.sources.deliveries import Load, first_load, later_loads, read_first_load
from tallyhouse.storage.lakehouse import Lakehouse

InitialLoadJob = Callable[[Lakehouse, Load], None]
IncrementalLoadJob = Callable[[Lakehouse, silver.StagedLoad], None]


def _create_silver_and_gold(lake: Lakehouse, load: Load) -> None:
    silver.merge_load(lake, load)
    gold.refresh(lake)


def _merge_silver_and_gold(lake: Lakehouse, load: silver.StagedLoad) -> None:
    silver.merge_cleaned(lake, load)
    gold.refresh(lake, load_no=load.number)


def build_bronze_lake(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> Lakehouse:
    """Build a scratch lakehouse with the initial load of ``dataset`` ingested into Bronze."""
    lake = Lakehouse.scratch(spark)
    bronze.ingest(
        lake,
        dataset,
        read_first_load(spark, data_dir, dataset),
        DEFAULT_SCOPE.source_years,
    )
    return lake


def build_first_load_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Build a scratch lakehouse with Silver and Gold populated from the initial load."""
    lake = Lakehouse.scratch(spark)
    _create_silver_and_gold(lake, first_load(spark, data_dir))
    return lake


def build_all_loads_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Build a scratch lakehouse with every load merged into Silver and Gold."""
    return build_lake_from_jobs(
        spark, data_dir, DATASETS, _create_silver_and_gold, _merge_silver_and_gold
    )


def build_lake_from_jobs(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    initial_job: InitialLoadJob = silver.merge_load,
    later: IncrementalLoadJob = silver.merge_cleaned,
) -> Lakehouse:
    """Run ``initial_job`` on the initial load and ``later`` on each incremental load. The defaults build Silver."""
    lake = Lakehouse.scratch(spark)
    with silver.staged_loads(lake, later_loads(spark, data_dir, datasets)) as loads:
        initial_job(lake, first_load(spark, data_dir, datasets))
        for load in loads:
            later(lake, load)
    return lake
