"""Schema reports for each yearly file before and after cleaning, used to validate a new export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from tallyhouse.functions.sql_text import sql_in, sql_string
from tallyhouse.operators.sets import union_all
from tallyhouse.plans import silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.sources.datasets import SOURCE_YEAR, Dataset


def build_stages(
    raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> dict[str, DataFrame]:
    """Return the raw and cleaned DataFrames for the years in scope. Each yearly file is cleaned independently."""
    cleaned_df = silver.clean_files(raw.select(dataset.schema.names), dataset, scope)
    return {
        "raw": raw.filter(sql_in(SOURCE_YEAR, scope.source_years)),
        "cleaned": cleaned_df,
    }


def print_schemas(
    stages: Mapping[str, DataFrame], dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> None:
    for stage, df in stages.items():
        print(f"{stage} {dataset.name} of {' and '.join(map(str, scope.source_years))}")
        df.drop(SOURCE_YEAR).printSchema()


def count_non_nulls(
    stages: Mapping[str, DataFrame], scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each column's position, name, data type and non-null count, per source year and stage."""
    return union_all(_profile_stage(stage, df, scope) for stage, df in stages.items())


def _profile_stage(stage: str, df: DataFrame, scope: Scope) -> DataFrame:
    stats_exprs = [
        f"struct({position} AS position, {sql_string(name)} AS column_name, {sql_string(dtype)} AS data_type,"
        f" count(`{name}`) AS filled_rows)"
        for position, (name, dtype) in enumerate(df.drop(SOURCE_YEAR).dtypes, 1)
    ]
    years_df = df.sparkSession.tvf.explode(lit(list(scope.source_years))).toDF(
        SOURCE_YEAR
    )
    column_stats = expr(f"array({', '.join(stats_exprs)}) AS columns")
    stats_by_year = union_all([df, years_df]).groupBy(SOURCE_YEAR).agg(column_stats)
    return stats_by_year.select(
        SOURCE_YEAR, lit(stage).alias("stage"), inline("columns")
    )
