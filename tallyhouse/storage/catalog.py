"""Register stored tables in the Spark catalog so that analysts can query them in SQL."""

from collections.abc import Sequence

from tallyhouse.functions.sql_text import sql_string
from tallyhouse.storage.files import Location
from tallyhouse.storage.layout import partition_values
from tallyhouse.storage.snapshot import Snapshot

FILES_SUFFIX = "_files"


def ensure_namespace(name: str, location: Location) -> None:
    location.make_folder()
    for namespace in (name, name + FILES_SUFFIX):
        location.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_string(location.path)}"
        )


def publish_folders(
    view_name: str,
    location: Location,
    partition_columns: Sequence[str],
    snapshot: Snapshot,
) -> None:
    """Create or replace a view over exactly the partition folders in ``snapshot``.

    The view alternates between two external tables in a separate namespace. Changed partitions are added to or
    dropped from the inactive table, and replacing the view then publishes all changes atomically.
    """
    spark, (namespace, _, table) = location.spark, view_name.rpartition(".")
    external_table = f"{namespace}{FILES_SUFFIX}.{table}_{snapshot.version % 2}"
    partition_ddl = ", ".join(f"{column} STRING" for column in partition_columns)
    schema_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in snapshot.schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({partition_ddl}) LOCATION {sql_string(location.path)}"
    )
    current = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    target = set(snapshot.folders)
    if current - target:
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(_partition_clause, current - target))}"
        )
    if target - current:
        spark.sql(
            f"ALTER TABLE {external_table} ADD {' '.join(map(_partition_clause, target - current))}"
        )
    select_list = ", ".join(f"`{column}`" for column in snapshot.schema.names)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {external_table}"
    )


def _partition_clause(folder: str) -> str:
    values = ", ".join(
        f"{column} = {sql_string(value)}"
        for column, value in partition_values(folder).items()
    )
    return f"PARTITION ({values})"
