"""Spark catalog tables that keep a stable name across full refreshes."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.columns import quoted
from moodwire.sources.filesystem import HadoopPath
from moodwire.sources.result_tables import TableVersion, VersionedTable

_STAGING_TABLE_TEMPLATE = "{}__next"


def publish_table(
    df: DataFrame, database: str, table: str, location: str
) -> TableVersion:
    """Write `df` under `location` and point the external table `database.table` at it.

    Once the write completes, one catalog operation switches the table to the new data. A schema
    change requires a drop and a rename instead, so the new table is first registered under a
    staging name that `read_catalog_table` falls back to.
    """
    spark = df.sparkSession
    name = _qualified_table_name(database, table)
    staging_name = _qualified_table_name(
        database, _STAGING_TABLE_TEMPLATE.format(table)
    )
    # The catalog would resolve a relative location against the warehouse directory.
    location = HadoopPath(spark, location).uri()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION ?", [location]
    )
    existing_tables = list(filter(spark.catalog.tableExists, (name, staging_name)))
    if any(
        spark.catalog.getTable(entry).tableType != "EXTERNAL"
        for entry in existing_tables
    ):
        raise ValueError(
            f"{name} is not an external table, so replacing it would delete its data"
        )

    versioned_table = VersionedTable(spark, f"{location}/{table}")
    version = versioned_table.full_refresh(df)
    folder = versioned_table.folder(version.refresh_id)
    if name not in existing_tables:
        spark.catalog.createTable(name, folder, "parquet", df.schema)
    if staging_name in existing_tables:
        spark.sql(f"DROP TABLE {staging_name}")
    if spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [folder])
    else:
        spark.catalog.createTable(staging_name, folder, "parquet", df.schema)
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
    spark.catalog.refreshTable(name)
    return version


def register_table(df: DataFrame, database: str, table: str, location: str) -> None:
    """Publish a raw table with lowercase column names."""
    publish_table(
        df.toDF(*(column.lower() for column in df.columns)), database, table, location
    )


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read `database.table`, falling back to its staging table if it is missing."""
    names = _qualified_table_name(database, table), _qualified_table_name(
        database, _STAGING_TABLE_TEMPLATE.format(table)
    )
    return spark.table(next(filter(spark.catalog.tableExists, names), names[0]))


def _qualified_table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"
