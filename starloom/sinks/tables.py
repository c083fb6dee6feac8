"""Table lifecycle: typed empty tables in a namespace."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A model table: name, schema, key and the columns it is partitioned by."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    not_null: tuple[str, ...] = field(default_factory=tuple)


def reset_tables(spark: SparkSession, database: str, specs: list[TableSpec], location: str,
                 drop_existing: bool = True) -> list[str]:
    """Create the namespace, then drop and recreate each table empty, idempotently.

    Tables are Parquet tables stored under ``location/<name>/<generation>``:
    each reset points the new table at a fresh folder, so it starts empty
    without deleting anything. With ``drop_existing=False`` only missing
    tables are created and existing ones keep their rows.
    """
    # The namespace lives beside its tables, not in the working folder.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/_namespace'")
    generation = uuid.uuid4().hex[:12]
    made = []
    for spec in specs:
        qualified = f"`{database}`.`{spec.name}`"
        if drop_existing:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        path = f"{location.rstrip('/')}/{spec.name}/{generation}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet{parts} "
                  f"LOCATION '{path}'")
        made.append(f"{database}.{spec.name}")
    return made
