"""Referential integrity checks, needed because no database enforces the foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.columns import alias_columns
from freshet.operators.combine import constant_rows, union_all
from freshet.warehouse.schema import FOREIGN_KEYS, STAR_SCHEMA_TABLES
from freshet.warehouse.storage import Warehouse


def check_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Count null and orphaned references, and used and unused parent rows, per foreign key.

    Child and parent keys are unioned and aggregated by value instead of joined, so hot parent
    keys and frequent null references do not cause skew.
    """
    tables = {spec: warehouse.read(spec) for spec in STAR_SCHEMA_TABLES}
    table_pairs = [(child.name, parent.name) for child, parent in FOREIGN_KEYS]
    key_dfs = [
        constant_rows(
            warehouse.spark, table_pairs, "child_table string, parent_table string"
        )
    ]
    for child, parent in FOREIGN_KEYS:
        columns = {
            "child_table": child.name,
            "parent_table": parent.name,
            "key": F.col(parent.key),
        }
        key_dfs.append(
            tables[child].select(*alias_columns({**columns, "is_parent": False}))
        )
        key_dfs.append(
            tables[parent].select(*alias_columns({**columns, "is_parent": True}))
        )

    child_count = F.col("children")
    parent_count = F.col("parents")
    is_null = F.col("key").isNull()
    metrics = {
        "child_rows": child_count,
        "null_refs": F.when(is_null, child_count).otherwise(0),
        "orphans": F.when(~is_null & (parent_count == 0), child_count).otherwise(0),
        "parents_used": F.when(child_count > 0, parent_count).otherwise(0),
        "parents_unused": F.when(child_count == 0, parent_count).otherwise(0),
    }
    return (
        union_all(key_dfs)
        .groupBy("child_table", "parent_table", "key")
        .agg(
            F.count_if(~F.col("is_parent")).alias("children"),
            F.count_if("is_parent").alias("parents"),
        )
        .groupBy("child_table", "parent_table")
        .agg(*alias_columns({name: F.sum(count) for name, count in metrics.items()}))
    )
