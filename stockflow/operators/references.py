"""Values that point at no existing row, which joins would silently drop or blank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (table, column) of each reference and the (table, column) it points at.
REFERENCES = {
    ("stock_moves", "part_id"): ("spare_parts", "material_no"),
    ("stock_moves", "empl_id"): ("employees", "employee_id"),
    ("stock_moves", "mc_pos_id"): ("machine_positions", "mc_pos"),
    ("spare_parts", "machine_type_id"): ("machine_types", "id"),
    ("machines", "group_mc_id"): ("machine_groups", "id"),
    ("machine_positions", "mc_id"): ("machines", "id"),
}


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(reference, value, row_count) for each value that its target table lacks; NULL isn't broken.

    Referring rows are counted by value before they meet the target, so a
    frequent value crosses the shuffle as one row for each task.
    """

    def broken(source: tuple[str, str], target: tuple[str, str]) -> DataFrame:
        values = tables[source[0]].groupBy(F.col(source[1]).alias("value")).agg(F.count("*").alias("row_count"))
        known = tables[target[0]].select(F.col(target[1]).alias("value"))
        return values.where("value is not null").join(known, "value", "left_anti").select(
            F.lit(".".join(source)).alias("reference"), F.col("value").cast("string").alias("value"), "row_count"
        )

    return reduce(DataFrame.unionByName, [broken(s, t) for s, t in REFERENCES.items()])
