"""Part edits, receipts and issues applied as if one by one, each seeing all earlier ones.

An accepted edit sets a part's stock outright, so whatever happened before it has
no say in later decisions.  The requests between two edits of a part therefore
form an account of their own, whose opening balance is the edited stock, and all
accounts go through the stock guard at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators import master_data as MD
from stockflow.operators import posting as P

ORDER = ["requested_at"]


def accepted_edits(edits: DataFrame, parts: DataFrame, checked: DataFrame) -> DataFrame:
    """Edits that leave no negative stock, of parts that exist by then: stored ones and those a receipt created before."""
    created = checked.where((F.col("status") == P.VALID) & (F.col("kind") == P.RECEIPT_KIND))
    created = created.groupBy("material_no").agg(F.min("requested_at").alias("_created_at"))
    known = parts.select("material_no", F.lit(True).alias("_known"))
    valid = edits.where((F.col("action") == "edit") & (F.col("stock") - F.coalesce("quantity_out", F.lit(0)) >= 0))
    existing = valid.join(known, "material_no", "left").join(created, "material_no", "left")
    return existing.where(F.col("_known") | (F.col("_created_at") < F.col("requested_at"))).select(*edits.columns)


def post_with_edits(parts: DataFrame, ledger: DataFrame, positions: DataFrame, edits: DataFrame, checked: DataFrame, keep) -> dict[str, DataFrame]:
    """Apply part edits and checked stock requests in order of time, edits first, then by request id.

    Returns ``statuses`` of the requests, and the new versions of changed ledger
    rows and parts, as :func:`posting.post_requests` does.  Edits write no ledger
    row.  ``keep(df, name)`` stores an intermediate result.
    """
    edits = keep(accepted_edits(edits, parts, checked), "accepted_edits")
    stock = (F.col("stock") - F.coalesce("quantity_out", F.lit(0))).alias("stock")
    marks = edits.select("material_no", "requested_at", "request_id", F.col("request_id").alias("edit_id"))
    in_order = Window.partitionBy("material_no").orderBy("requested_at", F.col("kind").isNotNull(), "request_id")
    placed = (
        checked.unionByName(marks, allowMissingColumns=True)
        .withColumn("edit_id", F.last("edit_id", ignorenulls=True).over(in_order))
        .where("kind is not null")
    )
    # Part numbers hold no line end, so an account never has the name of another part.
    account = F.concat_ws("\n", "material_no", "edit_id").alias("material_no")
    openings = parts.select("material_no", "stock").union(edits.select(F.concat_ws("\n", "material_no", "request_id"), stock))
    asked = placed.withColumns({"part": F.col("material_no"), "material_no": account})
    pre = F.when(F.col("status") != P.VALID, F.col("status"))
    decided = P.stock_guard(asked, openings, ORDER, pre, [*P.CARRIED, "part", "edit_id"])
    decided = keep(decided.drop("material_no").withColumnRenamed("part", "material_no"), "decisions")
    accepted = decided.where(F.col("status") == P.ACCEPTED)

    last = MD.edit_parts(edits, edits)
    missing = last.join(parts, "material_no", "left_anti").select("material_no")
    edited = MD.edited_part_rows(parts.unionByName(missing, allowMissingColumns=True), last)
    # Requests before the last edit of a part leave their dates, and nothing else.
    final = last.select("material_no", F.col("request_id").alias("_last_edit"))
    since = accepted.join(final, "material_no", "left").where(F.col("_last_edit").isNull() | (F.col("_last_edit") == F.col("edit_id")))
    moved = P.part_changes(P.apply_changes(parts, edited, "material_no"), since, ORDER)
    latest = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("requested_at")))
    dates = accepted.groupBy("material_no").agg(latest(P.RECEIPT_KIND).alias("_received_at"), latest(P.ISSUE_KIND).alias("_issued_at"))
    changed = P.apply_changes(edited, moved, "material_no").join(dates, "material_no", "left")
    return {
        "statuses": decided.select("request_id", "material_no", "status", "stock_after"),
        "ledger_changes": P.merge_requests(ledger, positions, accepted, ORDER),
        "part_changes": changed.withColumns(
            {"import_date": F.coalesce("_received_at", "import_date"), "export_date": F.coalesce("_issued_at", "export_date")}
        ).select(*parts.columns),
    }
