"""Posting stock requests: validation, the ordered stock guard, ledger merges
and balance updates.

A batch of requests must give the same result as applying its rows one by one
in a given order.  Everything except the stock guard is order-free and runs as
ordinary Spark aggregations and joins:

* validation looks only at the request and the position directory;
* receipts merge into one ledger row per (part, calendar month) and issues into
  one per (part, position, employee, reason, day), which are group-bys;
* balances change by sums over the accepted requests.

The stock guard is a fold: an issue passes only when the balance left by all
earlier decisions covers it, and a rejected issue consumes nothing, so it is
not a running sum.  Requests are hash-partitioned by part and sorted by
(part, order) inside each partition; ``mapInPandas`` then streams each
partition's Arrow batches through a small loop that carries one balance per
part across batch boundaries.  Memory stays bounded by the batch size however
many requests a single part has; parts with very many are decided in chunks of
time at once, from guessed balances that are put right afterwards.  Inside a batch, each part's run
is decided with a cumulative sum up to its first shortfall, so only the
requests after a shortfall are stepped through one by one.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calendar import month_key
from stockflow.operators.machines import position_labels, resolve_positions
from stockflow.session import shared_dir

RECEIPT_KIND = "receipt"
ISSUE_KIND = "issue"

# Status codes, in the order the checks run.
INVALID_QUANTITY = "invalid_quantity"
INVALID_PRICE = "invalid_price"
MISSING_REASON = "missing_reason"
MISSING_POSITION = "missing_position"
UNKNOWN_POSITION = "unknown_position"
UNKNOWN_PART = "unknown_part"
INSUFFICIENT_STOCK = "insufficient_stock"
ACCEPTED = "accepted"
VALID = "ok"

# Reason stored on free-of-charge issues.
FOC_REASON = "FOC"
# Reason stored on ledger rows created by a receipt ("goods receipt").
RECEIPT_REASON = "Nhập kho"

# A ledger row that a stock request creates has this number plus the request's id.
# Stored rows have lower ids, and rows of part forms higher ones, so ids never
# meet and stay the same however often the tables are updated.
REQUEST_ROW_IDS = 10**15

FOLD_SCHEMA = "request_id long, material_no string, status string, stock_after long"
# What a decided request needs for the ledger and the balances.
CARRIED = ["kind", "quantity", "is_foc", "price", "employee_id", "position_id", "post_reason", "requested_at"]
GUARD_COLUMNS = ["request_id", "material_no", "kind", "quantity", "is_foc"]
# Requests of one part that a task decides by itself.
CHUNK_ROWS = 1 << 18
# Kind of the leading row that carries a part's opening balance into the fold.
OPENING_KIND = "_opening"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: redelivered copies are identical in every column,
    so dropping equal rows keeps exactly one copy.  This is a hash aggregation
    with map-side combining, cheaper than picking a first row per id."""
    return requests.distinct()


def validate_requests(requests: DataFrame, machines: DataFrame, positions: DataFrame) -> DataFrame:
    """Form checks before posting, with the chosen position resolved to its id.

    Adds ``status`` ('ok' or the first failure), ``position_id`` (lowest
    matching position, for issues) and ``post_reason`` ('FOC' for free issues).
    """
    return _checked(resolve_positions(requests, machines, positions), F.col("mc_pos").isNull())


def validate_placed_requests(requests: DataFrame, placed: DataFrame, positions: DataFrame) -> DataFrame:
    """The same checks for requests whose form sent the chosen position's id.

    ``placed`` has (request_id, position_id).  An issue without a row there has no
    position, and one whose id isn't a machine position has an unknown one.
    """
    sent = placed.groupBy("request_id").agg(F.min("position_id").alias("_sent"))
    known = positions.select(F.col("id").alias("_sent"), F.col("id").alias("position_id"))
    found = requests.join(sent.join(known, "_sent", "left"), "request_id", "left")
    return _checked(found, F.col("_sent").isNull()).drop("_sent")


def _checked(resolved: DataFrame, no_position: Column) -> DataFrame:
    is_receipt = F.col("kind") == RECEIPT_KIND
    is_issue = F.col("kind") == ISSUE_KIND
    position_id = F.when(is_issue, F.col("position_id"))
    status = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit(INVALID_QUANTITY))
        .when(is_receipt & (F.col("price").isNull() | (F.col("price") < 0)), F.lit(INVALID_PRICE))
        .when(
            is_issue & ~F.col("is_foc") & (F.col("reason").isNull() | (F.col("reason") == "")),
            F.lit(MISSING_REASON),
        )
        .when(is_issue & no_position, F.lit(MISSING_POSITION))
        .when(is_issue & position_id.isNull(), F.lit(UNKNOWN_POSITION))
        .otherwise(F.lit(VALID))
    )
    reason = F.when(is_issue & F.col("is_foc"), F.lit(FOC_REASON)).otherwise(F.col("reason"))
    return resolved.withColumns({"position_id": position_id, "status": status, "post_reason": reason})


def make_fold(carry: tuple[str, ...] = ()):
    """The per-partition fold for ``mapInPandas``; ``carry`` names input
    columns passed through unchanged.

    Each batch is cut into runs of one part.  A run whose part has a known
    balance is first decided with a cumulative sum as if every request passed;
    everything before its first shortfall is then exact, and only the rest of
    the run goes through the row-by-row loop.  Runs without a shortfall never
    touch Python per row.

    It is built inside a function so that it travels to the Python workers by
    value and needs nothing from this package there.
    """
    receipt_kind, issue_kind, opening_kind = RECEIPT_KIND, ISSUE_KIND, OPENING_KIND
    accepted, unknown_part, insufficient = ACCEPTED, UNKNOWN_PART, INSUFFICIENT_STOCK

    def fold(batches):
        import numpy as np
        import pandas as pd

        part = object()
        balance = None
        exists = False
        for pdf in batches:
            n = len(pdf)
            mats = pdf["material_no"].tolist()
            kinds = pdf["kind"].to_numpy(dtype=object)
            qty = pd.to_numeric(pdf["quantity"], errors="coerce").fillna(0).to_numpy(dtype=np.int64)
            foc = pdf["is_foc"].astype("boolean").fillna(False).to_numpy(dtype=bool)
            pre = pdf["pre_status"].to_numpy(dtype=object)
            valid = pd.isna(pdf["pre_status"]).to_numpy()
            opening = pdf["_opening"].tolist()
            is_request = kinds != opening_kind
            statuses = np.empty(n, dtype=object)
            after = np.empty(n, dtype=object)
            i = 0
            while i < n:
                if mats[i] != part:
                    part = mats[i]
                    exists = False
                    balance = None
                if not is_request[i]:
                    exists = True
                    o = opening[i]
                    balance = None if o is None or o != o else int(o)
                    i += 1
                    continue
                j = i
                while j < n and mats[j] == mats[i]:
                    j += 1
                k = i
                if exists and balance is not None:
                    is_receipt = valid[i:j] & (kinds[i:j] == receipt_kind)
                    is_issue = valid[i:j] & (kinds[i:j] == issue_kind)
                    charged = is_issue & ~foc[i:j]
                    if (is_receipt | is_issue).sum() == valid[i:j].sum():
                        delta = np.where(is_receipt, qty[i:j], np.where(charged, -qty[i:j], 0))
                        running = balance + np.cumsum(delta)
                        short = charged & (qty[i:j] > running - delta)
                        stop = int(np.argmax(short)) if short.any() else j - i
                        if stop > 0:
                            statuses[i : i + stop] = np.where(valid[i : i + stop], accepted, pre[i : i + stop])
                            after[i : i + stop] = running[:stop].astype(object)
                            balance = int(running[stop - 1])
                        k = i + stop
                for r in range(k, j):
                    if valid[r]:
                        if kinds[r] == receipt_kind:
                            balance = (balance or 0) + int(qty[r])
                            exists = True
                            status = accepted
                        elif kinds[r] == issue_kind:
                            q = int(qty[r])
                            if not exists or balance is None:
                                status = unknown_part
                            elif not foc[r] and q > balance:
                                status = insufficient
                            else:
                                status = accepted
                                if not foc[r]:
                                    balance -= q
                        else:
                            status = None
                    else:
                        status = pre[r]
                    statuses[r] = status
                    after[r] = balance if exists else None
                i = j
            keep = is_request
            out = pd.DataFrame(
                {
                    "request_id": pdf["request_id"].to_numpy()[keep].astype("int64"),
                    "material_no": pd.Series(mats, dtype="object")[keep].values,
                    "status": pd.Series(statuses[keep], dtype="object"),
                    "stock_after": pd.Series(list(after[keep]), dtype="Int64"),
                }
            )
            for name in carry:
                out[name] = pdf[name].to_numpy()[keep]
            yield out

    return fold


def stock_guard(
    requests: DataFrame,
    parts: DataFrame,
    order: list[str],
    pre_status: Column | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Decide every request against the live balance of its part, in ``order``.

    ``pre_status`` marks requests already rejected (they change nothing but
    still report the balance).  Returns request_id, material_no, status and
    stock_after, followed by the ``carry`` columns passed through.

    A part with more than ``CHUNK_ROWS`` requests is decided in chunks of time,
    many at once (:func:`_guard_in_chunks`).
    """
    carry = list(carry or [])
    keyed = requests.select(
        *GUARD_COLUMNS,
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        (pre_status if pre_status is not None else F.lit(None).cast("string")).alias("pre_status"),
        *[c for c in carry if c not in GUARD_COLUMNS],
    )
    touched = parts.join(requests.select("material_no").distinct(), "material_no", "left_semi").select("material_no", "stock")
    counts = requests.groupBy("material_no").count().where(F.col("count") > CHUNK_ROWS)
    # There are no more of these than requests divided by the size of a chunk.
    hot = counts.join(parts.where("stock is not null").select("material_no", "stock"), "material_no").collect()
    if not hot:
        return _fold_parts(keyed, touched, carry)
    names = requests.sparkSession.createDataFrame([(r["material_no"],) for r in hot], "material_no string")
    usual = _fold_parts(keyed.join(names, "material_no", "left_anti"), touched.join(names, "material_no", "left_anti"), carry)
    chunks = ceil(max(r["count"] for r in hot) / CHUNK_ROWS)
    in_chunks = _guard_in_chunks(keyed.join(names, "material_no", "left_semi"), {r["material_no"]: r["stock"] for r in hot}, chunks, carry)
    return usual.unionByName(in_chunks)


def _fold_parts(keyed: DataFrame, stocks: DataFrame, carry: list[str]) -> DataFrame:
    """Fold each part's requests in order, from its balance in ``stocks``.

    The opening balance travels as one leading row of its part in the same hash
    repartition as the requests, so the requests are shuffled once and every
    part's rows meet, in order, in one partition.
    """
    rows = keyed.withColumns({"_opening": F.lit(None).cast("bigint"), "_row": F.lit(1)})
    openings = stocks.select("material_no", F.lit(OPENING_KIND).alias("kind"), F.col("stock").cast("bigint").alias("_opening"), F.lit(0).alias("_row"))
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in keyed.columns if c.startswith("_o")]
    ordered = (
        rows.unionByName(openings, allowMissingColumns=True)
        .repartition(partitions, "material_no")
        .sortWithinPartitions("material_no", "_row", *order, "request_id")
    )
    types = {f.name: f.dataType.simpleString() for f in keyed.schema.fields}
    schema = FOLD_SCHEMA + "".join(f", {c} {types[c]}" for c in carry)
    inputs = GUARD_COLUMNS + ["pre_status", "_opening"] + [c for c in carry if c not in GUARD_COLUMNS]
    return ordered.select(*inputs).mapInPandas(make_fold(tuple(carry)), schema)


def _guard_in_chunks(keyed: DataFrame, stocks: dict[str, int], chunks: int, carry: list[str]) -> DataFrame:
    """Decide parts with very many requests, each in up to ``chunks`` chunks of time.

    Every chunk is decided at once from a guessed opening balance.  Its decisions
    stay the same, and all its balances shift alike, for any opening balance that
    is neither too low for an accepted issue nor high enough for a rejected one.
    Only chunks whose true opening balance lies outside that range are decided
    again.  Each round settles at least the first of them, and mostly all: after
    a shortage, runs from different balances soon meet.
    """
    spark = keyed.sparkSession
    shared_dir(spark)
    steps = F.array(*[F.lit(i / chunks) for i in range(1, chunks)])
    cuts = keyed.groupBy("material_no").agg(F.percentile_approx("_o0", steps, 10 * chunks).alias("_cuts"))
    chunk = F.size(F.filter("_cuts", lambda cut: cut < F.col("_o0"))).alias("_chunk")
    rows = keyed.join(cuts, "material_no").select(*keyed.columns, F.col("material_no").alias("_part"), chunk).checkpoint()
    valid, charged = F.col("pre_status").isNull(), (F.col("kind") == ISSUE_KIND) & ~F.coalesce("is_foc", F.lit(False))
    change = F.when(valid & (F.col("kind") == RECEIPT_KIND), F.col("quantity")).when(valid & charged, -F.col("quantity"))
    changes = rows.groupBy("_part", "_chunk").agg(F.coalesce(F.sum(change), F.lit(0))).orderBy("_part", "_chunk").collect()

    again, balances = {}, dict(stocks)
    for part, number, added in changes:
        again[part, number] = balances[part]
        balances[part] = max(0, balances[part] + added)
    kept = carry + [c for c in (*GUARD_COLUMNS, *(c for c in keyed.columns if c.startswith("_o")), "_part", "_chunk") if c not in (*carry, "request_id", "material_no")]
    runs, known = [], {}
    while again:
        openings = [(f"{part}\n{number}", part, number, stock) for (part, number), stock in again.items()]
        openings = spark.createDataFrame(openings, "material_no string, _part string, _chunk int, stock long")
        named = rows.drop("material_no").join(openings.drop("stock"), ["_part", "_chunk"])
        run = _fold_parts(named, openings.select("material_no", "stock"), kept).checkpoint()
        last = F.struct(*[c for c in kept if c.startswith("_o")], "request_id")
        found = run.groupBy("_part", "_chunk").agg(
            F.min(F.when((F.col("status") == ACCEPTED) & charged, F.col("stock_after"))),
            F.min(F.when(F.col("status") == INSUFFICIENT_STOCK, F.col("quantity") - F.col("stock_after"))),
            F.max_by("stock_after", last),
        )
        for part, number, spare, lacking, end in found.collect():
            known[part, number] = len(runs), again[part, number], spare, lacking, end
        runs.append(run)
        again, shifts, balances = {}, [], dict(stocks)
        for part, number, _ in changes:
            run, opening, spare, lacking, end = known[part, number]
            shift = balances[part] - opening
            if (spare is None or shift >= -spare) and (lacking is None or shift < lacking):
                shifts.append((run, part, number, shift))
                balances[part] = end + shift
            else:
                again[part, number] = balances[part]
                balances[part] = end
    shifts = spark.createDataFrame(shifts, "_run int, _part string, _chunk int, _shift long")
    decided = reduce(DataFrame.unionByName, [run.withColumn("_run", F.lit(number)) for number, run in enumerate(runs)])
    return decided.join(shifts, ["_run", "_part", "_chunk"]).select(
        "request_id", F.col("_part").alias("material_no"), "status", (F.col("stock_after") + F.col("_shift")).alias("stock_after"), *[c for c in carry if c not in ("request_id", "material_no")]
    )


def admit_requests(requests: DataFrame, parts: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The stock guard over well-formed requests (quantity 1 or more)."""
    considered = distinct_requests(requests).where(F.col("quantity") >= 1)
    return stock_guard(considered, parts, order or ["requested_at"])


def _time_span(df: DataFrame, column: str):
    """(first, last) value of ``column`` over ``df``: one small aggregate over the
    accepted requests, used to bound the ledger scan.  The bound only narrows
    what is read; matching is still by key, so a wider span changes nothing."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def _ledger_window(ledger: DataFrame, lo, hi, unit: str) -> DataFrame:
    """Ledger rows from the start of ``lo``'s month (or day) up to the end of
    ``hi``'s: a range on the raw timestamp that Parquet statistics can skip by."""
    import datetime as dt

    from stockflow.functions.calendar import add_months, ts

    if lo is None:
        return ledger.where(F.lit(False))
    if unit == "month":
        start = dt.datetime(lo.year, lo.month, 1)
        end = add_months(dt.datetime(hi.year, hi.month, 1), 1)
    else:
        start = dt.datetime(lo.year, lo.month, lo.day)
        end = dt.datetime(hi.year, hi.month, hi.day) + dt.timedelta(days=1)
    return ledger.where((F.col("moved_at") >= ts(start)) & (F.col("moved_at") < ts(end)))


def merge_receipts(
    ledger: DataFrame,
    accepted: DataFrame,
    order: list[str] | None = None,
    span: tuple | None = None,
) -> DataFrame:
    """Fold accepted receipts into one ledger row per (part, calendar month).

    A group that finds a receipt row of its part in that month (the lowest id)
    adds its quantity to it and moves its time to the latest receipt, keeping
    the row's employee and reason; otherwise it becomes a new row with the
    first receipt's employee and reason 'Nhập kho'.  The matched rows are found
    with one aggregation over the receipts of the touched (part, month) keys,
    reading only the months the receipts fall in.
    """
    order = order or ["requested_at"]
    first = F.struct(*[F.col(c) for c in order], F.col("request_id"))
    groups = accepted.groupBy("material_no", month_key("requested_at").alias("month")).agg(
        F.sum("quantity").alias("_added"),
        F.max_by("requested_at", first).alias("moved_at"),
        F.min_by("employee_id", first).alias("_first_employee"),
        F.min_by("request_id", first).alias("first_request_id"),
    )
    touched = groups.select("material_no", "month")
    lo, hi = span or _time_span(accepted, "requested_at")
    receipts_in = _ledger_window(ledger, lo, hi, "month").where(F.col("direction") == 1)
    if "month" not in ledger.columns:
        receipts_in = receipts_in.withColumn("month", month_key("moved_at"))
    existing = (
        receipts_in.join(touched, ["material_no", "month"], "left_semi")
        .groupBy("material_no", "month")
        .agg(
            F.min("movement_id").alias("matched_id"),
            F.min_by(F.struct("quantity", "employee_id", "reason", "position_label"), "movement_id").alias("_m"),
        )
    )
    merged = groups.join(existing, ["material_no", "month"], "left")
    matched = F.col("matched_id").isNotNull()
    out = merged.select(
        "material_no",
        "month",
        "matched_id",
        (F.coalesce(F.col("_m.quantity"), F.lit(0)) + F.col("_added")).cast("bigint").alias("quantity"),
        "moved_at",
        F.when(matched, F.col("_m.employee_id")).otherwise(F.col("_first_employee")).alias("employee_id"),
        F.when(matched, F.col("_m.reason")).otherwise(F.lit(RECEIPT_REASON)).alias("reason"),
        F.when(matched, F.col("_m.position_label")).alias("position_label"),
        "first_request_id",
    )
    return out.withColumn("movement_id", F.coalesce("matched_id", F.lit(REQUEST_ROW_IDS) + F.col("first_request_id")))


def merge_issues(
    ledger: DataFrame,
    accepted: DataFrame,
    order: list[str] | None = None,
    span: tuple | None = None,
) -> DataFrame:
    """Fold issues into one ledger row per (part, position label, employee, reason, day).

    ``accepted`` carries material_no, position_label, employee_id, reason,
    quantity, requested_at and request_id.  A group with a NULL in any of the
    five fields stands alone.  A group that finds an issue row with the same
    five fields on that day (the lowest id) adds to it and keeps its time;
    otherwise it becomes a new row stamped with the time of its first request
    in processing order, whose id (plus ``REQUEST_ROW_IDS``) the new row takes.
    Only the ledger days the issues fall in are read.
    """
    order = order or ["requested_at"]
    first = F.struct(*[F.col(c) for c in order], F.col("request_id"))
    fields = ["material_no", "position_label", "employee_id", "reason"]
    keyed = accepted.withColumn("day", F.to_date("requested_at"))
    complete = F.lit(True)
    for c in fields + ["day"]:
        complete = complete & F.col(c).isNotNull()
    keyed = keyed.withColumn("_solo", F.when(complete, F.lit(None).cast("bigint")).otherwise(F.col("request_id")))
    groups = keyed.groupBy(*fields, "day", "_solo").agg(
        F.min("request_id").alias("first_request_id"),
        F.min_by("request_id", first).alias("_creator"),
        F.sum("quantity").alias("_added"),
        F.min_by("requested_at", first).alias("_first_at"),
    )
    touched = groups.where(F.col("_solo").isNull()).select(*fields, "day", month_key("day").alias("month"))
    lo, hi = span or _time_span(accepted, "requested_at")
    issues_in = _ledger_window(ledger, lo, hi, "day").where(F.col("direction") == 0).withColumn(
        "day", F.to_date("moved_at")
    )
    if "month" not in ledger.columns:
        issues_in = issues_in.withColumn("month", month_key("moved_at"))
    existing = (
        issues_in.join(touched, fields + ["day", "month"], "left_semi")
        .groupBy(*fields, "day")
        .agg(
            F.min("movement_id").alias("matched_id"),
            F.min_by(F.struct("quantity", "moved_at"), "movement_id").alias("_m"),
        )
    )
    merged = groups.join(existing, fields + ["day"], "left")
    out = merged.select(
        "first_request_id",
        *fields,
        "day",
        "matched_id",
        (F.coalesce(F.col("_m.quantity"), F.lit(0)) + F.col("_added")).cast("bigint").alias("quantity"),
        F.coalesce(F.col("_m.moved_at"), F.col("_first_at")).alias("moved_at"),
        "_creator",
    )
    return out.withColumn(
        "movement_id", F.coalesce("matched_id", F.lit(REQUEST_ROW_IDS) + F.col("_creator"))
    ).drop("_creator")


def apply_receipts(parts: DataFrame, accepted: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Receipt effects on balances: one row per received part.

    stock = current stock (NULL or new as 0) + received quantity; price and
    import_date come from the last receipt.
    """
    order = order or ["requested_at"]
    last = F.struct(*[F.col(c) for c in order], F.col("request_id"))
    sums = accepted.groupBy("material_no").agg(
        F.sum("quantity").alias("_received"),
        F.max_by("price", last).alias("_price"),
        F.max_by("requested_at", last).alias("_at"),
    )
    joined = sums.join(parts.select("material_no", "stock", F.lit(True).alias("_known")), "material_no", "left")
    return joined.select(
        "material_no",
        F.col("_known").isNull().alias("is_new"),
        (F.coalesce(F.col("stock"), F.lit(0)) + F.col("_received")).cast("bigint").alias("stock"),
        F.col("_price").alias("price"),
        F.col("_at").alias("import_date"),
    )


def apply_issues(parts: DataFrame, accepted: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Issue effects on balances for known parts: charged quantities leave stock;
    export_date is the time of the latest issue, free ones included."""
    order = order or ["requested_at"]
    last = F.struct(*[F.col(c) for c in order], F.col("request_id"))
    sums = accepted.groupBy("material_no").agg(
        F.sum(F.when(~F.col("is_foc"), F.col("quantity")).otherwise(F.lit(0))).alias("_charged"),
        F.max_by("requested_at", last).alias("_at"),
    )
    joined = sums.join(parts.select("material_no", "stock"), "material_no", "inner")
    return joined.select(
        "material_no",
        (F.col("stock") - F.col("_charged")).cast("bigint").alias("stock"),
        F.col("_at").alias("export_date"),
    )


def part_changes(parts: DataFrame, accepted: DataFrame, order: list[str]) -> DataFrame:
    """New versions of every part touched by accepted requests (all part columns).

    Receipts add, charged issues subtract; the last receipt sets price and
    import_date and the last issue export_date.  A receipt for an unknown part
    creates a row holding only those fields.
    """
    last = F.struct(*[F.col(c) for c in order], F.col("request_id"))
    is_receipt = F.col("kind") == RECEIPT_KIND
    is_issue = F.col("kind") == ISSUE_KIND
    signed = (
        F.when(is_receipt, F.col("quantity"))
        .when(is_issue & ~F.col("is_foc"), -F.col("quantity"))
        .otherwise(F.lit(0))
    )
    sums = accepted.groupBy("material_no").agg(
        F.sum(signed).alias("_delta"),
        F.max_by(F.when(is_receipt, F.col("price")), F.when(is_receipt, last)).alias("_price"),
        F.max(F.when(is_receipt, F.lit(1))).alias("_has_receipt"),
        F.max_by(F.when(is_receipt, F.col("requested_at")), F.when(is_receipt, last)).alias("_import_at"),
        F.max_by(F.when(is_issue, F.col("requested_at")), F.when(is_issue, last)).alias("_export_at"),
    )
    current = parts.withColumn("_known", F.lit(True))
    joined = sums.join(current, "material_no", "left")
    has_receipt = F.col("_has_receipt").isNotNull()
    return joined.select(
        "material_no",
        "description",
        "part_no",
        "machine_type_id",
        "bin",
        "cost_center",
        F.when(has_receipt, F.col("_price")).otherwise(F.col("price")).cast("decimal(18,2)").alias("price"),
        (F.coalesce(F.col("stock"), F.lit(0)) + F.col("_delta")).cast("bigint").alias("stock"),
        "safety_stock",
        "safety_stock_check",
        "image_url",
        F.when(has_receipt, F.col("_import_at")).otherwise(F.col("import_date")).alias("import_date"),
        F.coalesce(F.col("_export_at"), F.col("export_date")).alias("export_date"),
    )


def _checkpoint(df: DataFrame, name: str) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def post_requests(
    parts: DataFrame,
    ledger: DataFrame,
    machines: DataFrame,
    positions: DataFrame,
    requests: DataFrame,
    order: list[str] | None = None,
    keep=None,
) -> dict[str, DataFrame]:
    """The whole posting step over distinct requests.

    Returns ``statuses`` (request_id, material_no, status, stock_after),
    ``ledger_changes`` (new versions of touched ledger rows, ledger columns)
    and ``part_changes`` (new versions of touched parts).  Both change sets
    come from the same accepted requests, so ledger and balances agree.

    ``keep(df, name)`` stores an intermediate result once - the validated
    requests and the stock-guard decisions - so that neither validation nor
    the fold runs again for each consumer.  By default it is a checkpoint
    into the shared folder.
    """
    validated = validate_requests(distinct_requests(requests), machines, positions)
    return post_validated(parts, ledger, positions, validated, order, keep)


def post_validated(
    parts: DataFrame,
    ledger: DataFrame,
    positions: DataFrame,
    validated: DataFrame,
    order: list[str] | None = None,
    keep=None,
) -> dict[str, DataFrame]:
    """:func:`post_requests` for requests that went through their form checks."""
    order = order or ["requested_at"]
    keep = keep or _checkpoint
    pre = F.when(F.col("status") != VALID, F.col("status"))
    carry = CARRIED + [c for c in order if c not in CARRIED]
    decided = keep(stock_guard(validated, parts, order, pre, carry), "decisions")
    accepted = decided.where(F.col("status") == ACCEPTED)
    return {
        "statuses": decided.select("request_id", "material_no", "status", "stock_after"),
        "ledger_changes": merge_requests(ledger, positions, accepted, order),
        "part_changes": part_changes(parts, accepted, order),
    }


def merge_requests(ledger: DataFrame, positions: DataFrame, accepted: DataFrame, order: list[str]) -> DataFrame:
    """New versions of the ledger rows that accepted receipts and issues merge into or create."""
    span = _time_span(accepted, "requested_at")
    receipt_rows = merge_receipts(ledger, accepted.where(F.col("kind") == RECEIPT_KIND), order, span)
    issue_input = (
        accepted.where(F.col("kind") == ISSUE_KIND)
        .join(position_labels(positions), "position_id", "left")
        .withColumn("reason", F.col("post_reason"))
    )
    issue_rows = merge_issues(ledger, issue_input, order, span)
    columns = ["movement_id", "moved_at", "material_no", "quantity", "direction", "employee_id", "position_label", "reason"]
    return receipt_rows.withColumn("direction", F.lit(1)).select(*columns).unionByName(
        issue_rows.withColumn("direction", F.lit(0)).select(*columns)
    )


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """A table with changed rows replaced and new rows added (an upsert by ``key``)."""
    kept = table.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.select(*table.columns))


def reconcile(
    opening: DataFrame, closing: DataFrame, statuses: DataFrame, requests: DataFrame, order: list[str]
) -> DataFrame:
    """Every part's stored closing stock against two other accounts of it.

    ``expected_stock`` is the opening stock with the accepted receipts and less
    the accepted charged issues; ``last_stock_after`` is what the part's last
    request reported, NULL without requests.  ``balanced`` says that the closing
    stock equals both.  Parts without accepted requests must keep their stock.
    """
    accepted = F.col("status") == ACCEPTED
    charged = accepted & (F.col("kind") == ISSUE_KIND) & ~F.col("is_foc")
    last = F.struct(*order, "request_id")
    flows = (
        distinct_requests(requests)
        .join(statuses.select("request_id", "status", "stock_after"), "request_id")
        .groupBy("material_no")
        .agg(
            F.sum(F.when(accepted & (F.col("kind") == RECEIPT_KIND), F.col("quantity"))).alias("_in"),
            F.sum(F.when(charged, F.col("quantity"))).alias("_out"),
            F.max_by("stock_after", last).alias("last_stock_after"),
            F.lit(True).alias("_asked"),
        )
    )
    before = opening.select("material_no", F.col("stock").alias("opening_stock"))
    after = closing.select("material_no", F.col("stock").alias("closing_stock"))
    joined = before.join(after, "material_no", "full").join(flows, "material_no", "left")
    # Stock that is NULL counts as 0 once something is received, and stays NULL otherwise.
    opened = F.when(F.col("_in").isNotNull(), F.coalesce("opening_stock", F.lit(0))).otherwise(F.col("opening_stock"))
    received, issued = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_in", "_out"))
    stock = F.col("closing_stock")
    return joined.withColumn("expected_stock", (opened + received - issued).cast("bigint")).select(
        "material_no",
        "opening_stock",
        received.alias("received"),
        issued.alias("issued_charged"),
        "closing_stock",
        "expected_stock",
        "last_stock_after",
        (stock.eqNullSafe(F.col("expected_stock")) & (F.col("_asked").isNull() | stock.eqNullSafe(F.col("last_stock_after")))).alias("balanced"),
    )
