"""A row-by-row model of the posting rules, used as the brute-force reference."""

from __future__ import annotations


def _clean(value):
    return None if value is None else value.strip().lower()


def model_post(parts: dict, machines: dict, positions: list, requests: list, order=("requested_at",)):
    """Apply ``requests`` one by one.

    ``parts`` maps material_no to stock (None for a NULL stock), ``machines``
    maps machine id to name, ``positions`` holds (id, machine id, label).
    Returns {request_id: (status, stock_after)} and the final balances.
    """
    lookup = {}
    for pid, mid, label in positions:
        if mid in machines and machines[mid] is not None and label is not None:
            key = (_clean(machines[mid]), _clean(label))
            lookup[key] = min(pid, lookup.get(key, pid))
    balances = dict(parts)
    seen = set()
    out = {}
    unique = []
    for r in requests:
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            unique.append(r)
    unique.sort(key=lambda r: tuple(r[c] for c in order) + (r["request_id"],))
    for r in unique:
        q, kind, part = r["quantity"], r["kind"], r["material_no"]
        status = None
        if q is None or q < 1:
            status = "invalid_quantity"
        elif kind == "receipt" and (r["price"] is None or r["price"] < 0):
            status = "invalid_price"
        elif kind == "issue":
            if not r["is_foc"] and (r["reason"] is None or r["reason"] == ""):
                status = "missing_reason"
            elif r["mc_pos"] is None:
                status = "missing_position"
            elif r["machine_name"] is None or (_clean(r["machine_name"]), _clean(r["mc_pos"])) not in lookup:
                status = "unknown_position"
        if status is None:
            if kind == "receipt":
                balances[part] = (balances.get(part) or 0) + q
                status = "accepted"
            elif part not in balances or balances[part] is None:
                status = "unknown_part"
            elif not r["is_foc"] and q > balances[part]:
                status = "insufficient_stock"
            else:
                status = "accepted"
                if not r["is_foc"]:
                    balances[part] -= q
        out[r["request_id"]] = (status, balances.get(part) if part in balances else None)
    return out, balances
