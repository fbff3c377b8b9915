"""A plain-Python model of change processing, applied one change at a time.

It keeps the whole store in dictionaries and walks the changes in seq
order, so it has none of the grouping, joins or as-of lookups of the Spark
jobs. Tests compare the Spark results with it on small inputs.
"""

from __future__ import annotations

LINE_OPS = {"line_insert", "line_update", "line_delete"}
LINE_COLS = {"order_id", "product_id", "quantity", "unit_price"}
PRODUCT_COLS = {"name", "current_price", "qty_on_hand"}


def quarantine_reason(c: dict):
    op = c["op"]
    cols = c["set_cols"]
    if op not in LINE_OPS and op != "product_update":
        return "invalid_op"
    if op in LINE_OPS and (c["order_id"] is None or c["product_id"] is None):
        return "null_key"
    if op == "product_update" and c["product_id"] is None:
        return "null_key"
    if op == "line_update":
        if not cols or any(x not in LINE_COLS for x in cols):
            return "bad_set_cols"
        if ("order_id" in cols and c["new_order_id"] is None) or (
            "product_id" in cols and c["new_product_id"] is None
        ):
            return "bad_set_cols"
    if op == "product_update" and (not cols or any(x not in PRODUCT_COLS for x in cols)):
        return "bad_set_cols"
    return None


def dedupe(changes: list[dict]) -> list[dict]:
    by_seq = {}
    for c in changes:
        by_seq.setdefault(c["seq"], c)
    return [by_seq[s] for s in sorted(by_seq)]


def apply_changes(lines, products, orders, changes, mode="product_only", events=None):
    """Apply changes to copies of the tables.

    ``lines``: {(order_id, product_id): (quantity, unit_price)};
    ``products``: {product_id: [name, current_price, qty_on_hand]};
    ``orders``: set of order ids; ``changes``: dicts in any order.
    Returns (ledger, quarantined, lines, products, price_log, renamed)
    where ledger rows are (seq, op, status, reason, stock_after) and
    ``renamed`` maps each renamed product to the name of its last rename.
    ``events``, a list, gets a dict for each applicable change: what it asked of which stock,
    the line before and after, and the stock of both its products before and after.
    """
    lines = dict(lines)
    products = {k: list(v) for k, v in products.items()}
    ledger, quarantined, log = [], [], []
    renamed = {}
    for c in dedupe(changes):
        reason = quarantine_reason(c)
        if reason:
            quarantined.append((c["seq"], c["op"], reason))
            continue
        op, seq = c["op"], c["seq"]
        cols = set(c["set_cols"] or [])
        status, why = "accepted", None
        named = c["product_id"]
        seen = dict(c, kind=None, moved=None, old=None, new=None, key=None, new_key=None, before={k: v[2] for k, v in products.items()})
        if op == "product_update":
            p = c["product_id"]
            if p not in products:
                status, why = "rejected", "no_match"
            else:
                if "current_price" in cols:
                    old = products[p][1]
                    new = c["current_price"]
                    if old is not None and new is not None and old != new:
                        log.append((seq, p, old, new, c["ts"]))
                    products[p][1] = new
                if "name" in cols:
                    if products[p][0] != c["name"]:
                        renamed[p] = c["name"]
                    products[p][0] = c["name"]
                if "qty_on_hand" in cols:
                    products[p][2] = c["qty_on_hand"]
                    seen["kind"] = "reset"
        elif op == "line_insert":
            key = (c["order_id"], c["product_id"])
            q = 1 if c["quantity"] is None else c["quantity"]
            p = c["product_id"]
            if c["order_id"] not in orders:
                status, why = "rejected", "unknown_order"
            elif p not in products:
                status, why = "rejected", "unknown_product"
            elif key in lines:
                status, why = "rejected", "duplicate_key"
            else:
                seen.update(kind="reserve", moved=q, new_key=key)
                if products[p][2] is None or q > products[p][2]:
                    status, why = "rejected", "insufficient_stock"
                else:
                    products[p][2] -= q
                    lines[key] = seen["new"] = (q, products[p][1])
        elif op == "line_update":
            key = (c["order_id"], c["product_id"])
            new_o = c["new_order_id"] if "order_id" in cols else c["order_id"]
            new_p = c["new_product_id"] if "product_id" in cols else c["product_id"]
            new_key = (new_o, new_p)
            if key not in lines:
                status, why = "rejected", "no_match"
            elif new_o not in orders:
                status, why = "rejected", "unknown_order"
            elif new_p not in products:
                status, why = "rejected", "unknown_product"
            elif new_key != key and new_key in lines:
                status, why = "rejected", "duplicate_key"
            else:
                old_q, old_price = lines[key]
                if "quantity" in cols:
                    new_q = 1 if c["quantity"] is None else c["quantity"]
                else:
                    new_q = old_q
                p_old, p_new = c["product_id"], new_p
                product_changes = "product_id" in cols and p_new != p_old
                seen.update(old=lines[key], key=key, new_key=new_key)
                if product_changes:
                    seen.update(kind="transfer", moved=new_q)
                elif new_q != old_q:
                    seen.update(kind="adjust", moved=new_q - old_q)
                if product_changes:
                    have = products[p_new][2]
                    if have is None or new_q > have:
                        status, why = "rejected", "insufficient_stock"
                    else:
                        products[p_new][2] = have - new_q
                        if products[p_old][2] is not None:
                            products[p_old][2] += old_q
                elif new_q != old_q:
                    have = products[p_old][2]
                    diff = new_q - old_q
                    if have is None or diff > have:
                        status, why = "rejected", "insufficient_stock"
                    else:
                        products[p_old][2] = have - diff
                if status == "accepted":
                    if mode == "product_only":
                        kept = "quantity" not in cols or c["quantity"] is None or c["quantity"] == old_q
                        reprice = product_changes and kept
                    else:
                        reprice = product_changes or new_q != old_q
                    if reprice:
                        price = products[p_new][1]
                    elif "unit_price" in cols:
                        price = c["unit_price"]
                    else:
                        price = old_price
                    del lines[key]
                    lines[new_key] = seen["new"] = (new_q, price)
                    if "product_id" in cols:
                        named = p_new
        elif op == "line_delete":
            key = (c["order_id"], c["product_id"])
            if key not in lines:
                status, why = "rejected", "no_match"
            else:
                seen.update(kind="release", old=lines[key], key=key, moved=lines[key][0])
                q, _ = lines.pop(key)
                p = c["product_id"]
                if products[p][2] is not None:
                    products[p][2] += q
        stock_after = products[named][2] if named in products else None
        ledger.append((seq, op, status, why, stock_after))
        if events is not None:
            events.append(dict(seen, status=status, reason=why, after={k: v[2] for k, v in products.items()}))
    return ledger, quarantined, lines, products, log, renamed
