"""The log audit against a line-by-line reading of the same rules, on made-up logs."""

from __future__ import annotations

import ast
import re

from kestrel.operators import audit as au

# Made-up strategy logs for the test: limits, parent quantities, ladders, requests and exchange reports,
# with a broken dict, a NULL text and an empty text among them.
LOGS = {
    1: "\n".join([
        "MaxPrice:11.0", "MinPrice:9.0", "total orderqty:50000",
        "send {'reqType': 1, 'clOrderID': 'a1', 'orderQty': 6000, 'price': 10.0, 'tradetime': 145600000}",
        "report {'clOrderID': 'a1', 'orderStatus': 7, 'cumQty': 100, 'orderQty': 6000, 'price': 10.0}",
        "report {'clOrderID': 'a1', 'orderStatus': 5, 'cumQty': 100, 'orderQty': 6000, 'canceledQty': 5000}",
        "ladder {'10.2': 100, '9.8': 300, '10.0': 200}",
        "report {'clOrderID': 'a2', 'orderStatus': 8, 'cumQty': 50, 'orderQty': 100, 'price': 11.5}",
        "report {'clOrderID': 'a3', 'orderStatus': 2, 'cumQty': 10, 'orderQty': 100, 'price': 9.9}",
        "broken {'clOrderID': 'a4', 'orderStatus'", "total remain:300"]),
    2: "\n".join([
        "MaxPrice:20", "MinPrice:10", "total orderqty:1000",
        "report {'clOrderID': 'b1', 'orderStatus': 7, 'cumQty': 0, 'orderQty': 100, 'price': 15}",
        "report {'clOrderID': 'b1', 'orderStatus': 5, 'cumQty': 0, 'orderQty': 100, 'canceledQty': 100}",
        "total remain:0"]),
    3: None,
    4: "",
}


def number_after(line, label):
    m = re.search(label + ".*", line)
    if not m:
        return None
    try:
        return float(m.group(0).split(":")[-1].strip())
    except ValueError:
        return None


def brute_force(logs):
    """Reads each log line by line, keeping the context in plain variables."""
    out = {}
    for file, text in logs.items():
        counts = {r: [0, 0] for r in au.RULES}
        hi = lo = parent = ladder = price = remain = None
        prev = {}
        for line in (text.split("\n") if text is not None else []):
            hi = number_after(line, "MaxPrice") if number_after(line, "MaxPrice") is not None else hi
            lo = number_after(line, "MinPrice") if number_after(line, "MinPrice") is not None else lo
            q = number_after(line, "total.orderqty")
            parent = q if q is not None else parent
            m = re.search(r"total.remain\D*(\d+)", line)
            remain = int(m.group(1)) if m else remain
            d = None
            m = re.search(r"\{.*\}", line)
            if m:
                try:
                    d = ast.literal_eval(m.group(0))
                except (ValueError, SyntaxError):
                    d = None
            if d and all(re.fullmatch(r"[0-9.]+", str(k)) for k in d) and len(d) >= 3:
                ladder = sorted(float(k) for k in d)
            if not isinstance(d, dict):
                continue
            num = {k: float(v) for k, v in d.items() if isinstance(v, (int, float))}
            if "price" in num:
                price = num["price"]

            def add(rule, checked, failed):
                counts[rule][0] += int(checked)
                counts[rule][1] += int(checked and failed)
            oid = d.get("clOrderID")
            qty = num.get("orderQty")
            add(10, oid is not None and qty is not None and parent is not None,
                qty is not None and parent is not None and qty > 0.1 * parent)
            if "tradetime" in num and qty is not None:
                add(11, True, num["tradetime"] > 145500000 and qty > 4000)
            if "price" in num and ladder is not None:
                add(18, True, num["price"] < ladder[0] or num["price"] > ladder[2])
            if oid is None or "reqType" in d or "orderStatus" not in num:
                continue
            st, cum = num["orderStatus"], num.get("cumQty")
            add(12, True, st == 2 and cum != 0)
            add(13, True, st == 7 and not (cum is not None and qty is not None and 0 < cum < qty))
            add(14, True, st == 8 and cum != qty)
            before = prev.get(oid)
            if st == 5 and before and before[0] == 7:
                add(15, True, num.get("canceledQty") != before[1] - before[2])
            if price is not None and hi is not None and lo is not None:
                add(16, True, price > hi or price < lo or price <= 0)
            prev[oid] = (st, qty, cum)
        counts[17] = [int(remain is not None), int(remain is not None and remain != 0)]
        for rule, (checked, failed) in counts.items():
            out[(file, rule)] = (checked, failed)
    return out


def test_audit_matches_line_by_line_reading(spark):
    docs = spark.createDataFrame(list(LOGS.items()), "doc_id long, text string")
    got = {(r["file"], r["rule"]): (r["checked"], r["failed"])
           for r in au.audit_report(au.log_fields(au.log_lines(docs))).collect()}
    want = brute_force(LOGS)
    assert {k: v for k, v in got.items() if k[0] in (1, 2)} == {k: v for k, v in want.items() if k[0] in (1, 2)}
    assert all(v == (0, 0) for k, v in got.items() if k[0] in (3, 4))


def test_audit_verdicts(spark):
    docs = spark.createDataFrame(list(LOGS.items()), "doc_id long, text string")
    verdict = {(r["file"], r["rule"]): r["verdict"] for r in au.audit_report(au.log_fields(au.log_lines(docs))).collect()}
    assert verdict[(1, 10)] == "fail" and verdict[(1, 11)] == "fail" and verdict[(1, 17)] == "warn"
    assert verdict[(2, 15)] == "pass" and verdict[(2, 13)] == "fail" and verdict[(2, 17)] == "pass"
    assert verdict[(4, 12)] == "unchecked"
