"""Log reports against feed states, and segment tags, on rows made up for the test."""

from kestrel.operators.reconciliation import logged_reports, reconcile
from kestrel.operators.segments import segment_tags


def test_last_readable_report_counts_and_every_verdict_appears(spark):
    report = lambda order, seq, cum, cancelled="0": (
        f"10:00 - report {{'clOrderID': '{order}', 'exeReportSeq': {seq}, 'cumQty': '{cum}', 'canceledQty': {cancelled}}}\n")
    logs = spark.createDataFrame([
        (report("a", 2, 500) + report("a", 1, 100) + report("a", 2, 500),),
        ("send {'reqType': 'newOrder', 'clOrderID': 'c', 'exeReportSeq': 1, 'cumQty': 5}\n" + report("b", "'1'", 7),),
        ("cut {'clOrderID': 'c', 'exeReportSeq': 3, 'cumQty': }\n" + report("a", 1, 900) + report("stray", 1, 0),),
        ("two {'clOrderID': 'c', 'exeReportSeq': 3} {'cumQty': 4}\n{}\nexeReportSeq",), ("",), (None,)], "log_text string")
    states = spark.createDataFrame([("a", 500, 0, 2), ("b", 8, 0, 1), ("c", 3, 0, 4), ("d", 0, 0, 0)],
                                   "order_id string, filled_qty long, cancelled_qty long, last_seq long")
    got = {r.order_id: tuple(r)[1:] for r in reconcile(logged_reports(logs), states).collect()}
    assert got == {"a": (500, 500, 0, 0, "match"), "b": (7, 8, 0, 0, "differs"), "c": (None, 3, None, 0, "not_logged"),
                   "d": (None, None, None, None, "unreported"), "stray": (0, None, 0, None, "not_in_feed")}


def test_only_the_first_three_segments_are_kept_and_null_holds_in_no_comparison(spark):
    columns = ("client_id string, tenure_days int, stock_value double, wealth_value double, total_assets double, "
               "stock_share double, wealth_share double, year_profit double, month_deposits double, month_trades long, "
               "cash double, age long, assessed int, peak_assets double, avg_assets double")
    rows = [("all", 10, 1.0, 9.0, 2e6, 0.1, 0.9, -5.0, 1.0, 4, 2e3, 40, 1, 1.0, 1.0),
            ("unknown", 400, None, None, None, None, None, None, None, None, None, None, 1, 1.0, None),
            ("late", 10, 9.0, None, 2e6, 0.9, 0.0, -5.0, 1.0, None, 2e3, 70, 0, 1.0, 1.0)]
    got = dict(map(tuple, segment_tags(spark.createDataFrame(rows, columns)).collect()))
    assert got == {"all": "middle-mass,trader,deposit-wealth", "unknown": "senior-affluent", "late": "loss-stock,new"}
