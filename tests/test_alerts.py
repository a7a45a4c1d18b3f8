"""Alerts are the same however payments and reports arrive."""

from datetime import datetime, timedelta, timezone

from cardwatch.streaming.alerts import raise_alerts

MESSAGES = "msg_offset long, broker_ts timestamp, value string"
TERMINALS = "watch_day int, terminal_id long, listed_at timestamp"
CARDS = "watch_day int, client_id long, listed_at timestamp"
START = datetime(2024, 7, 2, tzinfo=timezone.utc)


def at(day):
    return START + timedelta(days=day)


def test_order_and_restarts_change_nothing(spark, workdir):
    # made-up payments: terminal 7 reported on day 30, card 1 on day 31, each late and twice
    payment = '{{"TRX_ID": {}, "CLIENT_ID": {}, "TERMINAL_ID": {}, "TRX_SECONDS": {}}}'
    days = {1: 29, 2: 30, 3: 57, 4: 58, 5: 44, 6: 45}
    bodies = [(i, at(day + 1), payment.format(i, 1 if i > 4 else 9, 7 if i < 5 else 8, day * 86400 + 5)) for i, day in days.items()]
    bodies += [(9, at(70), bodies[1][2]), (10, at(3), "junk"), (11, at(3), '{"TRX_ID": 3, "TERMINAL_ID": 7}'), (12, at(3), None)]
    terminals = [(30, 7, at(40)), (30, 7, at(90)), (None, 7, at(1)), (30, None, at(1))]
    cards = [(31, 1, at(33)), (31, 1, at(33))]
    expected = {(2, "terminal", 7, 40), (3, "terminal", 7, 58), (5, "client", 1, 45)}
    inputs = {"m": (bodies, MESSAGES), "t": (terminals, TERMINALS), "c": (cards, CARDS)}

    for order in ("mtc", "tcm", "cmt", "*"):
        root = f"{workdir}/{'all' if order == '*' else order}"
        for name, (_, schema) in inputs.items():
            spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}")

        def alerts():
            streams = [spark.readStream.schema(inputs[name][1]).option("maxFilesPerTrigger", 1).parquet(f"{root}/{name}") for name in "mtc"]
            found = raise_alerts(*streams, f"{root}/work").collect()
            return sorted((r.TRX_ID, r.entity, r.entity_id, (r.alerted_at.astimezone(timezone.utc) - START).days) for r in found)

        for name in "mtc" if order == "*" else order:
            rows, schema = inputs[name]
            spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(f"{root}/{name}")
            if order != "*":
                alerts()
        assert alerts() == sorted(expected)
        assert alerts() == sorted(expected)
