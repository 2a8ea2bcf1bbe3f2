"""The list of stalled payments, micro-batch by micro-batch. All requests are made up."""

from __future__ import annotations

from logscope.streaming import stalled_payments
from tests.test_visits import line, log


def test_a_late_confirmation_takes_the_payment_off(spark, scratch):
    pay, done = "/commande/paiement", "/commande/confirmation"
    write = stalled_payments.keep_payments(scratch)
    listed = lambda: sorted((r.ip, f"{r.paying_at:%H:%M:%S}", r.had_error) for r in stalled_payments.read_stalled(spark, scratch).collect())
    assert listed() == []
    first = log(spark, [
        line("a", "10:50:00", pay), line("b", "10:50:00", f"{pay}?n=1", 500), line("c", "10:50:00", pay), line("c", "11:20:00", done),
        line("d", "10:50:01", pay), "junk",
    ])
    write(first, 0)
    assert listed() == [("a", "10:50:00", False), ("b", "10:50:00", True)]
    write(first, 0)
    assert listed() == [("a", "10:50:00", False), ("b", "10:50:00", True)]
    write(log(spark, [line("e", "11:30:00", "/")]), 1)
    assert listed() == [("a", "10:50:00", False), ("b", "10:50:00", True), ("d", "10:50:01", False)]
    write(log(spark, [line("a", "11:10:00", done), line("b", "11:10:00", done, 500), line("d", "11:20:02", done), line("d", "11:20:01", "/x", 404)]), 2)
    assert listed() == [("b", "10:50:00", True), ("d", "10:50:01", True)]
    write(log(spark, []), 3)
    assert len(listed()) == 2
