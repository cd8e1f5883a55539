"""Lots still held and internal matches, against plain queues on small made-up positions."""

from __future__ import annotations

import datetime as dt
import random

from feedyard.plans import inventory as I
from feedyard.plans import positions as P
from helpers import delivery, lines_df


def _line(book, isin, qty):
    fields = ["0"] * 29
    fields[1], fields[2], fields[6], fields[14], fields[28] = f"{book}{isin}", book, str(qty), isin, "03/07/2018"
    return ",".join(fields)


def _history(spark, held):
    """Positions of made-up deliveries, one for each day: {day: {(book, isin): quantity}}."""
    return P.position_history(lines_df(spark, *[
        delivery([_line(b, i, q) for (b, i), q in rows.items()], day=day) for day, rows in held.items()]))


def test_lots_equal_a_queue_of_purchases(spark):
    rng = random.Random(4)
    days = [dt.date(2018, 3, 1) + dt.timedelta(days=k + k // 3) for k in range(9)]
    keys = [(f"B{b}", f"I{i}") for b in range(4) for i in range(5)]
    held = {d: {k: rng.randint(-6, 9) for k in keys if rng.random() < 0.85} | {("all", "days"): 1} for d in days}
    wanted = {}
    for key in [*keys, ("all", "days")]:
        lots, before = [], 0
        for day in days:
            now = held[day].get(key, 0)
            if now * before < 0:
                lots, before = [], 0
            sign = 1 if now + before > 0 else -1
            if abs(now) > abs(before):
                lots.append([day, abs(now) - abs(before)])
            sold = max(abs(before) - abs(now), 0)
            while sold:
                part = min(sold, lots[0][1])
                lots[0][1] -= part
                sold -= part
                lots = lots if lots[0][1] else lots[1:]
            before = now
        wanted |= {(*key, day): (sign * left, (days[-1] - day).days) for day, left in lots}
    rows = I.aged_inventory(_history(spark, held)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == wanted and len(rows) == len(wanted)


def test_matches_equal_two_queues(spark):
    rng, day = random.Random(5), dt.date(2018, 3, 1)
    held = {(f"B{b:02}", f"I{i}"): rng.randint(-5, 5) for b in range(12) for i in range(6)} | {("B1", ""): 4, ("B2", ""): -4, ("B1", "L"): 3}
    wanted = []
    for isin in {i for _, i in held if i}:
        sides = [sorted(([-abs(q), b] for (b, i), q in held.items() if i == isin and q * sign > 0)) for sign in (1, -1)]
        while all(sides):
            (a, long), (b, short) = sides[0][0], sides[1][0]
            wanted.append((day, isin, long, short, min(-a, -b)))
            for side in sides:
                side[0][0] += wanted[-1][-1]
                if not side[0][0]:
                    side.pop(0)
    assert sorted(tuple(r) for r in I.internal_netting_matches(_history(spark, {day: held})).collect()) == sorted(wanted)


def test_no_positions_give_no_rows(spark):
    empty = _history(spark, {dt.date(2018, 3, 1): {("B", "I"): 1}}).limit(0)
    assert I.aged_inventory(empty).collect() == I.internal_netting_matches(empty).collect() == []
