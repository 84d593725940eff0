"""Personal data against plain regular expressions, and the terms that disclose it. All of it is made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ridelake.llm import spans

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_running_totals_over_many_values(spark):
    for size in (1, 999, 1000, 1001, 5000):
        row = spark.range(1).select(F.expr(spans.running_totals(f"transform(sequence(1, {size}), x -> bigint(x))")).alias("t")).first()
        assert row.t == [n * (n + 1) // 2 for n in range(1, size + 1)]
