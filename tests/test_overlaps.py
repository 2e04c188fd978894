"""Overlapping stays, against every pair compared."""

import datetime
import random

from claimlens.operators.overlaps import overlapping_stays

STAY = "CertificateCode string, HosRegisterCode string, InHosDate date, OutHosDate date"


def day(n):
    return datetime.date(2018, 5, 1) + datetime.timedelta(days=n)


def test_every_overlapping_pair_is_found_once(spark):
    rng = random.Random(4)
    # One patient has a third of all stays; some stays last no night, one lasts for years.
    stays = [(rng.choice(["p", "q", "r", "s", *"hhh", "0", None]), f"a{i}", rng.randrange(300), rng.choice([0, 1, 3, 8, 9, 30])) for i in range(240)]
    stays += [("h", "long", -2000, 4000), ("t", "x", 0, 9), ("t", "y", 3, 2), ("t", "z", 9, 5)]
    given = spark.createDataFrame([(p, c, day(a), day(a + n)) for p, c, a, n in stays], STAY)
    expected = []
    for p, c, a, n in stays:
        for p2, c2, a2, n2 in stays:
            nights = min(a + n, a2 + n2) - max(a, a2)
            if p == p2 and p not in (None, "0") and (a, c) < (a2, c2) and nights > 0:
                expected.append((p, c, c2, nights))
    found = [tuple(r) for r in overlapping_stays(given).collect()]
    assert sorted(found) == sorted(expected) and ("t", "x", "y", 2) in found
    assert overlapping_stays(given.limit(0)).count() == 0
