"""Licences named by their usual notices, short names and addresses, and overlapping matches against all pairs."""

import random

from pyspark.sql import functions as F

from ridestream.llm.license_scan import outermost, scan_licenses

FSF = "as published by the Free Software Foundation"
NOTICES = {
    f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License {FSF}, either version 3 of the License, or (at your option) any later version.": "gpl-3.0",
    f"it under the terms of the GNU General Public License {FSF}; either version 2 of the License, or": "gpl-2.0",
    f"modify it under the terms of the GNU Lesser General Public License {FSF}; either version 2.1 of the License": "lgpl-2.1",
    f"under the terms of the GNU Lesser General Public License {FSF}, either version 3 of the License": "lgpl-3.0",
    f"under the terms of the GNU Library General Public License {FSF}; either version 2 of the License": "lgpl-2.0",
    f"under the terms of the GNU Affero General Public License {FSF}, either version 3 of the License": "agpl-3.0",
    "under the terms of version 2 of the GNU General Public License": "gpl-2.0",
    "Released as GPLv3.": "gpl-3.0",
    "License: GNU GPL v2": "gpl-2.0",
    "LGPLv2.1 or newer": "lgpl-2.1",
    "AGPL-3.0": "agpl-3.0",
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "See <https://www.gnu.org/licenses/gpl-3.0.html>.": "gpl-3.0",
    "https://creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "Distributed under the Boost Software License, Version 1.0.": "bsl-1.0",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "This work is covered by the GNU General Public License.": "gpl",
}


def test_usual_notices(spark):
    rows = scan_licenses(spark.createDataFrame([*NOTICES.items()], "text string, wanted string"))
    for r in rows.collect():
        named = {m.label for m in r.matches} - {"gpl"} or {"gpl"}
        assert named == {r.wanted}, r.text


def test_overlaps_against_all_pairs(spark):
    rng = random.Random(3)
    cases = []
    for k in range(400):
        found = [(b := rng.randint(0, 12), b + rng.randint(1, 6), rng.randint(0, 3), rng.choice("xyz")) for _ in range(rng.randint(0, 12))]
        cases.append((k, found))
    match = "array<struct<begin:int,end:int,priority:int,label:string>>"
    got = {r.k: r.kept for r in spark.createDataFrame(cases, f"k int, m {match}").select("k", outermost(F.col("m")).alias("kept")).collect()}
    for k, found in cases:
        beats = lambda y, x: y[0] <= x[0] and y[1] >= x[1] and (y[2] < x[2] or (y[2] == x[2] and y[1] - y[0] > x[1] - x[0]))
        assert sorted(tuple(m) for m in got[k]) == sorted(x for x in found if not any(beats(y, x) for y in found))


def test_very_many_matches_in_one_text(spark):
    text = spark.createDataFrame([("GPLv3 and all rights reserved. " * 2_500,)], "text string")
    assert len(scan_licenses(text).first().matches) == 5_000
