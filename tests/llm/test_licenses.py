"""Licence notices in wordings close to the templates, among other text."""

from __future__ import annotations

from marketlens.llm.licenses import scan_licenses


def test_notices_are_found(spark, documents, corpus):
    plain = next(t for _, t in corpus if t and len(t) > 300)
    cases = {"MIT": "Released under the MIT License.", "Apache": "Licensed under the Apache License, version 2.0",
             "GPL": "this work is licensed under the GNU General Public License, version 3", "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
             "Proprietary": "Copyright (c) 2020. All rights reserved."}
    rows = [(10_000 + i, f"{plain}\n{notice}\n{plain}") for i, notice in enumerate(cases.values())]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    got = scan_licenses(documents.select("doc_id", "text").union(more)).collect()
    assert len(got) == len(corpus) + len(rows)
    for r in got:
        want = [[*cases][r["id"] - 10_000]] if r["id"] and r["id"] >= 10_000 else []
        assert r["families"] == want
        assert all(0.5 <= n["probability"] <= 1 and n["paragraph"] == plain.count("\n") + 1 for n in r["notices"])
    assert scan_licenses(documents.limit(0)).count() == 0


def test_notices_inside_long_paragraphs(spark, corpus):
    plain = " ".join(next(t for _, t in corpus if t and len(t) > 300).split())
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction, including without limitation the rights to "
           "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice.")
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
              "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
    cases = [(mit, ["MIT"]), (bsd, ["BSD"]), (apache, ["Apache"]), (f"{apache} {plain} {mit}", ["Apache", "MIT"]), (plain, [])]
    rows = [(i, t) for i, t in corpus if t] + [(10_000 + i, t) for i, (t, _) in enumerate(cases)] + [
        (20_000 + i, f"{plain} {t} {plain}") for i, (t, _) in enumerate(cases)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("id >= 10000").collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert r["families"] == cases[r["id"] % 10_000][1]


def test_short_names_and_identifiers(spark, corpus):
    plain = " ".join(next(t for _, t in corpus if t and len(t) > 300).split())
    cases = {"SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: Apache-2.0": "Apache", "Released under GPLv3": "GPL",
             "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL", "SPDX-License-Identifier: LGPL-2.1-only": "LGPL",
             "SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL", "SPDX-License-Identifier: ISC": "ISC",
             "BSD 2-Clause License": "BSD", "Text under CC BY 3.0": "CC-BY", "Photos: CC BY-SA 3.0": "CC-BY-SA",
             "Available under the Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
             "Made available under the Eclipse Public License": "EPL", "This library uses the MIT License": "MIT",
             "SPDX-License-Identifier: none of these": None, "She studied at MIT and has a driving license": None}
    rows = [(i, t) for i, t in corpus if t]
    rows += [(10_000 + i, t) for i, t in enumerate(cases)] + [(20_000 + i, f"{plain} {t} {plain}") for i, t in enumerate(cases)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("id >= 10000").collect()
    found = {r["id"]: r["families"] for r in got}
    want = {first + i: [f] if f else [] for first in (10_000, 20_000) for i, f in enumerate(cases.values())}
    assert found == want
