"""Licence notices are found wherever they stand in a text, with the coefficient of a plain count."""

import re

from tripledger.llm.licences import NOTICES, licence_notices


def plain_dice(a, b):
    grams = lambda t: {tuple(w[i:i + 2]) for w in [re.findall(r"[a-z0-9]+", t.lower())] for i in range(len(w) - 1)}
    return 2 * len(grams(a) & grams(b)) / (len(grams(a)) + len(grams(b)))


def test_notices(documents):
    long = NOTICES["MIT"][2]
    wrapped = "\n".join(long[i:i + 70] for i in range(0, len(long), 70))
    near = long.replace("free of charge", "at no cost")
    texts = [None, "", "A story about the license of a driver.\nNothing else.", "One.\nLicensed under CC BY-NC 4.0.\nTwo.",
             f"Title\n\n{wrapped}\n\nThe end of it all.", long, near, "RELEASED under the  mit license!\n" * 3 + NOTICES["Apache-2.0"][0],
             "license " * 50000]
    rows = licence_notices(documents(texts)).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [
        (3, "CC-BY-NC-4.0"), (4, "MIT"), (5, "MIT"), (6, "MIT"), (7, "Apache-2.0"), (7, "MIT")]
    by_doc = {r.doc_id: r for r in rows}
    assert by_doc[3].notice == "Licensed under CC BY-NC 4.0."
    assert by_doc[5].dice == 1
    assert abs(by_doc[6].dice - plain_dice(near, long)) < 1e-12
    assert licence_notices(documents([])).collect() == []


def test_notices_within_a_line(documents):
    prose = " ".join(f"the story of part {i} in this book" for i in range(3000))
    long = NOTICES["MIT"][2]
    texts = ["Copyright 2024 Jane Doe. Licensed under the MIT License.", f"{prose} {long} {prose}",
             f"{prose} (Licensed under CC BY-SA 4.0.) {prose} Released under CC0 1.0. {prose}", prose]
    rows = licence_notices(documents(texts)).collect()
    assert sorted((r.doc_id, r.licence, r.dice, r.notice) for r in rows) == [
        (0, "MIT", 1, "Licensed under the MIT License."), (1, "MIT", 1, long),
        (2, "CC-BY-SA-4.0", 1, "(Licensed under CC BY-SA 4.0.)"), (2, "CC0-1.0", 1, "Released under CC0 1.0.")]


def test_close_relatives_get_their_own_name(documents):
    header = ("{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    expected = {header.format(work, name, version): licence for work in ("This program", "This library", "Foobar")
                for name, version, licence in [
                    ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
                    ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0"), ("General", "1", None)]}
    for licence in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"):
        expected |= {f"Copyright 2024 Jane Doe\n\n{NOTICES[licence][-1]}\n\nThe end.": licence}
    paragraphs = NOTICES["BSD-3-Clause"][-1].replace("met: 1.", "met:\n\n*").replace(" 2. ", "\n\n* ").replace(" 3. ", "\n\n* ")
    expected |= {paragraphs: "BSD-3-Clause"}
    found = {}
    for r in licence_notices(documents(list(expected))).collect():
        found.setdefault(r.doc_id, []).append(r.licence)
    assert [found.get(i) for i in range(len(expected))] == [[x] if x else None for x in expected.values()]


def test_versions_and_variants_are_never_confused(documents):
    commons = "This work is licensed under a Creative Commons Attribution{} License."
    expected = {
        commons.format("-NonCommercial-ShareAlike 4.0 International"): "CC-BY-NC-SA-4.0",
        commons.format("-NonCommercial-NoDerivatives 4.0 International"): "CC-BY-NC-ND-4.0",
        commons.format("-NoDerivatives 4.0 International"): "CC-BY-ND-4.0", commons.format("-ShareAlike 3.0 Unported"): "CC-BY-SA-3.0",
        commons.format(" 3.0 Unported"): "CC-BY-3.0", commons.format(" 2.5 Generic"): None,
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "This is not licensed under the MIT License.": None, "This isn't licensed under the MIT License.": None,
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0",
        "SPDX-License-Identifier: Zlib": None, "Licensed under the ISC License.": "ISC", "Licensed under the GPL version 2.": "GPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense", NOTICES["MPL-1.1"][0]: "MPL-1.1",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation.": "GPL-2.0"}
    found = {}
    for r in licence_notices(documents([f"Title.\n{text}\nThe story begins." for text in expected])).collect():
        found.setdefault(r.doc_id, []).append(r.licence)
    assert [found.get(i) for i in range(len(expected))] == [[x] if x else None for x in expected.values()]


def test_every_notice_names_its_own_licence(documents):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    found = {}
    for r in licence_notices(documents([text for _, text in notices])).collect():
        found.setdefault(r.doc_id, {})[r.licence] = r.dice
    for i, (name, text) in enumerate(notices):
        assert found[i].get(name, 0) > 0.999, (name, text[:80])
