"""Licence notices among made-up paragraphs."""

import pytest

from fleetgrid.llm.licences import BSD_GRANT, NOTICES, background, find_licences, train

SCHEMA = "doc_id long, text string, line string"


@pytest.fixture(scope="module")
def trained(spark):
    plain = [(i, "\n".join(f"the word{i * j % 97} of a thing{j} under the tree{i % 13} and version {j}" for j in range(1, 12)), "")
             for i in range(400)]
    return train(spark, spark.createDataFrame(plain, SCHEMA))


def test_every_notice_is_found_among_other_lines(spark, trained):
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    docs = [(i, f"Some text about the tree.\n{notice}\nMore text of a thing.", "clash") for i, (_, notice) in enumerate(rows)]
    docs += [(900, None, ""), (901, "", ""), (902, "The license of the captain was under the apache tree.", ""), (903, "x " * 50_000, "")]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(docs, SCHEMA), trained).collect()}
    assert [got[i].licences for i in range(len(rows))] == [[family] for family, _ in rows]
    assert all(got[i].licences == [] and got[i].n_notices == 0 for i in (900, 901, 902, 903))


def licences_of(spark, trained, texts):
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], SCHEMA)
    return [r.licences for r in find_licences(docs, trained).orderBy("doc_id").collect()]


def test_notices_inside_long_lines_and_across_lines(spark, trained):
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    story = "The people of the town went to the market and the weather was as good as in any other year. " * 20
    assert licences_of(spark, trained, [f"{story}{notice} {story}" for _, notice in rows]) == [[family] for family, _ in rows]
    assert licences_of(spark, trained, ["\n * ".join(notice.split()) for _, notice in rows]) == [[family] for family, _ in rows]
    assert licences_of(spark, trained, [
        f"{story}Released under the MIT License. Parts are licensed under the Apache License, Version 2.0. {story}",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions:", story]) == [["Apache-2.0", "MIT"], ["MIT"], []]


def test_near_misses_get_their_own_name_or_none(spark, trained):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
           " conditions are met: 1. Redistributions of source code must retain the notice. 2. Redistributions in binary form must"
           " reproduce the notice. {}THIS SOFTWARE IS PROVIDED BY THE AUTHORS")
    expected = [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("Licensed under the GNU GPL v2 or later.", ["GPL-2.0"]), ("Licensed under GPLv3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
        ("Licensed under version 3 of the GNU Lesser General Public License.", ["LGPL-3.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"]), ("Released under CC0 1.0.", ["CC0-1.0"]),
        ("Released under the 2-Clause BSD License.", ["BSD-2-Clause"]), ("Released under the ISC License.", ["ISC"]),
        (bsd.format(""), ["BSD-2-Clause"]), (bsd.format("3. Neither the name of the owner may be used. "), ["BSD-3-Clause"]),
        (bsd.format("3. All advertising materials must name the owner. 4. Neither the name of the owner may be used. "), []),
        ("This work is licensed under the GNU General Public License, version 4.", []),
        ("Licensed under the Apache License, Version 1.1.", []), ("Licensed under the Mozilla Public License 1.1.", []),
        ("Released under the Eclipse Public License 2.0.", [])]
    assert licences_of(spark, trained, [text for text, _ in expected]) == [families for _, families in expected]


# Mostly other wordings than the model learns from; it knows the SPDX lines and short names such as AGPLv3.
WORDINGS = [
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]), ("The code is available under the MIT/X11 license.", ["MIT"]),
    ("Apache License\n                           Version 2.0, January 2004", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991", ["GPL-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007", ["GPL-3.0"]),
    ("    #                 Licensed under the Apache\n    #                 License, Version 2.0", ["Apache-2.0"]),
    ("You can use this library under the terms of the GNU LGPL version 2.1 or later.", ["LGPL-2.1"]),
    ("Our server is free under the AGPLv3.", ["AGPL-3.0"]), ("This file is covered by the MPL 2.0.", ["MPL-2.0"]),
    ("Photo by a reader, used under CC BY-SA 3.0.", ["CC-BY-SA"]),
    ("See https://creativecommons.org/licenses/by-nc/4.0/ for what you may do.", ["CC-BY-NC"]),
    ("Distributed under the revised BSD license.", ["BSD-3-Clause"]), ("(c) 2019 Some Press Ltd. All Rights Reserved.", ["all-rights-reserved"]),
    ("The author waives all rights under CC0.", ["CC0-1.0"]), ("Licensed under either of Apache License, Version 2.0 or MIT license.", ["Apache-2.0", "MIT"]),
    ("The Apache helicopter flew at 2 in the morning.", []), ("She studied at MIT and then at Harvard.", []),
    ("Er ging mit der Lizenz in das Amt.", []), ("The driver lost their license in 2.0 seconds.", []),
    ("Released under the Artistic License 2.0.", []), ("All rights were reserved for the king.", []),
    ("The general public has no license to enter.", []), ("They run an Apache 2.4 server.", [])]


def test_precision_and_recall_on_other_wordings(spark, trained):
    story = "The people of the town went to the market. "
    got = licences_of(spark, trained, [f"{story}\n{text}\n{story}" for text, _ in WORDINGS])
    named = {(i, family) for i, families in enumerate(got) for family in families}
    true = {(i, family) for i, (_, families) in enumerate(WORDINGS) for family in families}
    wrong = [(text, families) for (text, expected), families in zip(WORDINGS, got) if families != expected]
    assert len(named & true) >= 0.9 * len(true), wrong
    assert len(named & true) >= 0.95 * len(named), wrong


def test_long_conditions_and_repeated_rows(spark, trained):
    text = f"{BSD_GRANT}: {'You must keep this notice in every copy that you make. ' * 200}{{}} This software is provided as is."
    rows = [(1, text.format(""), ""), (2, text.format("Neither the name of the owner may be used."), ""), (3, "MIT License", ""), (3, "MIT License", "")]
    got = find_licences(spark.createDataFrame(rows, SCHEMA), trained).orderBy("doc_id").collect()
    assert [(r.doc_id, r.licences, r.n_notices) for r in got] == [
        (1, ["BSD-2-Clause"], 1), (2, ["BSD-3-Clause"], 1), (3, ["MIT"], 1), (3, ["MIT"], 1)]


def test_empty_table(spark, trained):
    assert find_licences(spark.createDataFrame([], SCHEMA), trained).count() == 0


def test_all_ordinary_paragraphs_are_learned_from(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('the first line ', id, '\nthe second line\n\nReleased under the MIT License.') AS text")
    assert background(docs).count() == 18_000
