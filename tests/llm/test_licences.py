"""Licences are found whatever their case, punctuation, spelling, title and copyright line."""

import textwrap

from worklens.llm import licences


def test_whole_texts_and_lines(spark, odd_documents):
    mit = dict(licences.LICENCE_TEXTS)["MIT"]
    changed = "Copyright (c) 2020 A Person\n\n" + mit.upper().replace(",", " ,").replace("SUBLICENSE", "sub-licence").replace("\n", "\n\n")
    texts = [(101, changed), (102, "Some prose.\n  * released under the mit licence!\nMore prose."),
             (103, "We released under the MIT License."), (104, mit + " But not for Tuesdays.")]
    rows = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = licences.scan_licences(rows).collect()
    assert len(found) == rows.count()
    by_id = {r.doc_id: (r.licences, r.whole_text) for r in found}
    assert by_id[101] == (["MIT"], "MIT")
    assert by_id[102] == (["MIT"], None)
    assert all(by_id[i] == ([], None) for i in by_id if i not in (101, 102))


def test_every_known_text_finds_itself(spark):
    known = list(licences.LICENCE_TEXTS)
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(known)], "doc_id long, text string")
    assert {r.doc_id: r.whole_text for r in licences.scan_licences(rows).collect()} == {i: k for i, (k, _) in enumerate(known)}


def test_own_table_and_no_documents(spark):
    known = licences.known_licences(spark, [("House", "Use it; be kind.")])
    rows = spark.createDataFrame([(1, "USE IT - be kind")], "doc_id long, text string")
    assert licences.scan_licences(rows, known).first().whole_text == "House"
    assert licences.scan_licences(rows.limit(0), known).count() == 0


def test_licence_files_as_published(spark):
    short, long = dict(licences.LICENCE_TEXTS), dict(reversed(licences.published_texts()))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "BSD-2-Clause", "BSD-3-Clause"} <= long.keys()
    owner = "Copyright (c) 2024 Some Person\n"
    files = [("MIT", f"MIT License\n\n{owner}\n{short['MIT']}"), ("MIT", f"# The MIT License (MIT)\n{owner}All rights reserved.\n\n{short['MIT']}"),
             ("ISC", f"ISC License\n\n{owner}\n{short['ISC']}"), ("0BSD", f"BSD Zero Clause License\n\n{owner}\n{short['0BSD']}"),
             ("Zlib", f"zlib License\n\n(C) 2024 Some Person\n\n{short['Zlib']}")]
    files += licences.published_texts()
    files += [(k, "\n".join(textwrap.wrap(long[k].partition("\n")[2], 70))) for k in ("BSD-2-Clause", "BSD-3-Clause")]
    files += [("BSD-3-Clause", f"BSD 3-Clause License\n\n{owner}All rights reserved.\n" + long["BSD-3-Clause"].partition("\n")[2]
               .replace("3. ", "* ").replace("the copyright holder nor", "Example, Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE, INC."))]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    assert {r.doc_id: r.whole_text for r in licences.scan_licences(rows).collect()} == {i: k for i, (k, _) in enumerate(files)}


def test_a_title_alone_is_no_licence(spark):
    rows = spark.createDataFrame([(1, "MIT License"), (2, "")], "doc_id long, text string")
    known = licences.known_licences(spark, [("MIT", "MIT License")])
    assert all(r.licences == [] for table in (None, known) for r in licences.scan_licences(rows, table).collect())
