"""Licence notices found in made-up texts, exact and altered, and none in prose."""

from scrubline.llm.license_templates import TEMPLATES
from scrubline.llm.licenses import LicenseFinder, find_licenses


def test_every_template_is_found_with_its_place():
    finder = LicenseFinder(TEMPLATES)
    for name, text in TEMPLATES.items():
        before = "Über 12 Wörter stehen davor, ganz ohne Bezug. "
        found = finder.find(before + text + " And then more text follows here.")
        assert [(f[0], f[1]) for f in found] == [(name, 1.0)], (name, found)
        assert found[0][2] == len(before) and (before + text)[found[0][2] : found[0][3]] == text.strip(" ./")


def test_altered_repeated_and_missing_notices(spark):
    mit = TEMPLATES["MIT"]
    altered = mit.replace("free of charge,", "at no charge,").replace("merge, ", "").upper()
    rows = [(1, altered), (2, "Released under the MIT License.\n" * 2), (3, "the license of this text is a secret " * 50), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS notices")
    found = {r["id"]: r["notices"] for r in find_licenses(docs).collect()}
    assert [n["license"] for n in found[1]] == ["MIT"] and 0.9 < found[1][0]["coverage"] < 1
    assert [(n["license"], n["start"]) for n in found[2]] == [("MIT (short)", 0), ("MIT (short)", 32)]
    assert found[3] == found[4] == found[None] == []
    assert find_licenses(docs.limit(0)).count() == 0


def test_related_licences_keep_their_own_names():
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        gnu.format("General", "2"): "GPL-2.0",
        gnu.format("Lesser General", "2.1"): "LGPL-2.1",
        gnu.format("Affero General", "3"): "AGPL-3.0",
        "Released under the ISC License.": "ISC",
        "Licensed under the Example License, Version 2.0.": None,
    }
    finder = LicenseFinder(TEMPLATES)
    for text, name in texts.items():
        assert [f[0].split(" (")[0] for f in finder.find(text)] == [name] * (name is not None), text


def test_full_texts_that_follow_each_other_are_all_found():
    text = TEMPLATES["GPL-3.0 (full text)"]
    found = LicenseFinder(TEMPLATES).find(text + "\n\n" + text)
    assert [(f[0], f[2]) for f in found] == [("GPL-3.0 (full text)", 0), ("GPL-3.0 (full text)", len(text) + 2)]
