"""Encoding, decontamination, toxicity, licences, page texts and quotes, on made-up texts."""

import random
import re
import time
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from adsift.llm import bpe, decontaminate, licences, main_text, markup, quotes, toxicity
from tests.llm.test_dedup import LOWER

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    ranks = {token: rank for rank, token in bpe.Vocabulary(vocabulary).tokens.items()}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_follow_the_pattern(vocabulary, reference):
    own, r = bpe.Vocabulary(vocabulary), random.Random(4)
    texts = ["".join(r.choices("aB sSttrevlmd''''  \n\t1.-é 日😀", k=r.randint(0, 40))) for _ in range(20_000)]
    texts += [f"a{chr(c)} {chr(c)}1" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts += ["", "'", "<|endoftext|>", " " * 5000, "x" * 5000]
    ids, counts = own.encode(texts)
    at = 0
    for text, count in zip(texts, counts.tolist()):
        assert ids[at:at + count].tolist() == reference.encode_ordinary(text), text
        at += count


def test_encoding_round_trip(spark, vocabulary, reference):
    rows = [(1, "It's 12 o'clock,\n\n  isn't it? <|endoftext|>"), (2, None), (3, ""), (4, "naïve 日本語 🙂 " * 4000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(0))
    got = {r.doc_id: r for r in bpe.encode(docs, vocabulary, with_decoded=True).collect()}
    again = {r.doc_id: r.decoded for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()}
    for i, text in rows:
        assert got[i].ids == reference.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == bytes(again[i]) == (text or "").encode()
        token = reference.decode_single_token_bytes
        assert all((text or "").encode()[at:].startswith(token(t)) for t, at in zip(got[i].ids[:200], got[i].offsets))
    assert bpe.encode(docs.limit(0), vocabulary).isEmpty()


def plain_hits(docs, items, size=10):
    """Words hit and items found, by looking up every window of every document."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for i, text in items:
        own = words(text)
        for at in range(len(own) - min(size, len(own)) + 1 if own else 0):
            windows[tuple(own[at:at + size])].add("" if i is None else str(i))
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(own) - n + 1):
                if (w := tuple(own[at:at + n])) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[w]
        out[i] = len(own), len(hit), sorted(found)
    return out


def test_benchmark_items_are_found(spark):
    r = random.Random(9)
    words = ["The", "of", "a1", "Ünder", "co-op", "it's", "x_y", "end.", "日本", "AND"]
    docs = [(i, " ".join(r.choices(words, k=r.randint(0, 120)))) for i in range(80)] + [(80, None), (81, ""), (82, "the of " * 9000)]
    pick = lambda i, a, b: " ".join(docs[i][1].split()[a:b])
    items = [(1, pick(5, 3, 30)), (2, pick(6, 2, 12)), (3, pick(6, 2, 12).upper() + "!"), (4, pick(7, 1, 5)), (5, "..."), (6, None),
             (None, "Under of of of end end end a1 a1 a1 the the"), (8, "the of " * 6), (9, "日本"), (10, "")]
    got = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit(1)),
                                   spark.createDataFrame(items, "item_id int, text string"))
    want = plain_hits(docs, items)
    assert {x.doc_id: (x.n_words, sum(s.stop - s.start for s in x.spans), x["items"]) for x in got.collect()} == want
    no_items = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame([], "item_id int, text string"))
    assert no_items.where(F.size("spans") > 0).isEmpty() and no_items.count() == len(docs)


def test_toxic_words_are_learned(spark, sf001):
    scores = toxicity.score_documents_job(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert scores.where("score < 0 or score > 1 or predicted <> int(score >= 0.5)").isEmpty()
    held = scores.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in held if r.toxic == t] for t in (1, 0))
    pairs = [(a > b) + 0.5 * (a == b) for a in toxic for b in clean]
    assert sum(pairs) / len(pairs) > 0.75
    assert sum(r.predicted for r in held if r.toxic == 0) <= 0.02 * len(clean)


def test_toxicity_learns_from_given_labels_only(spark):
    """Made-up texts in which one word alone decides."""
    r = random.Random(1)
    rows = [(i, " ".join(r.choices(["good", "day", "sun", "tree"], k=20) + ["badword"] * (i % 3 == 0))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(1000, None), (None, "badword")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(5, None), (None, 1), (9999, 1)], "doc_id long, label int")
    weights = toxicity.fit(docs, labels)
    got = {x.doc_id: x.score for x in toxicity.score(docs, weights).collect()}
    assert all((got[i] >= 0.5) == (i % 3 == 0) for i in range(600)) and got[1000] < 0.5
    nothing = toxicity.score(docs, toxicity.fit(docs, labels.limit(0)))
    assert nothing.where("score <> 0").isEmpty() and nothing.count() == len(rows) + 2


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software "
           "is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
           "included in all\ncopies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
           "KIND, EXPRESS OR\nIMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,\nFITNESS FOR A PARTICULAR PURPOSE AND "
           "NONINFRINGEMENT. ")
    liability = ("IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
                 "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
                 "IN THE SOFTWARE.")
    rows = [(1, mit + liability), (2, mit), (3, "A line\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0. More."), (4, None), (5, ""),
            (6, "We talked about the MIT license at length."), (7, "This work is licenced\nunder the GNU General Public License, version 3.")]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert {i: r.licences for i, r in got.items()} == {1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0", "MIT"], 4: [], 5: [], 6: [], 7: ["GPL-3.0"]}
    assert got[2].sentences == ["mit-grant", "mit-notice", "mit-warranty"]
    cues = [t for t in licences._catalogue() if not re.search(licences.CUES, t)]
    assert cues == []


HEADERS = {
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE""",
    "Unlicense": "This is free and unencumbered software released into the public\ndomain.\n\nAnyone is free to copy it.",
}
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{0}Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
{1}Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{2}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT"""
ENDORSE = """{}Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


def test_licence_headers(spark):
    """The usual header of every licence, plain and as a comment."""
    headers = list(HEADERS.items())
    for a, b, c in (("1. ", "2. ", "3. "), ("* ", "* ", "* "), ("(a) ", "(b) ", "(c) "), ("- ", "- ", "- ")):
        headers += [("BSD-2-Clause", BSD.format(a, b, "")), ("BSD-3-Clause", BSD.format(a, b, ENDORSE.format(c)))]
    headers += [(f"{name}-or-later", GNU.format(*words)) for name, words in {
        "GPL-2.0": ("program", ";", "", "2"), "GPL-3.0": ("program", ":", "", "3"), "LGPL-2.1": ("library", ";", "Lesser ", "2.1"),
        "LGPL-3.0": ("program", ":", "Lesser ", "3"), "AGPL-3.0": ("program", ":", "Affero ", "3")}.items()]
    marked = lambda text, mark: "\n".join((mark + line).rstrip() for line in text.split("\n"))
    rows = [(f"{n}{mark}", name, f"{mark}Copyright Ann\n{mark}\n{marked(text, mark)}\n\nint a;")
            for n, (name, text) in enumerate(headers) for mark in ("", "// ", "# ", " * ")]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, name string, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == {i: [name] for i, name, _ in rows}


def test_bsd_licences_that_name_their_project(spark):
    """Made-up holders in the official text, which has a third condition."""
    head = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
            "the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n")
    tail = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT "
            "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
    third = "may be used to endorse or promote products derived from this software without specific prior written permission.\n\n"
    want = {head + tail: ["BSD-2-Clause"], head + "An unknown condition about a written permission.\n\n" + tail: []}
    for names in ("3. Neither the name of Example Inc. nor the names of its contributors ", "3. Neither the name of the copyright holder nor the names of its contributors ",
                  "3. Neither the name of the Example Project nor the names of its\ncontributors "):
        want[head + names + third + tail] = ["BSD-3-Clause"]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id int, text string")).collect()
    assert [r.licences for r in sorted(got)] == list(want.values())


def test_openings_of_full_licences(spark):
    want = {
        "Apache License\nVersion 2.0, January 2004\n\n1. Definitions.\n\n\"License\" shall mean the terms and conditions for use, reproduction,\n"
        "and distribution as defined by Sections 1 through 9 of this document.": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nThe GNU General Public License is a free, copyleft license for\n"
        "software and other kinds of works.\n": ["GPL-3.0"],
    }
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id int, text string")).collect()
    assert [r.licences for r in sorted(got)] == list(want.values())


def test_licence_scans_of_odd_tables(spark):
    """Repeated rows are scanned one by one, and a long text is read to its end."""
    long = "Nothing to see here. " * 50_000 + "\nThis project is licensed under the MIT License."
    docs = spark.createDataFrame([(1, long), (1, long), (None, None)], "doc_id int, text string")
    assert sorted(r.licences for r in licences.scan_licences(docs).collect()) == [[], ["MIT"], ["MIT"]]
    assert licences.scan_licences(docs.limit(0)).isEmpty()


def test_licence_grants(spark):
    want = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE.md) file for details.": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 */\nint a;": ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: (Apache-2.0 OR MIT)\n// Ann": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1"],
        "The kernel that we met is licensed under the MIT License.": [],
    }
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id int, text string")).collect()
    assert [r.licences for r in sorted(got)] == list(want.values())
    own = licences.scan_licences(spark.createDataFrame([(1, "Do as you like. MIT License.")], "doc_id int, text string"),
                                 sentences={"free": "do as you like"}, rules={"Free": [["free"]]}, names={})
    assert own.first().licences == ["Free"]


PAGES = [
    ("<body class='has-sidebar'><header><h1>Site</h1></header><main><header><h1>T</h1></header><p>one<br>two<aside>no</aside></main></body>", "T\n\none two"),
    ("<article><p><b>A&amp;B<br><p>c &nbsp; d</p><ul><li>x<li>y</ul><div class='comments'><p>nice!</div></article><p>after", "A&B\n\nc d\n\nx\n\ny"),
    ("<p>a<script>var x='</p>';</script>b</p><style>p{}</style><!-- no --><form><p>mail</form>", "ab"),
    # Text beside an article in main counts, and ids such as these name no page part.
    ("<main><header><h1>T</h1></header><p>intro</p><article>teaser</article></main><div>story</div>", "T\n\nintro\n\nteaser"),
    ("<article><h2 id='market-share'>Share</h2><section id='related-work' class='ad-hoc'>x</section><p class='ad'>y</p></article>", "Share\n\nx"),
    ("plain &lt;text&gt;", "plain <text>"), ("", ""), ("<", "<"), ("<div>" * 3000 + "deep", "deep"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_page_text(html, text):
    assert main_text.main_text(markup.parse(html), set()) == text


def test_site_templates_are_cut(spark):
    """Made-up pages without an article, whose menu only repetition gives away."""
    menu = "<div><span>Home</span> <span>Shop</span></div>"
    rows = [(i, f"https://A.example/{i}", f"<body>{menu}<div>Story {i}</div></body>") for i in range(12)]
    rows += [(100 + i, f"https://b.example/{i}", f"<body>{menu}<div>Story {i}</div></body>") for i in range(3)]
    # Copies of one page do not make its text a template.
    rows += [(200 + i, f"https://c.example/{i}", "<body><div>Copied story</div></body>") for i in range(30)]
    rows += [(300, None, f"<body>{menu}</body>"), (301, "https://a.example/x", None), (302, "not a url", "<p>x")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[i] == f"Story {i}" for i in range(12))
    assert all(got[100 + i] == f"Home Shop\n\nStory {i}" for i in range(3))
    assert all(got[200 + i] == "Copied story" for i in range(30))
    assert (got[300], got[301], got[302]) == ("Home Shop", "", "x")


def test_only_template_blocks_are_cut(spark):
    """Made-up pages that share short paragraphs, a notice in their articles, or a whole article."""
    notice = "<div><p>Read our terms.</p></div>"
    copied = "<div><p>A copied story.</p><p>With more text.</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<div>Story {i}<p>Yes.</p></div><article><p>A long enough report {i}</p>{notice}</article>") for i in range(12)]
    rows += [(100 + i, f"https://b.example/{i}", f"<article><h1>{i}</h1>{copied}</article>") for i in range(12)]
    # On a host with many pages, ten of them are no template.
    rows += [(200 + i, f"https://c.example/{i}", f"<p>{i}</p>{copied if i < 10 else ''}") for i in range(120)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[i] == f"Story {i}\n\nYes.\n\nA long enough report {i}" for i in range(12))
    assert all(got[100 + i] == f"{i}\n\nA copied story.\n\nWith more text." for i in range(12))
    assert all(got[200 + i] == f"{i}\n\nA copied story.\n\nWith more text." for i in range(10))


def test_conversations_from_quotes(spark):
    """Made-up messages."""
    rows = [
        (1, "How do I sort a list?"),
        (2, "> How do I sort a list?\nUse sorted(), it is simple."),
        (3, "On Monday, Ann wrote:\n> > How do I sort a list?\n> Use sorted(), it is simple.\nThanks, that works!"),
        (4, ">how do i  SORT a list\nOr call sort() on it."),
        (5, "> Never said by anyone\nWhat?"),
        (6, None), (None, "> How do I sort a list?\nlost"), (7, "How do I sort a list?"),
        (8, "> Thanks, that works!\n>\n> Use sorted(), it is simple.\nGlad to hear."),
        (8, "> Thanks, that works!\n>\n> Use sorted(), it is simple.\nGlad to hear."),
    ]
    got = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    placed = {i: (r.conversation_id, r.parent_id, r.turn) for i, r in got.items()}
    assert placed == {1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0), 6: (6, None, 0), 7: (7, None, 0), 8: (1, 2, 2)}
    assert got[3].text == "Thanks, that works!" and (got[3].role, got[2].role, got[3].turn) == ("user", "assistant", 2)
    assert quotes.conversations(spark.createDataFrame([], "message_id long, text string")).isEmpty()


def test_every_quoted_passage_can_name_the_original(spark):
    """Made-up messages whose longest line is wrapped anew, shortened or a disclaimer that many carry."""
    notice = "This message is confidential and meant only for the people it is addressed to."
    start, end = "The meeting about the new garden fence", "moves from Monday morning to Thursday afternoon."
    long = f"{start} {end}"
    rows = [
        (1, f"Lunch at noon?\n{notice}"), (2, f"Where is the key?\n{notice}"),
        (3, f"> Where is the key?\n> {notice}\nUnder the mat.\n{notice}"),
        (4, f"{long}\nPlease tell Bob."), (5, f"> {start}\n> {end}\n> Please tell Bob.\nDone."),
        (6, f"> {start} [...]\n> Please tell Bob.\nHe knows."),
        (7, long + " Bring gloves."), (8, f"> {start}\n> {end} Bring gloves.\nI will."),
        # The same answer in two places.
        (9, "> Lunch at noon?\nYes."), (10, f"> {start}\n> Please tell Bob.\nYes."),
        (11, "> > Lunch at\n> > noon?\n> Yes.\nThanks."), (12, f"> > {start}\n> > Please tell Bob.\n> Yes.\nGood."),
    ]
    got = {r.message_id: r.parent_id for r in quotes.link_replies(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 2, 4: None, 5: 4, 6: 4, 7: None, 8: 7, 9: 1, 10: 4, 11: 9, 12: 10}


def test_only_quotes_leave_a_message(spark):
    """Made-up messages."""
    code = "if (a) {\n\n  b();\n}\n\n🙂\n---"
    rows = [(1, "What is 3 + 4?"), (2, "> What is 3 + 4?\n7"), (3, f"Ann wrote:\n> 7\n{code}"), (4, "On the wall he wrote:\nhello"),
            (5, "On Monday, Ann wrote:\n\n> hello\n!")]
    got = {r.message_id: (r.parent_id, r.text) for r in quotes.link_replies(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (None, "What is 3 + 4?"), 2: (1, "7"), 3: (2, f"Ann wrote:\n{code}"), 4: (None, "On the wall he wrote:\nhello"),
                   5: (4, "\n!")}


def test_a_long_thread(spark):
    """A made-up thread in which every message answers the one before it."""
    clash = [F.lit(1).alias(c) for c in ("hash", "first", "turn", "top", "parsed")]
    words = lambda i: F.concat(F.lit("message number "), i, F.lit(" of a long thread"))
    rows = spark.range(1, 5001).select(F.col("id").alias("message_id"), F.when(F.col("id") > 1, F.concat(
        F.lit("> "), words(F.col("id") - 1), F.lit("\n"), words(F.col("id")))).otherwise(words(F.col("id"))).alias("text"), *clash)
    got = quotes.conversations(rows)
    assert got.where("conversation_id = 1 and turn = message_id - 1").count() == 5000 == got.count()


def test_large_broken_pages_are_read_in_linear_time():
    """Made-up pages of several megabytes that once took hours."""
    pages = ["<b>" * 200_000 + "</i>" * 1_000_000 + "<p>text", "<p>text</p>" + "<!" * 2_000_000, "<p>text" + "<b>" * 100_000 + "<hr>" * 100_000,
             "<p>text</p><script>" + "</script" * 500_000]
    start = time.monotonic()
    for page in pages:
        assert main_text.main_text(markup.parse(page), set()) == "text"
    assert time.monotonic() - start < 60
