"""Licence scans by sentence rules.

Each sentence of a text is normalised and looked up in a catalogue of known licence
sentences, which gives the text's sequence of sentence identifiers.  A licence is found where
its rule, an ordered list of identifiers, occurs in that sequence without another identifier
between.  Everything happens within a row, so a scan never shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text
from adsift.sources.tables import read_table

# Sentences of licence texts, normalised: lower case, "licence" as "license", words only.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "mit-liability": "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-warranty": "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl2-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "lgpl2.1-later": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl3-library": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "apache-terms": "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document",
    "gpl2-preamble": "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software to make sure the software is free for all its users",
    "gpl3-preamble": "the gnu general public license is a free copyleft license for software and other kinds of works",
    "agpl3-preamble": "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community in the case of network server software",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Which sentences, in this order, make which licence.
RULES = {
    "MIT": [["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]],
    "ISC": [["isc-grant", "isc-warranty"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-warranty"]],
    "Apache-2.0": [["apache-notice"], ["apache-terms"]],
    "GPL-2.0-or-later": [["gpl2-later"]],
    "GPL-3.0-or-later": [["gpl3-later"]],
    "GPL-2.0": [["gpl2-only"], ["gpl2-preamble"]],
    "GPL-3.0": [["gpl3-preamble"]],
    "AGPL-3.0": [["agpl3-preamble"]],
    "LGPL-2.1-or-later": [["lgpl2.1-later"]],
    "LGPL-3.0-or-later": [["lgpl3-later"], ["lgpl3-library"]],
    "AGPL-3.0-or-later": [["agpl3-later"]],
    "MPL-2.0": [["mpl-notice"]],
    "Unlicense": [["unlicense"]],
}

# Names by which one sentence grants a whole licence, without their article.
NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0", "apache 2 0 license"],
    "MIT": ["mit license", "mit"],
    "ISC": ["isc license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0", "gpl version 2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0", "gpl version 3", "gplv3"],
    "GPL-2.0-or-later": ["gnu general public license version 2 or later"],
    "GPL-3.0-or-later": ["gnu general public license version 3 or later"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3"],
    "LGPL-2.1-or-later": ["gnu lesser general public license version 2 1 or later"],
    "LGPL-3.0-or-later": ["gnu lesser general public license version 3 or later"],
    "AGPL-3.0": ["gnu affero general public license version 3"],
    "AGPL-3.0-or-later": ["gnu affero general public license version 3 or later"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0"],
    "Unlicense": ["unlicense"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}

# How a sentence that grants a named licence begins and ends, normalised.
GRANT = (r"^(?:(?:this|the|our|all) (?:source )?(?:article|book|code|content|data|dataset|document|documentation|file|image|library|"
         r"material|module|package|page|program|project|repository|site|software|text|tool|website|work) is )?"
         r"(?:licensed|released|distributed|(?:made )?available|published) under (?:the terms of )?(?:the |an? )?")
GRANT_END = r" (?:please )?see (?:the )?(?:file )?(?:license|copying)\b.*$"
SPDX = "SPDX-License-Identifier:"
# A sentence that protects names, whosever they are.
ENDORSE = r"^.*\bmay (?:not )?be used to endorse or promote products derived from this software without specific prior written permission$"
UNKNOWN = "?"  # stands for a sentence with a cue that the catalogue doesn't hold

# Every known sentence holds one of these, so texts without any need no reading.
CUES = (r"(?i)licen[sc]e|permission|redistribut|warrant|liable|public[\W_]+domain|"
        r"(?:released|distributed|available|published)[\W_]+under")

# Where sentences end.  A line without words is empty, whatever comment marks it holds.
_MARKS = r"[^\p{L}\p{N}\n]*"
_STOPS = (r"(?<=[.!?])(?<!\b[vV]\.)\s+(?:[ \t*#/;]*\(?(?:[0-9]{1,2}|[a-z])[.)][ \t]+)?"
          rf"|\n{_MARKS}(?=\n)|(?<=:)[ \t\r]*\n(?={_MARKS}[\p{{Lu}}\p{{N}}])"
          r"|\n[ \t*#/;]*(?:[-•+]|\(?(?:[0-9]{1,2}|[a-z])[.)])[ \t]+")
# A sentence may fill a line, or be wrapped over several, in which stars are comment marks or bullets.
READINGS = (r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n", _STOPS, _STOPS + r"|\n[ \t]*\*[ \t]+")


def _catalogue(sentences: Mapping[str, str] = SENTENCES, names: Mapping[str, list[str]] = NAMES) -> dict[str, str]:
    """Identifier of each known sentence, by its normalised text."""
    short = {f"licensed under {name}": f"grant-{licence}" for licence, own in names.items() for name in own}
    for licence in names:
        name = re.sub("[^a-z0-9]+", " ", licence.lower())
        short |= {f"spdx license identifier {name}{end}": f"grant-{licence}" for end in ("", " only")}
    return short | {text: identifier for identifier, text in sentences.items()}


def _rules(rules: Mapping[str, list[list[str]]], names: Mapping[str, list[str]]) -> list[tuple[str, list[str]]]:
    return [(licence, rule) for licence, own in rules.items() for rule in own] + [(licence, [f"grant-{licence}"]) for licence in names]


def normalised(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")
    return F.trim(F.regexp_replace(words, "licence", "license"))


def _grant(words: Column) -> Column:
    """A normalised sentence that grants a licence, with its usual beginning."""
    return F.regexp_replace(F.regexp_replace(words, GRANT, "licensed under "), GRANT_END, "")


def _endorse(words: Column) -> Column:
    return F.regexp_replace(words, ENDORSE, SENTENCES["bsd-endorse"])


def _spdx(line: Column) -> Column:
    """One sentence for each licence of an SPDX expression."""
    terms = F.split(F.regexp_replace(F.substring_index(line, SPDX, -1), r"\s+WITH\s+[\w.-]+", ""), r"\s+(?:OR|AND)\s+")
    return F.transform(terms, lambda t: F.concat(F.lit(f"{SPDX} "), F.regexp_replace(t, r"\+", "-or-later")))


def sentence_ids(text: Column, stops: str = READINGS[0], catalogue: Mapping[str, str] | None = None, cues: str = CUES) -> Column:
    """Identifiers of the sentences of a text that hold a cue, in order, with a mark for each unknown one."""
    known = F.create_map(*(F.lit(x) for pair in (catalogue or _catalogue()).items() for x in pair))
    pieces = F.filter(F.split(text, stops), lambda s: s.rlike(cues))
    pieces = F.flatten(F.transform(pieces, lambda s: F.when(s.contains(SPDX), _spdx(s)).otherwise(F.array(s))))
    words = F.transform(pieces, normalised)
    return F.transform(words, lambda w: F.coalesce(*(F.try_element_at(known, form) for form in (w, _grant(w), _endorse(w))), F.lit(UNKNOWN)))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: Mapping[str, str] = SENTENCES,
                  rules: Mapping[str, list[list[str]]] = RULES, names: Mapping[str, list[str]] = NAMES) -> DataFrame:
    """Licences that each text grants or contains.

    Returns one row per input row: ``doc_id``, ``licences`` (SPDX names, sorted) and ``sentences``
    (identifiers of all known sentences in order, those that complete no rule too).  A
    sentence may stand on a line of its own or be wrapped over several, so a text is read in
    each way.  An unknown sentence about permissions or warranties within a licence makes it another
    one.  Null and empty texts have no licences, and every row is scanned, repeated ones too.  ``sentences``, ``rules`` and ``names`` replace
    the built-in catalogue and have its form.
    """
    docs = id_and_text(docs, id_col, text_col)
    catalogue = _catalogue(sentences, names)
    cues = CUES if all(re.search(CUES, text) for text in catalogue) else ""
    none = F.array().cast("array<string>")
    ways = F.array(*(sentence_ids(F.col("text"), stops, catalogue, cues) for stops in READINGS))
    read = docs.select("doc_id", F.when(F.col("text").rlike(cues), ways).otherwise(F.array(none)).alias("ways"))

    def licences(ids: Column) -> Column:
        sequence = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
        return F.array(*(F.when(sequence.contains(f" {' '.join(rule)} "), F.lit(licence)) for licence, rule in _rules(rules, names)))

    found = F.array_compact(F.flatten(F.transform("ways", licences)))
    known = F.transform("ways", lambda ids: F.array_remove(ids, UNKNOWN))
    longest = F.reduce(known, none, lambda most, ids: F.when(F.size(ids) > F.size(most), ids).otherwise(most))
    return read.select("doc_id", F.sort_array(F.array_distinct(found)).alias("licences"), longest.alias("sentences"))


def scan_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
