"""License scan: ordered signature rules behind a keyword filter, overlaps resolved by priority."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from ridelake.llm.tables import map_texts

#: Phrases that name a license family wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences by which license texts and notices are known, as words in lower case, with their labels.
SENTENCES = [
    (r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software", "ncsa"),
    (r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    (r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    (r"redistribution and use in source and binary forms with or without modification are permitted(?: \w+){0,160} neither the names? of", "bsd-3-clause"),
    (r"redistribution and use in source and binary forms with or without modification are permitted", "bsd-2-clause"),
    (r"licensed under the apache license version 2 0", "apache-2.0"),
    (r"apache license version 2 0 january 2004", "apache-2.0"),
    (r"gnu affero general public license as published by the free software foundation(?: \w+){0,4} version 3", "agpl-3.0"),
    (r"gnu lesser general public license as published by the free software foundation(?: \w+){0,4} version 3", "lgpl-3.0"),
    (r"gnu lesser general public license as published by the free software foundation(?: \w+){0,4} version 2 1", "lgpl-2.1"),
    (r"gnu library general public license as published by the free software foundation(?: \w+){0,4} version 2", "lgpl-2.0"),
    (r"gnu general public license as published by the free software foundation(?: \w+){0,4} version 3", "gpl-3.0"),
    (r"gnu general public license as published by the free software foundation(?: \w+){0,4} version 2", "gpl-2.0"),
    (r"this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    (r"this is free and unencumbered software released into the public domain", "unlicense"),
    (r"do what the fuck you want to public license", "wtfpl"),
    (r"this software is provided as is without any express or implied warranty in no event will the authors be held liable", "zlib"),
    (r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "bsl-1.0"),
    (r"to the extent possible under law(?: \w+){1,12} has waived all copyright and related", "cc0-1.0"),
    (r"all rights reserved(?: \w+){0,12} proprietary and confidential", "proprietary"),
    (r"unauthorized copying of this file via any medium is strictly prohibited", "proprietary"),
    (r"this program and the accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?1 0", "epl-1.0"),
    (r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v| version)? ?2 0", "epl-2.0"),
    (r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", "postgresql"),
    (r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", "isc"),
    (r"permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee", "hpnd"),
    (r"this font software is licensed under the sil open font license version 1 1", "ofl-1.1"),
    (r"the contents of this file are subject to the mozilla public license version 1 1", "mpl-1.1"),
    (r"the contents of this file are subject to the terms of the common development and distribution license", "cddl-1.0"),
    (r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", "bsd-4-clause"),
    (r"as long as you retain this notice you can do whatever you want with this stuff", "beerware"),
    (r"this (?:file|code|software|work) is in the public domain", "public-domain"),
]

#: Licenses by label, with the names they are called by, as patterns over words in lower case.
NAMES = {
    "agpl-1.0": r"affero general public license(?: v| version)? ?1",
    "apache-1.0": r"apache (?:software )?license(?: v| version)? 1 0",
    "artistic-1.0": r"artistic license(?: v| version)? 1 0",
    "cc-by-1.0": r"cc by 1 0|creative commons attribution 1 0",
    "cc-by-2.0": r"cc by 2 0|creative commons attribution 2 0",
    "cc-by-2.5": r"cc by 2 5|creative commons attribution 2 5",
    "cc-by-3.0": r"cc by 3 0|creative commons attribution 3 0",
    "cc-by-sa-1.0": r"cc by sa 1 0|creative commons attribution share ?alike 1 0",
    "cc-by-sa-2.0": r"cc by sa 2 0|creative commons attribution share ?alike 2 0",
    "cc-by-sa-2.5": r"cc by sa 2 5|creative commons attribution share ?alike 2 5",
    "cc-by-nc-2.0": r"cc by nc 2 0|creative commons attribution non ?commercial 2 0",
    "cc-by-nc-2.5": r"cc by nc 2 5|creative commons attribution non ?commercial 2 5",
    "cc-by-nc-3.0": r"cc by nc 3 0|creative commons attribution non ?commercial 3 0",
    "cc-by-nd-2.0": r"cc by nd 2 0|creative commons attribution no ?deriv\w+ 2 0",
    "cc-by-nd-3.0": r"cc by nd 3 0|creative commons attribution no ?deriv\w+ 3 0",
    "cc-by-nc-sa-2.0": r"cc by nc sa 2 0|creative commons attribution non ?commercial share ?alike 2 0",
    "cc-by-nc-sa-3.0": r"cc by nc sa 3 0|creative commons attribution non ?commercial share ?alike 3 0",
    "cc-by-nc-nd-3.0": r"cc by nc nd 3 0|creative commons attribution non ?commercial no ?deriv\w+ 3 0",
    "cddl-1.1": r"common development and distribution license(?: v| version)? 1 1",
    "eupl-1.1": r"european union public licen[cs]e(?: v| version)? 1 1",
    "gfdl-1.1": r"gnu free documentation license(?: v| version)? 1 1",
    "gfdl-1.2": r"gnu free documentation license(?: v| version)? 1 2",
    "lgpl-2.0": r"(?:library|lesser) general public license(?: v| version)? ?2(?! 1)(?: 0)?|lgpl ?v?2(?! 1)(?: 0)?",
    "mpl-1.0": r"mozilla public license(?: v| version)? 1 0",
    "osl-2.1": r"open software license(?: v| version)? 2 1",
    "zpl-2.0": r"zope public license(?: v| version)? 2 0",
    "0bsd": r"zero clause bsd|bsd zero clause",
    "afl-3.0": r"academic free license(?: v| version)? 3 0",
    "agpl-3.0": r"(?:gnu )?affero general public license(?: v| version)? ?3|gnu agpl ?v?3",
    "apache-1.1": r"apache (?:software )?license(?: v| version)? 1 1",
    "apache-2.0": r"apache (?:software )?license(?: v| version)? ?2(?: 0)?|apache 2 0",
    "apsl-2.0": r"apple public source license(?: v| version)? 2 0",
    "artistic-2.0": r"artistic license(?: v| version)? 2 0",
    "bsd-2-clause": r"(?:simplified|freebsd) bsd|bsd 2 clause|2 clause bsd",
    "bsd-3-clause": r"(?:new|revised|modified) bsd|bsd 3 clause|3 clause bsd",
    "bsd-4-clause": r"original bsd|bsd 4 clause|4 clause bsd",
    "bsl-1.0": r"boost software license(?: v| version)? 1 0",
    "busl-1.1": r"business source license(?: v| version)? 1 1",
    "cc-by-4.0": r"cc by 4 0|creative commons attribution 4 0",
    "cc-by-nc-4.0": r"cc by nc 4 0|creative commons attribution non ?commercial 4 0",
    "cc-by-nc-nd-4.0": r"cc by nc nd 4 0|creative commons attribution non ?commercial no ?deriv\w+ 4 0",
    "cc-by-nc-sa-4.0": r"cc by nc sa 4 0|creative commons attribution non ?commercial share ?alike 4 0",
    "cc-by-nd-4.0": r"cc by nd 4 0|creative commons attribution no ?deriv\w+ 4 0",
    "cc-by-sa-3.0": r"cc by sa 3 0|creative commons attribution share ?alike 3 0",
    "cc-by-sa-4.0": r"cc by sa 4 0|creative commons attribution share ?alike 4 0",
    "cc0-1.0": r"cc0(?: 1 0)?|creative commons zero",
    "cddl-1.0": r"common development and distribution license",
    "cecill-2.1": r"cecill(?: v| version)?(?: 2 1)?",
    "cpl-1.0": r"common public license(?: v| version)? 1 0",
    "ecl-2.0": r"educational community license(?: v| version)? 2 0",
    "epl-1.0": r"eclipse public license(?: v| version)? 1 0",
    "epl-2.0": r"eclipse public license(?: v| version)? 2 0",
    "elastic-2.0": r"elastic license(?: v| version)? ?2(?: 0)?",
    "eupl-1.2": r"european union public licen[cs]e(?: v| version)? 1 2",
    "gfdl-1.3": r"gnu free documentation license",
    "gpl-1.0": r"gnu general public license(?: v| version)? ?1",
    "gpl-2.0": r"(?:gnu )?(?<!lesser )(?<!library )(?<!affero )general public license(?: v| version)? ?2|gnu gpl ?v?2|gpl ?v2",
    "gpl-3.0": r"(?:gnu )?(?<!lesser )(?<!library )(?<!affero )general public license(?: v| version)? ?3|gnu gpl ?v?3|gpl ?v3",
    "isc": r"isc license",
    "lgpl-2.1": r"(?:gnu )?lesser general public license(?: v| version)? ?2 1|lgpl ?v?2 1",
    "lgpl-3.0": r"(?:gnu )?lesser general public license(?: v| version)? ?3|lgpl ?v?3",
    "lppl-1.3c": r"latex project public license",
    "mit": r"mit license|expat license|x11 license",
    "mpl-1.1": r"mozilla public license(?: v| version)? 1 1",
    "mpl-2.0": r"mozilla public license(?: v| version)? 2 0",
    "ms-pl": r"microsoft public license",
    "ms-rl": r"microsoft reciprocal license",
    "mulanpsl-2.0": r"mulan permissive software license",
    "ncsa": r"university of illinois ncsa open source license",
    "odbl-1.0": r"open database license",
    "ofl-1.1": r"(?:sil )?open font license",
    "openssl": r"openssl license",
    "osl-3.0": r"open software license(?: v| version)? 3 0",
    "php-3.01": r"php license",
    "postgresql": r"postgresql license",
    "psf-2.0": r"python software foundation license",
    "python-2.0": r"python license",
    "ruby": r"ruby license",
    "sleepycat": r"sleepycat license",
    "sspl-1.0": r"server side public license",
    "unlicense": r"the unlicense",
    "upl-1.0": r"universal permissive license",
    "vim": r"vim license",
    "w3c": r"w3c software (?:notice and )?license",
    "wtfpl": r"wtfpl",
    "zlib": r"zlib(?: libpng)? license",
    "zpl-2.1": r"zope public license",
}
#: How a name or label is used in a notice, with the weight of such a notice.
FORMS = [(r"spdx license identifier {label}", 0.95), (r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:{name})", 0.9), (r"(?:{name})", 0.6)]
#: Short names, with their labels. They count only where a license is declared: in a manifest field or a notice.
SHORT = [
    (r"mit 0", "mit-0"),
    (r"mit", "mit"),
    (r"expat", "mit"),
    (r"x11", "mit"),
    (r"isc", "isc"),
    (r"0bsd", "0bsd"),
    (r"bsd 2", "bsd-2-clause"),
    (r"bsd 3", "bsd-3-clause"),
    (r"bsd 4", "bsd-4-clause"),
    (r"apache ?v?2(?: 0)?", "apache-2.0"),
    (r"apache 1 1", "apache-1.1"),
    (r"asl 2 0", "apache-2.0"),
    (r"al2", "apache-2.0"),
    (r"agpl ?v?3(?: 0)?", "agpl-3.0"),
    (r"lgpl ?v?3(?: 0)?", "lgpl-3.0"),
    (r"lgpl ?v?2 1", "lgpl-2.1"),
    (r"lgpl ?v?2(?: 0)?", "lgpl-2.0"),
    (r"gpl ?v?3(?: 0)?", "gpl-3.0"),
    (r"gpl ?v?2(?: 0)?", "gpl-2.0"),
    (r"gpl ?v?1(?: 0)?", "gpl-1.0"),
    (r"mpl ?v?2(?: 0)?", "mpl-2.0"),
    (r"mpl ?v?1 1", "mpl-1.1"),
    (r"epl ?v?2(?: 0)?", "epl-2.0"),
    (r"epl ?v?1(?: 0)?", "epl-1.0"),
    (r"eupl ?v?1 2", "eupl-1.2"),
    (r"eupl ?v?1 1", "eupl-1.1"),
    (r"cddl ?v?1 1", "cddl-1.1"),
    (r"cddl(?: ?v?1 0)?", "cddl-1.0"),
    (r"bsl ?1 0", "bsl-1.0"),
    (r"boost", "bsl-1.0"),
    (r"busl ?1 1", "busl-1.1"),
    (r"sspl(?: ?v?1(?: 0)?)?", "sspl-1.0"),
    (r"ofl(?: 1 1)?", "ofl-1.1"),
    (r"odbl(?: ?v?1 0)?", "odbl-1.0"),
    (r"psf(?: 2 0)?", "psf-2.0"),
    (r"artistic 2 0", "artistic-2.0"),
    (r"artistic 1 0", "artistic-1.0"),
    (r"afl 3 0", "afl-3.0"),
    (r"osl 3 0", "osl-3.0"),
    (r"ms pl", "ms-pl"),
    (r"ms rl", "ms-rl"),
    (r"upl(?: 1 0)?", "upl-1.0"),
    (r"ncsa", "ncsa"),
    (r"zlib", "zlib"),
    (r"postgresql", "postgresql"),
    (r"unlicense", "unlicense"),
    (r"wtfpl", "wtfpl"),
    (r"hpnd", "hpnd"),
    (r"beerware", "beerware"),
    (r"public domain", "public-domain"),
    (r"proprietary", "proprietary"),
    (r"unlicensed", "proprietary"),
    (r"bsd", "bsd"),
    (r"apache", "apache"),
    (r"mpl", "mpl"),
    (r"epl", "epl"),
    (r"eupl", "eupl"),
    (r"artistic", "artistic"),
]
#: Where a short name counts as a declaration.
DECLARATIONS = [
    r"(?:licen[cs]es?|(?:licen[cs]ed|released|distributed|available|published) under)(?: the)?(?: is| type| name| text| id| expression)? (?:{name})(?: only| or later)?",
    r"(?:{name}) licen[cs]ed?",
]
#: Families named without a version. They count where no rule before them found the version.
FAMILIES = [
    (r"affero general public license", "agpl"),
    (r"agpl", "agpl"),
    (r"lesser general public license", "lgpl"),
    (r"library general public license", "lgpl"),
    (r"lgpl", "lgpl"),
    (r"general public license", "gpl"),
    (r"gpl", "gpl"),
    (r"apache (?:software )?license", "apache"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"european union public licen[cs]e", "eupl"),
    (r"artistic license", "artistic"),
    (r"academic free license", "afl"),
    (r"open software license", "osl"),
    (r"boost software license", "bsl-1.0"),
    (r"cc by nc sa", "cc-by-nc-sa"),
    (r"cc by nc nd", "cc-by-nc-nd"),
    (r"cc by nc", "cc-by-nc"),
    (r"cc by nd", "cc-by-nd"),
    (r"cc by sa", "cc-by-sa"),
    (r"cc by", "cc-by"),
    (r"creative commons attribution", "cc-by"),
]
#: A text without any of these words has no detection and is not searched.
KEYWORDS = re.compile(rb"licen[cs]e|spdx|permission|redistribution|unencumbered|copyright|proprietary|unauthorized|cc0|cc[^a-z0-9]+by|wtfpl|creative|gpl|bsd|apache|cecill|implied|advertising|retain|public[^a-z0-9]+domain|(?:released|distributed|available|published)[^a-z0-9]+under")

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Rule(NamedTuple):
    """A signature: its label, pattern, a word that must be in the text, and how sure a match is."""

    label: str
    pattern: re.Pattern
    keyword: str
    weight: float


@cache
def rules() -> list[Rule]:
    """All rules by priority: sentences of license texts, then tags, then notices, then bare names,
    then declared short names, then families without a version.
    """
    made = [(label, pattern, _keyword(pattern), 1.0) for pattern, label in SENTENCES]
    for form, weight in FORMS:
        for label, name in NAMES.items():
            tag = re.escape(re.sub(r"[^a-z0-9]+", " ", label)) + r"(?: only| or later)?"
            pattern = form.format(label=tag, name=name)
            made.append((label, pattern, _keyword(pattern), weight))
    for short, label in SHORT:
        made += [(label, form.format(name=short), _keyword(short), 0.8) for form in DECLARATIONS]
    made += [(label, pattern, _keyword(pattern), 0.5) for pattern, label in FAMILIES]
    return [Rule(label, re.compile(rf"(?<![^ ])(?:{p})(?![^ ])"), keyword, weight) for label, p, keyword, weight in made]


def _keyword(pattern: str) -> str:
    """The longest run of plain letters that every match has; '' if alternatives leave none."""
    plain = pattern
    while (inner := re.sub(r"\((?:\?:)?[^()]*\)(?:[?*+]|\{[^}]*\})?", "|", plain)) != plain:
        plain = inner
    if "|" in re.sub(r"\([^()]*\)", "", re.sub(r"\((?:\?:)?[^()]*\)(?:[?*+]|\{[^}]*\})?", "", pattern)):
        return ""
    return max(re.findall(r"[a-z ]{3,}(?![?*{])", re.sub(r"\[[^]]*\]|\\.|.\?", "|", plain)), key=len, default="").strip()


def detections(words: str) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the licenses in a text given as words with single spaces.

    A match that lies within one of a rule before it, or covers one, is dropped.
    """
    kept: list[tuple[int, int, Rule]] = []
    # No kept span lies within another, so their starts and ends have the same order.
    starts: list[int] = []
    for rule in rules():
        if rule.keyword in words:
            for match in rule.pattern.finditer(words):
                a, b = match.span()
                before, after = bisect_right(starts, a) - 1, bisect_left(starts, a)
                within = before >= 0 and b <= kept[before][1]
                covers = after < len(kept) and kept[after][1] <= b
                if not within and not covers:
                    starts.insert(before + 1, a)
                    kept.insert(before + 1, (a, b, rule))
    return kept


def scan_text(text: str | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, str, float]]]:
    """The number of words, the places (word, label) of PHRASES, and the detections (word, label, weight)."""
    data = (text or "").encode().lower()
    found = _WORD.findall(data)
    if not KEYWORDS.search(data):
        return len(found), [], []
    words = b" ".join(found).decode()
    named = [(m.start(), label) for p, label in PHRASES.items() for m in re.finditer(rf"(?<![^ ]){p}(?![^ ])", words)]
    licenses = detections(words)
    places, count, before = {}, 0, 0
    for at in sorted({at for at, _ in named} | {at for at, _, _ in licenses}):
        count, before = count + words.count(" ", before, at), at
        places[at] = count
    return (
        len(found),
        sorted((places[at], label) for at, label in named),
        [(places[at], rule.label, rule.weight) for at, _, rule in licenses],
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named or quoted in whole texts, one row per document.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_words, phrases (word and label of every place of PHRASES) and licenses
    (word, label and weight of every detection). Null, empty and wordless texts
    have neither.
    """

    def work(texts: pd.Series) -> pd.DataFrame:
        rows = [scan_text(text) for text in texts]
        return pd.DataFrame(
            {
                "n_words": [n for n, _, _ in rows],
                "phrases": [[{"word": w, "label": x} for w, x in found] for _, found, _ in rows],
                "licenses": [[{"word": w, "label": x, "weight": y} for w, x, y in found] for _, _, found in rows],
            }
        )

    place = "word: long, label: string"
    schema = f"n_words long, phrases array<struct<{place}>>, licenses array<struct<{place}, weight: double>>"
    return map_texts(docs, work, schema)
