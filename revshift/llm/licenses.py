"""License notices in texts, found by ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.llm.text import LOWER, parts, text_bytes, word_spans
from revshift.sources.tables import read_table

#: Bytes of words: a-z, 0-9 and all of UTF-8 beyond ASCII. Everything else parts words.
_WORD = np.zeros(256, bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True

#: Phrases that are always reported, wherever their words follow one another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License, the keyword that a text must hold for its rules to be tried, and how its name is written, as a pattern over words.
LICENSES = [
    ("apache-1.1", "apache", r"apache (?:software )?(?:license )?(?:v|version )?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:license )?(?:v|version )?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("mit", "mit", r"(?:the )?mit(?: expat)?(?! (?:press|imprint|university|media|sloan|technology))"),
    ("isc", "isc", r"isc"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("gpl-1.0", "gpl", r"gpl ?v?1(?: 0)?"),
    ("gpl-2.0", "gpl", r"gpl ?v?2(?: 0)?(?: only)?"),
    ("gpl-3.0", "gpl", r"gpl ?v?3(?: 0)?(?: only)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl-2.0", "general public", r"gnu general public license (?:v|version )?2"),
    ("gpl-3.0", "general public", r"gnu general public license (?:v|version )?3"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license (?:v|version )?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license (?:v|version )?3"),
    ("lgpl-2.1", "lgpl", r"lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl", r"lgpl ?v?3"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: (?:v|version )?3)?"),
    ("agpl-3.0", "agpl", r"agpl ?v?3"),
    ("gfdl-1.3", "free documentation", r"gnu free documentation license(?: (?:v|version )?1 3)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:v|version )?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:v|version )?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:v|version )?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:v|version )?2(?: 0)?"),
    ("cddl-1.0", "common development", r"common development and distribution license"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:v|version )?1 2)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: 2(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("boost-1.0", "boost", r"boost software license(?: (?:v|version )?1(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2.0", "python software", r"python software foundation(?: license)?"),
    ("ofl-1.1", "open font", r"sil open font license(?: (?:v|version )?1 1)?"),
    ("odbl-1.0", "open database", r"open database license"),
    ("openrail", "openrail", r"(?:creativeml )?openrail(?: m)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-4.0", "attribution", r"creative commons attribution 4 0(?: international)?"),
    ("cc-by-3.0", "attribution", r"creative commons attribution 3 0(?: unported)?"),
    ("cc-by-sa", "sharealike", r"(?:creative commons )?attribution sharealike(?: [1-4] \d)?"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "noncommercial", r"(?:creative commons )?attribution noncommercial sharealike(?: [1-4] \d)?"),
    ("cc-by-nd", "noderiv", r"(?:creative commons )?attribution noderiv(?:ative)?s(?: [1-4] \d)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] \d)?(?! (?:sa|nc|nd))"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] \d)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] \d)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] \d)?"),
]

#: How notices name a license, surest first, with how far each is to be trusted.
NOTICES = [
    (r"spdx license identifier {}", 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|published) (?:to you )?under (?:the |an? )?(?:terms of )?(?:the )?(?:gnu )?{}(?: licen[cs]e)?", 0.95),
    (r"(?:subject to|governed by|see|under) (?:the )?(?:terms of )?(?:the )?{} licen[cs]e", 0.8),
    (r"{} licen[cs]e", 0.7),
    (r"licen[cs]e {}", 0.7),
]

#: Notices with a wording of their own: keyword, label, pattern, trust. Most are the first words of a license or of the header it asks for.
OTHER = [
    ("permission is hereby", "boost-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy", 0.95),
    ("permission is hereby", "mit", r"permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("redistribution and use", "bsd", r"redistribution and use in source and binary forms", 0.9),
    ("permission to use", "isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee", 0.95),
    ("permission to use", "postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee", 0.9),
    ("apache license", "apache-2.0", r"apache license version 2 0(?: january 2004)?", 0.9),
    ("free software", "agpl-3.0", r"free software you can redistribute it and or modify it under the terms of the gnu affero general public license", 0.96),
    ("free software", "lgpl", r"free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", 0.96),
    ("free software", "gpl", r"free software you can redistribute it and or modify it under the terms of the gnu general public license", 0.96),
    ("gnu general", "gpl-3.0", r"gnu general public license version 3 29 june 2007", 0.95),
    ("gnu general", "gpl-2.0", r"gnu general public license version 2 june 1991", 0.95),
    ("mozilla", "mpl-2.0", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0", 0.96),
    ("eclipse", "epl-2.0", r"made available under the terms of the eclipse public license (?:v|v |version )?2 0", 0.96),
    ("unencumbered", "unlicense", r"this is free and unencumbered software released into the public domain", 0.95),
    ("held liable", "zlib", r"in no event will the authors be held liable for any damages arising from the use of this software", 0.9),
    ("deed has", "cc0-1.0", r"associated a work with this deed has dedicated the work to the public domain", 0.95),
    ("font software", "ofl-1.1", r"this font software is licensed under the sil open font license version 1 1", 0.96),
    ("common development", "cddl-1.0", r"subject to the terms of the common development and distribution license", 0.96),
    ("psf license", "python-2.0", r"psf license agreement", 0.9),
    ("you want to public", "wtfpl", r"do what the \S+ you want to public license", 0.95),
    ("public domain", "public-domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.9),
    ("copyright", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d", 0.6),
    ("without permission", "reserved", r"(?:no part of this|may not be (?:copied|reproduced|reprinted))(?: \S+){0,12} without permission", 0.8),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)", 0.8),
]


class Rule(NamedTuple):
    keyword: str
    label: str
    pattern: re.Pattern
    trust: float


@cache
def rules() -> list[Rule]:
    """All signature rules in order of priority: each notice form for each license, then the other notices."""
    made = [Rule(keyword, label, re.compile(f"(?<= )(?:{form.format(f'(?:{name})')})(?= )"), trust) for form, trust in NOTICES for label, keyword, name in LICENSES]
    return made + [Rule(keyword, label, re.compile(f"(?<= )(?:{pattern})(?= )"), trust) for keyword, label, pattern, trust in OTHER]


def detections(words: str) -> list[tuple[int, int, str, float]]:
    """Notices in a text given as words with one blank around each: start, end, label and trust.

    A rule is tried only if its keyword occurs. Where one notice lies within
    another, the one whose rule comes first stays, or the longer one of the same
    form.
    """
    held: dict[str, bool] = {}
    found = []
    for order, rule in enumerate(rules()):
        if rule.keyword not in held:
            held[rule.keyword] = rule.keyword in words
        if held[rule.keyword]:
            found += [(-rule.trust, m.start() - m.end(), order, m.start(), m.end(), rule.label) for m in rule.pattern.finditer(words)]
    # None of those kept lies within another, so their starts and ends have the same order: only neighbours can clash.
    kept: list[tuple[int, int, str, float]] = []
    for distrust, _, _, start, end, label in sorted(found):
        at = bisect_left(kept, (start,))
        before, after = kept[max(0, at - 1):at], kept[at:at + 1]
        if not any(e >= end for _, e, _, _ in before) and not any(e <= end or s == start for s, e, _, _ in after):
            kept.insert(at, (start, end, label, -distrust))
    return kept


def with_licenses(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the struct ``licenses`` to every row; a column of that name is replaced.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. The
    struct holds ``n_words``; ``phrases``, one (label, word) for each place of a
    phrase in ``PHRASES``, by the number of its first word from 0; and
    ``notices``, the signature rules' finds as (label, word, words, trust). Null
    and empty texts have no words and no finds.
    """
    place = "array<struct<label:string,word:bigint>>"
    notice = "array<struct<label:string,word:bigint,words:bigint,trust:double>>"

    @F.arrow_udf(f"n_words bigint, phrases {place}, notices {notice}")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [row for part in parts(pa.record_batch({"text": texts}), "text") for row in _scan(part.column("text"))]
        kinds = [("label", pa.string()), ("word", pa.int64())]
        more = [*kinds, ("words", pa.int64()), ("trust", pa.float64())]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct(kinds))), ("notices", pa.list_(pa.struct(more)))]))

    # Not deterministic only in name, so that Spark doesn't run it again for every field.
    return documents.withColumn("licenses", scan.asNondeterministic()(F.col(text_column)))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every row of ``documents``."""
    found = with_licenses(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    phrases, notices = F.col("licenses.phrases"), F.col("licenses.notices")
    trust = F.greatest(F.coalesce(F.array_max(notices.trust), F.lit(0.0)), F.when(F.size(phrases) > 0, 0.5).otherwise(0.0))
    return found.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.word).alias("first_word"), F.array_max(phrases.word).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases.label)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases.label, notices.label)), ",").alias("labels"), trust.alias("score"))


@cache
def _gate() -> list[bytes]:
    """The longest word of every phrase and keyword. Texts without any of them hold no phrase and no notice, and are only counted."""
    return sorted({max(x.split(), key=len).encode() for x in [*PHRASES, *(rule.keyword for rule in rules())]})


def _scan(texts: pa.Array) -> Iterator[tuple]:
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, bounds, _WORD)
    first = np.searchsorted(starts, bounds)
    for row, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
        text = data[bounds[row]:bounds[row + 1]].tobytes()
        if not any(word in text for word in _gate()):
            yield int(hi - lo), [], []
            continue
        base = bounds[row]
        each = [text[s:e].decode("utf-8", "replace") for s, e in zip(starts[lo:hi] - base, ends[lo:hi] - base)]
        words = f" {' '.join(each)} "
        begins = np.cumsum([1, *(len(w) + 1 for w in each)])
        phrases = [(label, m.start()) for phrase, label in PHRASES.items() for m in re.finditer(f"(?<= ){phrase}(?= )", words)]
        notices = [(label, int(np.searchsorted(begins, s)), int(np.searchsorted(begins, e)), trust) for s, e, label, trust in detections(words)]
        yield int(hi - lo), [(label, int(np.searchsorted(begins, s))) for label, s in phrases], [(label, s, e - s, trust) for label, s, e, trust in notices]
