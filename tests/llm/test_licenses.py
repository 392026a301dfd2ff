"""Phrase places against plain Python, and signature rules on notices."""

import re
import time

import pyarrow as pa
import pytest

from revshift.llm.licenses import PHRASES, _scan, detections, rules, with_licenses

TEXTS = [None, "", "!!", "All rights reserved.", "ALL RIGHTS  - reserved; all rights\nreserved all rights reservedé", "under CC-BY-SA 4.0 or cc by", "acc by", "cc bye",
         "GNU General Public License, version 3 (gpl) General  Public\tLicense", "é cc by ü " * 300, "plain text without any of it"]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_match_plain_python(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, licenses string")
    got = with_licenses(frame).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert (r.licenses.n_words, sorted(map(tuple, r.licenses.phrases))) == expected(TEXTS[r.doc_id]), r.text
    assert with_licenses(frame.limit(0)).count() == 0


def labels(text):
    return [d[2] for d in detections(f" {text} ")]


def test_rules_take_the_surest_and_longest_notice():
    assert len(rules()) > 200
    assert labels("licensed under the apache license version 2 0 the license") == ["apache-2.0"]
    assert labels("spdx license identifier mit") == ["mit"]
    assert labels("released under cc by nc sa 4 0 and copyright 2021 by us") == ["cc-by-nc-sa", "copyright"]
    assert labels("we submit the license to the committee") == []
    assert labels("this work is licensed under the mit license see the bsd 3 clause license") == ["mit", "bsd-3-clause"]


def test_notices_are_found_without_the_word_license(spark):
    texts = {"Released under the GPL v3.": "gpl-3.0", "distributed under Apache 2.0": "apache-2.0", "It is available under the MIT terms": "mit",
             "published under the zlib/libpng": "zlib", "licensed under the BSD license": "bsd", "released under the GPL": "gpl",
             "licensed under the Apache license": "apache", "Apache License Version 2.0, January 2004": "apache-2.0", "licensed under CC BY 4.0": "cc-by",
             "Published under the MIT Press imprint": None, "Released under Attribution-NoDerivs 3.0": "cc-by-nd", "We submit it to all": None}
    got = with_licenses(spark.createDataFrame(list(texts.items()), "text string, label string")).collect()
    assert len(got) == len(texts)
    assert all([n.label for n in r.licenses.notices] == [r.label] * (r.label is not None) for r in got)


@pytest.mark.parametrize("text, label", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance", "apache-2.0"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published", "gpl"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "agpl-3.0"),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "gpl-3.0"), ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "gpl-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "epl-2.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("In no event will the authors be held liable for any damages arising from the use of this software.", "zlib"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "boost-1.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("The person who associated a work with this deed has dedicated the work to the public domain", "cc0-1.0"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "ofl-1.1"),
    ("The contents of this file are subject to the terms of the Common Development and Distribution License", "cddl-1.0"),
    ("PSF LICENSE AGREEMENT FOR PYTHON 3", "python-2.0"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause")])
def test_first_lines_of_common_licenses(text, label):
    assert label in [n[0] for n in next(_scan(pa.array([text])))[2]]


@pytest.mark.parametrize("text", ["mit license x ", "cc by x ", "licensed under the gpl v3 é "])
def test_time_grows_with_the_text(text):
    begun = time.process_time()
    words, phrases, notices = next(_scan(pa.array([text * (1_000_000 // len(text))])))
    assert time.process_time() - begun < 5 and len(phrases) + len(notices) >= words // 7
