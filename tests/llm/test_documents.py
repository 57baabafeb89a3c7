"""Licences, personal data, quality and the whole pipeline on documents built here."""

from __future__ import annotations

import hashlib
import random
import re

from helpers import TEXTS, documents
from pyspark.sql import functions as F

from rxclaims.llm.license_scan import PHRASES, LicenseAutomaton, scan_licenses
from rxclaims.llm.personal_data import base_spans, find_personal_data, mask_personal_data
from rxclaims.llm.quality import Slots, score_quality, train


def test_phrases_are_found_at_every_place():
    automaton, rng = LicenseAutomaton(), random.Random(2)
    words = "under the mit license apache version 2 cc by nc licensed 0 x ÀB".split()
    for _ in range(2_000):
        text = rng.choice([" ", "-", ".\n"]).join(rng.choices(words, k=rng.randint(0, 50)))
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(p.split())] == p.split()]
        n_words, phrases, _ = automaton.scan(text)
        assert (n_words, sorted(phrases)) == (len(own), sorted(places)), text


def test_templates_survive_small_changes(spark):
    texts = [
        None, "", "Licensed under the Apache License, Version 2.0.", "The MIT way; under the MIT license",
        "Redistribution and use in source or binary forms, with or without modification, are permitted provided that the following conditions are met",
        "redistribution of forms", *TEXTS,
    ]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [rows[k].labels for k in range(6)] == ["", "", "apache-2", "mit", "bsd", ""]
    assert [rows[k].base_labels for k in range(6)] == ["", "", "apache-2", "mit", "", ""]
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word) == (1, 3, 3) and rows[0].first_word is None
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == len(texts)


NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    "boost": "Distributed under the Boost Software License, Version 1.0.",
    "gpl": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "gpl-2": "SPDX-License-Identifier: GPL-2.0-only", "gpl-3": "// SPDX-License-Identifier: GPL-3.0-or-later",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_common_notices_get_their_own_label_only(spark):
    texts = [t for notice in NOTICES.values() for t in (notice, f"Some words before. {notice} And some behind.", notice.replace(" the ", " the said ", 1))]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [rows[k].labels for k in range(len(texts))] == [label for label in NOTICES for _ in range(3)]
    both = scan_licenses(documents(spark, [NOTICES["mit"] + " or " + NOTICES["epl"]])).first()
    assert both.labels == "epl,mit" and [s.label for s in both.spans] == ["mit", "epl"]
    assert scan_licenses(documents(spark).where("false")).count() == 0


# Addresses and numbers are made up for the tests.
def test_formats_of_personal_data():
    def found(text):
        return [("email ip card phone".split()[k], text[a:b]) for k, a, b in base_spans(text)]

    assert found("é a.b+c@mail.example.com, x@y") == [("email", "a.b+c@mail.example.com")]
    assert found("a@b.cd_e@f.gh") == [("email", "a@b.cd"), ("email", "_e@f.gh")]
    assert found("1.2.3.4.5 1.2.3.256 001.0.0.255") == [("ip", "1.2.3.4"), ("ip", "001.0.0.255")]
    assert found("4111 1111-1111 1111, 4111111111111112") == [("card", "4111 1111-1111 1111")]
    assert found("+1 (555) 555-0100. +1 23") == [("phone", "+1 (555) 555-0100")]
    assert found("9" * 50_000 + "a" * 50_000) == []


def test_formats_equal_their_plain_patterns():
    def digits(text):
        return re.sub("[^0-9]", "", text)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True), (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))), (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(16)
    parts = ["@", ".", "-", " ", "+", "a", "é", "(", ")", "0", "1", "25", "256", "4111 1111 1111 1111", "4111-1111", "1.2.3.4", "a@b.c", "+1 555 010"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert sorted(base_spans(text)) == [(k, *m.span()) for k, (p, holds) in enumerate(plain) for m in re.finditer(p, text) if holds(m[0])], text


def test_words_before_seeds_reveal_other_identifiers(spark):
    seeds = [f"write to mailto: user{i}@mail.example.com today" for i in range(30)]
    texts = [*seeds, "write to mailto: someone@localhost today", "code 1234567 here", None, "", *TEXTS]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts) and rows[30].spans == "email:17:34" and rows[30].n_email == 0
    assert rows[30].base_sha256 == rows[32].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest() and rows[31].spans == ""
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[0].text == masked[30].text == "write to mailto: [email] today" and masked[0].n_chars == 30
    assert [masked[k].text for k in (31, 32, 33)] == ["code 1234567 here", None, ""]
    assert mask_personal_data(docs).columns == docs.columns
    assert find_personal_data(docs.where("false")).count() == 0


def test_many_unknown_identifiers_behind_a_telling_word(spark):
    known = [f"phone: +1 555 010 {i:04} or the +1 555 011 {i:04} now" for i in range(40)]
    unknown = [f"phone: 555-012-{i:04} or the 555-013-{i:04} now" for i in range(20)]
    plain = [f"the {a}{b} cat" for a in "abcdefghij" for b in "abcdefghij"]
    codes = [f"ref: +1 555 014 {i:04} and ref: x{i:05}" for i in range(20)]
    docs = documents(spark, [*known, *unknown, *plain, *codes, "ref: 555-015-0000"])
    masked = [r.text for r in mask_personal_data(docs).sort("doc_id").collect()]
    assert set(masked[:40]) == {"phone: [phone] or the [phone] now"}
    assert masked[40:60] == [f"phone: [phone] or the 555-013-{i:04} now" for i in range(20)]
    assert masked[60:160] == plain and masked[-1] == "ref: 555-015-0000"
    assert find_personal_data(docs).where("doc_id = 40").first().spans == "phone:7:19"


def test_numbers_written_in_groups(spark):
    known = [f"phone: +1 555 010 {i:04} now" for i in range(20)]
    grouped = ["555 123 4567", "0171 23 45 67", "(555) 123-4567", "(0 30) 12 34 56", "0171 2345678", "555.123 4567"]
    texts = [*known, *(f"phone: {n} now" for n in grouped), "phone: 5551234567 12 cats", "phone: 555 1234) 12 cats", "phone: 555 1234, 12 cats", "12 34 cats"]
    masked = [r.text for r in mask_personal_data(documents(spark, texts)).sort("doc_id").collect()]
    assert set(masked[:-4]) == {"phone: [phone] now"}
    assert masked[-4:] == ["phone: [phone] 12 cats", "phone: [phone]) 12 cats", "phone: [phone], 12 cats", "12 34 cats"]


def test_documents_without_an_id_are_masked_too(spark):
    docs = documents(spark, [*(f"mailto: user{i}@mail.example.com" for i in range(20)), "mailto: someone@localhost", "see mailto: me@localhost"])
    docs = docs.withColumn("doc_id", F.expr("if(doc_id < 20, doc_id, null)"))
    assert {r.text for r in mask_personal_data(docs).where("doc_id is null").collect()} == {"mailto: [email]", "see mailto: [email]"}
    assert {r.spans for r in find_personal_data(docs).where("doc_id is null").collect()} == {"email:8:25", "email:12:24"}


def test_long_words_and_gaps_before_identifiers(spark):
    word = "w" * 100
    texts = [*(f"{word}{' ' * 90}user{i}@mail.example.com" for i in range(20)), f"{word} someone@localhost", f"{word}{' ' * 300}me@localhost", f"x{word} you@localhost"]
    docs = documents(spark, texts).withColumn("learned_spans", F.lit("own"))
    masked = [r.text for r in mask_personal_data(docs).sort("doc_id").collect()]
    assert masked[20:] == [f"{word} [email]", f"{word}{' ' * 300}[email]", f"x{word} you@localhost"]
    twice = find_personal_data(docs.union(docs)).where("doc_id = 20").collect()
    assert [r.spans for r in twice] == ["email:101:118"] * 2


def test_patterns_that_build_on_each_other(spark):
    # Each word stands before ten numbers that the word before it revealed, and before ten new ones.
    number = lambda step, i: f"555-{step:03}-{i:04}"
    texts = [f"step0: +1 555 000 {i:04} and" for i in range(100)] + [f"step0: {number(0, i)} and" for i in range(12)]
    for step in range(1, 6):
        texts += [f"step{step}: {number(step - 1, i)} and" for i in range(12)] + [f"step{step}: {number(step, i)} and" for i in range(12)]
    masked = {r.text for r in mask_personal_data(documents(spark, texts)).collect()}
    assert masked == {f"step{k}: [phone] and" for k in range(6)}


def labelled(spark):
    """Plain documents, and others with one of two telling marks; even ids have labels."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choices(words, k=60)) + ["", " badword", " || ||"][i // 2 % 3] for i in range(600)]
    good = [not ("badword" in t or "||" in t) for t in texts]
    labels = spark.createDataFrame([(i, good[i]) for i in range(0, 600, 2)] + [(None, True), (1, None)], "doc_id long, keep boolean")
    return texts, good, labels


def test_quality_on_documents_without_labels(spark):
    texts, good, labels = labelled(spark)
    docs = documents(spark, [*texts, *TEXTS]).withColumn("quality_inputs", F.lit("own"))
    rows = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    right = [rows[i].quality_keep == good[i] for i in range(1, 600, 2)]
    assert sum(right) >= 0.97 * len(right) and len(rows) == len(texts) + len(TEXTS)
    unlabelled = score_quality(docs, labels.where("false"))
    assert unlabelled.where("not quality_keep").count() == 0 and unlabelled.columns[: len(docs.columns)] == docs.columns


def test_words_that_only_unlabelled_documents_hold(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(4_000):
        bad = i % 2 == 1
        marks = " badword" * (bad and i % 3 > 0) + " oddword" * (i > 400 and i % 40 == 1)
        rows.append((i, " ".join(rng.choices(words, k=30)) + marks, "en", "mill" if bad else "press", 100))
    same = " ".join(words[:30])
    rows += [(5_000, same, "en", None, 100), (5_001, same + " oddword", "en", None, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(400)], "doc_id long, keep boolean")
    words, _, _ = train(docs, labels, sample=400)
    assert words.margin({"oddword"}, Slots()) < words.margin(set(), Slots())
    plain, odd = (r.quality_score for r in score_quality(docs, labels, sample=400).where("doc_id >= 5000").sort("doc_id").collect())
    assert odd < plain


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    import corpus_pipeline

    texts, good, labels = labelled(spark)
    texts += [texts[good.index(True)]] * 5
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels.selectExpr("doc_id", "int(keep) as quality", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    clean = {i for i, g in enumerate(good) if g}
    assert len(kept & clean) >= 0.97 * len(clean) and len(kept - clean) <= 0.05 * len(clean)
    assert not kept & set(range(600, 605)) and min(len(r.ids) for r in packed.collect()) > 0
