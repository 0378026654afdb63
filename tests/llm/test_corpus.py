"""Toxicity scores, licence rules and the whole pipeline on small texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortlab.llm import licenses, queries, toxicity

SCHEMA = "doc_id long, text string, score string, licenses int"


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = [r for r in queries.score_toxicity(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    right = sum(r.predicted == labels[r.doc_id] for r in rows)
    toxic = [r for r in rows if labels[r.doc_id] == 1]
    assert right / len(rows) > 0.97
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.9


def test_composed_transducers_tell_kinds_of_clauses():
    kind = lambda text: toxicity.KINDS[toxicity.clause_kind(text.split())]
    assert kind("other insult") == ("insult", False, False, False)
    assert kind("target other insult") == kind("insult target") == ("aimed insult", False, False, True)
    assert kind("negation other insult") == ("insult", True, False, False)
    assert kind("negation other other other insult") == ("insult", False, False, False)
    assert kind("harm target") == ("harm", False, False, True)
    assert kind("intent harm other") == ("intended harm", False, False, False)
    assert kind("report intent other harm target") == ("threat", False, True, True)
    assert toxicity.clause_kind(["target", "intent"]) is None


def test_clauses_are_read_whole_and_once():
    """Made-up threats with a hundred words in each gap, and three in one clause, among other texts."""
    gap = " word" * 100
    texts = [f"nothing. he said{gap} kill{gap} you", None, "kill kill kill you, fine", "i will kill you. kill", ""]
    features = toxicity.Lexicon.of([]).features(pa.array(texts, pa.large_string()))
    weights = np.expm1(features[:, : len(toxicity.KINDS)]).round(6)
    found = [{toxicity.KINDS[i]: row[i] for i in np.flatnonzero(row)} for row in weights]
    assert found == [
        {("harm", False, True, True): 1},
        {},
        {("harm", False, False, True): 3},
        {("threat", False, False, True): 1, ("harm", False, False, False): 1},
        {},
    ]


def test_odd_texts_are_scored(spark):
    """Made-up labelled rows with one telling word."""
    rng = np.random.default_rng(0)
    word = lambda: " ".join(f"word{x}" for x in rng.integers(0, 500, 30))
    labelled = [(f"{word()}. you {'zorgblat' * (i % 3 == 0)} {word()}", int(i % 3 == 0)) for i in range(200)]
    docs = frame(spark, [None, "", " \n", "you zorgblat.", "ZORGBLAT", "clean words " * 20_000])
    found = {r.doc_id: r for r in toxicity.score_texts(docs, spark.createDataFrame([*labelled, ("x", None)], "text string, toxic int")).collect()}
    assert [found[i].predicted for i in range(6)] == [0, 0, 0, 1, 1, 0]
    assert found[0].score == found[1].score == found[2].score
    unlabelled = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.score_texts(docs, unlabelled).count() == 6
    assert toxicity.score_texts(docs.limit(0), unlabelled).count() == 0


def test_licence_rules(spark):
    bsd = [sentence for sentence, name in licenses.SENTENCES.items() if name.startswith("bsd-")]
    texts = [
        "Some text.\nReleased under the MIT License.",
        "some$$$ text.\nLicensed%%% under### the*** Apache License,&&& Version 2.0.\nThis work is licensed under the GNU General Public License, version 3.",
        ". ".join(bsd) + ".",
        ". ".join(reversed(bsd)) + ".",
        ".\nOther words.\n".join(bsd[:3]),
        "The license of this text is unknown.",
        None,
        "",
    ]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert [found[i] for i in range(8)] == [["MIT"], ["Apache-2.0", "GPL-3.0"], ["BSD-3-Clause"], [], ["BSD-2-Clause"], [], [], []]


MIT = """MIT License

Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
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
LIABILITY.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """This program is free software%s you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation%s either version %d of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def test_wrapped_licence_texts(spark):
    gpl2, gpl3 = GPL % (";", ";", 2), GPL % (":", ",", 3)
    comment = lambda text, sign: "".join(f"{sign} {line}\n" for line in text.splitlines())
    texts = [MIT, BSD, BSD + ENDORSEMENT, gpl2, gpl3, APACHE, comment(gpl3, "#"), comment(MIT, " *"), MIT.replace("\n", "\r\n"), "Title\nReleased under the MIT License\nmore words"]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(frame(spark, texts)).collect()}
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-or-later", "GPL-3.0-or-later", "Apache-2.0", "GPL-3.0-or-later", "MIT", "MIT", "MIT"]
    assert [found[i] for i in range(len(texts))] == [[name] for name in names]


def test_known_sentences_are_in_normal_form(spark):
    rows = spark.createDataFrame([(s,) for s in licenses.SENTENCES], "s string")
    assert rows.filter(licenses.normal_form(rows.s) != rows.s).count() == 0
    assert all(any(cue in s for cue in licenses.CUES) for s in licenses.SENTENCES)
    assert {part for _, parts in licenses.RULES for part in parts} == set(licenses.SENTENCES.values())


def test_each_stage_removes_what_it_should(spark, tmp_path):
    """Made-up documents: toxic ones share one telling word."""
    rng = np.random.default_rng(7)
    prose = lambda n: " ".join(f"word{x}" for x in rng.integers(0, 5000, n))
    passage = prose(70)
    texts = {i: f"{prose(60)}. you {'zorgblat' * (i % 3 == 0)} {prose(20)}" for i in range(150)}
    texts |= {200: "you zorgblat. " + prose(90), 201: prose(300), 203: f"{prose(40)} {passage} {prose(30)}", 204: f"{prose(50)} {passage}", 205: None, 206: ""}
    texts[202] = texts[201] + " end"
    rows = [(i, text, "en", "src", len(text or ""), i * 2) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(150)], "doc_id long, quality long, toxic long")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage(spark, left[-1], str(tmp_path)))
    ids = [{r.doc_id for r in found.select("doc_id").collect()} for found in left]
    assert ids[0] - ids[1] == {200, *range(0, 150, 3)}
    assert ids[1] - ids[2] in ({201}, {202}, {201, 205}, {202, 205}, {201, 206}, {202, 206})
    assert ids[3] == ids[2]
    cut = {r.doc_id: r for r in left[3].collect()}
    assert cut[204].text == " ".join(texts[204].split()[:50]) and cut[204].n_chars == len(cut[204].text)
    assert all(row.text == texts[i] and row.kept == 2 * i for i, row in cut.items() if i != 204)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[3]


def test_pipeline_without_documents(spark, tmp_path, small_dir):
    queries.documents(spark, small_dir).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline_keeps_clean_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = queries.documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.names == docs.schema.names
        assert left.join(docs, "doc_id", "left_anti").filter("doc_id is not null").count() == 0
        docs = left
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = {r.doc_id for r in corpus_pipeline.pack(spark, docs, folder).select("doc_id").distinct().collect()}
    assert packed == kept and len(kept) > 0.6 * queries.documents(spark, folder).select("doc_id").distinct().count()
