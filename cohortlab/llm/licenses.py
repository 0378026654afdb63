"""Licence detection by known sentences and ordered rules, in built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences in normal form (lower-case letters and digits, single spaces) and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "licensed under the apache license version 2 0": "apache-2.0-notice",
    "licensed under the apache license version 2 0 the license": "apache-2.0-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0-notice",
    "licensed under the gnu general public license version 3": "gpl-3.0-notice",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3.0-or-later-grant",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2.0-or-later-grant",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0-notice",
    "licensed under cc by 4 0": "cc-by-4.0-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0-notice",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0-notice",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0-notice",
}
#: Licences by the sentences that must follow each other; unknown sentences may lie between them.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("Apache-2.0", ["apache-2.0-notice"]),
    ("Apache-2.0", ["apache-compliance", "apache-copy"]),
    ("GPL-3.0", ["gpl-3.0-notice"]),
    ("GPL-2.0", ["gpl-2.0-notice"]),
    ("GPL-3.0-or-later", ["gpl-3.0-or-later-grant", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2.0-or-later-grant", "gpl-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("CC-BY-4.0", ["cc-by-4.0-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-notice"]),
]
#: Rules that a longer one contains, by licence: the longer one's licence alone is reported.
REPLACED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
#: Every known sentence has one of these parts; texts without any are not brought into normal form.
CUES = ("licens", "permission", "copyright", "redistribut", "warrant")


def normal_form(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def marked_form(text: Column) -> Column:
    """Normal form of a text with marks in capitals: S where a sentence ends, L at line breaks, semicolons and colons."""
    text = F.regexp_replace(F.concat(F.lit("\n\n"), F.lower(text), F.lit("\n\n")), r"[.!?](?=\s)|\n[^a-z0-9\n]*(?=\n)", " S ")
    return F.regexp_replace(F.regexp_replace(text, r"[;:](?=\s)|\n", " L "), "[^a-z0-9SL]+", " ")


#: Known sentences in marked form: between two marks, with any number of L between their words.
KNOWN = "(?<=[SL] )(" + "|".join(s.replace(" ", "(?: L)* ") for s in sorted(SENTENCES, key=len, reverse=True)) + ")(?= [SL])"


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Name the licences of every text: doc_id, sentence_ids (known sentences in order), licenses (sorted names).

    Sentences end at blank lines and at full stops, exclamation and question marks before white space. They may be wrapped
    over lines, with or without comment signs, and may also start or end at a line break, semicolon or colon; other marks
    don't count. Texts without known sentences, null ones included, get empty arrays. Each row stands for itself, whatever
    others have its id. An empty table gives an empty result. Other columns are not read.
    """
    ids = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    some_cue = F.lit(False)
    for cue in CUES:
        some_cue |= F.contains(F.lower(F.col("text")), F.lit(cue))
    matches = F.regexp_extract_all(marked_form(F.col("text")), F.lit(KNOWN), F.lit(1))
    known = F.transform(matches, lambda s: F.try_element_at(ids, F.regexp_replace(s, " L", "")))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matched = [F.when(F.contains(sequence, F.lit(f" {' '.join(parts)} ")), F.lit(name)) for name, parts in RULES]
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*matched))))
    for shorter, longer in REPLACED_BY.items():
        found = F.when(F.array_contains(found, longer), F.array_remove(found, shorter)).otherwise(found)
    return (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
        .select("doc_id", F.when(some_cue, known).otherwise(F.array().cast("array<string>")).alias("sentence_ids"))
        .select("doc_id", "sentence_ids", found.alias("licenses"))
    )
