"""Recognise licences by their sentences.

A text is normalised to lower-case words and the breaks between them, and known
sentences of licences are looked for from break to break. How a notice is wrapped
or commented doesn't matter, because a known sentence may have breaks within. The
identifiers found, in their order, are then matched against ordered rules, of
which the more specific come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known sentences of licences, as lower-case words, with their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "released under the mit license": "mit_name",
    "licensed under the mit license": "mit_name",
    "this project is licensed under the mit license": "mit_name",
    "licensed under the apache license version 2 0": "apache2_name",
    "licensed under the apache license version 2 0 the license": "apache2_name",
    "you may not use this file except in compliance with the license": "apache_comply",
    "you may obtain a copy of the license at": "apache_copy",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_endorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc_grant",
    "this work is licensed under the gnu general public license version 3": "gpl3_name",
    "licensed under the gnu general public license version 3": "gpl3_name",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3_later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2_later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2_name",
    "licensed under cc by 4 0": "cc_by_name",
    "licensed under cc by sa 4 0": "cc_by_sa_name",
    "licensed under cc by nc 4 0": "cc_by_nc_name",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc_by_name",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc_by_nc_name",
    "this is free and unencumbered software released into the public domain": "unlicense_grant",
    "all rights reserved": "reserved",
}

# Licences by the sentences that they take, which must follow one another among those found.
RULES = [
    ("MIT", ["mit_grant", "mit_notice"]),
    ("MIT", ["mit_name"]),
    ("Apache-2.0", ["apache2_name", "apache_comply", "apache_copy"]),
    ("Apache-2.0", ["apache2_name"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("ISC", ["isc_grant"]),
    ("GPL-3.0-or-later", ["gpl3_later"]),
    ("GPL-3.0-only", ["gpl3_name"]),
    ("GPL-2.0-or-later", ["gpl2_later"]),
    ("MPL-2.0", ["mpl2_name"]),
    ("CC-BY-4.0", ["cc_by_name"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_name"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_name"]),
    ("Unlicense", ["unlicense_grant"]),
]

# One of these stems is in every known sentence, so texts without any need no closer look.
HINT = r"(?i)licen[sc]e|permission|redistribut|unencumbered|rights reserved"
# A sentence may begin or end at a full stop, colon or semicolon before white space, a list number,
# an empty line, a line that starts anew or with a comment mark, and the end of a comment.
BREAK = r"\n\s*(?:dnl|@?(?i:rem))\b|(?<=[.:;!?])\s+|(?<=\b\w\))\s+|\n\s*\n|\n(?=\s*[\p{Lu}*#/;%!<>-])|\*/|-->"
MARK = "\x1e"
# Longer sentences first, as some begin like others.
KNOWN = f"(?<={MARK})(?:{'|'.join(s.replace(' ', f'[ {MARK}]') for s in sorted(SENTENCES, key=len, reverse=True))})(?={MARK})"


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    marked = F.regexp_replace(F.concat(F.lit("\n"), text), BREAK, MARK)
    words = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}{MARK}]+", " ")
    flat = F.regexp_replace(F.concat(F.lit(MARK), words, F.lit(MARK)), f" ?(?:{MARK} ?)+", MARK)
    ids = F.transform(F.regexp_extract_all(flat, F.lit(KNOWN), F.lit(0)), lambda s: known[F.translate(s, MARK, " ")])
    return F.when(text.rlike(HINT), ids).otherwise(F.array().cast("array<string>"))


def recognise(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sentences``, ``licenses`` and ``unexplained``.

    Each rule takes the sentences it matches away from the later ones.
    ``licenses`` names those found, once each, in the order of the rules;
    ``unexplained`` holds known sentences that no rule took, for a person to
    look at. Null and empty texts have none of either. Columns of ``docs`` that
    are named like the new ones are replaced.
    """
    df = docs.withColumn("sentences", known_sentences(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    spelled = lambda ids: "".join(f"<{i}>" for i in ids)
    start = F.struct(F.array_join(F.transform("sentences", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"), F.array().cast("array<string>").alias("found"))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(spelled(ids)).alias("ids")) for name, ids in RULES))

    def apply(acc: Column, rule: Column) -> Column:
        fits = F.contains(acc["left"], rule["ids"])
        return F.struct(
            F.replace(acc["left"], rule["ids"], F.lit("")).alias("left"),
            F.when(fits, F.array_union(acc["found"], F.array(rule["name"]))).otherwise(acc["found"]).alias("found"),
        )

    df = df.withColumn("_match", F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply)).otherwise(start))
    rest = F.regexp_extract_all("_match.left", F.lit("<([^>]+)>"), F.lit(1))
    return df.withColumns({"licenses": F.col("_match.found"), "unexplained": rest}).drop("_match")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document states, with the sentences behind them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return recognise(docs).select("doc_id", "licenses", "sentences", "unexplained")
