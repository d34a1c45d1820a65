"""License notices in texts: fixed phrases, and text blocks that contain most of a template.

The second part is an exact set-similarity join between the lines of all texts and a list of
license templates.  Tokens are ordered by how many texts hold them, rarest first.  A line that
contains the required share of a template must hold one of the template's first few tokens
(prefix filter), enough template tokens in all (length filter), and enough of them from the
first common one on (positional filter); only lines that pass are compared token by token.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and lower-case letters
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening sentences of well-known licenses and notices, with the label that they give.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced without permission"),
]


def _held(row: Column, body) -> Column:
    """``body`` over a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(row), body), 1)


def spaced(text: Column) -> Column:
    """Lower-case words, each with one space before it, and one space at the end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BETWEEN, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def _tokens(sentence: str) -> list[str]:
    kept = "".join(c if c.isalnum() else " " for c in sentence.lower())
    return sorted(set(kept.split()))


def _phrase_places(words: Column, phrase: str) -> Column:
    """Number, first and last starting word of a phrase in :func:`spaced` text; null without any."""
    parts = F.split(words, f" {phrase}(?= )")
    return F.when(F.contains(words, F.lit(f" {phrase} ")), _held(parts, lambda p: F.struct(
        (F.size(p) - 1).cast("long").alias("n"), _spaces(F.element_at(p, 1)).cast("long").alias("first"),
        (_spaces(words) - _spaces(F.element_at(p, -1)) - len(phrase.split())).cast("long").alias("last"))))


def token_order(docs: DataFrame, text_col: str, templates: list[tuple[str, str]]) -> dict[str, int]:
    """How many texts hold each template token; bounded by the templates."""
    tokens = sorted({t for _, sentence in templates for t in _tokens(sentence)})
    words = spaced(F.col(text_col))
    held = docs.select(words.alias("w")).agg(*[
        F.count_if(F.contains("w", F.lit(f" {t} "))).alias(f"t{i}") for i, t in enumerate(tokens)]).first()
    return dict(zip(tokens, held))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """License labels of every text, one row per input row.

    ``n_base``, ``first_word`` and ``last_word`` count the places of :data:`PHRASES` and give the
    smallest and largest starting word (from 0; null without a place); ``base_labels`` are their
    labels.  ``blocks`` lists the lines that hold at least ``threshold`` of the tokens of a
    template, with label and share; ``labels`` joins the labels of both.  ``score`` is the
    largest share, 1 for a phrase, 0 without a find.  Null and empty texts have no words and no
    finds; ids only carry rows through.
    """
    templates = TEMPLATES if templates is None else templates
    held = token_order(docs, text_col, templates) if templates else {}
    order = {t: i for i, t in enumerate(sorted(held, key=lambda t: (held[t], t)))}
    ordered = [(label, sorted(_tokens(sentence), key=order.get)) for label, sentence in templates]
    need = [math.ceil(threshold * len(tokens)) for _, tokens in ordered]
    rare = sorted({t for (_, tokens), n in zip(ordered, need) for t in tokens[:len(tokens) - n + 1]})

    text = F.coalesce(F.col("text"), F.lit(""))
    hints = "|".join(rare)
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(rf"(?i)(?<![a-z0-9])(?:{hints})(?![a-z0-9])")))

    def shares(line: Column) -> Column:
        """Templates that the line holds enough of; the line's tokens are rarest first."""
        out = []
        for (label, tokens), n in zip(ordered, need):
            prefix = F.array(*map(F.lit, tokens[:len(tokens) - n + 1]))
            early = F.slice(line, 1, F.greatest(F.size(line) - n + 1, F.lit(0)))
            share = F.size(F.array_intersect(line, F.array(*map(F.lit, tokens)))) / len(tokens)
            fits = (F.size(line) >= n) & F.arrays_overlap(early, prefix)
            out.append(F.when(fits, F.struct(F.lit(label).alias("label"), share.alias("share"))))
        return F.filter(F.array(*out), lambda m: m["share"] >= threshold)

    def line_tokens(line: Column) -> Column:
        return F.filter(F.array(*map(F.lit, order)), lambda t: F.contains(spaced(line), F.concat(F.lit(" "), t, F.lit(" "))))

    none = F.array().cast("array<struct<line:string,label:string,share:double>>")
    blocks = none if not templates else F.flatten(F.transform(lines, lambda x: F.transform(
        _held(line_tokens(x), shares), lambda m: F.struct(x.alias("line"), m["label"].alias("label"), m["share"].alias("share")))))
    phrases = F.filter(F.array(*[
        F.when(F.contains("words", F.lit(f" {p} ")), F.struct(F.lit(label).alias("label"), _phrase_places(F.col("words"), p).alias("at")))
        for p, label in PHRASES.items()]), lambda x: x.isNotNull())
    base = F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .select("id", F.explode(F.array(F.struct(spaced(text).alias("words"), blocks.alias("blocks")))).alias("t"))
        .select("id", "t.*")
        .select("id", "blocks", F.greatest(_spaces(F.col("words")) - 1, F.lit(0)).alias("n_spaces"),
                F.length("words").alias("n_chars"), F.explode(F.array(phrases)).alias("phrases"))
        .select(
            F.col("id").alias(id_col), F.when(F.col("n_chars") <= 2, 0).otherwise(F.col("n_spaces")).cast("long").alias("n_words"),
            F.aggregate("phrases", F.lit(0).cast("long"), lambda a, p: a + p["at"]["n"]).alias("n_base"),
            F.array_min(F.transform("phrases", lambda p: p["at"]["first"])).alias("first_word"),
            F.array_max(F.transform("phrases", lambda p: p["at"]["last"])).alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.concat(base, F.transform("blocks", lambda b: b["label"]))).alias("labels"),
            F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(
                F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0))).alias("score"),
            "blocks")
    )
