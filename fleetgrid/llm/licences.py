"""Finding licence notices in texts and naming their licence.

Texts are read as plain words, so line breaks, indents and comment marks play no
part. A passage begins a little before each word that licences go by ("general
public license", "apache", "all rights reserved") and ends before the next such
word. A multinomial logistic regression over its words and word pairs names the
family of the licence (such as GPL or BSD) or calls it unknown. It is trained on the
notices below, whole and in part, against half of all ordinary paragraphs of the corpus,
and how sure it must be is calibrated on the other half. What it names counts only if the passage fits a template of that family, which also tells the version and
variant.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.tables import fold_case
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

UNKNOWN = "unknown"
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
             " the following conditions are met")
BSD_CONDITIONS = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
                  " disclaimer. Redistributions in binary form must reproduce the above copyright notice.")
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This software is distributed under the terms of the Apache License 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GPLv2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 2 of the License, or any later version."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPLv2.1.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation, either version 2.1 of the License, or any later version."],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": [
        "Released under the 2-Clause BSD License.",
        "This project is licensed under the BSD 2-Clause License.",
        "Released under the Simplified BSD License.",
        f"{BSD_GRANT}: {BSD_CONDITIONS} This software is provided by the copyright holders as is"],
    "BSD-3-Clause": [
        "Released under the 3-Clause BSD License.",
        "Released under the New BSD License.",
        BSD_GRANT,
        f"{BSD_GRANT}: {BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software. This software is provided by the copyright holders as is"],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0-1.0": [
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons Zero 1.0 Universal license."],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright (c) by the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission of the publisher."],
}
# The part of a licence's name before the first hyphen is its family.
FAMILIES = [UNKNOWN, *dict.fromkeys(licence.partition("-")[0] for licence in NOTICES)]


def _version(number: str) -> str:
    """``3`` fits 3, v3, version 3 and 3.0, but neither 3.1 nor 30."""
    return rf"(?:v(?:ersion)? ?)?{number.replace('.', ' ')}(?: 0)?(?![0-9]| [0-9]\b)"


def _gnu(kind: str, short: str, number: str) -> str:
    """A GNU licence by name and version. Without a version it fits no template."""
    version = _version(number)
    name = f"{kind}general public licen[cs]e"
    other_kinds = "" if kind else "(?<!lesser |library |affero )"
    return (rf"{other_kinds}{name}(?: l?a?gpl)?(?: as published by the free software foundation)?(?: either)? {version}"
            rf"|{version}(?: or(?: any)? later(?: version)?)? of the (?:gnu )?{name}|(?:gnu )?{short} ?{version}")


def _creative_commons(short: str, long: str) -> str:
    """A Creative Commons licence with exactly these conditions."""
    last = r"\b(?! (?:nc|sa|nd)\b)"
    return (rf"cc {short}{last}|creative ?commons org licenses {short}{last}"
            rf"|creative commons {long}(?! ?(?:non ?commercial|share ?alike|no ?deriv))")


# What the text of each licence or a reference to it says, as regular expressions over
# lower-case words with single spaces.
TEMPLATES = {
    "Apache-2.0": rf"apache(?: software)?(?: public)?(?: licen[cs]e)? {_version('2')}",
    "MIT": r"mit (?:x11 |expat )?licen[cs]e|licen[cs]ed? (?:under )?(?:the )?mit\b(?! licen)"
           r"|spdx license identifier (?:[a-z0-9 ]{1,40} (?:or|and) )?mit\b"
           r"|permission is hereby granted free of charge to any person obtaining a copy",
    "GPL-3.0": _gnu("", "gpl", "3"),
    "GPL-2.0": _gnu("", "gpl", "2"),
    "LGPL-2.1": _gnu("lesser ", "lgpl", "2.1"),
    "LGPL-3.0": _gnu("lesser ", "lgpl", "3"),
    "AGPL-3.0": _gnu("affero ", "agpl", "3"),
    "MPL-2.0": rf"mozilla public licen[cs]e(?: mpl)? {_version('2')}|mpl ?{_version('2')}",
    "ISC": "isc licen[cs]e|spdx license identifier isc|permission to use copy modify and(?: or)? distribute this software"
           " for any purpose with or without fee is hereby granted provided",
    "BSD-2-Clause": "2 clause bsd|bsd 2 clause|(?:simplified|freebsd) bsd licen[cs]e",
    "BSD-3-Clause": "3 clause bsd|bsd 3 clause|(?:new|revised|modified) bsd licen[cs]e",
    "CC-BY": _creative_commons("by", "attribution"),
    "CC-BY-NC": _creative_commons("by nc", "attribution non ?commercial"),
    "CC-BY-SA": _creative_commons("by sa", "attribution share ?alike"),
    "CC-BY-ND": _creative_commons("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "CC-BY-NC-SA": _creative_commons("by nc sa", "attribution non ?commercial share ?alike"),
    "CC-BY-NC-ND": _creative_commons("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    "CC0-1.0": r"cc0\b|creative commons zero|creative ?commons org publicdomain zero",
    "all-rights-reserved": "all rights reserved|no part of this (?:publication|book|work) may be reproduced",
}
# Every template holds one of these, so no passage that could fit one is missed.
# Looking back is slow, so it waits for the word itself.
LANDMARK = (r"(?:apache|isc|bsd|cc|cc0|spdx)\b|mit (?:x11 |expat )?licen"
            r"|mit\b(?<=(?:the|under|license|licence|licensed|licenced|identifier|or|and) mit)"
            r"|(?:general|mozilla) public licen|[al]?gpl|mpl|permission (?:is hereby granted|to use copy)"
            r"|redistribution and use in source|creative ?commons|all rights reserved|no part of this")
# What fits a template holds one of these, which is quicker to see than a template.
TEMPLATE_HINTS = ["apache", " mit ", "permission", "gpl", "general public", "mozilla", "mpl", " isc ", "spdx", "bsd", " cc", "creative",
                  "all rights reserved", "no part of this", "redistribution"]
# Characters before and after a landmark: about as long as short, middle and long notices.
STRETCHES = [(20, 60), (60, 140), (160, 300)]
# All ordinary paragraphs together weigh as much as this many examples of notices, however many there are.
BACKGROUND_WEIGHT = 2000
# Notices of more words are learned whole, not in part.
LONGEST_DIVIDED = 40
FALSE_ALARMS = 0.001
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass
class LicenceModel:
    weights: DataFrame          # term, one weight per family
    intercepts: list[float]
    least_probability: float


def _plain(text: Column) -> Column:
    """The words in lower case, each between two single spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(fold_case(text), NO_WORD, " ")), F.lit(" "))


def _terms(body: Column) -> Column:
    """The distinct words and word pairs of a plain text."""
    words = F.split(F.trim(body), " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.array_compact(pairs)))


def _fits(licence: str) -> Column:
    """Whether a template of the licence fits at the landmark, not only before it."""
    template = f" (?:{TEMPLATES[licence]})"
    fits = F.concat("before", F.left("after", F.lit(300))).rlike(template) & ~F.col("before").rlike(template)
    if licence.startswith("BSD"):
        return fits | F.coalesce(F.col("clauses") == int(licence[4]), F.lit(False))
    return fits


def passages(docs: DataFrame) -> DataFrame:
    """``doc_id, place, fitting, stretch, body``: stretches of text around every
    landmark, and the licences whose templates fit there."""
    # Texts are cut before landmarks, so each part but the first begins with one.
    parts = docs.select("doc_id", F.split(F.concat(F.lit(" "), _plain(F.col("text"))), f"(?= (?:{LANDMARK}))").alias("parts"))
    around = F.transform("parts", lambda part, i: F.struct(
        # Parts can be short, so what comes before is put together from several.
        F.right(F.array_join(F.slice("parts", F.greatest(i - 7, F.lit(1)), F.least(i, F.lit(8))), ""), F.lit(160)).alias("before"),
        part.alias("after")))
    places = (parts.filter(F.size("parts") > 1).select("doc_id", F.posexplode(around).alias("place", "at")).filter("place > 0")
              .select("doc_id", "place", "at.before", "at.after"))
    # The conditions between this grant and the disclaimer tell the BSD licences apart, however long they are.
    disclaimer = " this software is provided"
    conditions = F.when(F.col("after").startswith(" redistribution and use in source and binary forms"),
                        F.substring_index("after", disclaimer, 1))
    places = places.withColumn("conditions", conditions).withColumn(
        "clauses", F.when(F.col("conditions").isNull(), None)
        .when(F.col("conditions").contains(" advertising materials "), 4)
        .when(F.col("conditions").rlike(" neither the name | endorse or promote ") | ~F.col("after").contains(disclaimer), 3)
        .otherwise(2))
    stretches = [F.concat(F.right("before", F.lit(before)), F.left("after", F.lit(after))) for before, after in STRETCHES]
    stretches.append(F.concat("conditions", F.lit(disclaimer)))
    fitting = F.array_compact(F.array(*[F.when(_fits(licence), F.lit(licence)) for licence in TEMPLATES]))
    return (places.select("doc_id", "place", fitting.alias("fitting"), F.posexplode(F.array(*stretches)).alias("stretch", "body"))
            .filter("body is not null"))


def _logits(rows: DataFrame, keys: list[str], model: LicenceModel) -> DataFrame:
    """``logits`` of all families for each row that shares terms with the model. The
    others have those of the intercepts alone, which mean unknown."""
    hits = rows.select(*keys, F.explode("terms").alias("term")).join(F.broadcast(model.weights), "term")
    sums = [F.sum(F.col("weights")[k]).alias(f"w{k}") for k in range(len(FAMILIES))]
    return hits.groupBy(*keys).agg(*sums).select(
        *keys, F.array(*[F.col(f"w{k}") + F.lit(b) for k, b in enumerate(model.intercepts)]).alias("logits"))


def _notice_probability() -> Column:
    """How likely a row is a notice of any known licence."""
    top = F.array_max("logits")
    total = F.aggregate("logits", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    return 1 - F.exp(F.col("logits")[0] - top) / total


def _likeliest() -> Column:
    """The known family that the classifier prefers."""
    known = F.slice("logits", 2, len(FAMILIES))
    return F.array(*map(F.lit, FAMILIES[1:]))[(F.array_position(known, F.array_max(known)) - 1).cast("int")]


def _examples() -> list[tuple[str, str]]:
    """Every notice whole and in part, and the licence's short name as source files state it."""
    examples = []
    for licence, notices in NOTICES.items():
        for notice in [*notices, f"SPDX-License-Identifier: {licence}"]:
            split = notice.split()
            sizes = {len(split), max(3, len(split) * 3 // 4), max(3, len(split) // 2)}
            if len(split) > LONGEST_DIVIDED or len(split) < 3:
                sizes = {len(split)}
            examples += [(licence.partition("-")[0], " ".join(split[i:i + size])) for size in sizes for i in range(0, len(split) - size + 1)] * 3
    return examples


def background(docs: DataFrame) -> DataFrame:
    """``odd, terms`` of all paragraphs of at least two words that fit no template."""
    any_template = f" (?:{'|'.join(TEMPLATES.values())}|redistribution and use in source)"
    body = F.col("body")
    hint = reduce(or_, [body.contains(word) for word in TEMPLATE_HINTS])
    # The lines are made plain before they become rows, so that this happens once for each.
    return (docs.select("doc_id", F.posexplode(F.transform(F.split("text", "\n"), _plain)).alias("line", "body"))
            .filter(F.trim(body).contains(" ") & ~(hint & body.rlike(any_template)))
            .select(F.pmod(F.xxhash64("doc_id", "line"), F.lit(2)).alias("odd"), _terms(body).alias("terms")))


def train(spark: SparkSession, docs: DataFrame) -> LicenceModel:
    """Trains on the notices and half of the ordinary paragraphs of ``docs``; the other
    half sets how sure the model must be, so that at most ``FALSE_ALARMS`` of it pass."""
    notices = (spark.createDataFrame(_examples(), "family string, text string").coalesce(1)
               .select("family", _terms(_plain(F.col("text"))).alias("terms")))
    counter = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=2.0).fit(notices)
    ordinary = write_table(counter.transform(background(docs)).select("odd", "features"), new_scratch_path(spark, "ordinary-paragraphs"))
    counts = {r["odd"]: r["count"] for r in ordinary.groupBy("odd").count().collect()}
    label = (F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1).cast("double")
    weight = min(1.0, BACKGROUND_WEIGHT / max(1, counts.get(0, 0)))
    rows = (counter.transform(notices).select(label.alias("label"), F.lit(1.0).alias("weight"), "features")
            .unionByName(ordinary.filter("odd = 0").select(F.lit(0.0).alias("label"), F.lit(weight).alias("weight"), "features")))
    fitted = LogisticRegression(family="multinomial", regParam=0.0005, elasticNetParam=0.5, maxIter=60, weightCol="weight").fit(rows)
    matrix = fitted.coefficientMatrix.toArray()
    weights = {term: [float(w) for w in matrix[:, j]] for j, term in enumerate(counter.vocabulary) if matrix[:, j].any()}
    model = LicenceModel(spark.createDataFrame(list(weights.items()), "term string, weights array<double>"),
                         [float(b) for b in fitted.interceptVector], 0.5)
    alarms = (fitted.transform(ordinary.filter("odd = 1")).select((1 - vector_to_array("probability")[0]).alias("probability"))
              .filter("probability > 0.5").orderBy(F.desc("probability")))
    first_allowed = alarms.offset(int(counts.get(1, 0) * FALSE_ALARMS)).first()
    if first_allowed:
        model.least_probability = first_allowed["probability"]
    return model


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licences that each document names.

    One row per row of ``docs``: ``doc_id, licences`` (sorted, empty without any),
    ``n_notices`` (places that name one; a licence named again within 160 characters
    is the same notice) and ``probability`` of the surest, or null. Licences without a
    template here, and names that leave the version or variant open, count as unknown
    and are not listed. Null and empty texts have none. Rows that share an id are
    judged as one document and all get its result; further columns are ignored.
    """
    keys = ["doc_id", "place", "fitting", "stretch"]
    found = (_logits(passages(docs).select(*keys, _terms(F.col("body")).alias("terms")), keys, model)
             .select("doc_id", "place", F.explode("fitting").alias("licence"), _likeliest().alias("family"),
                     _notice_probability().alias("probability"))
             .filter((F.col("probability") > model.least_probability) & (F.substring_index("licence", "-", 1) == F.col("family")))
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("licences"),
                                    F.count_distinct("place").alias("n_notices"), F.max("probability").alias("probability")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "probability")
