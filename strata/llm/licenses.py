"""Recognising licences by their sentences.

Known sentences are looked up in the normalised text, whatever its line breaks and
punctuation.  The sequence of their identifiers is then matched against rules, of which
the first that fits at a place decides, so longer licences come before those they contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.workspace import read_table

#: Sentences of public licences: lower case, with one space for everything that is no letter or digit.
SENTENCES = {
    "apache-2-short": "licensed under the apache license version 2 0",
    "apache-2-comply": "you may not use this file except in compliance with the license",
    "mit-short": "released under the mit license",
    "mit-short-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-3-short": "licensed under the gnu general public license version 3",
    "gpl-2-short": "licensed under the gnu general public license version 2",
    "gpl-terms": "under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-terms": "under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-terms": "under the terms of the gnu affero general public license as published by the free software foundation",
    "version-2": "either version 2 of the license",
    "version-2-1": "either version 2 1 of the license",
    "version-3": "either version 3 of the license",
    "later": "or at your option any later version",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-nc-sa-4": "licensed under cc by nc sa 4 0",
    "cc0-1": "cc0 1 0 universal",
    "reserved": "all rights reserved",
}

#: Sequences of sentences and the SPDX identifier of the licence they make, in the order in which they are tried.
RULES = [
    (("apache-2-short", "apache-2-comply"), "Apache-2.0"),
    (("apache-2-comply", "apache-2-short"), "Apache-2.0"),
    (("apache-2-short",), "Apache-2.0"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-short",), "MIT"),
    (("mit-short-2",), "MIT"),
    (("isc-grant", "as-is"), "ISC"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("gpl-terms", "version-2", "later"), "GPL-2.0-or-later"),
    (("gpl-terms", "version-3", "later"), "GPL-3.0-or-later"),
    (("lgpl-terms", "version-2-1", "later"), "LGPL-2.1-or-later"),
    (("lgpl-terms", "version-3", "later"), "LGPL-3.0-or-later"),
    (("agpl-terms", "version-3", "later"), "AGPL-3.0-or-later"),
    (("gpl-3-short",), "GPL-3.0-only"),
    (("gpl-2-short",), "GPL-2.0-only"),
    (("mpl-2",), "MPL-2.0"),
    (("cc-by-4",), "CC-BY-4.0"),
    (("cc-by-sa-4",), "CC-BY-SA-4.0"),
    (("cc-by-nc-4",), "CC-BY-NC-4.0"),
    (("cc-by-nc-sa-4",), "CC-BY-NC-SA-4.0"),
    (("cc0-1",), "CC0-1.0"),
    (("reserved",), "LicenseRef-proprietary"),
]

#: Every known sentence has one of these.
_HINT = r"(?i)licen[cs]e|copyright|permission|redistribution|warranty|cc0|reserved"


def _lookup(pairs: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in pairs.items() for x in pair))


def find_licenses(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Beside each id: ``sentences``, the known licence sentences of the whole text in order, and ``licenses``, the distinct
    licences that they make.

    Reserved rights make a text proprietary only if it names no licence, since many licensed texts reserve them too.
    Sentences that no rule takes up are reported without a licence.  Null and empty texts have neither; repeated
    rows are reported one by one.
    """
    text = F.when(F.col(text_column).rlike(_HINT), F.regexp_replace(F.lower(text_column), "[^a-z0-9]+", " "))
    known = F.regexp_extract_all(text, F.lit(rf"\b({'|'.join(SENTENCES.values())})\b"), 1)
    names = _lookup({text: name for name, text in SENTENCES.items()})
    found = docs.select(F.col(id_column), F.coalesce(F.transform(known, lambda s: names[s]), F.array().cast("array<string>")).alias("sentences"))
    joined = F.concat(F.array_join("sentences", " "), F.lit(" "))
    sequences = {"".join(f"{name} " for name in names_of): license for names_of, license in RULES}
    matched = F.regexp_extract_all(joined, F.lit(rf"(?<![^ ])({'|'.join(sequences)})"), 1)
    licenses = _lookup(sequences)
    found = found.withColumn("licenses", F.array_distinct(F.transform(matched, lambda s: licenses[s])))
    return found.withColumn("licenses", F.when(F.size("licenses") > 1, F.array_remove("licenses", "LicenseRef-proprietary")).otherwise(F.col("licenses")))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or contains."""
    return find_licenses(read_table(spark, folder, "documents"))
