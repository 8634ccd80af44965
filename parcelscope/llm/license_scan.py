"""Licence scans: whole texts compared with known licences by one digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, the holder's name
and a few spellings. The canonical form drops all of these, so one hash join
finds every copy, and a text that merely resembles a licence is never reported.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short notices that stand for a licence; full texts are in the folder ``licenses``.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License").',
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."),
    "all-rights-reserved": ("All rights reserved.",),
}

# Spellings that count as equal, after lower-casing: each pattern and what stands for it.
SPELLINGS = (
    ("licence", "license"),
    ("sub[- ]license", "sublicense"),
    ("non[- ]infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("https:", "http:"),
)

# Lines that a whole text may have or lack, in canonical form.
OPTIONAL_LINES = (
    r"allrightsreserved|(the)?(mit|isc|x11|expat)(license)?(mit|isc|x11|expat)?(license)?"
    r"|(the)?(new|modified|revised|simplified|freebsd|[23]clause)?bsd([23]clause)?(new|modified|revised|simplified|freebsd|ornewbsd)*(license)?"
)

# Parts of a whole text that differ from copy to copy, in canonical form, and what stands for them.
VARIABLE_PARTS = (
    (r"[123](redistributionsofsourcecode|redistributionsinbinaryform|neitherthename)", "$1"),
    (r"neitherthenameof.{1,100}?northenamesof.{1,100}?contributorsmay", "neithernamemay"),
    (r"thissoftwareisprovidedby.{1,100}?asisandany", "thissoftwareisprovidedasisandany"),
    (r"innoeventshall.{1,100}?beliableforany", "innoeventbeliableforany"),
    (r"(59templeplace|51franklinst|675massave).{1,60}?usa", ""),
)


def canonical(line: Column) -> Column:
    """The canonical form of one line: lower-case letters and digits; a copyright line becomes empty."""
    text = F.lower(line)
    for pattern, standard in SPELLINGS:
        text = F.regexp_replace(text, pattern, standard)
    text = F.regexp_replace(text, r"^[^\p{L}\p{N}(©]*(?:copyright|\(c\)|©)\s*(?:\(c\)|©|<|\d|\[).*", "")
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def whole_form(lines: Column) -> Column:
    """The canonical form of a whole text from that of its lines; null if no more than one line counts."""
    counted = F.filter(lines, lambda x: (x != "") & ~x.rlike(f"^({OPTIONAL_LINES})$"))
    text = F.array_join(counted, "")
    for pattern, standard in VARIABLE_PARTS:
        text = F.regexp_replace(text, pattern, standard)
    return F.when(F.size(counted) > 1, text)


def _digests(docs: DataFrame, *columns: str) -> DataFrame:
    """A row per whole text (line null) and per line of it, with the digest of the canonical form."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), canonical)
    units = docs.select(*columns, lines.alias("_lines"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), whole_form(F.col("_lines")).alias("form")))
    each = F.transform("_lines", lambda x, i: F.struct(i.alias("line"), x.alias("form")))
    unit = F.explode(F.concat(whole, each))
    return units.select(*columns, unit.alias("u")).where(F.col("u.form") != "").select(
        *columns, "u.line", F.sha2("u.form", 256).alias("digest")
    )


def known_licenses(docs: DataFrame) -> DataFrame:
    """The digest of every known licence text and notice: (license, digest)."""
    texts = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    end = "END OF TERMS AND CONDITIONS"
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        # What follows the terms tells how to apply them, and is often left out.
        text = path.read_text()
        terms = text.partition(end)[0]
        texts += [(path.stem, t) for t in dict.fromkeys((text, terms, terms + end))]
    found = docs.sparkSession.createDataFrame(texts, "license string, text string")
    lines = F.transform(F.split("text", "\n"), canonical)
    # A licence without line breaks is found as a line, by its plain form.
    forms = found.select("license", F.explode(F.array(whole_form(lines), F.array_join(lines, ""))).alias("form"))
    return forms.where("form is not null").select("license", F.sha2("form", 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame) -> DataFrame:
    """Find known licences in ``docs`` (doc_id, text): doc_id, license, line.

    ``line`` counts from 0 and is null where the whole text is the licence. A text
    of one line is reported as that line. Null and empty texts, and texts without
    letters or digits, match nothing; repeated rows are reported each. An empty
    table gives no rows.
    """
    # The list of licences is part of this package, a few hundred short rows at most.
    known = F.broadcast(known_licenses(docs))
    return _digests(docs, "doc_id").join(known, "digest").select("doc_id", "license", "line")
