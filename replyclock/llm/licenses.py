"""Licence scan with a positional index of licence words.

Every template and phrase is indexed by its words' positions. In a file, the
licence words that are rarest in the whole corpus are looked up first; their
postings, moved by the word's place in the template, agree on where a template
would start. A phrase or name must stand there word by word. A notice may differ
in places, but its key phrases must be there. Lines with an SPDX identifier are
read on their own, since they can join several licences.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import read_table, split_words, utf8

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names that tell a licence's version, as its own text and references to it write them.
NAMES = [
    ("agpl-3.0", "gnu affero general public license version 3"),
    ("apache-2.0", "apache license version 2 0"),
    ("artistic-2.0", "the artistic license 2 0"),
    ("bsl-1.0", "boost software license version 1 0"),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-4.0", "creative commons attribution 4 0 international"),
    ("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international"),
    ("cc-by-nc-nd-4.0", "cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc by nd 4 0"),
    ("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international"),
    ("cc0-1.0", "cc0 1 0 universal"),
    ("epl-2.0", "eclipse public license 2 0"),
    ("epl-2.0", "eclipse public license v 2 0"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1"),
    ("lgpl-3.0", "gnu lesser general public license version 3"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: How the GNU licences ask to be announced in a source file.
GNU_NOTICE = ("this {work} is free software you can redistribute it and or modify it under the terms of the {name} as published by "
              "the free software foundation either version {version} of the license or at your option any later version")
GNU_LICENSES = [
    ("agpl-3.0", "program", "gnu affero general public license", "3"),
    ("gpl-2.0", "program", "gnu general public license", "2"),
    ("gpl-3.0", "program", "gnu general public license", "3"),
    ("lgpl-2.1", "library", "gnu lesser general public license", "2 1"),
    ("lgpl-3.0", "library", "gnu lesser general public license", "3"),
]

#: Licence notices: label, text, and the key phrases without which it is not that licence.
NOTICES = [
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["general public license version 3"]),
    ("gpl-2.0", "under the terms of the gnu general public license version 2", ["general public license version 2"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     ["permission is hereby granted free of charge"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ["redistribution and use in source and binary forms"]),
    ("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission",
     ["neither the name of", "endorse or promote products derived from this software"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies",
     ["with or without fee is hereby granted", "this permission notice appear in all copies"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license v 2 0"]),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
     "and redistribute it freely subject to the following restrictions", ["alter it and redistribute it freely"]),
    *((label, GNU_NOTICE.format(work=work, name=name, version=version), [f"{name} as published by", f"version {version} of the license"])
      for label, work, name, version in GNU_LICENSES),
]

#: SPDX identifiers; in lower case they are the labels.
IDENTIFIERS = [
    "0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0",
    "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MIT-0", "MPL-2.0", "Unlicense", "Zlib",
]
#: Rarest words of a template that vote on its place, words by which they may disagree, and the share that must agree.
VOTERS, SLACK, AGREEMENT = 5, 3, 0.6


@dataclass
class Template:
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    exact: bool
    base: bool


def split(text: str) -> list[bytes]:
    return split_words(text.encode())


def templates() -> list[Template]:
    return [Template(label, split(phrase), [], True, True) for phrase, label in PHRASES.items()] + [
        Template(label, split(name), [], True, False) for label, name in NAMES] + [
        Template(label, split(text), [split(k) for k in keys], False, False) for label, text, keys in NOTICES]


SPDX_MARK = split("SPDX-License-Identifier")
#: Words of each identifier, and of the forms in which the GNU licences say whether later versions hold too.
SPDX_WORDS = {tuple(split(name + form)): name.lower() for name in IDENTIFIERS
              for form in (["", "-only", "-or-later"] if "GPL" in name else [""])}


def declared_licenses(words: list[bytes]) -> set[str]:
    """Licences named after an SPDX mark, also several joined by AND or OR. An unknown identifier ends the list."""
    labels: set[str] = set()
    for at in [i for i, w in enumerate(words) if w == SPDX_MARK[0]] if SPDX_MARK[0] in words else []:
        at, more = at + len(SPDX_MARK), words[at : at + len(SPDX_MARK)] == SPDX_MARK
        while more:
            known = max((k for k in SPDX_WORDS if tuple(words[at : at + len(k)]) == k), key=len, default=())
            labels.update([SPDX_WORDS[known]] if known else [])
            at += len(known)
            more = bool(known) and words[at : at + 1] in ([b"and"], [b"or"])
            at += 1
    return labels


class LicenseIndex:
    """Postings (template, offset) of each template's rarest words, by the words' document counts."""

    def __init__(self, counts: dict[bytes, int], n_documents: int) -> None:
        self.templates = templates()
        self.weight = {w: math.log((n_documents + 1) / (counts.get(w, 0) + 1)) + 1 for t in self.templates for w in t.words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.votes: list[float] = []
        for number, template in enumerate(self.templates):
            rarest = sorted(range(len(template.words)), key=lambda i: (-self.weight[template.words[i]], i))
            # A phrase or name has to stand whole, so that its rarest word alone finds every place.
            chosen = rarest[: 1 if template.exact else VOTERS]
            self.votes.append(sum(self.weight[template.words[i]] for i in chosen))
            for i in chosen:
                self.postings[template.words[i]].append((number, i))

    def scan(self, words: list[bytes]) -> tuple[list[int], dict[str, float], set[str]]:
        """Starts of all phrases, the labels found with the share of the template that agreed, and the phrases' labels."""
        votes: dict[tuple[int, int], dict[bytes, float]] = defaultdict(dict)
        starts, labels, base = [], dict.fromkeys(declared_licenses(words), 1.0), set()
        for at in [i for i, w in enumerate(words) if w in self.postings]:
            for number, offset in self.postings[words[at]]:
                template, start = self.templates[number], at - offset
                if not template.exact:
                    votes[number, start // SLACK][words[at]] = self.weight[words[at]]
                elif start >= 0 and words[start : start + len(template.words)] == template.words:
                    labels[template.label] = 1.0
                    if template.base:
                        starts.append(start)
                        base.add(template.label)
        for (number, place), voters in votes.items():
            template = self.templates[number]
            # Starts a few words apart can fall into the next group of places.
            agreed = sum((voters | votes.get((number, place + 1), {})).values()) / self.votes[number]
            if agreed >= AGREEMENT:
                first = max(0, (place - 1) * SLACK)
                near = words[first : first + len(template.words) + 4 * SLACK]
                if all(contains(near, key) for key in template.keys):
                    labels[template.label] = max(labels.get(template.label, 0.0), min(1.0, agreed))
        return starts, labels, base


def contains(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def build_index(documents: DataFrame) -> LicenseIndex:
    """Weigh the licence words by the number of all documents that have them."""
    wanted = {w for t in templates() for w in t.words}

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                counts.update(wanted.intersection(split_words(text)))
            counts[b""] += batch.num_rows  # no word is empty: the number of documents
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    totals = documents.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(word): n for word, n in totals.collect()}  # one row per licence word
    return LicenseIndex(counts, counts.pop(b"", 0))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """All columns of documents and `license`: n_words, starts of phrases, base_labels, labels and a score.

    The score is the best agreement of any label, 0 without one. Null text has no
    words. An input column named `license` is replaced.
    """
    documents = documents.drop("license")
    shared = documents.sparkSession.sparkContext.broadcast(build_index(documents))

    @F.arrow_udf("n_words long, starts array<long>, base_labels array<string>, labels array<string>, score double")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            words = split_words(text)
            starts, labels, base = shared.value.scan(words)
            rows.append({"n_words": len(words), "starts": sorted(starts), "base_labels": sorted(base),
                         "labels": sorted(labels), "score": max(labels.values(), default=0.0)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())),
                                         ("labels", pa.list_(pa.string())), ("score", pa.float64())]))

    return documents.withColumn("license", scanned("text"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = scan_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "license.n_words", F.size("license.starts").cast("long").alias("n_base"),
        F.array_min("license.starts").alias("first_word"), F.array_max("license.starts").alias("last_word"),
        F.array_join("license.base_labels", ",").alias("base_labels"), F.array_join("license.labels", ",").alias("labels"),
        "license.score")
