"""Licence scan against a plain search, and against notices as source files carry them."""

from __future__ import annotations

import random
import re

import pytest

from replyclock.llm import licenses
from replyclock.llm.texts import split_words
from replyclock.session import new_run_folder

INDEX = licenses.LicenseIndex({}, 0)


def labels(text: str) -> set[str]:
    return set(INDEX.scan(split_words(text.encode()))[1])


def test_phrases_equal_a_plain_search(spark):
    """Made-up texts from words of the phrases, so that many phrases are broken, repeated or overlap."""
    rng = random.Random(4)
    parts = [*licenses.PHRASES, "GNU", "general", "CC", "by", "MIT", "license", "apache", "é", "of"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + [None, "", " . "]
    folder = new_run_folder(spark, "licences-test")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in licenses.document_licenses(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(found[i].base_labels.split(",")) <= set(found[i].labels.split(",")) | {""}


@pytest.mark.parametrize("label, text", [
    ("gpl-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007"),
    ("lgpl-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("apache-2.0", "Apache License\nVersion 2.0, January 2004"),
    ("mpl-2.0", "Mozilla Public License Version 2.0"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
])
def test_titles_tell_the_version(label, text):
    assert {x for x in labels(text) if x[-1].isdigit()} == {label}


def test_notices_need_their_key_phrases():
    for label, text, keys in licenses.NOTICES:
        assert label in labels(f"// by someone\n{text.upper()}. The end")
        for key in keys:
            without = text.replace(key, " ".join("x" * len(key.split())))
            assert label not in labels(without)
    gnu = licenses.GNU_NOTICE.format(work="program", name="gnu general public license", version="3")
    assert labels(gnu) == {"gpl", "gpl-3.0"}
    # Wording may differ outside of the key phrases.
    assert labels(gnu.replace("this program", "Foo").replace("you can", "you may")) == {"gpl", "gpl-3.0"}


@pytest.mark.parametrize("line, expected", [
    ("BSD-3-Clause", {"bsd-3-clause"}), ("MIT", {"mit"}), ("MIT-0", {"mit-0"}), ("(MIT OR Apache-2.0)", {"mit", "apache-2.0"}),
    ("GPL-2.0-or-later AND ISC", {"gpl-2.0", "isc"}), ("GPL-3.0-only", {"gpl-3.0"}), ("Unknown-1.0 OR MIT", set()), ("", set()),
])
def test_spdx_lines(line, expected):
    assert labels(f"/* SPDX-License-Identifier: {line} */ int x;") == expected
    assert labels(f"License: {line}; spdx") <= {"cc-by"}
