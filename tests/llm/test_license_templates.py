"""Licence templates against a brute-force reading of their markup, and short names of licences."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from retention.llm.license_scan import Template, scan_licenses
from retention.llm.license_texts import BSD, BSD_3
from retention.llm.words import plain_words


def _wordings(parts: list[tuple[str, str]]) -> set[str]:
    """Every wording that a list of (kind, words) allows, with x for a free word."""
    choices = {"must": lambda w: [w], "optional": lambda w: [w, ""], "any": lambda w: [" ".join("x" * n) for n in range(int(w) + 1)]}
    return {" ".join(" ".join(pick).split()) for pick in itertools.product(*[choices[kind](words) for kind, words in parts])}


def test_templates_match_every_allowed_wording_and_no_other():
    draw = random.Random(5)
    for _ in range(150):
        # Made-up licences of a few words.
        parts = [(draw.choice(["must", "must", "optional", "any"]), " ".join(draw.choices("abc", k=draw.randint(1, 2)))) for _ in range(4)]
        parts = [(kind, str(len(words)) if kind == "any" else words) for kind, words in parts]
        parts.insert(draw.randrange(5), ("must", "key"))
        markup = " ".join({"must": words, "optional": f"{{optional: {words}}}", "any": f"{{any {words}}}"}[kind] for kind, words in parts)
        template, allowed = Template(markup), _wordings(parts)
        patterns = [re.compile(" " + w.replace("x", "[a-z]+") + " ") for w in allowed]
        texts = [*allowed, *(" ".join(draw.choices(["a", "b", "c", "key"], k=8)) for _ in range(30))]
        for text in texts:
            line = f" {text} "
            words = plain_words(text)
            assert template.found(words, line.encode()) == any(p.search(line) for p in patterns), (markup, text)


@pytest.mark.parametrize(("text", "label"), [
    ("GPLv3", "gpl-3.0"), ("Apache-2.0", "apache-2.0"), ("GNU General Public License v3.0", "gpl-3.0"),
    ("the GNU Lesser General Public License, version 2.1", "lgpl-2.1"), ("AGPL-3.0", "agpl-3.0"),
])
def test_short_names_have_versions(spark, text, label):
    found = scan_licenses(spark.createDataFrame([(1, f"Under {text}.")], "doc_id long, text string")).first()
    assert label in found["labels"].split(",") and found["score"] == 1


def test_the_clause_on_names_alone_is_no_licence(spark):
    clause = BSD_3[len(BSD.split("{any 60}")[0]) :].split("THIS SOFTWARE")[0]
    whole, clause = (re.sub(r"\{any \d+\}", "", x) for x in (BSD_3, clause))
    assert clause.strip().startswith("Neither")
    rows = spark.createDataFrame([(1, clause), (2, whole)], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(rows).collect()} == {1: "", 2: "bsd-3-clause,bsd-text"}
