"""Finds of the rules against plain patterns, disguised ones on texts not learnt from, and the field against all divisions.

All personal data here is made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import personal, queries
from shoplens.llm.segments import Field, learn

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def card(number: int) -> str:
    """A made-up card number with a right check digit."""
    return next(f"{number}{c}" for c in range(10) if personal.luhn(f"{number}{c}"))


def plainly(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, *match.span()))
    return found


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "%", "-", "1", "25", "4111", "+", " ", "(", ")", "\n", "é", "4111 1111 1111 1111", "b.c"])).map("".join))
def test_rules(text):
    assert personal.by_rules(text) == plainly(text)


def usual(seed: int) -> str:
    """A find in its usual form."""
    r = random.Random(seed)
    return [f"{r.choice(['jo', 'ana.li', 'max'])}{seed}@{r.choice(['mail', 'web'])}{seed % 9}.example.com", ".".join(str(r.randrange(256)) for _ in range(4)),
            card(r.randrange(10 ** 14, 10 ** 15)), f"+{r.randrange(1, 99)} ({r.randrange(100, 999)}) {r.randrange(100, 999)}-{r.randrange(1000, 9999)}"][seed % 4]


CLEAN = ["He was at home. The dog, too, at 5.30.", "On 2024-05-06 10:20 it cost 1,299.00; scores 10, 20, 30, 40.", "ISBN 978-3-16-148410-0, look at example.com for it", "", None, "7 " * 5000]
HIDDEN = {"call (377) 555-0271 now": "(377) 555-0271", "to jane.doe at mail3 dot example dot com please": "jane.doe at mail3 dot example dot com",
          "jim[at]mail[dot]example[dot]com. So": "jim[at]mail[dot]example[dot]com", "é server 10[.]20[.]30[.]40 is": "10[.]20[.]30[.]40",
          "card 4111.1111.1111.1111 x": "4111.1111.1111.1111"}


def test_query_adds_disguised_finds_and_leaves_clean_texts(spark, prose, scratch_dir):
    texts = [f"{prose(30, i)} {usual(i)} {prose(30, -i)}" for i in range(160)] + [prose(20_000, 1) + " " + usual(3)] + CLEAN + list(HIDDEN)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        base, row = plainly(text or ""), found[doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(k == kind for k, _, _ in base) for kind in personal.KINDS)
        written = [f"{k}:{a}:{b}" for k, a, b in base]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        spans = [s for s in row.spans.split(",") if s]
        assert set(written) <= set(spans)
        added = [text[int(a):int(b)] for _, a, b in (s.split(":") for s in spans if s not in written)]
        assert added == ([HIDDEN[text]] if text in HIDDEN else []), text[:80]


def test_masking(docs_of):
    docs = docs_of(["é a@b.org and 10.0.0.1", None, "", "clean"], masked=["clash"] * 4)
    found = personal.without(personal.personal_data(docs, Field({})))
    assert [r.masked for r in found.orderBy("doc_id").collect()] == ["é <email> and <ip>", None, "", "clean"]


def test_nothing_to_learn_from(docs_of):
    assert personal.train(docs_of([])).weights == {} and personal.train(docs_of(["clean", None])).weights == {}
    assert personal.personal_data(docs_of([]), Field({})).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_division_of_all(seed):
    r = random.Random(seed)
    spans = [(a, b, (f"f{r.randrange(6)}", f"f{r.randrange(6)}")) for a in range(7) for b in range(a + 1, min(a + 4, 8)) if r.random() < 0.7]
    field = Field({f"f{i}": r.uniform(-2, 3) for i in range(5)})
    score = lambda taken: sum(sum(field.weights.get(f, 0) for f in spans[s][2]) for s in taken) + 7 - sum(spans[s][1] - spans[s][0] for s in taken)
    apart = [t for n in range(8) for t in itertools.combinations(range(len(spans)), n) if all(spans[x][1] <= spans[y][0] for x, y in itertools.pairwise(t))]
    assert math.isclose(score(field.best(7, spans)), max(map(score, apart)))


def test_learning_tells_spans_by_their_features():
    learnt = learn({(3, ((0, 2, ("good", "any"), True), (1, 3, ("bad", "any"), False))): 50, (2, ((0, 2, ("bad", "any"), False),)): 50})
    assert learnt.best(3, [(0, 2, ["bad", "any"]), (1, 3, ["good", "any"])]) == [1]
