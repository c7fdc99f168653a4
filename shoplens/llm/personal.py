"""Personal data in texts: by fixed rules, and in disguised forms by a semi-Markov conditional random field.

The rules know e-mail addresses, IPv4 addresses, payment cards and phone
numbers in their usual forms; what they find always stands.  The field learns
from these finds, rewritten in the ways people hide them ("jane at example dot
com"), beside counterexamples and number lists that the rules leave alone.  It
scores whole spans of up to ``MOST_ATOMS`` words or digit groups and chooses
the boundaries and types of all spans of a stretch together.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.segments import Field, learn
from shoplens.llm.text import in_small_batches, slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 300
"""Texts for each kind of find, and as many without, that the field is trained on."""

SAMPLE_FINDS = 12
"""Finds and number lists taken of each of these texts, drawn from all of it."""

CONTEXT = 40
"""Characters kept on both sides of each."""

MOST_ATOMS = 10

SIGNS = {"email": "[A-Za-z0-9]@[A-Za-z0-9]", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": "[0-9][0-9 -]{14,}[0-9]",
         "phone": r"\+[0-9]", "other": r"[0-9][^0-9A-Za-z][0-9]|\bat [a-z]+\."}
"""What texts with a find of each kind contain, and texts with other candidates."""

LOCAL = re.compile("[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile("[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NUMBERS = re.compile(r"(?<!\w)[+(]?[0-9]+(?:[^\w\n]{1,5}[0-9]+)+(?!\w)")
AT = re.compile(r"@|(?<!\w)at(?!\w)", re.IGNORECASE)
BEFORE_AT = re.compile(r"(?<!\w)[\w.+-]+[ (\[{<]{0,3}\Z")
AFTER_AT = re.compile(r"[ )\]}>]{0,3}\w[\w-]*(?:[ (\[{<]{0,3}(?:\.|(?<!\w)dot(?!\w))[ )\]}>]{0,3}\w[\w-]*)+", re.IGNORECASE)
ATOM = re.compile(r"\w+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def possible(kind: str, digits: str, groups: list[str]) -> bool:
    """Whether numbers can be such a thing at all."""
    if kind == "ip":
        return len(groups) == 4 and all(len(g.lstrip("0")) <= 3 and int(g.lstrip("0") or 0) <= 255 for g in groups)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def by_rules(text: str) -> list[Span]:
    """(kind, start, end) of every find in its usual form, by kind and place; different kinds may overlap."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            groups = re.findall("[0-9]+", match[0])
            if possible(kind, "".join(groups), groups):
                found.append((kind, *match.span()))
    return found


def gaps(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """The stretches between finds in which disguised ones may stand: number lists, and words around an "at"."""
    at = 0
    for start, end in [*sorted(s[1:] for s in taken), (len(text), len(text))]:
        if at < start:
            yield from stretches(text, at, start)
        at = max(at, end)


def stretches(text: str, low: int, high: int) -> Iterator[tuple[int, int]]:
    ranges = [m.span() for m in NUMBERS.finditer(text, low, high)]
    for sign in AT.finditer(text, low, high):
        after = AFTER_AT.match(text, sign.end(), high)
        before = BEFORE_AT.search(text[max(low, sign.start() - 64):sign.start()]) if after else None
        if before:
            ranges.append((sign.start() - len(before[0]), after.end()))
    start = end = low
    for a, b in sorted(ranges):
        if a >= end:
            if end > start:
                yield start, end
            start = a
        end = max(end, b)
    if end > start:
        yield start, end


def candidates(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, str, list[str]]]]:
    """The atoms of a stretch, and (first atom, atom after, kind, features) of every span in it that can be of a kind."""
    atoms = [m.span() for m in ATOM.finditer(text, start, end)]
    if atoms and atoms[0][0] > start:
        atoms[0] = (start, atoms[0][1])
    words = [text[a:b] for a, b in atoms]
    numbers = [w.lstrip("+(").isascii() and w.lstrip("+(").isdigit() for w in words]
    between = [re.sub(r"\s+", " ", text[a[1]:b[0]]) for a, b in zip(atoms, atoms[1:], strict=False)]
    spans = []
    for i in range(len(atoms)):
        if numbers[i]:
            for j in range(i + 2, min(len(atoms), i + MOST_ATOMS) + 1):
                if not numbers[j - 1]:
                    break
                groups = [w.lstrip("+(") for w in words[i:j]]
                digits = "".join(groups)
                if len(digits) > 19:
                    break
                kinds = [k for k in KINDS[1:] if possible(k, digits, groups)]
                if kinds:
                    lengths = "-".join(str(len(g)) for g in groups)
                    features = ["any", f"digits {len(digits)}", f"lengths {lengths}", f"groups {j - i}", f"starts {text[atoms[i][0]] if text[atoms[i][0]] in '+(' else ''}",
                                *{f"between {b.strip() or b}" for b in between[i:j - 1]}]
                    features += ["goes on before"] * (i > 0 and numbers[i - 1]) + ["goes on after"] * (j < len(atoms) and numbers[j])
                    spans += [(i, j, k, [f"{k} {f}" for f in features]) for k in kinds]
        for j in range(i + 3, min(len(atoms), i + MOST_ATOMS) + 1):
            inner = [w.lower() for w in words[i + 1:j - 1]]
            signs = [n for n, (b, w) in enumerate(zip(between[i:j - 1], words[i + 1:j], strict=True)) if "@" in b or w.lower() == "at" and n < j - i - 2]
            if len(signs) != 1 or not words[j - 1].isalpha() or words[j - 1].lower() == "dot":
                continue
            sign = signs[0]
            local, domain = between[i:i + sign], between[i + sign + 1:j - 1]
            dots = [b for b in domain if "." in b]
            spelt = "dot" in inner[sign:]
            if any(" " in b or not b for b in local) or not (dots or spelt):
                continue
            marked = "@" in between[i + sign] or any(c in between[i + sign] for c in "([{<")
            features = ["any", f"marked {marked}", f"spelt {spelt}", f"marked {marked} spelt {spelt}", f"sentence {any(b.rstrip() != b and b.lstrip() == b for b in dots)}",
                        f"capital {words[j - 1][0].isupper()}", f"ending {min(len(words[j - 1]), 5)}", f"dots {min(len(dots), 3)}"]
            features += ["goes on before"] * (i > 0 and " " not in between[i - 1]) + ["goes on after"] * (j < len(atoms) and ("." in between[j - 1] or words[j].lower() == "dot"))
            spans.append((i, j, "email", [f"email {f}" for f in features]))
    return atoms, spans


def disguises(kind: str, text: str) -> tuple[list[str], list[str]]:
    """Ways to hide a find, and texts of the same numbers that are none."""
    if kind == "email":
        name, host = text.split("@")
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name} (at) {host}", f"{name}[at]{host.replace('.', '[dot]')}",
                f"{name} @ {host.replace('.', ' . ')}", f"{name} [at] {host.replace('.', ' [dot] ')}"], [f"{name} at {host}"]
    groups = re.findall("[0-9]+", text)
    digits = "".join(groups)
    if kind == "ip":
        return [mark.join(groups) for mark in ("[.]", " . ", "(.)")], [mark.join(groups) for mark in (", ", "; ", " ", "-")]
    if kind == "card":
        fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        return [mark.join(fours) for mark in (".", "/", " - ", "  ")], [", ".join(fours)]
    cuts = sorted(random.Random(digits).sample(range(1, len(digits)), min(len(digits) - 1, 3)))
    dealt = [digits[a:b] for a, b in zip([0, *cuts], [*cuts, len(digits)], strict=True)]
    local = groups[1:] if len(groups) > 2 else groups
    return ([f"({local[0]}) {'-'.join(local[1:])}", *(mark.join(local) for mark in ("-", ".", " ", "/")), *(start + mark.join(groups) for start, mark in (("00", " "), ("+", "/")))],
            [mark.join(dealt) for mark in ("-", ".", " ", "/")] + [", ".join(groups)])


def examples(text: str) -> list[tuple[str, str, str, str]]:
    """(kind, before, find, after) of up to ``SAMPLE_FINDS`` finds of a text and as many stretches without one (kind ``other``)."""
    finds = by_rules(text)
    others = [("other", *g) for g in gaps(text, finds)]
    draw = lambda spans: random.Random(len(text)).sample(spans, min(len(spans), SAMPLE_FINDS))
    ends = sorted((a, b) for _, a, b in finds)
    taken = []
    for kind, a, b in draw(finds) + draw(others):
        low = max([y for _, y in ends if y <= a][-1:] + [a - CONTEXT, 0])
        high = min([x for x, _ in ends if x >= b][:1] + [b + CONTEXT])
        taken.append((kind, text[low:a], text[a:b], text[b:high]))
    return taken


def train(docs: DataFrame, text: str = "text") -> Field:
    """The field for disguised personal data, learnt from the rules' finds in a bounded sample of the texts.

    Equal texts count once, null ones not at all.  A kind that the rules find
    nowhere is never added.
    """
    texts = docs.select(F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("hash"))
    signs = F.array(*(F.when(F.col("text").rlike(sign), kind) for kind, sign in SIGNS.items()))
    drawn = (texts.select("hash", F.explode(F.array_compact(signs)).alias("sign")).distinct()
             .withColumn("place", F.row_number().over(Window.partitionBy("sign").orderBy("hash"))).where(F.col("place") <= SAMPLE_TEXTS))

    @F.arrow_udf("array<struct<kind:string,before:string,find:string,after:string>>")
    def taken(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("kind", "before", "find", "after")
        for batch in batches:
            yield pa.array([[dict(zip(names, e, strict=True)) for e in examples(t)] for t in batch.to_pylist()], pa.list_(pa.struct([(n, pa.string()) for n in names])))

    sample = (in_small_batches(texts).join(F.broadcast(drawn.select("hash").distinct()), "hash")
              .select("hash", taken("text").alias("examples")).groupBy("hash").agg(F.first("examples").alias("examples")).orderBy("hash").collect())
    stretches_of: Counter = Counter()
    for kind, before, find, after in (tuple(e) for row in sample for e in row.examples):
        hidden, none = disguises(kind, find) if kind != "other" else ([], [find])
        for written, label in [(h, kind) for h in hidden] + [(n, None) for n in none]:
            whole, low, high = before + written + after, len(before), len(before) + len(written)
            for start, end in gaps(whole, by_rules(whole)):
                atoms, spans = candidates(whole, start, end)
                right = {(i, j) for i, j, k, _ in spans if k == label and abs(atoms[i][0] - low) <= 1 and atoms[j - 1][1] == high}
                stretches_of[len(atoms), tuple((i, j, tuple(f), k == label and (i, j) in right) for i, j, k, f in spans)] += 1
    return learn(stretches_of)


def added_spans(text: str, taken: list[Span], field: Field) -> list[Span]:
    """The disguised finds of a text between those of the rules."""
    found = []
    for start, end in gaps(text, taken) if field.weights else ():
        atoms, spans = candidates(text, start, end)
        found += [(spans[s][2], atoms[spans[s][0]][0], atoms[spans[s][1] - 1][1]) for s in field.best(len(atoms), [(i, j, f) for i, j, _, f in spans])]
    return found


def personal_data(docs: DataFrame, field: Field, text: str = "text", to: str = "personal_data") -> DataFrame:
    """``docs`` with an array column ``to`` of structs: kind, start, end and by_rule, in the order of ``KINDS`` and places.

    Places count code points, ``end`` is behind the span.  Spans of different
    kinds may overlap where the rules find both.  Null and empty texts have
    none; equal texts have equal spans.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])

    def spans(value: str) -> list[dict]:
        rules = by_rules(value)
        both = [(*s, True) for s in rules] + [(*s, False) for s in added_spans(value, rules, field)]
        return [dict(zip(("kind", "start", "end", "by_rule"), s, strict=True)) for s in sorted(both, key=lambda s: (KINDS.index(s[0]), s[1]))]

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,by_rule:boolean>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([spans(t) for part in slices(batch) for t in part.to_pylist()], pa.list_(kind))

    return in_small_batches(docs).withColumn(to, found(F.col(f"`{text}`")))


def without(docs: DataFrame, text: str = "text", spans: str = "personal_data", to: str = "masked") -> DataFrame:
    """``docs`` with the text in column ``to`` in which every span of :func:`personal_data` is its kind in angle brackets.

    Of overlapping spans the one that starts first stands for all.
    """

    def masked(value: str, found: list[dict]) -> str:
        parts, at = [], 0
        for span in sorted(found, key=lambda s: s["start"]):
            if span["start"] >= at:
                parts += [value[at:span["start"]], f"<{span['kind']}>"]
            at = max(at, span["end"])
        return "".join(parts) + value[at:]

    @F.arrow_udf("string")
    def made(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array([t and masked(t, s or []) for t, s in zip(texts.to_pylist(), found.to_pylist(), strict=True)], pa.string())

    return in_small_batches(docs).withColumn(to, made(F.col(f"`{text}`"), F.col(f"`{spans}`")))
