"""Language of texts by cross-parsing against suffix automata of labelled text.

Each language has a suffix automaton: it accepts exactly the substrings of
that language's sample.  A text is cut greedily into the longest phrases that
occur in the sample; the language that needs the fewest phrases, weighed by
the logarithm of its sample's size, wins.  Texts are parsed whole, in segments
that step through the automata side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import in_small_batches, slices, utf8

SAMPLE_DOCS = 64
"""Documents that training takes of each language at most."""

SAMPLE_CHARS = 1000
"""Characters that it takes of each of these at most."""

PASSAGES = 8
"""Places, from a text's beginning to its end, that these come from if the text is longer."""

LETTERS = 60
"""Most frequent letters, whose steps are in a table; those of all other letters are looked up."""

SEGMENT = 512
"""Characters parsed in one go."""

RUN_UP = 64
"""Characters before each segment that are parsed with it, so that phrases run across its beginning."""

UNDETERMINED = "und"


def _automaton(symbols: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Transitions of the suffix automaton of ``symbols``, one row per state; 0 where there is none.

    Those of symbols from ``width`` on are apart, as rows of state, symbol and target.
    State 0 is unused and state 1 the start, so that every target is positive.
    """
    links, lengths, steps, last = [0, 0], [0, 0], [{}, {}], 1
    for symbol in symbols:
        new = len(links)
        links.append(1)
        lengths.append(lengths[last] + 1)
        steps.append({})
        state = last
        while state and symbol not in steps[state]:
            steps[state][symbol] = new
            state = links[state]
        if state:
            target = steps[state][symbol]
            if lengths[target] != lengths[state] + 1:
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                steps.append(dict(steps[target]))
                while state and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = links[state]
                links[target] = copy
                target = copy
            links[new] = target
        last = new
    table, others = np.zeros((len(links), width), np.int32), []
    for state, step in enumerate(steps):
        for symbol, target in step.items():
            if symbol < width:
                table[state, symbol] = target
            else:
                others.append((state, symbol, target))
    return table, np.array(others, np.int64).reshape(-1, 3)


def _keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 21 | symbols


@dataclass(frozen=True)
class Model:
    """The automata of all languages in one table of steps.

    ``steps[state + symbol]`` is the next state, already multiplied by the
    table's width, and negative where a new phrase begins.  ``symbols`` maps
    code points: 0 no letter, then the frequent letters, then any letter that
    no sample has, then the samples' other letters.  Steps of these are in
    ``targets``, in the order of ``keys`` made of state and symbol.  ``unknown``
    is the symbol of letters that no sample has.
    """

    languages: tuple[str, ...]
    steps: np.ndarray
    starts: np.ndarray
    costs: np.ndarray
    symbols: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    unknown: int

    def look_up(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Steps of letters that the table doesn't have; without one the phrase ends and the letter begins the next."""
        starts = self.starts[:, None]
        step = np.repeat(-starts, len(symbols), 1)
        for origin in (starts, state):
            key = _keys(origin, symbols)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            step = np.where(self.keys[at] == key, self.targets[at], step)
        return step

    def phrases(self, part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each row's text takes in each language, and whether it has a letter."""
        data, _ = utf8(part)
        sizes = pc.utf8_length(part).to_numpy(zero_copy_only=False)
        text = self.symbols[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        rows = np.repeat(np.arange(len(part)), sizes)
        keep = text > 0
        keep[1:] |= text[:-1] > 0
        letters = np.bincount(rows[text > 0], minlength=len(part)) > 0
        text, sizes = text[keep], np.bincount(rows[keep], minlength=len(part))
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(part)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * SEGMENT
        ahead = np.where(nth > 0, RUN_UP, 0)
        begin, length = begin - ahead, np.minimum(np.repeat(sizes, pieces) - nth * SEGMENT, SEGMENT) + ahead
        order = np.argsort(-length, kind="stable")
        owner, begin, length, ahead = owner[order], begin[order], length[order], ahead[order]
        state = np.repeat(self.starts[:, None], len(owner), 1)
        common = np.minimum(text, self.unknown)
        rare = bool((text > self.unknown).any())
        count = np.zeros(state.shape, np.int32)
        for i in range(int(length[0]) if len(length) else 0):
            active = int(np.searchsorted(-length, -i, "left"))
            here = begin[:active] + i
            step = self.steps[state[:, :active] + common[here]]
            if rare and len(apart := np.flatnonzero(text[here] > self.unknown)):
                step[:, apart] = self.look_up(state[:, apart], text[here[apart]])
            count[:, :active] += (step < 0) & (ahead[:active] <= i)
            state[:, :active] = np.abs(step)
        return np.stack([np.bincount(owner, c, len(part)) for c in count], 1), letters

    def predict(self, part: pa.Array) -> pa.StructArray:
        if not self.languages:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(part)), pa.array(np.zeros(len(part)))], ["language", "score"])
        phrases, letters = self.phrases(part)
        bits = phrases * self.costs
        best = bits.argmin(1)
        share = 1 / np.exp(np.maximum(bits.min(1, keepdims=True) - bits, -700)).sum(1)
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, letters, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0))], ["language", "score"])


def fit(samples: dict[str, str]) -> Model:
    """A model from one sample text for each language; ties go to the first by name."""
    counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    other = min(LETTERS, len(counts)) + 1
    known = {c: i + 1 + (i + 1 >= other) for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))}
    width = other + 1
    symbols = np.zeros(0x110000, np.int32)
    for code in range(len(symbols)):
        if (letter := chr(code)).isalpha():
            symbols[code] = known.get(letter.lower()[0], other)
    languages, tables, starts, costs, base = tuple(sorted(samples)), [], [], [], 0
    keys, targets = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for language in languages:
        text = symbols[np.frombuffer(samples[language].encode("utf-32-le", "replace"), np.uint32)]
        keep = text > 0
        keep[1:] |= text[:-1] > 0
        table, others = _automaton(text[keep].tolist(), width)
        table[:, other] = 0
        again = np.where(table[1] > 0, table[1], 1)
        goes_on = table > 0
        goes_on[1] = False
        table = np.where(goes_on, (table + base) * width, -(again + base) * width)
        tables.append(table.astype(np.int32))
        keys.append(_keys((others[:, 0] + base) * width, others[:, 1]))
        targets.append((np.where(others[:, 0] == 1, -1, 1) * (others[:, 2] + base) * width).astype(np.int32))
        starts.append((base + 1) * width)
        costs.append(np.log(2 + keep.sum()))
        base += len(table)
    steps = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
    found, to = np.concatenate(keys), np.concatenate(targets)
    order = np.argsort(found)
    return Model(languages, steps, np.array(starts, np.int32), np.array(costs), symbols, found[order], to[order], other)


def passages(text: str, chars: int) -> Column:
    """A whole text of up to ``chars`` characters; of a longer one that many, in evenly spread passages."""
    each, length = chars // PASSAGES, F.char_length(text)
    start = lambda i: (i * (length - each) / (PASSAGES - 1)).cast("int") + 1
    cut = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(text, start(i), F.lit(each)))
    return F.when(length <= chars, F.col(text)).otherwise(F.array_join(cut, "\n"))


def train(docs: DataFrame, language: str = "lang", docs_each: int = SAMPLE_DOCS, chars_each: int = SAMPLE_CHARS) -> Model:
    """A model from the labelled rows of ``docs`` (doc_id, text, ``language``).

    Of each language it takes one document for each of ``docs_each`` hash
    buckets of ids, and of that at most ``chars_each`` characters, in passages
    from all of the text; so the driver gets a bounded sample for each language.  Rows without a label or
    without text don't count.
    """
    known = docs.where(F.col(language).isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("doc_id")
    drawn = (known.groupBy(F.col(language).alias("_language"), F.pmod(order, F.lit(docs_each)).alias("_bucket"))
             .agg(F.min(F.struct(order.alias("hash"), "doc_id")).doc_id.alias("_id")))
    rows = (known.join(F.broadcast(drawn), (F.col("doc_id") == F.col("_id")) & (F.col(language) == F.col("_language")))
            .select("_language", "doc_id", passages("text", chars_each).alias("text")).distinct().collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row._language, []).append(row.text)
    return fit({name: "\n".join(texts) for name, texts in samples.items()})


def languages(docs: DataFrame, model: Model, text: str = "text", to: str = "language", score: str = "language_score") -> DataFrame:
    """``docs`` with each whole text's language in ``to`` and its share of the evidence, 0 to 1, in ``score``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                yield known.predict(part)

    column = "_found"
    while column in docs.columns:
        column += "_"
    return (in_small_batches(docs).withColumn(column, found(docs[f"`{text}`"]))
            .withColumns({to: F.col(f"{column}.language"), score: F.col(f"{column}.score")}).drop(column))
