"""Find secrets by patterns, and further ones by a probabilistic grammar learnt from those.

Credentials that the patterns find in any document are sorted into a prefix tree. States whose
continuations are statistically alike are merged, which turns the tree into a small automaton that gives
every string a likelihood. A second automaton learns the strings that many documents share and that are
surely no credentials. A candidate that the credentials' format explains far better than the ordinary one is
reported as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake.llm.text import text_table
from mercalake.session import StoredTables

#: Kinds in the order they are listed: pattern, group that must be long enough, least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# The same matches as above, but without stopping at every short one.
_QUICK = {"hex": re.compile(r"[0-9a-f]{16,}")}
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")  # as short as an assigned credential can be
# Strings that are surely no credentials: too short for one, or letters in the shape of words.
_PLAIN = r"^(?:[A-Za-z0-9+/_=-]{1,11}|[A-Za-z][a-z]*(?:[-/_][A-Za-z][a-z]*)*)$"

Span = tuple[str, int, int]


def base_matches(text: str) -> list[tuple[Span, str]]:
    """Spans found by the patterns, with the credential itself, by start and then by kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for match in _QUICK.get(kind, pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), rank, (kind, match.start(), match.end()), match[group]))
    return [(span, value) for _, _, span, value in sorted(found)]


def candidates(text: str, taken: list[Span]) -> Iterator[re.Match]:
    """Long unbroken strings, but for those that a span already found covers whole."""
    for match in _CANDIDATE.finditer(text):
        if not any(start <= match.start() and match.end() <= end for _, start, end in taken):
            yield match


# Characters as their classes: digit, a-f, other small letter, A-F, other capital, or themselves.
_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CLASSES = "0" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20
_TO_CLASSES = str.maketrans(_CHARACTERS, _CLASSES)


def _symbols(value: str) -> str:
    return value.translate(_TO_CLASSES)


_RARE = 1e-2  # probability that a string breaks off and starts anew, and of a start that was never seen
_EVIDENCE = math.log(1e6)  # log-likelihood ratio that at most one in a million ordinary strings reaches
_LEAST_SEEN = 8  # strings that a state is judged by, at least
_SHARE = 250  # and at least one in so many of its kind: this bounds the states at any number of strings
_DEPTH = 32  # symbols that a state of the prefix tree tells apart
_ORDINARY = "ordinary"

#: How often each (prefix, next symbol) was taken; an empty symbol is the end of a string.
Steps = dict[tuple[str, str], int]


def steps(shape: str, tree: set[str], prefixed: bool) -> Iterator[tuple[str, str]]:
    """The way of a string through a tree of prefixes.

    Where the tree ends, the string goes back to the start, as where words are joined. If strings are
    `prefixed`, it stays with the state before, so that what follows a prefix is learnt apart from it.
    """
    state = ""
    for symbol in shape:
        yield state, symbol
        following = state + symbol
        state = following if following in tree else state if prefixed else ""
    yield state, ""


class Automaton:
    """A prefix tree of strings whose compatible states are merged (the ALERGIA method)."""

    def __init__(self, taken: Steps, tree: set[str], prefixed: bool = False, alpha: float = 0.05) -> None:
        self.prefixed = prefixed
        prefixes = ["", *sorted(tree)]
        place = {prefix: at for at, prefix in enumerate(prefixes)}
        self.ends, self.seen = [0] * len(prefixes), [0] * len(prefixes)
        self.next: list[dict[str, int]] = [{} for _ in prefixes]
        self.taken: list[dict[str, int]] = [{} for _ in prefixes]
        self.width = math.sqrt(0.5 * math.log(2 / alpha))
        for prefix in prefixes[1:]:
            self.next[place[prefix[:-1]]][prefix[-1]] = place[prefix]
        for (prefix, symbol), count in taken.items():
            state = place[prefix]
            self.seen[state] += count
            if symbol:
                self.taken[state][symbol] = count
            else:
                self.ends[state] = count
        self._merge()

    def _alike(self, a: int, b: int) -> bool:
        """Hoeffding's bound on the shares of endings and of every next symbol, for all that follows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            if min(n, m) < _LEAST_SEEN:
                continue
            bound = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / n - self.taken[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and those that follow it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            self.seen[a] += self.seen[b]
            for symbol, count in self.taken[b].items():
                self.taken[a][symbol] = self.taken[a].get(symbol, 0) + count
            for symbol, target in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def _merge(self) -> None:
        kept, place = [0], 0
        known = {0}
        while place < len(kept):
            state = kept[place]
            for symbol in sorted(self.next[state]):
                target = self.next[state][symbol]
                if target in known:
                    continue
                others = [state, *kept] if self.prefixed else kept
                same = next((other for other in others if self._alike(other, target)), None)
                if same is None:
                    kept.append(target)
                    known.add(target)
                else:
                    self.next[state][symbol] = same
                    self._fold(same, target)
            place += 1

    def likelihood(self, string: str) -> float:
        """Log-probability of the string; where no training string goes on like it, a new one starts."""
        state, total = 0, 0.0
        for symbol in _symbols(string):
            if symbol not in self.taken[state]:
                state, total = 0, total + math.log(_RARE)
            total += math.log(max(_RARE, self.taken[state].get(symbol, 0) / max(1, self.seen[state])))
            state = self.next[state].get(symbol, state if self.prefixed else 0)
        return total + math.log(max(_RARE, self.ends[state] / max(1, self.seen[state])))


@dataclass
class CredentialFormats:
    """An automaton per kind of credential, and one of ordinary strings."""

    kinds: list[Automaton]
    ordinary: Automaton

    def advantage(self, value: str) -> float:
        """Log-likelihood ratio of the best credential format to the ordinary one."""
        return max((kind.likelihood(value) for kind in self.kinds), default=-math.inf) - self.ordinary.likelihood(value)

    def spans(self, text: str | None) -> list[Span]:
        """All base spans and, as kind `format`, candidates whose format gives them away."""
        text = text or ""
        found = [span for span, _ in base_matches(text)]
        further = [("format", *match.span()) for match in candidates(text, found)
                   if self.advantage(match[0]) > _EVIDENCE]
        order = [*PATTERNS, "format"]
        return sorted(found + further, key=lambda span: (span[1], order.index(span[0])))


def learn_formats(labelled: DataFrame | Iterable[tuple[str, str]]) -> CredentialFormats:
    """Learn from all distinct (kind, string) pairs; kind `ordinary` marks strings that are no credentials.

    Those are also learnt as they look in titles and in capitals. Without credentials no string is ever
    reported. Pairs in a DataFrame are counted by Spark: only the prefix trees and how often each of their
    steps was taken reach the driver, whose size doesn't depend on the number of pairs.
    """
    trees, taken = _counted(labelled) if isinstance(labelled, DataFrame) else _counted_here(labelled)
    kinds = sorted(taken.keys() - {_ORDINARY})
    return CredentialFormats([Automaton(taken[kind], trees.get(kind, set()), prefixed=True) for kind in kinds],
                             Automaton(taken.get(_ORDINARY, {}), trees.get(_ORDINARY, set())))


def _least_seen(strings: int) -> int:
    """How many of the strings must begin with a prefix that becomes a state."""
    return max(_LEAST_SEEN, -(-strings // _SHARE))


def _counted_here(labelled: Iterable[tuple[str, str]]) -> tuple[dict[str, set[str]], dict[str, Steps]]:
    forms = {(kind, form) for kind, value in labelled
             for form in ((value, value.capitalize(), value.upper()) if kind == _ORDINARY else (value,))}
    shapes = [(kind, _symbols(form)) for kind, form in forms]
    strings = Counter(kind for kind, _ in shapes)
    begun = Counter((kind, shape[:size]) for kind, shape in shapes for size in range(1, min(len(shape), _DEPTH) + 1))
    trees: dict[str, set[str]] = {kind: set() for kind in strings}
    for (kind, prefix), seen in begun.items():
        if seen >= _least_seen(strings[kind]):
            trees[kind].add(prefix)
    taken = {kind: Counter() for kind in strings}
    for kind, shape in shapes:
        taken[kind].update(steps(shape, trees[kind], kind != _ORDINARY))
    return trees, taken


def _counted(labelled: DataFrame) -> tuple[dict[str, set[str]], dict[str, Steps]]:
    """Per kind, the prefixes that many strings begin with, and the steps that all strings take among them."""
    value = F.col("value")
    title = F.concat(F.upper(F.substring(value, 1, 1)), F.lower(F.substring(value, 2, 1 << 30)))
    forms = F.when(F.col("kind") == _ORDINARY, F.array(value, title, F.upper(value))).otherwise(F.array(value))
    tables = StoredTables(labelled.sparkSession, "credential-formats")
    shapes = tables.store(labelled.select("kind", F.explode(forms).alias("value")).distinct()
                          .groupBy("kind", F.translate("value", _CHARACTERS, _CLASSES).alias("shape"))
                          .agg(F.count(F.lit(1)).alias("n")))
    strings = {row["kind"]: row["n"] for row in shapes.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    if not strings:
        return {}, {}
    trees: dict[str, set[str]] = {kind: set() for kind in strings}
    sizes = F.sequence(F.lit(1), F.least(F.length("shape"), F.lit(_DEPTH)))
    begun = (shapes.where("shape != ''")
             .select("kind", F.explode(F.transform(sizes, lambda size: F.substring("shape", F.lit(1), size))).alias("prefix"), "n")
             .groupBy("kind", "prefix").agg(F.sum("n").alias("seen")))
    least = F.create_map(*(F.lit(part) for kind, count in strings.items() for part in (kind, _least_seen(count))))
    for row in begun.where(F.col("seen") >= least[F.col("kind")]).collect():
        trees[row["kind"]].add(row["prefix"])

    def count_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for kind, shape, n in batch.itertuples(index=False):
                for step in steps(shape, trees[kind], kind != _ORDINARY):
                    found[kind, *step] += n
        yield pd.DataFrame([(*step, n) for step, n in found.items()], columns=["kind", "prefix", "symbol", "n"])

    counted = (shapes.mapInPandas(count_steps, "kind string, prefix string, symbol string, n bigint")
               .groupBy("kind", "prefix", "symbol").agg(F.sum("n").alias("n")))
    taken: dict[str, Steps] = {kind: {} for kind in strings}
    for row in counted.collect():
        taken[row["kind"]][row["prefix"], row["symbol"]] = row["n"]
    tables.drop(shapes)
    return trees, taken


def common_strings(docs: DataFrame, least_groups: int = 5) -> DataFrame:
    """(kind, value) of the strings that are surely no credentials and that different texts share.

    Texts fall into 64 groups by their hash, copies into the same one. A string is common if it stands in
    texts of several groups, which takes one number per string to tell.
    """
    strings = F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]+"), F.lit(0)))
    group = F.expr("shiftleft(1L, CAST(pmod(xxhash64(text), 64) AS INT))")
    return (docs.select(group.alias("text_group"), F.explode(strings).alias("value")).where(F.col("value").rlike(_PLAIN))
            .groupBy("value").agg(F.bit_or("text_group").alias("groups"))
            .where(F.bit_count("groups") >= least_groups).select(F.lit(_ORDINARY).alias("kind"), "value"))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(kind, value) of all documents: what the patterns find, and common strings."""
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": span[0], "value": value} for span, value in base_matches(text or "")] for text in texts])

    found = docs.select(F.explode(labelled("text")).alias("found")).select("found.*").distinct()
    return found.unionByName(common_strings(docs))


def secret_spans(formats: CredentialFormats, text: Column) -> Column:
    """Column of arrays of (kind, start, end); offsets count code points, the end is exclusive."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in formats.spans(text)] for text in texts])

    return find(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of each base kind, their digest, and all spans as kind:start:end."""
    docs = text_table(spark, tables_dir, "documents")
    formats = learn_formats(labelled_strings(docs))
    found = docs.select("doc_id", secret_spans(formats, F.col("text")).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint")
    base = F.filter("found", lambda span: span["kind"] != "format")
    return found.select("doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))


def without_secrets(text: str | None, spans: list[Span], mark: str = "[removed]") -> str | None:
    """The text with every span, overlapping ones together, replaced by `mark`."""
    if not text:
        return text
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(formats: CredentialFormats, text: Column) -> Column:
    """The text with its secrets replaced; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([without_secrets(text, formats.spans(text)) for text in texts], dtype=object)

    return redact(text)
