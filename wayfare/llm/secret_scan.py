"""Secrets in text: a trigram index picks the documents that each rule must read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import TEXT_KEYS, broadcast_if_small, plain, settled, text_keys


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the given group must be at least."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _literal_runs(parsed, runs: frozenset) -> frozenset:
    """Every way through a parsed pattern as its runs of literal characters.

    A way is a tuple of runs; the last one is still open. Where the pattern
    leaves characters free the open run ends, which can only weaken the query.
    """
    broken = lambda ways: frozenset(way if not way[-1] else (*way, "") for way in ways)
    for code, value in parsed:
        if code is op.LITERAL:
            runs = frozenset((*way[:-1], way[-1] + chr(value).lower()) for way in runs)
        elif code is op.SUBPATTERN:
            runs = _literal_runs(value[-1], runs)
        elif code is op.BRANCH:
            runs = frozenset().union(*(_literal_runs(branch, runs) for branch in value[1]))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1) and value[2][0][0] is op.LITERAL:
            runs = runs | _literal_runs(value[2], runs)
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            runs = broken(_literal_runs(value[2], broken(runs)))
        elif code is not op.AT:
            runs = broken(runs)
    return runs


def trigram_query(pattern: str) -> frozenset[frozenset[str]] | None:
    """Which trigrams a text must have to match: any of the sets, all of its members.

    Trigrams are in lower case. None if some way through the pattern has no
    literal run of three characters, so that every text has to be read.
    """
    ways = _literal_runs(_parser.parse(pattern), frozenset({("",)}))
    clauses = frozenset(frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in ways)
    return None if frozenset() in clauses else clauses


def trigram_postings(docs: DataFrame, trigrams: list[str], text_col: str = "text") -> DataFrame:
    """The index: the texts that have each of the given trigrams, in either case."""
    lowered = F.lower(plain(text_col))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(lowered, t))
    return docs.select(*text_keys(text_col), F.explode(present).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> DataFrame | None:
    """For each text, the indexed rules whose trigram query it meets; None if no rule is indexed."""
    clauses = [(rule.kind, n, clause) for rule in rules
               for n, clause in enumerate(trigram_query(rule.pattern) or ())]
    if not clauses:
        return None
    terms = F.array(*[F.struct(F.lit(t).alias("trigram"), F.lit(kind).alias("kind"), F.lit(n).alias("clause"),
                               F.lit(len(clause)).alias("needed"))
                      for kind, n, clause in clauses for t in sorted(clause)])
    asked = docs.sparkSession.range(1).select(F.inline(terms))
    postings = trigram_postings(docs, sorted({t for _, _, clause in clauses for t in clause}), text_col)
    met = (postings.join(F.broadcast(asked), "trigram")  # one row for each trigram of the rules
           .groupBy(*TEXT_KEYS, "kind", "clause", "needed").count().filter("count = needed"))
    return met.groupBy(*TEXT_KEYS).agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: Rule) -> Column:
    """Start and end of the rule's matches, in characters, leftmost and without overlap.

    What stands between the matches and the matches themselves, in turn, make up
    the text; so their running lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.char_length)
    steps = F.arrays_zip(F.transform(F.split(text, rule.pattern), F.char_length).alias("gap"),
                         lengths(0).alias("match"), lengths(rule.group).alias("value"))
    spans = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        found = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.min_chars, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(steps, start, step)["spans"]).otherwise(
        F.array().cast(spans))


def _labelled(place: int, kind: str) -> Callable[[Column], Column]:
    """Adds a rule's place and kind to a span."""
    return lambda span: F.struct(span["start"].alias("start"), F.lit(place).alias("rule"),
                                 F.lit(kind).alias("kind"), span["end"].alias("end"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Add the column ``secrets``: an array of ``start, rule, kind, end``, in this order.

    Each rule's pattern becomes a Boolean query of trigrams. Only the texts that
    meet it are searched with the pattern; rules without a query search all.
    ``rule`` is the rule's place in ``rules``; ends are exclusive. An input
    column named ``secrets`` is replaced. Empty and null texts have no secrets.
    """
    found = candidates(docs, rules, text_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), *text_keys(text_col))
    rows = rows.withColumn("kinds", F.array().cast("array<string>")) if found is None else rows.join(
        broadcast_if_small(settled(found), 100_000), TEXT_KEYS, "left")
    text = plain(f"d.`{text_col}`")
    none = F.array().cast("array<struct<start:int,end:int>>")
    parts = []
    for n, rule in enumerate(rules):
        spans = rule_spans(text, rule)
        if trigram_query(rule.pattern) is not None:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
        parts.append(F.transform(spans, _labelled(n, rule.kind)))
    return rows.select(*[F.col(f"d.`{c}`") for c in docs.columns if c != "secrets"],
                       F.array_sort(F.concat(*parts)).alias("secrets"))
