"""Secret scans through a trigram index.

From each rule's pattern follows a Boolean query of trigrams that every match must hold. The index
lists, for each trigram of these queries, the documents whose lower-case text holds it. Intersecting
its lists gives each rule's candidates, and only those are searched with the pattern. A rule without
mandatory trigrams, such as a long run of hex digits, searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orefleet.llm.tables import set_apart

#: Most strings that a part of a pattern is expanded into.
MOST_STRINGS = 64
#: Code points in a chunk of a text, which bounds the way to any place in it.
CHUNK = 1000


@dataclass(frozen=True)
class Rule:
    """A pattern, and the group whose text must have ``least`` characters for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What stands between the lines of a key: white space, quoting, and line ends written as \n.
_BREAK = r"""(?:[\s"'+/,;>#*|]|\\+[nrt]?)*+"""
_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
#: A key without its END line: fields such as DEK-Info, base64 lines, and a last line that may be short.
_CUT_OFF = (
    rf"(?:{_BREAK}[A-Z][A-Za-z-]*+:\x20?[^\s\\\"']++)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]{{1,15}}+(?![\x20\t]*+[^\x20\t\r\n\\\"',;<]))?"
)

#: Kinds in their order for spans that start at the same place.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_END}|{_CUT_OFF})?"),
)
BASE = ("assign", "access", "hex")


def _strings(items) -> set[str] | None:
    """All strings a part of a pattern can match, or None if there are many."""
    found = {""}
    for op, arg in items:
        if op is sre.LITERAL:
            more = {chr(arg).lower()}
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            more = {chr(c).lower() for _, c in arg}
        elif op is sre.SUBPATTERN:
            more = _strings(arg[3])
        elif op is sre.BRANCH:
            each = [_strings(x) for x in arg[1]]
            more = None if None in each else set().union(*each)
        elif op is sre.MAX_REPEAT and arg[1] == 1:
            more = _strings(arg[2])
            more = None if more is None else more | ({""} if arg[0] == 0 else set())
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that a match must hold: of every clause, all trigrams of at least one set."""
    runs, current = [], {""}
    for item in _parser.parse(pattern):
        more = _strings([item])
        if more is not None and len(current) * len(more) <= MOST_STRINGS:
            current = {a + b for a, b in product(current, more)}
        else:
            runs.append(current)
            current = more or {""}
    clauses = []
    for run in [*runs, current]:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            clauses.append([s for s in sorted(sets, key=sorted) if not any(o < s for o in sets)])
    return clauses


def _row_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (``trigram``, ``key``) of the given trigrams over lower-case texts."""
    lower = docs.select(_row_key().alias("key"), F.lower("text").alias("text"))
    held = F.array_compact(
        F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams])
    )
    return lower.select("key", held.alias("held")).select("key", F.explode("held").alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Kinds whose trigram query each document meets: (``key``, ``kinds``)."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    held = trigram_index(docs, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def met(query) -> Column:
        every = lambda s: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(s)])
        return reduce(
            Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in query]
        )

    kinds = F.array_compact(F.array(*[F.when(met(q), F.lit(k)) for k, q in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, combine) -> Column:
    """Running totals of an array. Each pass doubles the number of values that a total covers."""

    def widened(totals, reach):
        return F.transform(
            totals,
            lambda x, i: F.when(i >= reach, combine(x, F.get(totals, i - reach))).otherwise(x),
        )

    def all_passes(v):
        passes = F.sequence(F.lit(0), F.length(F.bin(F.size(v))) - 1)
        return F.aggregate(F.transform(passes, lambda k: F.pow(F.lit(2), k).cast("int")), v, widened)

    return _bound(values, all_passes)


def _spans(rule: Rule, order: int) -> Column:
    """Spans (start, order, kind, end) of a rule's matches, from the texts between them."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    value = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    between = F.split("text", rule.pattern, -1)
    matches = F.zip_with(
        F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("w"), F.length(v).alias("v"))),
        F.slice(between, 1, F.size(whole)),
        lambda m, b: F.struct(F.length(b).alias("gap"), m["w"].alias("size"), m["v"].alias("value")),
    )

    def span(m, end):
        fields = {"start": end - m["size"], "order": F.lit(order), "kind": F.lit(rule.kind), "end": end}
        return F.when(m["value"] >= rule.least, F.struct(*[c.alias(n) for n, c in fields.items()]))

    def placed(found):
        ends = _running(F.transform(found, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        return F.array_compact(F.zip_with(found, ends, span))

    return _bound(matches, placed)


def scanned(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` plus ``secrets``: spans (start, order, kind, end) in code points.

    Matches of one kind are leftmost and do not overlap; spans are sorted by start and kind. A null
    or empty text has none. Rows that share a doc_id are searched one by one. A column that is
    already named ``secrets`` is replaced.
    """
    found = candidates(docs, rules)
    docs, names = set_apart(docs.drop("secrets"), "doc_id", "text")
    docs = docs.withColumn("_key", _row_key())
    joined = docs.join(found, docs["_key"] == found["key"], "left")
    spans = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            wanted = F.array_contains("kinds", rule.kind)
        else:
            wanted = F.col("text").rlike(rule.pattern)
        spans.append(F.when(wanted, _spans(rule, order)).otherwise(F.array()))
    joined = joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_key", "key", "kinds")
    return joined.withColumnsRenamed(names)


def digest(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def _piece(chunks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text that is cut into chunks of ``CHUNK``."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    chunk = lambda i: F.coalesce(F.get(chunks, i), F.lit(""))
    head = F.substring(chunk(first), start % CHUNK + 1, F.least(end - start, F.lit(CHUNK)))
    inner = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    tail = F.substring(chunk(last), F.lit(1), end % CHUNK)
    return F.when(first == last, head).otherwise(F.concat(head, inner, tail))


def _masked(text: Column, spans: Column) -> Column:
    """The texts between sorted spans, joined by ``[SECRET]``."""

    def joined(chunks, found, reach):
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        kept = F.transform(
            found,
            lambda s, i: F.when(s["start"] >= before(i), _piece(chunks, before(i), s["start"])),
        )
        rest = _piece(chunks, F.element_at(reach, -1), F.length(text))
        return F.array_join(F.concat(F.array_compact(kept), F.array(rest)), "[SECRET]")

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    reach = lambda found: _running(F.transform(found, lambda s: s["end"]), F.greatest)
    return _bound(
        spans,
        lambda found: _bound(chunks, lambda c: _bound(reach(found), lambda r: joined(c, found, r))),
    )


def redacted(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; overlapping spans merge."""
    docs, names = set_apart(docs, "doc_id", "text")
    found = scanned(docs, rules)
    text = F.when(F.size("secrets") > 0, _masked(F.col("text"), F.col("secrets")))
    found = found.withColumn("text", text.otherwise(F.col("text"))).drop("secrets")
    return found.withColumnsRenamed(names)
