"""Find credentials in texts, and link the parts of multi-part credentials.

Some secrets have a form that gives them away: an assignment to a name such
as ``password``, an access identifier, a long hexadecimal run. Other parts of
a credential look like ordinary text: a bare 40-character key, a service
endpoint, a user name. These weak candidates are reported only if a part that
completes them lies within a scope of characters around them, which an
interval join of a text's parts decides. The join runs inside each row, so a
corpus is scanned once and nothing is shuffled; all work is done by DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a form of their own, in report order: pattern, the group that must be long enough, and its least length.
STRONG = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Parts that count only beside another: pattern, and the kinds that complete them.
WEAK = {
    "bare_key": (r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
                 r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", ("access",)),
    "endpoint": (r"(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._~:/@%-]+",
                 ("access", "assign")),
    "account": (r"(?i)\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@+-]{3,}",
                ("assign",)),
}
KINDS = [*STRONG, *WEAK]
#: Characters from the end of one part to the start of the next, at most, for them to belong together.
SCOPE = 200
REPLACEMENT = "[secret]"

#: Characters of the pieces that a text is cut into before its secrets are replaced.
PIECE = 1024

#: Elements whose running results are worked out together.
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, what ``combine`` (associative) makes of it and all before it.

    An array that grows by an element is copied each time, so only blocks are
    gathered that way, and then the last results of all blocks.
    """
    def gathered(items: Column) -> Column:
        def add(done: Column, x: Column) -> Column:
            return F.concat(done, F.array(F.when(F.size(done) == 0, x).otherwise(combine(F.get(done, F.size(done) - 1), x))))
        return F.aggregate(items, F.slice(items, 1, 0), add)

    def joined(state: Column) -> Column:
        def carry(block: Column, i: Column) -> Column:
            return F.when(i == 0, block).otherwise(F.transform(block, lambda x: combine(F.get(state["last"], i - 1), x)))
        return F.flatten(F.transform(state["blocks"], carry))

    blocks = _let(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(v) - 1, F.lit(0)) / _BLOCK).cast("int")),
        lambda b: _let(F.slice(v, b * _BLOCK + 1, F.lit(_BLOCK)), gathered)))
    return _let(_let(blocks, lambda b: F.struct(b.alias("blocks"), _let(
        F.transform(b, lambda block: F.get(block, F.size(block) - 1)), gathered).alias("last"))), joined)


def _span(start: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def matches(text: Column, patterns: dict[str, tuple[str, int, int]]) -> Column:
    """The spans of each kind in ``patterns`` in code points, leftmost first and without overlap within a kind.

    ``patterns`` gives a kind's pattern, a group of it and the group's least
    length; shorter ones are dropped after matching. Positions follow from
    the lengths of the matches and of the text between them.
    """
    def lengths(kind: str) -> Column:
        pattern, group, least = patterns[kind]
        whole, value = (F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)), F.length) for g in (0, group))
        between = F.transform(F.split(text, pattern, -1), F.length)
        return F.when(text.rlike(pattern), F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.lit(least).alias("least"), whole.alias("whole"),
            (value if group else whole).alias("value"), between.alias("between")))

    def placed(found: Column) -> Column:
        steps = F.zip_with(found["whole"], F.slice(found["between"], F.lit(1), F.size(found["whole"])), lambda n, gap: n + gap)
        spans = F.zip_with(_running(steps, lambda a, b: a + b), found["whole"],
                           lambda end, n: _span(end - n, found["kind"], end))
        return F.filter(spans, lambda _, i: F.get(found["value"], i) >= found["least"])

    return F.flatten(F.transform(F.array_compact(F.array(*map(lengths, patterns))), placed))


def _completed(parts: Column, scope: int) -> Column:
    """The parts in text order without the weak ones that nothing within ``scope`` completes.

    Matches of a kind don't overlap, so only the nearest of each kind on
    either side matters, however long it is.
    """
    completing = sorted({k for _, others in WEAK.values() for k in others})

    def edges(parts: Column, edge: str) -> Column:
        return F.transform(parts, lambda p: F.struct(
            *[F.when(p["kind"] == KINDS.index(k), p[edge]).alias(k) for k in completing]))

    def nearest(choose: Callable[..., Column]) -> Callable[[Column, Column], Column]:
        return lambda a, b: F.struct(*[choose(a[k], b[k]).alias(k) for k in completing])

    def kept(state: Column) -> Column:
        def near(part: Column, i: Column) -> Column:
            before, after = F.get(state["ends"], i), F.get(state["starts"], i)
            linked = [(part["kind"] == KINDS.index(kind)) & F.coalesce(gap <= scope, F.lit(False))
                      for kind, (_, others) in WEAK.items() for k in others
                      for gap in (part["start"] - before[k], after[k] - part["end"])]
            return reduce(or_, linked, part["kind"] < len(STRONG))
        return F.filter(state["parts"], near)

    return _let(F.struct(
        parts.alias("parts"), _running(edges(parts, "end"), nearest(F.greatest)).alias("ends"),
        F.reverse(_running(F.reverse(edges(parts, "start")), nearest(F.least))).alias("starts")), kept)


def _free(docs: DataFrame, name: str) -> str:
    """A name like ``name`` that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE, into: str = "spans") -> DataFrame:
    """``docs`` with ``into``: every secret's ``start``, ``kind`` (its place in ``KINDS``) and ``end``, in text order.

    Positions count code points from 0, the end excluded. A NULL or empty
    text has no spans. Spans of different kinds may overlap. A column of
    ``docs`` with that name is replaced; all others stay.
    """
    if not 0 < scope <= SCOPE:
        raise ValueError(f"scope must lie between 1 and {SCOPE}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    strong, parts = _free(docs, "strong"), _free(docs, "parts")
    weak = matches(text, {kind: (pattern, 0, 0) for kind, (pattern, _) in WEAK.items()})
    found = docs.withColumn(strong, matches(text, STRONG))
    found = found.withColumn(parts, F.when(F.size(strong) > 0, F.array_sort(F.concat(strong, weak))).otherwise(F.col(strong)))
    linked = F.when(F.size(parts) == F.size(strong), F.col(parts)).otherwise(_completed(F.col(parts), scope))
    result = _free(found, "linked")
    return found.withColumn(result, linked).drop(strong, parts, into).withColumnRenamed(result, into)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The text between two positions, from pieces of ``PIECE`` characters."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
    across = F.concat(F.get(pieces, first).substr(start % PIECE + 1, F.lit(PIECE)),
                      F.array_join(F.slice(pieces, first + 2, last - first - 1), ""),
                      F.coalesce(F.get(pieces, last).substr(F.lit(1), end % PIECE), F.lit("")))
    return F.when(start >= end, "").when(first == last, F.get(pieces, first).substr(start % PIECE + 1, end - start)).otherwise(across)


def redact(docs: DataFrame, text_col: str = "text", replacement: str = REPLACEMENT) -> DataFrame:
    """``docs`` with every secret in its text replaced; texts without one stay as they are."""
    text, found = F.col(text_col), _free(docs, "found")
    spans = F.col(found)

    def replaced(state: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            reached = F.coalesce(F.get(state["reached"], i - 1), F.lit(0))
            return F.when(span["start"] >= reached, F.concat(
                _cut(state["pieces"], reached, span["start"]), F.lit(replacement))).otherwise("")
        rest = _cut(state["pieces"], F.element_at(state["reached"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    reached = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    clean = _let(F.struct(reached.alias("reached"), pieces.alias("pieces")), replaced)
    return find_secrets(docs, text_col, into=found).withColumn(
        text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(found)
