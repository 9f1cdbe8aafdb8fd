"""Secret scan by assignment-aware lexing.

Source code and configuration files give names to their literals.  The scan
reads every ``name = value`` (also ``:``, ``:=``, ``=>``, ``name: type =`` and
``#define name``), takes the value apart into strings, brackets and operators, follows
constants that are assigned on to other names, and scores each literal by the
names it reaches: a random-looking value called ``db_password`` is a secret,
the same value called ``colour`` is not.  Three fixed patterns (labelled
credentials, access key ids, long hexadecimal runs) are always reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Kinds of finding, in the order that ties at one position take.
KINDS = ("assign", "access", "hex", "literal")

_LABELLED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_LABELLED, _MIN_ACCESS = 12, 18

#: An assignment sign, and the end of the name before it.
_SIGN = re.compile(r":=|=>|(?<![=!<>:])[=:](?![=:/])")
_NAME = re.compile(r"""([A-Za-z_$][\w$.-]*)["'`\]]{0,2}\Z""", re.A)
_DEFINE = re.compile(r"#[\x20\t]*define[\x20\t]+(\w+)(?=[\x20\t])", re.A)

#: Strings with a prefix such as b, r or f; an escaped quote doesn't end one.
_STRING = re.compile(r"""(?:[bBrRfFuUL]{1,2}|u8|[$@]{1,2})?(?:"{3}((?:\\[\s\S]|(?!"{3})[^\\])*+)"{3}|'{3}((?:\\[\s\S]|(?!'{3})[^\\])*+)'{3}"""
                     r"""|"((?:\\.|[^"\\\n])*+)"|'((?:\\.|[^'\\\n])*+)'|`((?:\\[\s\S]|[^`\\])*+)`)""")
_BARE = re.compile(r"""(?![=:])[^\s"'`,;(){}\[\]<>]+""")
_BARE_IN_BRACKETS = re.compile(r"""[^\s"'`,;(){}\[\]<>=:]+""")
_GAP, _WIDE_GAP = re.compile(r"(?:[\x20\t]|\\\n)*"), re.compile(r"\s*")
#: What joins two values of one expression.
_JOINT = re.compile(r"(?:or|and|if|else)\b|\|\||&&|\?\?|[?+.%]")

#: Words in a name that tell of a secret, with their weight; a value needs a score of 1.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.8, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "private": 0.6, "key": 0.4, "auth": 0.5, "access": 0.3, "bearer": 0.8,
    "api": 0.3, "signature": 0.5, "encryption": 0.4, "session": 0.3, "client": 0.1,
}


@dataclass(frozen=True)
class Finding:
    """``start`` and ``end`` are code points; the secret itself begins at ``value``."""

    kind: str
    start: int
    end: int
    value: int


def _sensitivity(name: str) -> float:
    parts = re.findall(r"[a-z]+", re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower())
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in set(parts)))


def _randomness(value: str) -> float:
    """0 for words and placeholders, towards 1 for long values that mix many signs."""
    if len(value) < 8 or " " in value:
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = bool(re.search("[a-z]", value)) + bool(re.search("[A-Z]", value)) + bool(re.search("[^A-Za-z]", value))
    return 0.0 if kinds < 2 else min(1.0, entropy / 4)


def _name_before(text: str, end: int) -> str:
    """The name that stands before a sign, with any number of blanks between them."""
    while end and text[end - 1] in " \t":
        end -= 1
    room = 64
    while (name := _NAME.search(text, max(0, end - room), end)) and name.start() == end - room > 0:
        room *= 4
    return name[1] if name else ""


@dataclass
class _Binding:
    """What an assignment gives to its name: literals by position, and other names.

    The first of ``names`` is its own; any other only tells how sensitive it is."""

    names: list[str]
    literals: list[tuple[int, int]]
    others: list[str]


def _expression(text: str, at: int) -> tuple[list[tuple[int, int]], list[str], int]:
    """The literals and names in the value that begins at a place, and where its first part ends.

    Strings may have prefixes, stand in brackets, in calls or behind an operator.  A
    value ends with its line unless a bracket is open.
    """
    literals, others, first, depth, open_ = [], [], 0, 0, True
    while True:
        at = (_WIDE_GAP if depth else _GAP).match(text, at).end()
        sign = text[at:at + 1]
        if part := _STRING.match(text, at):
            literals.append(part.span(part.lastindex))
            at, open_ = part.end(), False
        elif sign and sign in "([":
            at, depth, open_ = at + 1, depth + 1, True
            continue
        elif sign and sign in ")]" and depth:
            at, depth, open_ = at + 1, depth - 1, False
        elif sign == "," and depth:
            at, open_ = at + 1, True
        elif not open_ and (part := _JOINT.match(text, at)):
            at, open_ = part.end(), True
        elif open_ and (part := (_BARE_IN_BRACKETS if depth else _BARE).match(text, at)):
            at, open_ = part.end(), False
            if text[at:at + 1] not in ("(", "["):  # else it is what is called
                literals.append(part.span())
                others.append(part[0])
        else:
            return literals, others, first or at
        first = first or at


def _is_type(said: str) -> bool:
    """Whether the words between ``:`` and ``=`` can be a type, such as ``dict[str, str] | None``."""
    depth = 0
    for c in said:
        depth += (c in "[<(") - (c in "]>)")
        if depth < 0 or not depth and not (c.isalnum() or c in "_$.?!&'*| \t]>)"):
            return False
    return not depth and not said.isspace() and said != ""


def _bindings(text: str) -> list[_Binding]:
    """All assignments of a text, with ``name: type = value`` as one."""
    found = []
    colon = None  # if the last sign was one: its binding, where its value begins and where the first part of that ends
    for sign in _SIGN.finditer(text):
        own = name = _name_before(text, sign.start())
        literals, others, first = _expression(text, sign.end())
        if colon and sign[0] == "=" and literals and colon[2] <= sign.start() and _is_type(text[colon[1]:sign.start()]):
            before, at, end = colon
            name = before.names[0]
            # A type is no value; one with digits, or with a further word behind it, may be.
            if not re.search(r"\d", text[at:end]) and not text[end:sign.start()].strip()[:1].isalnum():
                before.literals, before.others = [], []
        colon = None
        if name and literals:
            # In prose the words after a colon are no type, so both names count.
            found.append(_Binding([name, own], literals, others))
        if name and sign[0] == ":":
            colon = found[-1] if literals else _Binding([name], [], []), sign.end(), first
    for name in _DEFINE.finditer(text):
        literals, others, _ = _expression(text, name.end())
        found.append(_Binding([name[1]], literals, others))
    return found


def _literals(text: str) -> Iterator[Finding]:
    """Literals whose own name, or a name they are assigned on to, is sensitive.

    Constants are followed whether they are assigned before or after their use, and
    through any number of names.
    """
    bindings = _bindings(text)
    of_name: dict[str, list[_Binding]] = {}
    for b in bindings:
        of_name.setdefault(b.names[0], []).append(b)
    reached: dict[int, float] = {}
    # The most sensitive names go first, so each binding is visited once.
    todo = sorted(((max(map(_sensitivity, b.names)), i, b) for i, b in enumerate(bindings)), key=lambda t: t[:2])
    while todo:
        score, i, b = todo.pop()
        if id(b) in reached or not score:
            continue
        reached[id(b)] = score
        todo += [(score, i, target) for name in b.others for target in of_name.pop(name, ())]
    told: dict[tuple[int, int], float] = {}
    for b in bindings:
        for span in b.literals:
            told[span] = max(told.get(span, 0.0), reached.get(id(b), 0.0))
    for (start, end), score in told.items():
        if score and text[start:end] not in of_name and score + _randomness(text[start:end]) >= 1.6:
            yield Finding("literal", start, end, start)


def scan(text: str) -> list[Finding]:
    """All findings in a text by position; literals that a fixed pattern covers are left to it."""
    found = []
    assigns = "=" in text or ":" in text
    if assigns:
        found += [Finding("assign", *m.span(), m.start(2)) for m in _LABELLED.finditer(text)
                  if len(m[2]) >= _MIN_LABELLED]
    if "AKIA" in text:
        found += [Finding("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)
                  if len(m[0]) >= _MIN_ACCESS]
    found += [Finding("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    if assigns:
        fixed = sorted((f.start, f.end) for f in found)
        starts, reach = [a for a, _ in fixed], [0, *accumulate((b for _, b in fixed), max)]
        found += [new for new in _literals(text) if reach[bisect_left(starts, new.end)] <= new.start]
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([[{"kind": f.kind, "start": f.start, "end": f.end} for f in scan(t.as_py() or "")]
                     for t in texts], _SPANS)


def _redacted(text: str | None, mark: str) -> str | None:
    if not text:
        return text
    out, at = [], 0
    for start, end in sorted((f.value, f.end) for f in scan(text)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if at else text


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    It replaces a column of that name; all others stay.  A NULL or empty text
    has an empty array.  Every row is scanned by itself and in full.
    """
    spans = arrow_udf(_spans, "array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn("secrets", spans(F.coalesce(F.col(text), F.lit(""))))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret value in ``text`` replaced by ``mark``; NULL stays NULL."""
    @arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([_redacted(t.as_py(), mark) for t in texts], pa.string())

    return docs.withColumn(text, redacted(F.col(text)))


def span_list(secrets: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
