"""Line-first cleaning: drop bad lines, then reject texts that lose too much.

Every line is judged on its own by punctuation, navigation and boilerplate
rules; lines that fail go.  A document is rejected when what remains of it is a
small part of what it had, or when its text as a whole fails the basic rules
(too few words, or mostly repeated phrases).

Everything is a column expression over one row, so nothing is shuffled and a
long text costs what its length costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words, as a character class and as a list.
_SPACE_CLASS = r"[\x20\x09-\x0D]"
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "[#*$%&|<>]"

#: Phrases of page furniture, looked for in lower-cased lines.
BOILERPLATE = (
    r"all rights reserved|\bcookies?\b|\bjavascript\b|privacy policy|terms of (use|service)"
    r"|sign up for|subscribe to|click here|read more|share (this|on)|powered by|lorem ipsum")

#: Characters that part the entries of a menu, and runs that mark a line as noise.
SEPARATORS = "|>»·•"
NOISE = ("!!", "##", "**", "$$", "%%", "&&", "||", "<<", ">>")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules.

    ``max_separators``: share of a line's words that may be bare separators
    such as ``|``; menus are full of them.  ``max_noise``: share of its words
    that may carry a run of symbols (``###``, ``!!``).  ``max_entry``: letters a
    line without closing punctuation may have and still count as a menu entry.
    ``max_boilerplate``: a line with a boilerplate phrase goes only if it is no
    longer than this, so that prose that mentions a cookie stays.
    ``min_left``: share of the letters of a text that must remain.
    """

    max_separators: float = 0.2
    max_noise: float = 0.3
    max_entry: int = 25
    max_boilerplate: int = 160
    min_left: float = 0.5
    min_words: int = 50
    max_repeated: float = 0.5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE_CLASS + "+"), "")


def _removed(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _any(line: Column, parts: Iterable[str]) -> Column:
    return reduce(or_, (line.contains(part) for part in parts))


def line_fails(line: Column, rules: LineRules) -> Column:
    """True for a line that breaks a rule; counts only what a quick look has found."""
    n_words = F.size(F.split(line, " "))
    separators = F.regexp_count(line, F.lit(f"(?<![^ ])[{SEPARATORS}]+(?![^ ])"))
    noise = F.regexp_count(line, F.lit(r"!!+|([#*$%&|<>])\1+"))
    ended = F.substring(line, -4, 4).rlike(r"[.!?:;…。！？]")
    return ((_any(line, SEPARATORS) & (separators > n_words * rules.max_separators))
            | (_any(line, NOISE) & (noise > n_words * rules.max_noise))
            | ((F.length(line) <= rules.max_entry) & ~ended)
            | ((F.length(line) <= rules.max_boilerplate) & F.lower(line).rlike(BOILERPLATE)))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Hashes of the windows are sorted with their positions in the low bits.
    Neighbours with equal high bits may be repeated windows; sorted once more by
    their whole hashes, those that are show.  The answer is the length of the
    union of their spans.
    """
    shift = F.length(F.bin(F.size(words).cast("long")))

    def of_grams(grams: Column) -> Column:
        packed = F.sort_array(F.transform(grams, lambda h, i: F.call_function(
            "shiftleft", F.call_function("shiftright", h, shift), shift).bitwiseOR(i.cast("long"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
            _bind(F.struct(packed.alias("order"), shift.alias("shift"), grams.alias("grams")), of_order))

    def of_order(bound: Column) -> Column:
        order, bits = bound["order"], bound["shift"]

        def same(v, j):
            return F.coalesce(F.call_function("shiftright", v.bitwiseXOR(F.get(order, j)), bits) == 0, F.lit(False))

        at = F.transform(
            F.filter(order, lambda v, j: same(v, j + 1) | same(v, j - 1)),
            lambda v: v - F.call_function("shiftleft", F.call_function("shiftright", v, bits), bits))
        return _bind(F.sort_array(F.transform(at, lambda p: F.struct(
            F.get(bound["grams"], p.cast("int")).alias("gram"), p.alias("at")))), of_windows)

    def of_windows(windows: Column) -> Column:
        def same(v, j):
            return F.coalesce(F.get(windows, j)["gram"] == v["gram"], F.lit(False))

        at = F.sort_array(F.transform(F.filter(windows, lambda v, j: same(v, j + 1) | same(v, j - 1)), lambda v: v["at"]))
        # Each window adds three words, less what the one before has covered.
        return F.aggregate(
            at, F.struct(F.lit(0).cast("long").alias("total"), F.lit(-3).cast("long").alias("last")),
            lambda s, p: F.struct((s["total"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("total"),
                                  p.alias("last")),
            lambda s: s["total"])

    grams = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_bind(grams, of_grams))


def judge_quality(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """``docs`` with its verdict and what it rests on.

    Added columns: ``clean_text`` (the lines that pass, joined as they were),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words inside repeated
    three-word windows), ``base_failed`` and ``kept``.  They replace columns of
    the same name; all others stay.  A NULL or blank text has no words and is
    rejected; its ``clean_text`` is empty.  Repeated rows are judged alike.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    by_word, by_line = "_quality_words", "_quality_lines"
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    found = docs.withColumns({
        by_word: _bind(_words(value), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"))),
        by_line: _bind(lines, lambda each: F.struct(
            (F.size(each) - F.size(F.array_distinct(each))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(each, lambda line: ~line_fails(line, rules)), "\n").alias("clean_text"))),
    })
    found = found.withColumns({
        "clean_text": F.col(f"{by_line}.clean_text"),
        "n_words": F.col(f"{by_word}.n_words"),
        "word_chars": F.col(f"{by_word}.word_chars"),
        "n_symbols": _removed(value, _SYMBOLS).cast("long"),
        "n_dup_lines": F.col(f"{by_line}.n_dup_lines"),
        "n_repeat_words": F.col(f"{by_word}.n_repeat_words"),
    }).drop(by_word, by_line)
    failed = ((F.col("n_words") < rules.min_words)
              | (F.col("n_repeat_words") > F.col("n_words") * rules.max_repeated))
    left = F.length(F.regexp_replace("clean_text", _SPACE_CLASS + "+", ""))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= F.col("word_chars") * rules.min_left))
