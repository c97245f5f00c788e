"""Quality verdicts from a table of thresholds over word, symbol and line counts.

``measure`` counts what the rules need and ``judge`` compares the counts with a
rule table. Both are plain Spark expressions, so all rules together are part of
one projection over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in the windows whose repetition counts.
WINDOW = 8
WHITE, SYMBOL = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on be by this are or an at from "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine auch "
    "de la le et les des en un une du que est pour dans qui sur au par plus pas "
    "el y los las una se del con por para es no lo como al su"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds on a count, in percent of another one if ``per`` names it."""

    name: str
    count: str
    per: str | None = None
    at_least: int | None = None
    at_most: int | None = None


#: Texts too short or too repetitive to judge any further.
BASE_RULES = (
    Rule("few_words", "n_words", at_least=20),
    Rule("repeated_windows", "n_repeat_words", "n_words", at_most=30),
)

#: Thresholds after Rae et al. 2021 (Gopher) and Raffel et al. 2020 (C4).
RULES = (
    *BASE_RULES,
    Rule("short_words", "word_chars", "n_words", at_least=300),
    Rule("long_words", "word_chars", "n_words", at_most=1000),
    Rule("symbols", "n_symbols", "n_words", at_most=10),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=5),
    Rule("shouting", "n_upper_words", "n_words", at_most=30),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=30),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count(values: Column, wanted: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, wanted))


def _covered(starts: Column) -> Column:
    """Words that windows beginning at these places cover, each word once."""
    longer = lambda done, start: F.struct(
        (done["words"] + WINDOW - F.greatest(F.lit(0), done["end"] - start)).alias("words"), (start + WINDOW).alias("end"))
    return F.aggregate(
        F.array_sort(starts), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), longer, lambda done: done["words"])


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur more than once, the first occurrence included."""
    def repeated(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        same = lambda order, i, window: F.coalesce(F.get(order, i)["window"] == window, F.lit(False))
        starts = _bind(placed, lambda order: F.transform(F.filter(
            order, lambda x, i: same(order, i - 1, x["window"]) | same(order, i + 1, x["window"])), lambda x: x["at"]))
        # most texts repeat nothing, which a hash set tells without sorting
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_covered(starts))

    def doubled(windows: Column, width: int) -> Column:
        """Hashes of windows twice as wide, from two neighbouring ones each; the last ones lack words."""
        return _bind(windows, lambda half: F.zip_with(
            half, F.slice(half, width + 1, F.size(half)), lambda a, b: F.xxhash64(a, b)))

    windows = reduce(doubled, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word)))
    whole = F.slice(windows, 1, F.size(words) - WINDOW + 1)
    return F.when(F.size(words) > WINDOW, _bind(whole, repeated)).otherwise(0)


def measure(text: Column | str) -> Column:
    """Counts of a text as a struct of longs; all are 0 for a NULL or empty one.

    A word is a run without ASCII white space. ``word_chars`` are its code points,
    ``n_upper_words`` those with capitals and no small letters, ``n_lines`` lines with
    a word and ``n_dup_lines`` those equal to an earlier line. ``n_repeat_words``
    are the words in windows of eight that the text holds more than once; windows
    are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    upper = lambda word: (word == F.upper(word)) & (word != F.lower(word))

    def counts(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_stop_words": _count(words, lambda word: F.lower(word).isin(STOP_WORDS)),
            "n_upper_words": _count(words, upper),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*(count.cast("long").alias(name) for name, count in found.items()))

    return _bind(words, lambda words: _bind(lines, lambda lines: counts(words, lines)))


def broken_rules(counts: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that the counts of ``measure`` break, in the order of the table.

    Percentages are compared as whole numbers, so a text exactly at a bound passes.
    """
    def broken(rule: Rule) -> Column:
        value, unit = (counts[rule.count], F.lit(1)) if rule.per is None else (100 * counts[rule.count], counts[rule.per])
        low = F.lit(False) if rule.at_least is None else value < rule.at_least * unit
        return low if rule.at_most is None else low | (value > rule.at_most * unit)

    return F.array_compact(F.array(*(F.when(broken(rule), rule.name) for rule in rules)))


def judge(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """The counts of ``measure`` together with ``broken``, the names of the rules a text breaks.

    A NULL, empty or blank text has no words and breaks the rule of the fewest
    words. The result is one struct column, so no other column is read or replaced.
    """
    names = sorted({name for rule in RULES for name in (rule.count, rule.per) if name})
    return _bind(measure(text), lambda counts: F.struct(
        *(counts[name].alias(name) for name in names), broken_rules(counts, rules).alias("broken")))
