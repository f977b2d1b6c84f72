"""Detect licences in texts with ordered signature rules, in Spark expressions alone.

A rule's pattern runs only on texts that hold its keyword. All matches of a
text are intervals of it, and a match that lies inside one of a rule with the
same or a better priority is dropped, so "Apache License 2.0" is not also
reported as an unnamed licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.llm.license_rules import Rule, license_rules

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH = "array<struct<begin:int,end:int,priority:int,label:string>>"


#: Matches that are collected before they are put aside; appending to one long array would copy it each time.
_BLOCK = 200


def _nothing() -> Column:
    return F.struct(F.array().cast(f"array<{_MATCH}>").alias("full"), F.array().cast(_MATCH).alias("last"))


def _append(found: Column, match: Column) -> Column:
    room = F.size(found["last"]) < _BLOCK
    full = F.when(room, found["full"]).otherwise(F.concat(found["full"], F.array(found["last"])))
    return F.struct(full.alias("full"), F.when(room, F.concat(found["last"], F.array(match))).otherwise(F.array(match)).alias("last"))


def _all(found: Column) -> Column:
    return F.concat(F.flatten(found["full"]), found["last"])


def _once(value: Column) -> Column:
    """Compute a value once per row; without the generator Spark repeats it wherever it is used, loops included."""
    return F.explode(F.array(value))


def _rule_table(rules: list[Rule]) -> Column:
    """The rules as one constant array, grouped by keyword so that each keyword is looked for once."""
    by_keyword: dict[str, list[Rule]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    one = lambda r: F.struct(F.lit(rf"(?<= ){r.pattern}(?= )").alias("pattern"), F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"))
    return F.array(*(F.struct(F.lit(k).alias("keyword"), F.array(*map(one, own)).alias("rules")) for k, own in by_keyword.items()))


def _intervals(text: Column, rule: Column) -> Column:
    """Where the rule's pattern matches: the lengths of what lies between matches and of the matches add up."""
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    gaps = F.transform(F.call_function("split", text, rule["pattern"]), F.length)
    start = F.struct(F.lit(0).alias("at"), _nothing().alias("matches"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        match = F.struct(begin.alias("begin"), end.alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), _append(state["matches"], match).alias("matches"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, start, add, lambda state: _all(state["matches"]))


def outermost(matches: Column) -> Column:
    """Drop matches inside others of the same or a better priority; of equal intervals the better rule stays.

    Matches are taken by their begin, longer ones first, so whatever holds a
    match comes before it. For each priority it is enough to know the match
    that reaches farthest, so matches are not compared in pairs.
    """
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["begin"].alias("begin"), (-m["end"]).alias("back"), m["priority"].alias("priority"), m["label"].alias("label"))))
    reach = F.transform(F.array_distinct(F.transform(matches, lambda m: m["priority"])), lambda p: F.struct(p.alias("priority"), F.lit(-1).alias("end"), F.lit(-1).alias("begin")))
    start = F.struct(reach.alias("reach"), _nothing().alias("kept"))

    def add(state: Column, m: Column) -> Column:
        end = -m["back"]
        match = F.struct(m["begin"].alias("begin"), end.alias("end"), m["priority"].alias("priority"), m["label"].alias("label"))
        larger = lambda r: (r["end"] > end) | ((r["end"] == end) & (r["begin"] < m["begin"]))
        beaten = F.exists(state["reach"], lambda r: ((r["priority"] < m["priority"]) & (r["end"] >= end)) | ((r["priority"] == m["priority"]) & larger(r)))
        own = F.struct(m["priority"].alias("priority"), end.alias("end"), m["begin"].alias("begin"))
        farther = F.transform(state["reach"], lambda r: F.when((r["priority"] == m["priority"]) & (end > r["end"]), own).otherwise(r))
        return F.struct(farther.alias("reach"), F.when(beaten, state["kept"]).otherwise(_append(state["kept"], match)).alias("kept"))

    return F.when(F.size(matches) < 2, matches).otherwise(F.aggregate(ordered, start, add, lambda state: _all(state["kept"])))


def plain_words(text: Column) -> Column:
    """All words of a text, A-Z in lower case, with one space before, between and after them."""
    # These two capitals would turn into ASCII letters.
    lower = F.when(text.rlike("[\u0130\u212A]"), F.translate(text, _CAPITALS, _CAPITALS.lower())).otherwise(F.lower(text))
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _BETWEEN_WORDS, " ")


def _spaces(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def count_words(words: Column) -> Column:
    """The number of words in what ``plain_words`` returns."""
    return (_spaces(words) - 1).cast("bigint")


def phrase_places(words: Column, phrases: list[str]) -> tuple[Column, Column, Column]:
    """How often two or more phrases stand in ``words``, and the first and the last word that one starts at."""
    count, first, last = F.lit(0), [], []
    for phrase in phrases:
        held = F.contains(words, F.lit(f" {phrase} "))
        count += F.when(held, F.regexp_count(words, F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0)
        first.append(F.when(held, _spaces(F.substring_index(words, f" {phrase} ", 1))))
        last.append(F.when(held, count_words(words) - _spaces(F.substring_index(words, f" {phrase} ", -1)) - len(phrase.split())))
    return count.cast("bigint"), F.least(*first).cast("bigint"), F.greatest(*last).cast("bigint")


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``words`` (see ``plain_words``) and ``matches``: begin and end in it, priority and label.

    A null text counts as empty. Existing columns of these names are replaced,
    all others are kept.
    """
    held = F.filter(_rule_table(license_rules() if rules is None else rules), lambda group: F.contains(F.col("words"), group["keyword"]))
    found = F.flatten(F.transform(F.flatten(F.transform(held, lambda group: group["rules"])), lambda rule: _intervals(F.col("words"), rule)))
    plain = documents.drop("words", "matches").select("*", _once(plain_words(F.coalesce("text", F.lit("")))).alias("words"))
    return plain.select("*", _once(found).alias("all_matches")).withColumn("matches", outermost(F.col("all_matches"))).drop("all_matches")
