"""Recognise licences by their sentences.

A text is split into sentences, each is normalised and mapped to the identifiers of the known licence sentences that
it matches, and the sequence of identifiers is matched against ordered rules. Line wrapping, comment marks, case and
punctuation do not matter. It is all built-in expressions, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.evaluation import let
from minutebook.llm.license_rules import (
    FALLBACK_RULES,
    KEYWORDS,
    KINDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A full stop other than that of "v. 2", or a line without words. A line that is a licence field is a sentence too.
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[^\p{L}\p{N}\n]{0,20}\n"
_FIELD_LINE = r"(?:spdx-license-identifier|licen[cs]e):[ \t]*\S[^\n]*"
_RULES_TYPE = "array<struct<license: string, strictness: int, pattern: string>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add `licenses`, sorted and named as in SPDX, the most restrictive `license_kind`, and `license_sentences`.

    The last is the evidence: the identifiers of each recognised sentence, in order. A sentence that denies a licence
    counts for nothing. A grant of a licence without a rule is `unknown`. A text without a licence, as a null or empty
    one, has empty lists and the kind `none`. Repeated rows get equal results, other columns pass through unless a
    result has their name, and an empty table gives no rows.
    """
    lowered = F.lower(F.coalesce("text", F.lit("")))
    with_sentences = docs.withColumn(
        "license_sentences", let(lowered, _extract_license_sentences)
    )
    sequence = F.concat(
        F.lit(" "), F.array_join("license_sentences", " . "), F.lit(" ")
    )
    matched = with_sentences.withColumn("licenses", let(sequence, _match_rules))
    strictest = F.array_max(F.transform("licenses", lambda rule: rule["strictness"]))
    return matched.withColumns(
        {
            "licenses": F.array_sort(
                F.array_distinct(F.transform("licenses", lambda rule: rule["license"]))
            ),
            "license_kind": F.get(F.lit(list(KINDS)), F.coalesce(strictest, F.lit(0))),
        }
    )


def _extract_license_sentences(lowered: Column) -> Column:
    legal = F.filter(
        F.split(F.regexp_replace(lowered, _FIELD_LINE, ". $0. "), _SENTENCE_END),
        _has_keyword,
    )
    identifiers = F.transform(
        F.transform(legal, _normalize_sentence), _match_sentence_ids
    )
    recognised = F.filter(
        identifiers, lambda own: (own != "") & ~own.startswith("Denial")
    )
    return F.when(_has_keyword(lowered), recognised).otherwise(F.array())


def _has_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    spelt = F.replace(
        F.replace(sentence, F.lit("licence"), F.lit("license")),
        F.lit("©"),
        F.lit(" copyright "),
    )
    without_stops = F.regexp_replace(
        F.regexp_replace(spelt, r"(?<=\d)\+", " or later"), r"(?<!\d)\.|\.(?!\d)", " "
    )
    return F.trim(F.regexp_replace(without_stops, r"[^\p{L}\p{N}.]+", " "))


def _match_sentence_ids(sentence: Column) -> Column:
    return F.concat_ws(
        " ",
        *(
            F.when(sentence.rlike(pattern), name)
            for name, pattern in SENTENCE_PATTERNS.items()
        ),
    )


def _match_rules(sequence: Column) -> Column:
    def or_fallback(found: Column) -> Column:
        return F.when(F.size(found) > 0, found).otherwise(
            _apply(FALLBACK_RULES, sequence)
        )

    return F.when(F.trim(sequence) == "", F.array()).otherwise(
        let(_apply(RULES, sequence), or_fallback)
    )


def _apply(rules: Sequence[LicenseRule], sequence: Column) -> Column:
    """The rules that match, each on what the earlier ones left of the sequence."""
    table = F.arrays_zip(
        F.lit([rule.license for rule in rules]).alias("license"),
        F.lit([KINDS.index(rule.kind) for rule in rules]).alias("strictness"),
        F.lit([f"(?<= ){rule.sequence}" for rule in rules]).alias("pattern"),
    )

    def step(state: Column, rule: Column) -> Column:
        matches = F.regexp_like(state["left"], rule["pattern"])
        left = F.regexp_replace(state["left"], rule["pattern"], F.lit("_ "))
        return F.when(
            matches, _build_match_state(left, F.array_append(state["found"], rule))
        ).otherwise(state)

    return F.aggregate(
        table, _build_match_state(sequence, F.array().cast(_RULES_TYPE)), step
    )["found"]


def _build_match_state(left: Column, found: Column) -> Column:
    return F.struct(left.alias("left"), found.alias("found"))
