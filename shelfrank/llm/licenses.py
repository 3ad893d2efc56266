"""Recognising licences from the sequence of a text's legal sentences. Built-in functions only, and no shuffle.

A text is cut into sentences; those with a legal word are normalised and replaced by the identifiers of the known
sentences in them. Rules are then matched in turn against the sequence of identifiers (German, Manabe and Inoue, 2010).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfrank.llm.frames import bind_once, unpack_row
from shelfrank.llm.license_rules import (
    CATEGORIES,
    CUE_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"

# Licence texts are wrapped, so a line break ends a sentence only before a blank line or a typical opening.
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s|\n[ \t\r#*/;-]{0,80}(?=\n|spdx-|licen[cs]e:|all rights|copyright (?:\(c\)|©|\d))"
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"[^\p{L}0-9]+|(?<=\p{L})(?=[0-9])", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Every row of ``docs`` with what its whole ``text`` says about its licence.

    ``licenses`` lists those found, in the order of the rules; ``license`` is the first, and ``license_category`` the
    most restrictive of their categories. ``license_sentences`` is the evidence: the identifiers of the legal
    sentences in the order of the text, with ``unknown`` for one that isn't known. Two of those may interrupt a rule.
    "All rights reserved" between a copyright line and a licence belongs to that licence.

    A text that is null, empty or without a licence has no ``licenses``, and null for ``license`` and its category.
    Rows are judged one by one, so repeated rows stay, and no rows give no rows. Other columns pass through, unless
    they are named like the added ones.

    Args:
        sentences: A pattern for each identifier; see :mod:`shelfrank.llm.license_rules`.
        rules: The rules, in the order in which they get to use sentences.
        cues: A pattern that every known sentence matches in lower case. Other sentences are passed over.
    """
    text = lower(coalesce("text", lit("")))
    sequence = bind_once(
        text,
        lambda own: when(
            own.rlike(cues), _encode_legal_sentences(own, sentences, cues)
        ).otherwise(""),
    )
    scanned = docs.select(struct("*").alias("row"), sequence.alias("sequence"))
    matched = scanned.withColumn("matched", _match_rules(col("sequence"), rules))

    names = lit([rule.license for rule in rules])
    strictness = lit([CATEGORIES.index(rule.category) for rule in rules])
    return unpack_row(
        matched,
        license=get(names, get("matched", 0)),
        licenses=array_distinct(transform("matched", lambda number: names[number])),
        license_category=get(
            lit(list(CATEGORIES)),
            array_max(transform("matched", lambda at: strictness[at])),
        ),
        license_sentences=regexp_extract_all("sequence", lit("<([^>]+)>")),
    )


def _encode_legal_sentences(
    text: Column, sentences: Mapping[str, str], cues: str
) -> Column:
    """The legal sentences as one string, like ``<copyright><unknown><mit_grant>``."""

    def identify(sentence: Column) -> Column:
        known = [
            when(sentence.rlike(f" (?:{pattern}) "), f"<{name}>")
            for name, pattern in sentences.items()
        ]
        return regexp_replace(concat_ws("", *known), "^$", f"<{UNKNOWN_SENTENCE}>")

    legal = F.filter(split(text, _SENTENCE_END), lambda sentence: sentence.rlike(cues))
    return array_join(
        transform(
            legal, lambda sentence: bind_once(_normalise_sentence(sentence), identify)
        ),
        "",
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = concat(lit(" "), sentence, lit(" "))
    for pattern, spelling in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, spelling)
    return sentence


def _match_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """The sorted numbers of the rules that match. Each replaces its sentences by its number before the next tries."""
    gap = f"(?:<{UNKNOWN_SENTENCE}>){{0,2}}"
    rewritten = sequence
    for number, rule in enumerate(rules):
        body = gap.join(f"<{re.escape(name)}>" for name in rule.sentences)
        rewritten = regexp_replace(
            rewritten, f"(?:<copyright>{gap}<reserved>{gap})?{body}", f"<={number}>"
        )
    numbers = regexp_extract_all(
        when(sequence == "", "").otherwise(rewritten), lit(r"<=(\d+)>")
    )
    return sort_array(
        array_distinct(transform(numbers, lambda number: number.cast("int")))
    )
