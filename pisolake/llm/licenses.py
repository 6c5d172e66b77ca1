"""Licence detection by sentence matching, based on German, Manabe and Inoue (2010).

Each text is split into sentences, which are normalised and mapped to the ids of the known licence
sentences they contain. A rule is a sequence of sentence ids. Rules are applied in order, and each
consumes the sentences it matches. As a result, a four-clause notice does not also match the
two-clause notice inside it, and a mere mention of a licence does not count as a match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from pisolake.llm.corpus import evaluate_once, text_or_empty

# Patterns match normalised sentences: lower-case words and numbers separated by single spaces.
_NOT_NEGATED_PATTERN = (
    r"(?<!(?:not|not be|never|no longer|n t) .{6,11})"
    r"(?<!\b(?:nothing|none|neither|no parts?|no files?|no code) .{6,60})"
)
# Tokens from the licence names that may appear earlier in a list such as "either A or B".
_LICENSE_LIST_TOKEN_PATTERN = (
    "either|[0-9]+|v[0-9]*|(?:[al]?gpl|[em]pl)(?:v[0-9])?|mit|isc|bsd|clause|apache|mozilla|eclipse"
    "|gnu|lesser|affero|general|public|software|cc0?|by|sa|nc|nd|(?:un)?license|version|only|later"
    "|at your option|or|and|under|the"
)
_LICENSED_UNDER_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it)"
    f"{_NOT_NEGATED_PATTERN}(?: this file)?(?: to you)? under"
    f"|(?:governed by|subject to){_NOT_NEGATED_PATTERN}|license identifier) "
    "(?:either (?:of )?)?(?:the terms (?:and conditions )?of )?"
    f"(?:(?:(?:{_LICENSE_LIST_TOKEN_PATTERN}) ){{0,24}}?(?:or|and|at your option|[0-9]+|license|mit|isc|clause) )?"
    "(?:under )?(?:the |an? )?"
)
_VERSION_PATTERN = (
    "(?: license)?(?: identifier)?(?: as published by the free software foundation)?(?: either)?"
    " ?(?:version |v ?)?"
)
_NO_VERSION_PATTERN = f"(?!{_VERSION_PATTERN}[0-9])"
# An acronym matches only before "license", in a tag or list, or at the end of the sentence.
_ACRONYM_TEMPLATE = "{0}(?: style)? licenses?|(?<=identifier | or | and ){0}|{0}(?= or | and | apache |$)"
_CC_BY_PATTERN = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# Patterns for licence names in one-sentence notices, keyed by SPDX id where one exists.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": f"apache(?: software)?{_VERSION_PATTERN}2",
    "MIT": _ACRONYM_TEMPLATE.format("mit"),
    "ISC": _ACRONYM_TEMPLATE.format("isc"),
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new|modified) bsd",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "MPL-2.0": f"(?:mozilla public|mpl){_VERSION_PATTERN}2",
    "EPL-2.0": f"(?:eclipse public|epl){_VERSION_PATTERN}2",
    "EPL-1.0": f"(?:eclipse public|epl){_VERSION_PATTERN}1",
    "AGPL-3.0": f"(?:gnu )?(?:affero general public|agpl){_VERSION_PATTERN}3",
    "LGPL-3.0": f"(?:gnu )?(?:lesser general public|lgpl){_VERSION_PATTERN}3",
    "LGPL-2.1": f"(?:gnu )?(?:lesser general public|lgpl){_VERSION_PATTERN}2 1",
    "GPL-3.0": f"(?:gnu )?(?:general public|gpl){_VERSION_PATTERN}3",
    "GPL-2.0": f"(?:gnu )?(?:general public|gpl){_VERSION_PATTERN}2",
    "GPL": f"(?:gnu )?(?:general public license|gpl){_NO_VERSION_PATTERN}",
    "LGPL": f"(?:gnu )?(?:lesser general public license|lgpl){_NO_VERSION_PATTERN}",
    "GFDL-1.3": f"(?:gnu free documentation|gfdl){_VERSION_PATTERN}1 3",
    "CC0-1.0": "cc0|creative commons (?:cc0|zero)",
    "Unlicense": "unlicense",
} | {
    f"CC-BY{suffix}{version}": f"{_CC_BY_PATTERN}{terms_pattern}{version_pattern}"
    for suffix, terms_pattern in (
        ("", ""),
        ("-SA", _SA),
        ("-ND", _ND),
        ("-NC", _NC),
        ("-NC-SA", _NC + _SA),
        ("-NC-ND", _NC + _ND),
    )
    for version, version_pattern in (
        *((f"-{major}.0", f"{_VERSION_PATTERN}{major} 0") for major in (2, 3, 4)),
        ("", rf"(?!(?:{_NC}|{_SA}|{_ND})\b){_NO_VERSION_PATTERN}"),
    )
}

# Patterns for the titles of full licence texts.
_LICENSE_TITLE_PATTERNS = {
    "Apache-2.0": "apache license version 2 0 january 2004",
    "MIT": "^(?:the )?mit license(?: mit)?(?:$| copyright)",
    "MPL-2.0": "^mozilla public license version 2 0$",
    "EPL-2.0": "^eclipse public license v 2 0$",
    "EPL-1.0": "^eclipse public license v 1 0$",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "GPL-2.0": "gnu general public license version 2 june 1991",
}

# Patterns for known sentences, keyed by id: notices and the opening words of licence clauses.
SENTENCE_PATTERNS = {
    f"under-{name}": f"{_LICENSED_UNDER_PATTERN}(?:{pattern})"
    for name, pattern in _LICENSE_NAME_PATTERNS.items()
} | {
    "rights-reserved": (
        "all rights reserved|todos los derechos reservados|tous droits réservés"
        "|alle rechte vorbehalten"
    ),
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "as-is": "software is provided (?:by .{1,80} )?as is",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "apache-licensor": "licensor shall mean the copyright owner",
    "gpl3-copyleft": "the gnu general public license is a free copyleft license",
    "gpl3-freedom": "the licenses for most software and other practical works are designed",
    "gpl2-freedom": "the licenses for most software are designed to take away your freedom",
    "gpl-contrast": "by contrast the gnu general public license is intended to guarantee",
    **{f"title-{name}": pattern for name, pattern in _LICENSE_TITLE_PATTERNS.items()},
}

# Each rule pairs a licence with the sentence ids that identify it. Longer forms come first.
LICENSE_RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT-0", ("mit-grant", "as-is")),
    ("ISC", ("isc-grant", "as-is")),
    ("Unlicense", ("unlicense-grant",)),
    ("Apache-2.0", ("apache-terms", "apache-licensor")),
    ("GPL-3.0", ("gpl3-copyleft", "gpl3-freedom", "gpl-contrast")),
    ("GPL-2.0", ("gpl2-freedom", "gpl-contrast")),
    *((name, (f"title-{name}",)) for name in _LICENSE_TITLE_PATTERNS),
    *((name, (f"under-{name}",)) for name in _LICENSE_NAME_PATTERNS),
    ("All-Rights-Reserved", ("rights-reserved",)),
)

# Every known sentence contains one of these keywords, so other sentences can skip regex matching.
PREFILTER_KEYWORDS = (
    "licen",
    "under",
    "governed",
    "subject",
    "reserv",
    "réserv",
    "vorbehalten",
    "permission",
    "distribution",
    "software",
)

# Maximum number of unknown sentences, such as list numbering, between two sentences of a rule.
MAX_GAP = 2

_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*+\n"
# Tags such as "License:" are treated like an SPDX-License-Identifier tag.
_LICENSE_TAG_PATTERN = r"""\blicen[cs]es?["']?\s*[:=]"""
_UNKNOWN_SENTENCE_ID = "?"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = LICENSE_RULES,
    keywords: Sequence[str] = PREFILTER_KEYWORDS,
) -> DataFrame:
    """Detect licences and add `licenses`, `license` (the first one) and `license_sentences`.

    Licences are deduplicated and listed in rule order, so any grant precedes a plain "all rights
    reserved" notice. `license_sentences` holds the recognised sentence ids in text order. Existing
    columns with these names are replaced and all others pass through. Each row is scanned
    independently and without truncation, so ids may be null or duplicated and empty input returns
    no rows. Texts without a licence, including null and empty ones, get empty arrays and a null
    `license`.
    """
    sentence_ids = col("license_sentences")
    classified = _classify_sentences(
        lower(text_or_empty()), sentence_patterns, keywords
    )
    return (
        docs.withColumn("license_sentences", classified)
        .withColumns(
            {
                "licenses": _apply_rules(sentence_ids, rules),
                "license_sentences": array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID),
            }
        )
        .withColumn("license", get("licenses", 0))
    )


def _classify_sentences(
    text: Column, sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Map the text to an array of sentence ids, with a placeholder for each unknown sentence."""

    def match_patterns(normalised: Column) -> Column:
        match_positions = (
            struct(
                regexp_instr(normalised, lit(rf"\b(?:{pattern})\b")).alias("place"),
                lit(sentence_id).alias("identifier"),
            )
            for sentence_id, pattern in sentence_patterns.items()
        )
        matches = sort_array(
            F.filter(array(*match_positions), lambda entry: entry["place"] > 0)
        )
        return evaluate_once(
            matches["identifier"], lambda ids: when(size(ids) > 0, ids)
        )

    def classify_sentence(sentence: Column) -> Column:
        tagged = regexp_replace(sentence, _LICENSE_TAG_PATTERN, "license identifier ")
        words = trim(regexp_replace(tagged, r"[^\p{L}\p{N}]+", " "))
        normalised = replace(words, lit("licenc"), lit("licens"))
        has_keyword = exists(
            lit(list(keywords)), lambda keyword: sentence.contains(keyword)
        )
        return coalesce(
            when(has_keyword, evaluate_once(normalised, match_patterns)),
            array(lit(_UNKNOWN_SENTENCE_ID)),
        )

    return flatten(transform(split(text, _SENTENCE_END_PATTERN), classify_sentence))


def _apply_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Serialise the ids, replace each rule match with its licence, and return those licences."""
    gap_pattern = rf"(?:<\Q{_UNKNOWN_SENTENCE_ID}\E>){{0,{MAX_GAP}}}"
    serialised = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for name, required_ids in rules:
        pattern = gap_pattern.join(
            rf"<\Q{sentence_id}\E>" for sentence_id in required_ids
        )
        serialised = regexp_replace(serialised, pattern, f"[{name}]")
    matched = regexp_extract_all(serialised, lit(r"\[([^\]]+)\]"), 1)
    return array_intersect(lit([name for name, _ in rules]), matched)
