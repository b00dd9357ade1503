"""Sentence-based licence detection (German, Manabe and Inoue, 2010).

Candidate legal sentences are normalised and mapped to known sentence ids. Ordered rules then match that short id
sequence, so detection ignores line wrapping, comment markers and copyright holders but is sensitive to each clause.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    nvl2,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from treeledger.frames import with_columns_evaluated_once
from treeledger.llm.columns import AliasedTable, sanitize_text
from treeledger.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    LEGAL_TERMS,
    VERSION_QUALIFIERS,
    RIGHTS_RESERVED,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Don't split on a single line break (licence text is hard-wrapped) or on the period of an abbreviation.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[^\p{L}\p{N}\n]*+\n"
)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_GRANT_VERB_PATTERN = (
    "(licensed|released|distributed|available|covered|placed|dedicated)"
)
_NEGATED_GRANT_PATTERN = rf" (not|never|no longer|previously|formerly) {_GRANT_VERB_PATTERN} .*?(?= but | now |$)"
_COMPATIBILITY_PATTERN = r" (in)?compatible with( the)?( gnu)? [al]?gpl\w* | gpl compatible (doesn t mean|licenses make) .*"
# Upper bound on the length of a licence body's id sequence. Sentences further apart are matched by the other rules.
_LICENSE_BODY_PATTERN = ".{0,5000}?"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Detect licences in the full `text` of each row, without a shuffle. Adds or replaces three columns.

    - `sentence_ids`: the ids of the legal sentences in order, with `unknown` for any that matches no pattern.
      A sentence is legal if it contains a legal term or matches a pattern other than a version qualifier.
    - `licenses`: the sorted SPDX identifiers of the matching rules. A match may span any number of unknown
      sentences. GNU licences get an `-only` or `-or-later` suffix if the text specifies one.
    - `category`: the most restrictive matched category, else `unknown` if there are legal sentences, else `none`.

    Null or empty text has no sentences. Rows are scanned independently, so null ids and duplicate rows are allowed.
    """
    aliased = AliasedTable(docs)
    df = with_columns_evaluated_once(
        aliased.rows, lowered=lower(sanitize_text(aliased["text"]))
    )
    ids_per_sentence = transform(
        _extract_candidate_sentences(col("lowered"), sentences),
        lambda sentence: _match_sentence_ids(sentence, sentences),
    )
    df = with_columns_evaluated_once(
        df, sentence_ids=coalesce(flatten(ids_per_sentence), array())
    )
    df = with_columns_evaluated_once(
        df,
        matched=when(
            size("sentence_ids") > 0, _match_license_rules(col("sentence_ids"), rules)
        ),
    )

    grant_rules = F.filter("matched", lambda rule: rule["license"] != RIGHTS_RESERVED)
    max_strictness = coalesce(
        array_max(grant_rules["strictness"]), array_max("matched.strictness")
    )
    category = coalesce(
        get(lit(list(CATEGORIES)), max_strictness),
        nvl2("matched", lit(UNKNOWN), lit("none")),
    )
    licenses = coalesce(
        sort_array(array_distinct(transform("matched", lambda rule: rule.license))),
        array(),
    )
    return aliased.restore(
        df, sentence_ids=col("sentence_ids"), licenses=licenses, category=category
    )


def _extract_candidate_sentences(
    lowered: Column, sentences: Mapping[str, str]
) -> Column:
    """Return `(has_term, words)` structs for the sentences that contain a legal term or could match a pattern.

    The keyword prefilter only covers the built-in patterns, so with any custom pattern every sentence is a candidate.
    """

    def parse_sentence(sentence: Column) -> Column:
        has_term = sentence.rlike(
            "|".join(LEGAL_TERMS).replace(" ", _WORD_SEPARATOR_PATTERN)
        )
        return struct(
            has_term.alias("has_term"), _normalize_sentence(sentence).alias("words")
        )

    def is_candidate(sentence: Column) -> Column:
        return sentence["has_term"] | sentence["words"].rlike(
            f" (?:{'|'.join(LICENSE_KEYWORDS)}) "
        )

    raw_sentences = split(lowered, _SENTENCE_END_PATTERN)
    if not sentences.items() <= SENTENCE_PATTERNS.items():
        return transform(raw_sentences, parse_sentence)
    return when(
        _may_contain_legal_text(lowered),
        F.filter(
            transform(F.filter(raw_sentences, _may_contain_legal_text), parse_sentence),
            is_candidate,
        ),
    )


def _may_contain_legal_text(lowered: Column) -> Column:
    """Cheaply prefilter for legal terms and keywords, with no false negatives regardless of word separators."""
    return reduce(
        or_,
        (
            reduce(and_, map(lowered.contains, term.split()))
            for term in (*LEGAL_TERMS, *LICENSE_KEYWORDS)
        ),
    )


def _normalize_sentence(sentence: Column) -> Column:
    """Separate words with single spaces, pad both ends, and strip negated grants and compatibility statements."""
    sentence = regexp_replace(sentence, r"(?<=[0-9])\+", " or later ")
    words = regexp_replace(
        concat(lit(" "), sentence, lit(" ")), _WORD_SEPARATOR_PATTERN, " "
    )
    return regexp_replace(
        replace(words, lit("licenc"), lit("licens")),
        f"{_NEGATED_GRANT_PATTERN}|{_COMPATIBILITY_PATTERN}",
        " ",
    )


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the ids of all matching patterns in text order: usually one, but several for e.g. a dual licence."""

    def resolve_ids(matched_ids: Column) -> Column:
        ids_or_unknown = when(size(matched_ids) > 0, matched_ids).otherwise(
            lit([UNKNOWN])
        )
        has_non_qualifier = exists(
            matched_ids, lambda sentence_id: ~sentence_id.isin(*VERSION_QUALIFIERS)
        )
        return when(sentence["has_term"] | has_non_qualifier, ids_or_unknown).otherwise(
            array()
        )

    matches = (
        struct(
            regexp_instr(sentence["words"], lit(f" (?:{pattern}) ")).alias("at"),
            lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in sentences.items()
    )
    matches = array(
        sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))["name"]
    )
    return transform(matches, resolve_ids)[0]


def _step_pattern(step: str) -> str:
    sentence_id, quantifier, _ = step.partition("?")
    return (
        _LICENSE_BODY_PATTERN
        if step == "..."
        else f"(?:<{re.escape(sentence_id)}>(?:<{UNKNOWN}>)?){quantifier}"
    )


def _match_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to a string such as `<bsd-grant><unknown><bsd-source>`, consuming each match.

    Consecutive unknown sentences are collapsed into one.
    """

    def rule_to_struct(rule: LicenseRule) -> Column:
        pattern = "".join(map(_step_pattern, rule.sentences.split()))
        fields = {
            "license": rule.license,
            "strictness": CATEGORIES.index(rule.category),
            "pattern": pattern,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["rest"], rule["pattern"], lit(" ")).alias("rest")
        updated_acc = struct(
            remaining, array_append(acc["matched"], rule).alias("matched")
        )
        return when(rlike(acc["rest"], rule["pattern"]), updated_acc).otherwise(acc)

    rule_array = array(*map(rule_to_struct, rules))
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    sequence = regexp_replace(sequence, f"(?:<{UNKNOWN}>)++", f"<{UNKNOWN}>")
    initial_acc = struct(
        sequence.alias("rest"), F.slice(rule_array, 1, 0).alias("matched")
    )
    return aggregate(rule_array, initial_acc, apply_rule, lambda acc: acc["matched"])
