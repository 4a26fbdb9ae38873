"""Rule-based sentiment scoring, implemented as a single expression over a text's tokens.

The rules and their weights follow Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014). ``lookup_expr`` is a SQL expression that returns the
lexicon entry for the variable ``word``, or null. An entry has three optional fields:

- ``valence``: the word's own sentiment;
- ``boost``: the amount added to the intensity of the next three words;
- ``factor``: the multiplier applied to those words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkit.functions.expressions import let_expr, string_literal

MODIFIER_BOOSTS = {"booster": 0.293, "dampener": -0.293}
NEGATION, NEVER_SO_EMPHASIS = -0.74, 1.25
MODIFIER_FACTORS = {"negator": NEGATION}
BOOST_DECAY = (1.0, 0.95, 0.9)
ALL_CAPS_BOOST = 0.733
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALISATION_ALPHA = 15

# Skin tone modifiers are excluded because they only modify the preceding emoji.
EMOJI_RANGES = (
    range(0x2600, 0x27C0),
    range(0x2B50, 0x2B56),
    range(0x1F300, 0x1F3FB),
    range(0x1F400, 0x1FB00),
)

_LOWER_CASE = r"r'\p{Ll}'"
_UPPER_CASE = r"r'\p{Lu}{2}'"
# A run of non-whitespace characters, excluding leading and trailing ASCII punctuation.
_TOKEN_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}]\P{IsWhite_Space}*(?<!\p{Punct})"


def tokenize(text: str) -> str:
    """Return SQL that tokenizes a text, preserving order and case."""
    return f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)"


def tokenize_rich(text: str, special_tokens: Collection[str]) -> str:
    """Return SQL that tokenizes a text into words, emoji, and the given phrases and standalone emoticons."""
    phrases = {token for token in special_tokens if " " in token}
    emoticons = set(special_tokens) - phrases
    emoji = "".join(
        rf"\x{{{block.start:X}}}-\x{{{block.stop - 1:X}}}" for block in EMOJI_RANGES
    )
    alphanumeric = r"[\p{L}\p{N}]"
    token_patterns = (
        rf"(?<![^ ])(?:{_regex_alternation(emoticons)})(?=[.,!?]*(?![^ ]))",
        rf"(?:{_regex_alternation(phrases)})(?!{alphanumeric})",
        f"[{emoji}]",
        rf"{alphanumeric}(?:[^ {emoji}]*{alphanumeric})?",
    )
    apostrophe = string_literal("'")
    normalised_text = rf"replace(regexp_replace({text}, r'\p{{IsWhite_Space}}+', ' '), '’', {apostrophe})"
    return f"regexp_extract_all({normalised_text}, {string_literal('(?i)' + '|'.join(token_patterns))}, 0)"


def lowercase_tokens(tokens: str) -> str:
    """Return SQL that lowercases tokens for lexicon lookup."""
    return f"transform({tokens}, token -> lower(token))"


def compound_score(text: str, lookup_expr: str) -> Column:
    """Score sentiment from -1 to 1, rounded to four decimals. Null text, or text with no lexicon words, scores 0.

    A word's valence is boosted by all caps, adjusted by the boosters and dampeners just before it, inverted
    by negators, and weighted by its position relative to the first 'but'. Exclamation marks amplify the sum.
    """
    score = let_expr(
        _normalise_score("amplified"),
        text=text,
        tokens=tokenize("text"),
        words=lowercase_tokens("tokens"),
        entries=f"transform(words, word -> {lookup_expr})",
        mixed_case=f"text RLIKE {_LOWER_CASE}",
        total=_exact_sum(
            _token_valences(shouted=f"mixed_case AND tokens[i] NOT RLIKE {_LOWER_CASE}")
        ),
        amplified=f"total + sign(total) * {_exclamation_boost()}",
    )
    return F.expr(f"coalesce({score}, 0D)")


def polarity_scores(text: str, tokens: str, lookup_expr: str) -> Column:
    """Compute ``struct<compound, positive, neutral, negative>`` using the full rule set.

    In addition to the ``compound_score`` rules, all-caps boosters are stronger, words ending in n't negate, a
    modifier's own valence is ignored directly before a sentiment word, and repeated question marks amplify the sum.
    'Least' negates only the next word, except after 'at' or 'very'. 'Never' emphasises instead of negating if 'so'
    or 'this' comes between it and the word. The last three fields are the proportions of each polarity, and
    sum to 1 unless the text has no tokens.
    """

    def build_modifier_factor(distance: int) -> str:
        word = f"get(words, i - {distance})"
        default_factor = _simple_modifier_factor(distance)
        if distance == 1:
            return f"if({word} = 'least', if(get(words, i - 2) IN ('at', 'very'), 1D, {NEGATION}D), {default_factor})"
        has_intensifier = " OR ".join(
            f"get(words, i - {offset}) IN ('so', 'this')"
            for offset in range(1, distance)
        )
        return f"if({word} = 'never' AND ({has_intensifier}), {NEVER_SO_EMPHASIS}D, if({word} = 'least', 1D, {default_factor}))"

    is_all_caps = f"mixed_case AND tokens[i] RLIKE {_UPPER_CASE} AND tokens[i] NOT RLIKE {_LOWER_CASE}"
    adjusted_entry = f"""struct(
        if(coalesce(entry.boost, entry.factor) IS NULL OR get(listed, i + 1).valence IS NULL, entry.valence, NULL)
            AS valence,
        entry.boost + sign(entry.boost) * if({is_all_caps}, {ALL_CAPS_BOOST}D, 0D) AS boost,
        if(endswith(words[i], {string_literal("n't")}), {NEGATION}D, entry.factor) AS factor
    )"""
    question_boost = f"if(questions > 3, {MANY_QUESTIONS_BOOST}D, if(questions > 1, questions * {QUESTION_BOOST}D, 0D))"
    # Neutral words have weight 1, so sentiment words get 1 plus their absolute valence.
    weights = {
        "positive": _exact_sum(
            "transform(valences, valence -> if(valence > 0, 1 + valence, 0D))"
        ),
        "neutral": "size(filter(valences, valence -> valence = 0))",
        "negative": _exact_sum(
            "transform(valences, valence -> if(valence < 0, 1 - valence, 0D))"
        ),
    }
    proportions = ", ".join(
        f"round({polarity} / greatest({' + '.join(weights)}, 1D), 3) AS {polarity}"
        for polarity in weights
    )
    return F.expr(
        let_expr(
            f"struct({_normalise_score('amplified')} AS compound, {proportions})",
            tokens=f"coalesce({tokens}, array())",
            text=f"coalesce({text}, '')",
            words=lowercase_tokens("tokens"),
            mixed_case=f"text RLIKE {_LOWER_CASE}",
            listed=f"transform(words, word -> {lookup_expr})",
            entries=f"transform(listed, (entry, i) -> {adjusted_entry})",
            valences=_token_valences(is_all_caps, build_modifier_factor),
            total=_exact_sum("valences"),
            questions=_count_char("?"),
            amplified=f"total + sign(total) * ({_exclamation_boost()} + {question_boost})",
            **weights,
        )
    )


def _simple_modifier_factor(distance: int) -> str:
    return f"coalesce(get(entries, i - {distance}).factor, 1D)"


def _token_valences(
    shouted: str, factor_fn: Callable[[int], str] = _simple_modifier_factor
) -> str:
    """Return SQL for each token's context-adjusted valence, using the ``words`` and ``entries`` bindings.

    ``shouted`` is the all-caps predicate for token ``i``. ``factor_fn(n)`` returns the multiplier from token ``i - n``.
    """
    preceding_entries = [
        f"get(entries, i - {distance})" for distance in range(1, len(BOOST_DECAY) + 1)
    ]
    boosts = " + ".join(
        f"coalesce({entry}.boost * {decay}D, 0D)"
        for entry, decay in zip(preceding_entries, BOOST_DECAY)
    )
    factors = " * ".join(map(factor_fn, range(1, len(BOOST_DECAY) + 1)))
    adjusted_valence = f"""
        (entry.valence + sign(entry.valence) * (if({shouted}, {ALL_CAPS_BOOST}D, 0D) + {boosts}))
        * {factors}
        * if(contrast < 0 OR i = contrast, 1D, if(i < contrast, {BEFORE_CONTRAST}D, {AFTER_CONTRAST}D))"""
    return let_expr(
        f"transform(entries, (entry, i) -> if(entry.valence IS NULL, 0D, {adjusted_valence}))",
        contrast=f"int(array_position(words, '{CONTRAST_WORD}')) - 1",
    )


def _exclamation_boost() -> str:
    return f"least({_count_char('!')}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}D"


def _count_char(char: str) -> str:
    return f"octet_length(text) - octet_length(replace(text, '{char}'))"


def _exact_sum(values: str) -> str:
    """Return SQL that sums values in fixed point, so that opposite valences cancel to exactly zero."""
    return (
        f"aggregate({values}, 0D, (units, value) -> units + rint(value * 1e12)) / 1e12"
    )


def _normalise_score(total: str) -> str:
    return f"round({total} / sqrt({total} * {total} + {NORMALISATION_ALPHA}), 4)"


def _regex_alternation(literals: Iterable[str]) -> str:
    return (
        "|".join(
            map(
                re.escape,
                sorted(literals, key=lambda literal: (-len(literal), literal)),
            )
        )
        or "(?!)"
    )
