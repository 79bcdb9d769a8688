"""Monetary-policy stance labelling without a trained model.

Two rule-based labellers: a phrase lexicon with a negation flip, and the
decoding of free-text replies from an outside labeller.  Labels are
0 dovish, 1 hawkish, 2 neutral.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DOVISH, HAWKISH, NEUTRAL = 0, 1, 2


@dataclass(frozen=True)
class Lexicon:
    """Five phrase lists; a list hits when any phrase is a substring of the lower-cased sentence."""

    topic_a: Sequence[str]  # A1
    topic_b: Sequence[str]  # B1
    down: Sequence[str]  # A2
    up: Sequence[str]  # B2
    negation: Sequence[str]  # C


# A small illustrative lexicon of our own: topic A is prices, topic B is
# labour-market slack, so falling prices or rising slack read as dovish.
DEFAULT_LEXICON = Lexicon(
    topic_a=["inflation", "prices", "price level", "wages", "cost of living"],
    topic_b=["unemployment", "slack", "jobless", "idle capacity"],
    down=["decline", "lower", "weak", "easing", "fell", "slow", "decrease"],
    up=["increase", "rose", "tightening", "higher", "strong", "rising", "accelerat"],
    negation=["not ", "no ", "never", "neither", "without"],
)


def _hits(lower: Column, phrases: Sequence[str]) -> Column:
    if not phrases:
        return F.lit(False)
    arr = F.array(*[F.lit(p.lower()) for p in phrases])
    return F.exists(arr, lambda p: F.contains(lower, p))


def lexicon_label(sentence: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """0 if (A1 and A2) or (B1 and B2); else 1 if (A1 and B2) or (B1 and A2); else 2.

    A negation hit swaps 0 and 1 and leaves 2 alone.
    """
    s = F.lower(sentence)
    a1, b1, a2, b2, c = (_hits(s, lexicon.topic_a), _hits(s, lexicon.topic_b), _hits(s, lexicon.down),
                         _hits(s, lexicon.up), _hits(s, lexicon.negation))
    base = F.when((a1 & a2) | (b1 & b2), F.lit(DOVISH)).when((a1 & b2) | (b1 & a2), F.lit(HAWKISH)).otherwise(
        F.lit(NEUTRAL)
    )
    return F.when(c & (base == DOVISH), F.lit(HAWKISH)).when(c & (base == HAWKISH), F.lit(DOVISH)).otherwise(base)


def decode_reply(text: Column) -> Column:
    """Case-sensitive, untrimmed prefix match: 'DOVISH' 0, 'HAWKISH' 1, anything else (or NULL) 2."""
    return (
        F.when(F.coalesce(text.startswith("DOVISH"), F.lit(False)), F.lit(DOVISH))
        .when(F.coalesce(text.startswith("HAWKISH"), F.lit(False)), F.lit(HAWKISH))
        .otherwise(F.lit(NEUTRAL))
    )
