"""Column expressions for tag text, tag lists and tag masks.

Everything here is a ``Column -> Column`` function built from Spark's own
expressions, so it runs on executors inside the generated code of a stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.vocab import SYNONYMS, VOCABULARY, check_vocabulary, tag_bit

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
# A run is looked at once, from its start, and never given back: linear in the text.
_STRIP = r"(?U)^" + _WS + r"++|(?<!" + _WS + r")" + _WS + r"++\z"
_NOT_BLANK = r"(?U)[^\s\x{1c}-\x{1f}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, U+3000...)."""
    return F.regexp_replace(_col(c), _STRIP, "")


def has_text(c) -> Column:
    """True when the text holds a character that is not white space; null for null."""
    return _col(c).rlike(_NOT_BLANK)


def is_blank(c) -> Column:
    """True for empty, white-space-only or null text."""
    return F.coalesce(~has_text(c), F.lit(True))


def parse_tags(c) -> Column:
    """Split a reply at every comma and strip each item.

    Case, order, repeats and empty items are kept; an empty reply gives one
    empty item and a null reply gives null.
    """
    return F.transform(F.split(_col(c), ",", -1), strip_ws)


def _literal_map(pairs) -> Column:
    items = []
    for k, v in pairs:
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def synonym_map(synonyms: dict[str, str] = SYNONYMS) -> Column:
    return _literal_map(synonyms.items())


def bit_map(vocabulary=VOCABULARY) -> Column:
    vocab = check_vocabulary(vocabulary)
    return _literal_map((t, F.lit(tag_bit(i, len(vocab))).cast("long")) for i, t in enumerate(vocab))


def vocabulary_array(vocabulary=VOCABULARY) -> Column:
    return F.array(*[F.lit(t) for t in check_vocabulary(vocabulary)])


def normalize_tags(tags, synonyms: dict[str, str] = SYNONYMS) -> Column:
    """Replace each item found exactly in the synonym map, then drop repeats (first wins)."""
    smap = synonym_map(synonyms)
    mapped = F.transform(_col(tags), lambda t: F.coalesce(F.try_element_at(smap, t), t))
    return F.array_distinct(mapped)


def keep_vocabulary(tags, vocabulary=VOCABULARY) -> Column:
    vocab = vocabulary_array(vocabulary)
    return F.filter(_col(tags), lambda t: F.array_contains(vocab, t))


def repair_tags(reply, synonyms: dict[str, str] = SYNONYMS, vocabulary=VOCABULARY,
                max_tags: int = 10) -> Column:
    """Force raw reply text into at most ``max_tags`` vocabulary tags.

    Split at commas, strip, map synonyms, keep exact vocabulary tags, drop
    repeats keeping first occurrences, keep the first ``max_tags``. A null reply
    gives an empty list. No tag is invented, and repairing twice changes nothing.
    """
    return repair_tag_list(parse_tags(reply), synonyms, vocabulary, max_tags)


def repair_tag_list(tags, synonyms: dict[str, str] = SYNONYMS, vocabulary=VOCABULARY,
                    max_tags: int = 10) -> Column:
    mapped = F.transform(_col(tags), lambda t: F.coalesce(F.try_element_at(synonym_map(synonyms), t), t))
    kept = F.array_distinct(keep_vocabulary(mapped, vocabulary))
    repaired = F.slice(kept, 1, max_tags)
    return F.coalesce(repaired, F.array().cast("array<string>"))


def encode_mask(tags, vocabulary=VOCABULARY) -> Column:
    """OR of the bit of every item equal to a vocabulary tag; unknown items add nothing.

    Null or empty lists give 0.
    """
    bits = bit_map(vocabulary)
    mask = F.aggregate(
        _col(tags), F.lit(0).cast("long"),
        lambda acc, t: acc.bitwiseOR(F.coalesce(F.try_element_at(bits, t), F.lit(0).cast("long"))),
    )
    return F.coalesce(mask, F.lit(0).cast("long"))


def mask_bits(mask, width: int = len(VOCABULARY)) -> Column:
    """The mask as a zero-padded bit string: character i+1 stands for tag i."""
    return F.lpad(F.bin(_col(mask)), width, "0")


def decode_mask(mask, vocabulary=VOCABULARY) -> Column:
    """Vocabulary tags whose bit is set, in vocabulary order."""
    vocab = check_vocabulary(vocabulary)
    width = len(vocab)
    m = _col(mask)
    return F.filter(vocabulary_array(vocab), lambda t, i: m.bitwiseAND(_bit_at(width, i)) != 0)


def _bit_at(width: int, i: Column) -> Column:
    # 2^(width-1-i) as a long; pow on doubles is exact for these powers of two.
    return F.pow(F.lit(2.0), F.lit(width - 1) - i).cast("long")


def match_count(mask, query_mask) -> Column:
    """Number of tags two masks share."""
    return F.bit_count(_col(mask).bitwiseAND(_col(query_mask) if not isinstance(query_mask, int)
                                             else F.lit(query_mask).cast("long"))).cast("int")
