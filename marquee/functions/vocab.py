"""The controlled tag vocabulary and the synonym map.

Tag ``i`` of ``VOCABULARY`` is bit ``width - 1 - i`` of a tag mask, so the first
tag is the most significant bit and the 52-character bit string reads in
vocabulary order.
"""

from __future__ import annotations

# The 52 vocabulary tags, in their fixed order (position = bit index from the left).
VOCABULARY: tuple[str, ...] = (
    "lighthearted", "melancholic", "bittersweet", "bleak", "uplifting", "tense", "satirical",
    "heartwarming", "darkly-comic", "existentialist", "thought-provoking", "mind-bending", "nostalgic",
    "subversive", "redemption", "forbidden-love", "power-corruption", "identity-crisis", "survivalist",
    "slow-burn", "breakneck", "visually-immersive", "stylized-choreography", "dreamlike", "dialogue-heavy",
    "action-packed", "star-vehicle", "character-study", "cult-favorite", "family-oriented", "lore-rich",
    "silence-utilizing", "provocative", "political", "whimsical", "gritty", "tragic", "suspenseful",
    "comedic", "intimate", "psychedelic", "dystopian", "post-apocalyptic", "sentimental", "multi-layered",
    "morally-ambiguous", "sprawling", "atmospheric", "raw", "exuberant", "adventure", "violence",
)

# Words the tagging model uses outside the vocabulary, mapped to the tag they stand for.
# 'None' maps to itself and is not a tag; 'adventure' and 'violence' map to themselves.
SYNONYMS: dict[str, str] = {
    "sci-fi": "mind-bending",
    "realist": "character-study",
    "orchestral-sweep": "stylized-choreography",
    "western": "character-study",
    "ensemble-driven": "multi-layered",
    "blockbuster-scale": "action-packed",
    "atmosphere-driven": "atmospheric",
    "visual": "visually-immersive",
    "real-time": "suspenseful",
    "kinetic": "action-packed",
    "culturally-resonant": "lore-rich",
    "neo-noir": "gritty",
    "profound": "thought-provoking",
    "meditative": "thought-provoking",
    "rom-com": "comedic",
    "tightly-plotted": "suspenseful",
    "winsome": "heartwarming",
    "None": "None",
    "promising": "uplifting",
    "excitement": "suspenseful",
    "violence": "violence",
    "single-location": "intimate",
    "color-saturated": "visually-immersive",
    "relentless": "suspenseful",
    "visuals-rich": "visually-immersive",
    "coming-of-age": "character-study",
    "genre-subverting": "subversive",
    "dreamlike-surreal": "dreamlike",
    "emotionally evocative": "thought-provoking",
    "therapy": "character-study",
    "multi-threaded": "multi-layered",
    "imaginative": "whimsical",
    "antihero-centric": "character-study",
    "secret": "suspenseful",
    "legacy": "character-study",
    "political-thriller": "political",
    "detective": "suspenseful",
    "antics": "comedic",
    "neurotic": "character-study",
    "minimalist": "intimate",
    "adventure": "adventure",
    "monochrome": "gritty",
    "social-commentary": "political",
    "distrustful": "gritty",
    "emotionally-intense": "sentimental",
    "gritty-realism": "gritty",
    "grave": "tragic",
    "redemption-focused": "redemption",
    "nonlinear": "multi-layered",
    "tearjerker": "sentimental",
    "local": "character-study",
    "biographical": "character-study",
}

# A long holds 63 usable bits once the sign bit is left alone.
MAX_TAGS = 63

DEFAULT_QUERY_TAGS: tuple[str, ...] = ("tense", "gritty", "dialogue-heavy", "multi-layered", "violence")


def check_vocabulary(vocabulary: tuple[str, ...] | list[str]) -> tuple[str, ...]:
    """Validate a vocabulary: non-empty, no repeats, small enough for a long mask."""
    vocab = tuple(vocabulary)
    if not vocab:
        raise ValueError("the vocabulary is empty")
    if len(vocab) > MAX_TAGS:
        raise ValueError(f"a vocabulary of {len(vocab)} tags does not fit a {MAX_TAGS}-bit mask")
    if len(set(vocab)) != len(vocab):
        raise ValueError("the vocabulary repeats a tag")
    return vocab


def tag_bit(index: int, width: int = len(VOCABULARY)) -> int:
    """Mask value of the tag at ``index``: the leftmost tag is the highest bit."""
    return 1 << (width - 1 - index)


def mask_of(tags, vocabulary: tuple[str, ...] = VOCABULARY) -> int:
    """Plain-Python mask of a tag list; used for single queries and in tests."""
    position = {t: i for i, t in enumerate(vocabulary)}
    mask = 0
    for t in tags or ():
        i = position.get(t)
        if i is not None:
            mask |= tag_bit(i, len(vocabulary))
    return mask
