"""System and user messages for the tagging model, built from row values.

Values are inserted with ``concat`` (never through a format string), so
quotes, braces, percent signs and any script pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.vocab import VOCABULARY

MIN_TAGS = 5
MAX_TAGS = 10


def system_text(vocabulary=VOCABULARY, min_tags: int = MIN_TAGS, max_tags: int = MAX_TAGS) -> str:
    """The shared instruction: pick tags from the vocabulary and answer with a comma-separated list."""
    return (
        "You label movies with tags from a fixed vocabulary. "
        f"Answer with {min_tags} to {max_tags} tags, comma-separated, on one line, "
        "using only these words exactly as written: " + ", ".join(vocabulary) + "."
    )


# Fixed text around the inserted values of each user message.
DRAFT_PARTS = ("Movie title: ", "\nRelease year: ", "\nTag this movie.")
REPAIR_PARTS = ("Here is a draft list of tags:\n",
                "\nRewrite it so that every tag is a vocabulary word; replace other words "
                "with the closest vocabulary word and drop repeats.")
REQUEST_PARTS = ("A viewer is looking for movies and wrote:\n",
                 "\nChoose the tags that best describe what they want.")


def _text(c) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def draft_user(title, year) -> Column:
    """Ask for draft tags of a movie from its title and year (year empty when unknown)."""
    a, b, c = DRAFT_PARTS
    return F.concat(F.lit(a), _text(title), F.lit(b), _text(year), F.lit(c))


def repair_user(draft) -> Column:
    """Ask to repair a draft list so it uses vocabulary words only."""
    a, b = REPAIR_PARTS
    return F.concat(F.lit(a), _text(draft), F.lit(b))


def request_user(prompt) -> Column:
    """Ask to turn a free-text search request into vocabulary tags."""
    a, b = REQUEST_PARTS
    return F.concat(F.lit(a), _text(prompt), F.lit(b))


def repair_message(draft: str | None) -> str:
    """The repair message for one draft, for code that calls the model row by row."""
    a, b = REPAIR_PARTS
    return a + (draft or "") + b
