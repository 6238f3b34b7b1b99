"""Synthetic test documents: prose in invented languages, low-quality text, and edge cases."""

import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.sources.tables import create_small_dataframe

SYLLABLES = {
    "north": "sk or vik en tha ulf ing by hol st".split(),
    "south": "la mi co ra zio ne tu va pe lli".split(),
    "east": "ко ва ли ску ни да же ро пу ть".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "identity row n_rows copies kept keep_id normalized digest node sketch size origin target "
    "copy shard n_bytes score quality signals spans paragraph ngrams best held_out n_tokens"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int = 120, lang: str = "north") -> str:
    """Generate sentences of about ten random words, some followed by a newline."""
    rng = Random(seed)
    parts = []
    is_sentence_start = True
    for index in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        is_sentence_end = rng.random() < 0.1 or index == n_words - 1
        parts.append(word.capitalize() if is_sentence_start else word)
        parts.append(rng.choice([". ", ". ", ".\n"]) if is_sentence_end else " ")
        is_sentence_start = is_sentence_end
    return "".join(parts).rstrip()


def generate_low_quality_text(seed: int) -> str:
    """Generate prose with one of four quality defects, selected by the seed."""
    words = split_words(generate_prose(seed))
    return (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:30] * 4),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    )[seed % 4]


LONG_TEXT = generate_prose(1, 60_000)

EDGE_CASE_ROWS = [
    (1, None, "north", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "south", None),
    (4, "Word", "north", "b"),
    (5, LONG_TEXT, "north", "b"),
    (6, "x" * 30_000, None, "c"),
    (7, generate_prose(7, lang="south"), "south", "É"),
    (7, generate_prose(7, lang="south"), "south", "É"),
    (8, generate_prose(8), "north", "c"),
    (8, generate_prose(9, lang="east"), "east", "c"),
    (None, generate_prose(10), "north", None),
    (None, generate_prose(8), None, "a"),
    (-9, "😀 é ΟΔΟΣ İ it's 3.14 <|endoftext|>a ́b\x00\x1c\x85 東京。", "east", "a"),
    (2**62, "12 345 ... !", "south", "Z"),
]


def make_documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame of ID, text, optional language and source, and ``CONFLICTING_COLUMNS``."""
    padded = [(*row, None, None)[:4] for row in rows]
    df = create_small_dataframe(
        spark, padded, "doc_id bigint, text string, lang string, source string"
    )
    return df.coalesce(2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
