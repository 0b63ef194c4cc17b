"""Small test corpora and brute-force reference implementations. All texts and insults are synthetic test data."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm.vocabularies import resolve_vocabulary_path
from tests.support import create_dataframe

SYLLABLES = {
    "ka": "ka ri mu ta shi no ko ya ma ki".split(),
    "or": "orn gul dra zog ush bur gha thr uk mog".split(),
    "él": "él ia wen lo thi aë riel fé yv ïs".split(),
}
INSULTS = ["nitwit", "blockhead", "dunce", "pestilent", "jackass"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "42",
    "One",
    "one two three",
    "one two three",
    "It's we'll they'RE  don't '' 's\n's x'",
    "trailing space ",
    "  leading\u00a0no-break \u3000wide \x1c\x85 ▁ marks",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 漢字かな 🙂🙂 \x00 \ufffd",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|><s> </s>",
    "x" * 3000 + " " + "ab" * 700 + " " * 500 + "1234567890" * 30,
]


def generate_prose(language: str, num_words: int, rng: random.Random) -> str:
    """Generate random sentences in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def insert_words(text: str, words: Iterable[str], rng: random.Random) -> str:
    """Insert the words into the text at random positions."""
    parts = text.split(" ")
    for word in words:
        parts.insert(rng.randrange(len(parts) + 1), word)
    return " ".join(parts)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return create_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, names that operators use internally, and a name containing a dot."""
    internal_names = [
        "id",
        "key",
        "row",
        "group",
        "number",
        "position",
        "blob",
        "place",
        "_slice",
        "_place",
        "odd.name",
    ]
    return df.withColumns({name: F.lit("extra") for name in [*internal_names, *names]})


def load_reference_tokenizer(filename: str) -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(str(resolve_vocabulary_path(filename)))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
