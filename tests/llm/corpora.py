"""Small test corpora. All texts are synthetic, including the low-quality and edge-case ones."""

import random
from collections.abc import Iterable

from featuresweep.sources.tables import create_literal_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ly".split(),
    "de": "sch ung keit ver ge ein ch pf ü ß".split(),
    "ru": "по ст на ли ко ва ры жи щу ёт".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "same text, twice",
    "same text, twice",
    "It's  THEIR'S we'll\n\n\n  go ... 12,345.6 !!\n",
    "no\xa0break \xa0 wide　  x \x85y\x1c \x1fz\x00 nul",
    "ΟΔΟΣ İstanbul é ́e ﬁn 語語。 \U0001f600\U0001f600 ▁ a▁ b",
    "before <|endoftext|> after<|endoftext|>.<|ENDOFTEXT|> <s> </s>",
    "a" * 30_000,
    " " * 3_000 + "x",
]


def prose(rng: random.Random, n_words: int, language: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\nA"]) for word in words)


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    repeated = " ".join(word for word in words[:4] for _ in range(n_words // 4))
    return rng.choice(
        [repeated, "!! ".join(words).upper(), " | ".join(words), "$$$ ".join(words)]
    )


def make_sample_texts() -> list[str | None]:
    """Return the edge-case texts, one typical text per language, and one larger than a batch."""
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 200, lang) for lang in SYLLABLES),
        prose(rng, 200_000),
    ]


def documents(spark, texts: Iterable[str | None]):
    """Create a documents DataFrame with IDs starting at 0.

    Includes extra columns whose names collide with the operators' internal columns.
    """
    df = create_literal_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df):
    names = "node id ids key key_0 score scan terms bucket tile count row leads first_id point"
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*names.split(), "a.b"]]
    )


def collect_column(df, column) -> list:
    """Collect the values of a column expression, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
