"""Small synthetic corpora for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\nTHREE",
    "ÉCOLE école İstanbul ß 漢字かな 😀 \U0010ffff",
    "nul\0inside no break  wide line\x1c\x85",
    "!!! ... ???",
    "x" * 5000,
    "again " * 3000,
]


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words of varying length."""
    return [
        f"w{(word_id := rng.randrange(vocab_size))}{'z' * (word_id % 13)}"
        for _ in range(n_words)
    ]


def make_documents_df(spark, texts, num_partitions: int = 3):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(
        num_partitions
    )


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in names))


def union_find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
