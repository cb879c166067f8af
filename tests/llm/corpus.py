"""Small corpora for the operator tests. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

Texts = list[tuple[int | None, str | None]]

SYLLABLES = "ba che di fo gu ka le mi no pu ra se ti vo wu zé ßa ño".split()
FUNCTION_WORDS = "the of and to in".split()

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = "words line kept group count fingerprint text_hash document spans n_words start zone kind block".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two words",
    "ÉCOLE école İ 😀 x y\x00z",
    "a\x0bb\x0cc\x1cd",
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate synthetic words mixed with function words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return the text after `n_edits` random word replacements."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with an extra column for each of `CONFLICTING_COLUMNS`."""
    df = frame(spark, texts, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def find_connected_components(nodes: list, has_edge) -> dict:
    """Map each node to the first node of its connected component, using brute-force breadth-first search."""
    roots = {}
    for start in nodes:
        queue = [] if start in roots else [start]
        roots.setdefault(start, start)
        for node in queue:
            unvisited_neighbours = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(unvisited_neighbours, start))
            queue += unvisited_neighbours
    return roots


def compute_majority_bits(hashes: list[int]) -> int:
    """Return a bitmask of the bits set in more than half of the hashes."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
