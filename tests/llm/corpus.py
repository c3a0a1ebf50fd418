"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    """shard row kept spans carried others size draw copies score label host path id key
    weight group position length offset piece text_hash place target a.`b""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "one two three four",
    "non\u00a0breaking\u2003and\u0085other \u3000blanks \x1c here\x00and\x00there",
    "ÄÖÜ äöü ẞß İı 漢字かな 🙂🙂 e\u0301 " * 9,
    "a" * 700,
    "ab" * 400,
    "same line\nsame line\n\n \nsame line\r\nsame line\n \n",
    "it's <|endoftext|> we'll  see,\n\n  don't.  'quoted'  12,345.6 ",
]

_SYLLABLES = "ka lo mi ne su ta ri vo pe du ño ré ül".split()

Row = tuple[int | None, str | None]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences containing ``num_words`` synthetic words in total."""
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[Row]:
    """Build rows that cover text and ID edge cases.

    Includes each edge-case text twice, extreme and null IDs, an exact duplicate row, and one ID
    with two different texts.
    """
    rng = random.Random(first_id)
    rows: list[Row] = list(enumerate(EDGE_CASE_TEXTS * 2, first_id))
    dup_text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    rows += [
        (-5, dup_text),
        (-5, dup_text),
        (-4, other_text),
        (-4, generate_text(rng, 30)),
        (None, other_text),
    ]
    return [*rows, (None, None), (2**62, dup_text), (-(2**62), generate_text(rng, 12))]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    Adds a literal column for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    defaults = {"lang": "en", "source": "web"}
    records = [
        defaults
        | dict(zip(SCHEMA.names, row))
        | {"n_chars": row[1] and len(row[1]) or 0}
        for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parents[max_root] = parents[src] = parents[dst] = min_root
    return {node: find(node) for node in parents}


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard_pairs(
    rows: list[Row], width: int = 5, percent: int = 75
) -> list[tuple]:
    """Return the document pairs whose Jaccard similarity is at least ``percent`` percent.

    Each pair is a tuple of lower ID, higher ID, intersection size and union size.
    """
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (min(a, b), max(a, b), len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if set_a & set_b and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def expected_removal_masks(
    rows: list[Row], length: int = 50
) -> list[tuple[int | None, bytes, bytearray]]:
    """Return the ID, UTF-8 bytes and removal mask of each row.

    The mask is 1 for every byte covered by a ``length``-byte substring that also occurs in a
    document with a lower ID. Null IDs sort last.
    """
    ranked = [
        (2**63 if key is None else key, key, (text or "").encode())
        for key, text in rows
    ]
    min_rank_by_window: dict[bytes, int] = {}
    for rank, _, data in ranked:
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            min_rank_by_window[window] = min(min_rank_by_window.get(window, rank), rank)
    results = []
    for rank, doc_id, data in ranked:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                mask[start : start + length] = b"\1" * length
        results.append((doc_id, data, mask))
    return results
