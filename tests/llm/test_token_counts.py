from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from quotemart.llm import queries
from quotemart.llm.arrays import get_binary_buffers
from quotemart.llm.token_counts import build_automaton, count_tokens, read_vocabulary
from quotemart.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

UNKNOWN = "[unknown token]"

word_strategy = st.text("abé#", min_size=1, max_size=4)
pieces = st.builds(str.__add__, st.sampled_from(["", "##", "##"]), word_strategy)


def make_reference_tokenizer(vocabulary):
    token_ids = {
        piece: token_id for token_id, piece in enumerate([UNKNOWN, *set(vocabulary)])
    }
    model = WordPiece(token_ids, unk_token=UNKNOWN, max_input_chars_per_word=10**9)
    return cache(lambda word: [token.value for token in model.tokenize(word)])


def compute_expected_counts(rows, vocabulary):
    tokenize = make_reference_tokenizer(vocabulary)
    for doc_id, text in rows:
        tokenized_words = [tokenize(word) for word in WORD_PATTERN.findall(text or "")]
        yield doc_id, len(tokenized_words), sum(
            map(len, tokenized_words)
        ), tokenized_words.count([UNKNOWN])


@settings(deadline=None)
@given(st.lists(pieces, max_size=40), st.sampled_from([3, 200]), st.integers(0, 99))
def test_automaton_counts_match_greedy_wordpiece(vocabulary, num_words, seed):
    rng = random.Random(seed)
    tokenize = make_reference_tokenizer(vocabulary)
    subwords = [*(piece.removeprefix("##") or "#" for piece in vocabulary), "a"]
    words = [
        "".join(rng.choices(subwords, k=rng.randint(1, 5))) for _ in range(num_words)
    ]
    counts = build_automaton(vocabulary).count(*get_binary_buffers(pa.array(words)))
    assert counts.tolist() == [
        len(tokenize(word)) * (tokenize(word) != [UNKNOWN]) for word in words
    ]


def test_edge_case_counts_match_reference_tokenizer(spark):
    vocabulary = read_vocabulary(vocabulary_path(queries.WORD_PIECE_FILE))
    rows = [(1, generate_text(random.Random(13), 50_000)), *make_edge_case_rows()]
    actual = collect_sorted_tuples(
        count_tokens(documents(spark, rows), vocabulary), "*"
    )
    assert actual == sort_rows(compute_expected_counts(rows, vocabulary))


def test_handles_very_long_word_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaa\n##" + "a" * 500 + "b\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    counts_df = count_tokens(documents(spark, [(1, "a" * 300_002)]), vocabulary)
    assert counts_df.collect() == [(1, 1, 100_002, 0)]
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    vocabulary = read_vocabulary(vocabulary_path(queries.WORD_PIECE_FILE))
    expected = sort_rows(compute_expected_counts(sample_rows, vocabulary))
    assert (
        collect_sorted_tuples(queries.token_counts(spark, sample_dir), "*") == expected
    )
