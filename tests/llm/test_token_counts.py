"""Tests that the automaton's token counts match a reference WordPiece tokenizer."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cellarbook.llm import queries
from cellarbook.llm.encoding import resolve_tokenizer_path
from cellarbook.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
    summarize_token_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, read_table


def make_reference_counter(vocabulary):
    token_ids = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return lambda text: len(tokenizer.encode(text or ""))


vocabulary_entries = st.tuples(
    st.sampled_from(["", "##", "##"]), st.text("abé", min_size=1, max_size=4)
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.sets(vocabulary_entries.map("".join), min_size=8),
    st.text("aaabbbé #,\n\xa0", max_size=40),
)
def test_counts_match_reference_for_random_vocabulary_and_text(vocabulary, text):
    assert WordPieceCounter(vocabulary).count_text(text) == make_reference_counter(
        vocabulary
    )(text)


def test_failure_link_pops_multiple_tokens():
    counter = WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert list(map(counter.count_word, ["abcdz", "abcdx", "abcdy", "abcd"])) == [
        4,
        1,
        3,
        1,
    ]


def test_counts_edge_case_rows_and_very_long_word(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "one\no\n##n\nx\n##x\n##xxx\n1\n##2\n", encoding="utf-8"
    )
    vocabulary = read_word_pieces(str(tmp_path / "vocab.txt"))
    rows = [*enumerate(EDGE_CASE_TEXTS[:-1]), (3, "one"), (None, "on onn")]
    reference_count = make_reference_counter(vocabulary)
    counts_df = count_tokens(
        make_documents(spark, [*rows, (99, "x" * 1_000_000)]), vocabulary
    )
    assert_same_rows(
        counts_df,
        [*[(doc_id, reference_count(text)) for doc_id, text in rows], (99, 333_334)],
    )
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()


def test_summary_includes_subtotals(spark):
    docs = make_documents(
        spark, [(1, "a a", "en"), (2, "a", "en"), (3, "a a a a", None)]
    )
    summary_df = summarize_token_counts(
        count_tokens(docs, ["a"], carry=["lang"]), ["lang"]
    )
    assert_same_rows(
        summary_df, [("en", 0, 2, 3, 2), (None, 0, 1, 4, 4), (None, 1, 3, 7, 4)]
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    reference_count = make_reference_counter(
        read_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    expected = [
        (row[0], reference_count(row[1])) for row in read_table(sample_dir, "documents")
    ]
    assert_same_rows(queries.word_piece_counts(spark, sample_dir), expected)
