"""Tests that token counts and IDs match the reference tokenizer library."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import workers
from shelfcast.llm.queries import token_counts
from shelfcast.llm.tokens import Encoder, count_tokens
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

EDGE_CASE_FRAGMENTS = [
    *"'stda1²! \n\t\x1c\x85\xa0 　é中́\U0001f600",
    "re",
    "ll",
    "<|endoftext|>",
    "<|endo",
    "ftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map(
    "".join
)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["ignored", *texts])[1:])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == expected


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_unicode_tokenization_matches_reference_tokenizer(encoder, tokenizer):
    characters = (
        chr(code_point)
        for code_point in range(0, 0x33000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_same_ids(encoder, tokenizer, [f"a{c}'s  {c}1{c}'t" for c in characters])


def test_whole_token_lookup_excludes_vocab_entries_unreachable_by_merges(
    encoder, tmp_path
):
    definition = json.loads(encoder.definition) | {"added_tokens": []}
    definition["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    definition["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "tiny.json").write_text(json.dumps(definition))
    tiny_encoder = Encoder.from_file(tmp_path / "tiny.json")
    assert (
        b"ab" in tiny_encoder.whole_tokens and b"abc" not in tiny_encoder.whole_tokens
    )
    assert tiny_encoder.count(pa.array(["ab", "abc"])).tolist() == [1, 2]


def test_non_byte_level_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_text_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["ab", "", "cdefghijk", "l", "m"])
    slices = workers.text_slices(texts, slice_bytes=4)
    assert [texts[row_slice].to_pylist() for row_slice in slices] == [
        ["ab", "", "cdefghijk"],
        ["l"],
        ["m"],
    ]


def test_count_tokens_handles_edge_case_rows(spark, encoder, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "x", "a <|endoftext|>"]
    counts_df = count_tokens(
        create_documents_df(spark, [(None, text) for text in texts]), encoder
    )
    expected = [
        (len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for text in texts
    ]
    assert_same_rows(counts_df.select("n_bytes", "n_tokens"), expected)
    assert_same_rows(count_tokens(create_documents_df(spark, []), encoder), [])


def test_invalid_utf8_counts_as_replacement_character(spark, encoder, tokenizer):
    # The text is intentionally invalid UTF-8.
    counts_df = count_tokens(spark.sql("SELECT string(X'61FF62') AS text"), encoder)
    assert counts_df.select("n_tokens").first()[0] == len(tokenizer.encode("a�b").ids)


def test_job_counts_tokens_in_single_pass_without_shuffle(spark, small_dir, tokenizer):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    counts = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            len(tokenizer.encode(doc["text"]).ids),
        )
        for doc in docs
    ]
    result_df = token_counts(spark, small_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("by_slices(") == 1 and "Exchange" not in plan
    assert_same_rows(result_df, [(*row, row[2] > 512) for row in counts])
