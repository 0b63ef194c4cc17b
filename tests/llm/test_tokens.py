"""Tests for BPE, token counting and sequence packing, checked against the reference tokenizer libraries."""

import itertools
import json
import random
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from comptoir.llm import boundaries, token_counts
from comptoir.llm.bpe import ByteBpe, decode_ids, encode_texts
from comptoir.llm.packing import (
    DocumentChunk,
    assemble_sequences,
    iter_chunk_spans,
    harmonic_bin_pack,
    pack_documents,
)
from comptoir.llm.texts import PART_BYTES, batch_texts_by_size
from comptoir.llm.token_counts import TokenCounter, count_tokens
from comptoir.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_dataframe, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [*" \n\t  'stmdlrevaZé漢1٣!▁́", "  ", "'ll", "'re", "the"]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>", *",.=/\r\x0b。，字Σ\u0338", "20"]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(BYTES)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = load_reference_tokenizer(BYTES)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[BYTES, WORDS, PIECES])
def counters(request):
    if request.param == PIECES:
        processor = SentencePieceProcessor(
            model_file=str(resolve_vocabulary_path(PIECES))
        )
        return TokenCounter.from_file(PIECES), lambda text: len(
            processor.encode(text or "")
        )
    tokenizer = load_reference_tokenizer(request.param)
    counter = TokenCounter.from_file(request.param)
    return counter, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@given(TEXTS, st.integers(1, 20))
def test_size_limited_batches_reconstruct_original_texts(texts, max_bytes):
    reconstructed = [""] * len(texts)
    for row_slice, batch in batch_texts_by_size(
        pa.array(texts, pa.string()), max_bytes
    ):
        assert (
            len(batch) == 1
            or sum(len(text.encode()) for text in batch.to_pylist()) <= max_bytes
        )
        reconstructed[row_slice] = map(
            str.__add__, reconstructed[row_slice], batch.to_pylist()
        )
    assert reconstructed == texts


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(bpe, library_ids, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert bpe.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_planes(bpe, library_ids):
    text = "".join(
        f"{chr(code)}'s"
        for code in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code < 0xE000
    )
    assert bpe.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_encoding_matches_reference_for_long_words(bpe, library_ids):
    rng = random.Random(1)
    alphabets = ("a", "ab", "ehtr", "=-")
    texts = [
        "".join(rng.choices(letters, k=size))
        for letters in alphabets
        for size in (127, 129, 900)
    ]
    assert bpe.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_text_spanning_multiple_batches_is_fully_encoded(bpe, library_ids):
    unit = " Don't  stop,\n\n déjà 12 <|endoftext|> vu"
    repeats = 3 * PART_BYTES // 2 // len(unit)
    ids = bpe.encode(pa.array(["a", unit * repeats, "b"]))
    assert np.array_equal(ids[1].values, np.tile(library_ids(unit), repeats))
    assert bpe.decode(ids).to_pylist() == ["a", unit * repeats, "b"]


@settings(deadline=None, max_examples=150)
@given(TEXTS, st.integers(1, 9))
def test_token_ids_are_independent_of_batch_size(bpe, library_ids, texts, max_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("comptoir.llm.bpe.PART_BYTES", max_bytes)
        assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(library_ids, texts)
        )


@pytest.mark.parametrize("special", ["<turn2>", "<next turn>"])
def test_special_tokens_are_not_split_across_batches(special, tmp_path, monkeypatch):
    tokenizer = load_reference_tokenizer(BYTES)
    tokenizer.add_special_tokens([special])
    tokenizer.save(str(tmp_path / "special.json"))
    monkeypatch.setattr("comptoir.llm.bpe.PART_BYTES", 1)
    text = f"one{special} two {special}3"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert ByteBpe(tmp_path / "special.json").encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_decoding_matches_reference_for_arbitrary_ids(bpe):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(size)]
        for size in range(80)
    ]
    expected = load_reference_tokenizer(BYTES).decode_batch(
        id_lists, skip_special_tokens=False
    )
    ids = pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))
    assert bpe.decode(ids).to_pylist() == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(WORDS)


def test_edge_case_texts_round_trip_without_a_shuffle(spark, bpe, library_ids):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "decoded"
    )
    result_df = decode_ids(encode_texts(docs_df, bpe), bpe)
    assert result_df.columns == docs_df.columns
    assert "Exchange" not in get_executed_plan(result_df)
    expected = [
        (doc_id, library_ids(text), text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(result_df.select("doc_id", "ids", "decoded")) == expected


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_token_counts_match_reference(counters, texts):
    counter, library_count = counters
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_long_texts_are_split_without_changing_the_count(counters, monkeypatch):
    counter, library_count = counters
    monkeypatch.setattr(token_counts, "SPLIT_BYTES", 40)
    monkeypatch.setattr(token_counts, "ENCODE_BYTES", 16)
    text = " ".join(EDGE_CASE_TEXTS[1:] * 3)
    assert counter.splits_safely
    assert counter.count(pa.array(["a b", text])).tolist() == [
        library_count("a b"),
        library_count(text),
    ]


@pytest.mark.parametrize(
    "unit",
    ["这是一个句子。\n", "слово\n", "cell\t", "bWFkZSB1cA+/7", '{"a":[10,2.5]},'],
)
def test_texts_without_spaces_are_counted_in_small_batches(counters, unit):
    counter, library_count = counters
    texts = pa.array([unit * 300])
    assert counter.count(texts).tolist() == [library_count(unit * 300)]
    assert (
        max(
            len(batch[0].as_py().encode())
            for _, batch in batch_texts_by_size(texts, 100, [counter.boundaries])
        )
        < 130
    )


def test_splits_only_at_spaces_when_tokenizer_merges_words_with_punctuation(tmp_path):
    model = {
        "type": "BPE",
        "vocab": {"q": 0, " ": 1, ",": 2, "q,": 3},
        "merges": [["q", ","]],
    }
    (tmp_path / "marks.json").write_text(json.dumps({"version": "1.0", "model": model}))
    counter = TokenCounter.from_file(tmp_path / "marks.json")
    assert counter.boundaries is boundaries.spaces
    assert counter.count(pa.array(["q, q,q"])).tolist() == [4]


def test_texts_are_not_split_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"x": 0, " ": 1, "y": 2, "x ": 3, "x y": 4}
    model = {"type": "BPE", "vocab": vocabulary, "merges": [["x", " "], ["x ", "y"]]}
    (tmp_path / "joining.json").write_text(
        json.dumps({"version": "1.0", "model": model})
    )
    assert TokenCounter.from_file(tmp_path / "joining.json").count(
        pa.array(["x y", "y x y"])
    ).tolist() == [1, 3]


def test_counts_tokens_in_edge_case_texts(spark, counters):
    counter, library_count = counters
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "n_tokens"), counter
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"))
        == expected
    )


@given(st.integers(1, 5000), st.integers(1, 1024), st.integers(0, 1024))
def test_chunk_spans_cover_document_with_bounded_padding(total_tokens, capacity, slack):
    spans = list(iter_chunk_spans(total_tokens, capacity, slack))
    assert [start for start, _ in spans] + [total_tokens] == [0] + [
        end for _, end in spans
    ]
    assert all(
        0 <= capacity // (capacity // (end - start)) - (end - start) <= slack
        for start, end in spans
    )


def test_harmonic_packing_uses_fixed_chunk_count_per_size_class():
    chunks = [
        DocumentChunk(0, 0, length, length, b"")
        for length in [60, 40, 30, 26, 50, 33, 34, 9, 20]
    ]
    sequences = [
        [chunk.length for chunk in sequence]
        for sequence in harmonic_bin_pack(chunks, 100)
    ]
    assert sequences == [[60], [40, 50], [30, 26, 33], [34, 20, 9]]


def test_every_token_is_packed_once_with_little_padding(spark, bpe, library_ids):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose("ka", rng.randint(1, 300), rng) for _ in range(400)),
    ]
    texts.append(generate_prose("or", 20_000, rng))
    docs_df = with_conflicting_columns(
        documents(spark, texts), "start", "ids"
    ).repartition(3, "doc_id")
    packed_df = pack_documents(docs_df, bpe, 256, end_id=0)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=7).collect()
    }

    reconstructed = defaultdict(list)
    filled_offsets = defaultdict(list)
    for chunk in sorted(packed_df.collect()):
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        assert (chunk.start, chunk.ids) == (
            len(reconstructed[chunk.doc_id, chunk.doc_tokens]),
            ids.tobytes(),
        )
        reconstructed[chunk.doc_id, chunk.doc_tokens] += ids.tolist()
        filled_offsets[chunk.sequence_id] += range(
            chunk.offset, chunk.offset + chunk.length
        )
    expected = [[*library_ids(text), 0] for text in texts]
    assert reconstructed == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }
    for row in sequences.values():
        assert sorted(filled_offsets[row.sequence_id]) == list(range(row.n_tokens))
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            256 - row.n_tokens
        )
    assert len(list(itertools.chain(*expected))) > 0.98 * 256 * len(sequences)


def test_packing_preserves_duplicates_and_is_independent_of_row_order(spark, bpe):
    rows = [(1, "same text"), (1, "same text"), (None, "no key"), (2, None)]
    forward_result, reversed_result = (
        collect_sorted_rows(
            pack_documents(
                create_dataframe(spark, "doc_id int, text string", input_rows).coalesce(
                    1
                ),
                bpe,
                8,
                0,
                slack=8,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert [chunk[:3] for chunk in forward_result] == [
        (None, 0, 3),
        (1, 0, 3),
        (1, 0, 3),
        (2, 0, 1),
    ]
