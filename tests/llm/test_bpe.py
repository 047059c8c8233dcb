from functools import cache
from itertools import islice, repeat
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sorted_rows,
    random_text,
    sha256,
    with_clashing_columns,
)
from vigia.llm.bpe import BpeTokenizer
from vigia.llm.corpus import read_documents
from vigia.llm.queries import (
    CHAT_TOKENIZER,
    DOCUMENT_TOKENIZER,
    token_digests,
    tokenize_documents,
)
from vigia.llm.transducers import MergeTransducer

FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "\x85",
        "\x00",
        "'s",
        "'LL",
        "!",
        "?!",
        "12",
        "²",
        "</w>",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "ΟΔΟΣ",
        "İ",
        "é",
        "́",
        "한글",
        "😀",
        "word",
        "The",
    ],
]


@cache
def both(name):
    tokenizer = BpeTokenizer.load(name)
    return (
        tokenizer.encoder(),
        tokenizer.decoder(),
        Tokenizer.from_str(tokenizer.source),
    )


def apply_merges_sequentially(merges, symbols):
    for left, right, merged in merges:
        output = []
        for symbol in symbols:
            output[-1:] = (
                [merged]
                if output[-1:] == [left] and symbol == right
                else [*output[-1:], symbol]
            )
        symbols = output
    return symbols


def tokenize_in_blocks(transducer, symbols, block_size):
    blocks = (
        np.array(symbols[i : i + block_size], np.int32)
        for i in range(0, len(symbols), block_size)
    )
    return np.concatenate(list(transducer.tokens(blocks))).tolist()


def expected_digests(doc_id, text):
    reference = both(DOCUMENT_TOKENIZER)[2]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return (
        doc_id,
        len(ids),
        sha256(" ".join(map(str, ids))),
        sha256(reference.decode(ids, skip_special_tokens=False)),
    )


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng, pairs = Random(seed), {}
    for _ in range(rng.randrange(25)):
        pairs.setdefault(
            (rng.randrange(2 + len(pairs)), rng.randrange(2 + len(pairs))),
            2 + len(pairs),
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    symbols = [rng.randrange(2) for _ in range(400)]
    for block_size in (3, 400):
        assert tokenize_in_blocks(
            MergeTransducer(merges), symbols, block_size
        ) == apply_merges_sequentially(merges, symbols)


def test_lookahead_covers_merge_chain_dependent_on_last_symbol():
    merges = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(20))]
    transducer = MergeTransducer(merges)
    assert transducer.lookahead == 20
    assert (
        tokenize_in_blocks(transducer, range(20), 1)[0]
        != tokenize_in_blocks(transducer, range(21), 1)[0]
    )
    symbols = [*range(21), *range(20), *range(21)]
    assert tokenize_in_blocks(transducer, symbols, 1) == apply_merges_sequentially(
        merges, symbols
    )


def test_emits_tokens_from_unbounded_stream():
    emitted = islice(
        MergeTransducer([(0, 0, 1)]).tokens(repeat(np.zeros(101, np.int32))), 20
    )
    assert np.concatenate(list(emitted)).tolist() == [1] * 1009


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", [DOCUMENT_TOKENIZER, CHAT_TOKENIZER])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=12).map(
            "".join
        )
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    encoder, decoder, reference = both(name)
    for text, ids in zip(
        texts, encoder.encode(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert ids == reference.encode(text, add_special_tokens=False).ids
        decoded = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
        assert decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [DOCUMENT_TOKENIZER, CHAT_TOKENIZER])
def test_latin_and_whitespace_splitting_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("vigia.llm.bpe._SYMBOLS_PER_BLOCK", 1000)
    encoder, _, reference = both(name)
    characters = [
        *map(chr, range(0x260)),
        *filter(str.isspace, map(chr, range(0x3001))),
    ]
    text = " ".join(f"{char} A{char}b !{char}  1{char}{char} \n" for char in characters)
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_decoder_buffers_incomplete_utf8_sequence():
    encoder, decoder, _ = both(CHAT_TOKENIZER)
    first, *rest = encoder.encode(pa.array(["😀"]))[0].as_py()
    assert [
        decoder.feed([first]),
        decoder.feed(rest),
        decoder.feed([first]),
        decoder.finish(),
    ] == ["", "😀", "", "�"]


def test_query_matches_reference_tokenizer(spark, medium_dir):
    expected = [
        expected_digests(*row)
        for row in read_documents(spark, medium_dir).select("doc_id", "text").collect()
    ]
    assert sorted_rows(token_digests(spark, medium_dir).collect()) == sorted_rows(
        expected
    )


def test_edge_case_rows(spark):
    long_word = "".join(Random(1).choices("etaoinshr", k=100_000))
    rows = [
        (None, "Hi"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_word),
        (5, random_text(1, 100_000)),
        (6, "a"),
        (6, "a"),
    ]
    result = tokenize_documents(with_clashing_columns(documents(spark, rows))).drop(
        "token_ids"
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        expected_digests(*row) for row in rows
    )
    assert tokenize_documents(documents(spark, [])).collect() == []


def test_columns_round_trip(spark):
    chat_tokenizer = BpeTokenizer.load(CHAT_TOKENIZER)
    doc_tokenizer = BpeTokenizer.load(DOCUMENT_TOKENIZER)
    text = "Olá,  mundo!\n" + "😀" * 5000
    result = documents(spark, [(1, text)]).select(
        chat_tokenizer.decode(chat_tokenizer.encode("text")),
        doc_tokenizer.decode(
            doc_tokenizer.encode(F.left("text", F.lit(12))), readable=True
        ),
        chat_tokenizer.decode(F.array(F.lit(None), F.lit(10**6))),
    )
    assert tuple(result.first()) == (text, "olá , mundo ! ", "")
