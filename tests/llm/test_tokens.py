import json
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import reverse
from tokenizers import Tokenizer

from tapewick.llm import encoding
from tapewick.llm.encoding import Encoder, tokenizer_path
from tapewick.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from tapewick.llm.token_files import TokenDataset, from_planes, to_planes, write_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    records,
    deduplicate_by_id,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *"ab sZ  \n\n\t\r.,'!$1\x1c\x85\xa0 ́éÉß×ıſЖΣİ日😀",
    "'ll",
    "the",
    "<|endoftext|>",
]
ROWS = [
    *((n * 7919 % 200, " ".join(generate_words(n, n % 60))) for n in range(200)),
    *make_edge_case_rows(),
]


@cache
def loaded(name):
    return Tokenizer.from_file(tokenizer_path(name)), Encoder(
        Path(tokenizer_path(name)).read_text()
    )


def encode_with_reference(name, text):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_with_encoder(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder = loaded(name)[1]
    assert encoder.by_pieces
    assert encode_with_encoder(encoder, texts) == [
        encode_with_reference(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoding_matches_reference_for_one_and_two_byte_characters(name):
    texts = [
        f"{char} {char}a{char}  a{char}{char}\n\n{char}. a{char}"
        for char in map(chr, range(0x800))
    ]
    assert encode_with_encoder(loaded(name)[1], texts) == [
        encode_with_reference(name, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    config_json = json.dumps(config)
    assert encode_with_encoder(Encoder(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_PIECES", 10)
    for text in (
        " ".join(generate_words(seed, 30, vocabulary=40)) for seed in range(5)
    ):
        assert encode_with_encoder(loaded(WORDS)[1], [text]) == [
            encode_with_reference(WORDS, text)
        ]


def test_histogram_truncation_report_and_quantiles_match_numpy(spark):
    lengths = np.sort([len(encode_with_reference(BYTES, text)) for _, text in ROWS])
    histogram_df = length_histogram(documents(spark, ROWS), tokenizer_path(BYTES))
    assert sorted(records(histogram_df), key=lambda row: row["n_tokens"]) == [
        {
            "n_tokens": n,
            "documents": (lengths == n).sum(),
            "documents_from": (lengths >= n).sum(),
            "tokens_from": lengths[lengths >= n].sum(),
            "share_up_to": (lengths <= n).mean(),
            "truncated_tokens": lengths.clip(max=n).sum(),
            "total_documents": len(lengths),
            "total_tokens": lengths.sum(),
        }
        for n in np.unique(lengths)
    ]
    limits = [0, 1, int(lengths[100]), 2048, 10**6]
    expected_report = [
        (n, (lengths > n).sum(), lengths.clip(max=n).sum(), (lengths - n).clip(0).sum())
        for n in limits
    ]
    assert_same_rows(
        truncation_report(histogram_df, limits), np.array(expected_report).tolist()
    )
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_same_rows(
        length_quantiles(histogram_df, probabilities),
        zip(probabilities, quantiles, strict=True),
    )


def test_empty_corpus_has_empty_histogram(spark):
    histogram_df = length_histogram(documents(spark, []), tokenizer_path(BYTES))
    assert histogram_df.isEmpty()
    assert_same_rows(truncation_report(histogram_df, [8]), [(8, 0, 0, 0)])
    assert_same_rows(length_quantiles(histogram_df, [0.5]), [(0.5, None)])


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    assert (
        from_planes(
            to_planes(np.array(ids, np.uint32), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


@pytest.mark.parametrize(("block_ids", "plane_bits"), [(2**16, 8), (100, 1)])
def test_token_stream_is_written_in_doc_id_order(
    spark, tmp_path, block_ids, plane_bits
):
    expected = {
        doc_id: [*encode_with_reference(WORDS, text), 2]
        for doc_id, text in sorted(deduplicate_by_id(ROWS).items())
    }
    stream = np.concatenate(list(expected.values())).astype("<u4")
    lengths = [len(ids) for ids in expected.values()]
    write_tokens(
        documents(spark, ROWS),
        str(tmp_path),
        tokenizer_path(WORDS),
        2,
        block_ids,
        plane_bits,
    )
    dataset = TokenDataset(spark, str(tmp_path))
    assert_same_rows(
        dataset.documents(),
        [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in expected.items()],
    )
    assert_same_rows(
        dataset.positions(),
        zip(expected, accumulate([0, *lengths[:-1]]), lengths, strict=True),
    )

    index = records(dataset.index().orderBy("start"))
    assert [row["chunk"] for row in index] == list(range(len(index)))
    assert sum(row["n_ids"] != block_ids for row in index) <= len(
        {row["file"] for row in index}
    )
    blocks = records(dataset.blocks(1234, 1500).orderBy("start"))
    actual_ids = np.frombuffer(b"".join(block["ids"] for block in blocks), "<u4")[
        1234 - blocks[0]["start"] :
    ]
    assert len(blocks) <= 4 and np.array_equal(actual_ids[:266], stream[1234:1500])


def test_detects_corrupted_block(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, "some words")]),
        str(tmp_path / "sound"),
        tokenizer_path(WORDS),
        2,
    )
    # Reverse the plane order to simulate corruption.
    corrupted_df = spark.read.parquet(str(tmp_path / "sound/chunks")).withColumn(
        "planes", reverse("planes")
    )
    corrupted_df.write.parquet(str(tmp_path / "damaged/chunks"))
    with pytest.raises(PythonException, match="damaged"):
        TokenDataset(spark, str(tmp_path / "damaged")).documents().collect()


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    dataset = write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path(WORDS), 2
    )
    assert (
        dataset.documents().isEmpty()
        and dataset.positions().isEmpty()
        and dataset.blocks(0, 9).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, [(1, "new")]), str(tmp_path), tokenizer_path(WORDS), 2
        )
