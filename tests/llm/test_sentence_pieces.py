from __future__ import annotations

import itertools
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerloom.llm.piece_lattice import PieceLattice
from ledgerloom.llm.queries import run_piece_round_trip
from ledgerloom.llm.sentence_pieces import (
    DEFAULT_MODEL,
    Encoder,
    decode_pieces,
    encode_pieces,
)
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.vocabularies import read_vocabulary
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(None, DEFAULT_MODEL)


def random_texts(alphabet, count=400):
    rng = random.Random(1)
    runs = [
        char * run_length for char in alphabet for run_length in (1, 1, 1, 1, 2, 3, 19)
    ]
    return ["".join(rng.choices(runs, k=rng.randint(0, 60))) for _ in range(count)]


def make_synthetic_model(model_type):
    """Return a serialized synthetic model with no byte pieces and some pieces that span spaces."""
    proto = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(2)
    proto.trainer_spec.model_type = model_type
    proto.pieces.add(piece="<unk>", type="UNKNOWN")
    multi_char_pieces = {
        "".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(40)
    }
    for piece in ["a", "b", "▁", *sorted(multi_char_pieces)]:
        proto.pieces.add(piece=piece, score=-rng.randrange(64, 640) / 64)
    return proto.SerializeToString()


def test_bpe_model_ids_match_sentencepiece(model):
    encoder = Encoder(model)
    processor = SentencePieceProcessor(model_proto=model)
    texts = random_texts("etaoinh  .-=\n\té梦🙂▁1") + random_texts("aeinst")
    assert encoder.ids(pa.array(texts)).to_pylist() == processor.encode(texts)
    assert encoder.ids(pa.array(["", None])).to_pylist() == [[], None]


def test_unigram_model_ids_match_sentencepiece():
    model = make_synthetic_model("UNIGRAM")
    encoder = Encoder(model)
    processor = SentencePieceProcessor(model_proto=model)
    texts = random_texts("aabb x")
    assert encoder.ids(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_encoding_chunks_together_preserves_per_chunk_ids():
    model = make_synthetic_model("UNIGRAM")
    texts = random_texts("aabb x")
    encoder = Encoder(model)
    processor = SentencePieceProcessor(model_proto=model)
    for chunks in (
        [[""], texts[:7], ["x"], ["x"], ["", ""], texts[7:], [""]],
        [[""], [""]],
    ):
        actual = encoder.ids_of_each([pa.array(chunk) for chunk in chunks])
        assert [ids.to_pylist() for ids in actual] == [
            processor.encode(chunk) for chunk in chunks
        ]


def test_encoding_large_batch_has_bounded_peak_memory(spark, monkeypatch):
    udf_funcs, original_arrow_udf = [], F.arrow_udf

    def spy_arrow_udf(func, return_type):
        udf_funcs.append(func)
        return original_arrow_udf(func, return_type)

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: spy_arrow_udf(func, return_type),
    )
    encode_pieces(corpora.documents(spark, []))
    texts = pa.array(["the quick brown fox jumps over the lazy dog " * 50] * 3000)
    results = udf_funcs[0](iter([texts[:1], texts]))
    next(results)
    tracemalloc.start()
    try:
        n_exact = sum(result.field("round_trip").true_count for result in results)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_exact == len(texts)
    assert peak_bytes < 3 * texts.nbytes


@pytest.mark.parametrize("merges", [False, True])
def test_lattice_streams_pieces_from_unbounded_input(merges):
    lattice = PieceLattice(
        {"a": -3.0, "b": -3.0, "c": -3.0, "ab": -1.0, "abc": -2.0}, merges
    )
    piece_stream = lattice.pieces(itertools.cycle("abc"))
    assert list(itertools.islice(piece_stream, 1000)) == ["abc"] * 1000


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *corpora.make_edge_case_documents(),
        (1, "  <s> <0x41> </s>  "),
        (2, "thereinthe" * 10_000),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "token_ids", "decoded"
    )
    actual = corpora.collect_as_dicts(decode_pieces(encode_pieces(docs)))
    assert corpora.to_sorted_tuples(
        actual, "doc_id", "decoded"
    ) == corpora.to_sorted_tuples(rows)
    corpora.assert_conflicting_columns_preserved(actual)
    processor = SentencePieceProcessor(model_proto=model)
    for row in actual:
        ids = None if row["text"] is None else processor.encode(row["text"])
        assert (row["token_ids"], row["n_tokens"], row["round_trip"]) == (
            ids,
            len(ids or []),
            True,
        )


def test_literal_whitespace_marker_does_not_round_trip(spark):
    row = decode_pieces(encode_pieces(corpora.documents(spark, [(1, "a▁b")]))).first()
    assert (row.decoded, row.round_trip) == ("a b", False)


def test_decode_handles_special_ids_and_rejects_out_of_range_ids(spark):
    def decode(ids):
        return (
            decode_pieces(literal_table(spark, [(ids,)], "token_ids array<int>"))
            .first()
            .decoded
        )

    bos_id = 1
    eos_id = 2
    byte_ff_id = 258
    letter_e_id = 28706
    assert decode([bos_id, letter_e_id, None, byte_ff_id, eos_id]) == "e\ufffd"
    with pytest.raises(PythonException, match="out of bounds"):
        decode([32_000])


def test_rejects_unsupported_model_type(spark, tmp_path):
    (tmp_path / "words.model").write_bytes(make_synthetic_model("WORD"))
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode_pieces(corpora.documents(spark, []), str(tmp_path / "words.model"))


def test_empty_table(spark):
    assert decode_pieces(encode_pieces(corpora.documents(spark, []))).collect() == []


def test_sample_documents_are_encoded_once_and_match_sentencepiece(
    spark, tiny_dir, model
):
    result_df = run_piece_round_trip(spark, tiny_dir)
    assert corpora.get_executed_plan(result_df).count("encode(") == 1
    texts = dict(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    processor = SentencePieceProcessor(model_proto=model)
    assert {
        row.doc_id: (row.token_ids, row.round_trip) for row in result_df.collect()
    } == {doc_id: (processor.encode(text), True) for doc_id, text in texts.items()}
