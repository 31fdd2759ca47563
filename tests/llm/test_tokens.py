"""Token ids, packing and token files against the tokenizers library."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadstar.llm.bpe import encode_documents
from loadstar.llm.packing import pack_documents
from loadstar.llm.token_files import decode_segment, encode_segment, read_token, read_tokens, token_at, write_tokens
from loadstar.llm.tokens import default_tokenizer, library_encoder, read_tokenizer
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD]


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def test_pieces_are_cut_as_the_library_cuts_them_around_every_character():
    encoder = library_encoder(read_tokenizer(None))
    texts = [f"a{chr(c)}b 1{chr(c)} 2 .{chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    ids, bounds = encoder.encode(texts)
    whole = Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [x.ids for x in whole]


def test_new_pieces_share_calls_of_the_library(monkeypatch):
    asked = []

    class Counting:
        """The library's tokenizer, noting the texts it is given."""
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        @classmethod
        def from_str(cls, text):
            return cls(Tokenizer.from_str(text))

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    encoder = library_encoder.__wrapped__(read_tokenizer(None))
    text = " ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}\n" for k in range(500))
    assert encoder.encode([text])[0].tolist() == Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids
    assert len(asked) < 10


def test_forgotten_pieces_are_encoded_again(expected):
    encoder = library_encoder(read_tokenizer(None), 5)
    for text, ids in [*zip(ODD, expected, strict=True)] * 2:
        assert encoder.encode([text or ""])[0].tolist() == ids


def test_pair_index_encoding_and_round_trip(spark, expected):
    rows = {r["doc_id"]: r for r in encode_documents(documents(spark, ODD)).collect()}
    assert [ids_of(rows[k]) for k in range(1, len(ODD) + 1)] == expected
    assert [rows[k]["decoded"] for k in range(1, len(ODD) + 1)] == [text or "" for text in ODD]


@pytest.mark.parametrize("window", [16, 2048])
def test_packing_places_each_id_once_without_padding(spark, expected, window):
    rows = pack_documents(documents(spark, ODD).coalesce(1), window=window, end_id=1).collect()
    documents_back, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids = documents_back.setdefault(row["doc_id"], [])
        assert row["start"] == len(ids) and row["length"] == len(ids_of(row)) > 0
        ids += ids_of(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    assert [documents_back[k] for k in range(1, len(ODD) + 1)] == [ids + [1] for ids in expected]
    for pieces in sequences.values():
        size = 0
        for piece in sorted(pieces, key=lambda r: r["offset"]):
            assert piece["offset"] == size
            size += piece["length"]
        assert size <= window and size & (size - 1) == 0


def test_token_files_read_back_in_order(spark, out_dir, expected):
    write_tokens(documents(spark, ODD).repartition(3), f"{out_dir}/ids", end_id=0)
    rows = sorted(read_tokens(spark, f"{out_dir}/ids").collect(), key=lambda r: r["doc_id"])
    assert [ids_of(r) for r in rows] == [ids + [0] for ids in expected]
    starts = np.cumsum([0] + [len(ids) + 1 for ids in expected])[:-1]
    assert [r["start"] for r in rows] == starts.tolist()


def test_single_tokens_are_read_from_written_files(spark, out_dir, expected):
    write_tokens(documents(spark, ODD).repartition(3), f"{out_dir}/ids", end_id=0)
    for doc_id, position in ((1, 0), (10, 0), (10, 1234), (12, 17), (13, 5), (14, len(expected[13]))):
        assert read_token(spark, f"{out_dir}/ids", doc_id, position) == [*expected[doc_id - 1], 0][position]
    for doc_id, position in ((1, 1), (99, 0), (10, -1)):
        with pytest.raises(IndexError):
            read_token(spark, f"{out_dir}/ids", doc_id, position)


def test_any_token_is_read_without_its_neighbours():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 50256, 70000, 2**32 - 1], 3000).astype(np.uint32)
    coded = encode_segment(ids)
    assert decode_segment(coded["levels"], coded["bitmaps"]).tolist() == ids.tolist()
    assert [token_at(**coded, position=k) for k in range(len(ids))] == ids.tolist()


def test_empty_table(spark, out_dir):
    none = documents(spark, ["a"]).limit(0)
    assert encode_documents(none).count() == pack_documents(none).count() == 0
    write_tokens(none, f"{out_dir}/none")
    assert read_tokens(spark, f"{out_dir}/none").count() == 0
