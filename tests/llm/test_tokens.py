"""Token ids, packing and shards: exact round trips against the tokenizer itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundscope.llm import packing, token_files
from fundscope.llm.common import scratch_path
from fundscope.llm.tokens import WordIds, default_tokenizer
from tests.llm.texts import ODD, corpus, empty, words


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_word_table_equals_tokenizer(plain):
    table = WordIds(default_tokenizer())
    for text in [*ODD, words(1, 500), "ab(. »., don't I'LL <|endoftext|>. ΑΣ Ⅷ ﬁ é.", "l'été; 3.14,15", "End <|ENDOFTEXT|> x<|EndOfText|>Y <|endoftext|>Z"]:
        ids = np.frombuffer(table.encode(text and text.encode()), "<u4").tolist()
        assert [*ids, 1] == plain(text), text


def test_pieces_cover_every_document_and_fill_sequences(spark, plain):
    docs = corpus(spark)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.where("doc_id is not null").dropDuplicates(), default_tokenizer(), length=256, pool=8).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.where("doc_id is not null").dropDuplicates().collect():
        found = sorted(pieces[r.doc_id])
        assert sum((ids for _, ids, _ in found), []) == plain(r.text)
        assert [s for s, _, _ in found] == np.cumsum([0, *[len(i) for _, i, _ in found]])[:-1].tolist()
        assert {n for _, _, n in found} == {len(plain(r.text))}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack(empty(spark), default_tokenizer()).count() == 0


def test_costly_pieces_go_to_the_cheapest_sequence_with_room():
    assert packing.assign([10, 60, 50, 40], [100, 100], 0.01) == [(1, 0, 60, 0, 0), (2, 0, 50, 1, 0), (3, 0, 40, 1, 50), (0, 0, 10, 0, 60)]


def test_wavelet_matrix_answers_like_the_plain_array():
    ids = np.random.default_rng(0).integers(0, 300, 2000).astype(np.uint32)
    _, docs, lengths, matrix = token_files.read_shard(token_files.write_shard(ids, [7, None], [1500, 500]) + b"\n")
    assert docs == [7, None] and lengths.tolist() == [1500, 500]
    assert (matrix.tokens() == ids).all()
    assert [matrix.access(i) for i in range(0, 2000, 97)] == ids[::97].tolist()
    for token in (0, 5, 299, 511, 5000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 700) == (places < 700).sum()
        assert [matrix.occurrence(token, k) for k in range(len(places))] == places.tolist()


def test_shards_hold_the_corpus_in_order(spark, plain):
    docs, path = corpus(spark), scratch_path(spark, "tokens")
    token_files.write_tokens(docs, path, default_tokenizer(), shard_tokens=2000, rows_per_range=7)
    found = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in found] == [r.doc_id for r in want]
    assert [r.n_tokens for r in found] == [len(plain(r.text)) for r in want]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(plain(r.text), "<u4").tobytes()) for r in want]
    token_files.write_tokens(empty(spark), path + "-empty", default_tokenizer())
    assert token_files.token_index(spark, path + "-empty").count() == 0
