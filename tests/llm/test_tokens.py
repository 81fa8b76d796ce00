"""Token counts and packing against the tokenizer's own library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.packing import pack_documents
from starmart.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, length string, packer int"
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up to meet every branch of the splitting pattern.
PARTS = ["a", "é", "the", "'s", "'re", "'r", "'", "''ll", "'ll've", "12", "½", "٣", " ", "  ", "\n", " ", "　", "\t", "!", "#$", "漢字", "🙂", "'T", "don't", "\x00", "́", "ß", "'d'm"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(FILE)


def made_up_texts(n=400):
    pick = random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(0, 60))) for _ in range(n)]
    return [*texts, "", "x" * 5000, "ab" * 40_000, "one <|endoftext|> two", " ", "'s", "'", "'re", "'r"]


def test_ids_match_the_library(library):
    with open(FILE) as f:
        compiled = ByteBpe(f.read(), places=1 << 8)
    texts = made_up_texts()
    for _ in range(2):
        got = {}
        for first, counts, ids in compiled.encode(pa.array(texts), True):
            for i, part in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                got[first + i] = part.tolist()
        assert [got[i] for i in range(len(texts))] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_counts(spark, library):
    texts = [*made_up_texts(50), None]
    got = count_tokens(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), FILE).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)
    assert count_tokens(spark.createDataFrame([], SCHEMA), FILE).count() == 0


@pytest.mark.parametrize(("size", "most_open"), [(64, 1 << 14), (64, 5), (7, 3)])
def test_packing_is_gapless_and_whole(spark, library, size, most_open):
    texts = [*made_up_texts(300), None, "a b c"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), FILE, size, 0, most_open).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences = {}
    by_doc = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    for i, own in ids.items():
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(own) // size)))
        assert sum(p.length for p in pieces) == len(own)
        assert all(p.length == size for p in pieces[1:])
    least = -(-sum(map(len, ids.values())) // size)
    assert len(sequences) <= least * (1.02 if most_open > 100 else 1.5) + 1


def test_packing_of_empty_and_repeated_rows(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0
    got = pack_documents(spark.createDataFrame([(None, "a", "x", 1), (None, "a", "x", 1)], SCHEMA), FILE).collect()
    assert sorted(r.offset for r in got) == [0, 2]
