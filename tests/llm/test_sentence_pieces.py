"""Pieces of words and documents against the library."""

import os
import random

import sentencepiece

from starmart.llm.sentence_pieces import SPACE, PieceLattice, encode_documents, encode_words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SYLLABLES = ["th", "an", "er", "tion", "é", "ß", "a", "aa", "ing", "ou", ".", ",", "12", "\n", "The", "ñ"]


def test_words_match_the_library(spark):
    pick = random.Random(6)
    words = sorted({"".join(pick.choice(SYLLABLES[:13]) for _ in range(pick.randrange(1, 12))) for _ in range(4000)})
    with open(FILE, "rb") as f:
        got = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), f.read()).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    assert len(got) == len([w for w in words if len(w) < 60])
    assert [r.word for r in got if r.ids != library.encode(r.word)] == []


def test_documents_match_the_library(spark):
    pick = random.Random(7)
    texts = ["".join(pick.choice([*SYLLABLES, " ", " ", " "]) for _ in range(pick.randrange(90))) for _ in range(200)]
    texts += [None, "", " ", "  a", "漢 字 🙂", "▁x", "x" * 3000, "\x00 a"]
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    for r in encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE, 50).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.restored or texts[r.doc_id] == "▁x"
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_rare_words_go_through_the_lattice(spark, monkeypatch):
    """No text is handed to the library, which only reads the model: a lattice without matches leaves single letters."""
    texts = ["rare words", "  two  spaces", "漢字", "x" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "encode", None)
    with open(FILE, "rb") as f:
        lattice = PieceLattice(f.read())
    monkeypatch.undo()
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    words = [SPACE + "rare", SPACE * 3 + "two", SPACE + "漢字", SPACE + "x" * 700, *(SPACE * n + "an" for n in range(2, 40))]
    assert lattice.encode(words) == [library.encode(w[1:]) for w in words]
    assert [lattice.decode(library.encode(t)) for t in texts] == texts
    assert {r.doc_id: r.ids for r in encode_documents(docs, FILE, 0).collect()} == {i: library.encode(t) for i, t in enumerate(texts)}
