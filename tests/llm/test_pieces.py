"""Piece ids against the model's own library, and back to the text; the texts are made up."""

import os
import random

import pytest
import sentencepiece

from stagecraft.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, token_ids string, k int"


@pytest.fixture(scope="module")
def texts():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(4)
    parts = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.vocab_size())] + ["\n", "  ", "漢字", "\t", "\0", "\r\n", "😀"]
    out = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    out += ["".join(rng.choice(parts) for _ in range(200)).replace(" ", "") for _ in range(20)]
    return model, out + [None, "", " ", "\n", "  a", "a ", "<s>", "<0x0A>", "a" * 3000, "the end " * 9000]


@pytest.mark.parametrize("chunk", [37, 1000, 1 << 20])
def test_ids_equal_the_librarys_and_decode_to_the_text(spark, texts, chunk):
    model, made = texts
    df = spark.createDataFrame([(i, t if chunk > 99 or not t else t[:1500], "", 0) for i, t in enumerate(made)], SCHEMA)
    given = {r.doc_id: r.text for r in df.collect()}
    got = pieces.decoded(pieces.encoded(df, MODEL, chunk=chunk), MODEL).collect()
    assert len(got) == len(made)
    for r in got:
        text = given[r.doc_id] or ""
        assert r.token_ids == model.encode(text) and r.n_tokens == len(r.token_ids)
        assert r.text == text


def test_empty_table(spark):
    assert pieces.encoded(spark.createDataFrame([], SCHEMA), MODEL).count() == 0


def test_frequent_words_stay_known_among_many_rare_ones():
    encoder, model = pieces.Encoder(pieces.Vocabulary(MODEL), most=40), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for n in range(30):
        made = ["the end of " + " ".join(f"w{n}x{i}" for i in range(12)), "the end"]
        assert [list(memoryview(ids).cast("i")) for ids in encoder.texts(made)] == [model.encode(t) for t in made]
    assert {"the", "end", "of"} <= encoder.known.keys() and len(encoder.known) + len(encoder.new) <= 40
