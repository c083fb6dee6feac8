"""Classifiers, token files, packing, sharding, decontamination and chat texts. All rows are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm import decontamination, packing, rans, texts, tokens

TEXTS = ["Plain words, plain marks.", "", None, "two  spaces\n\nand\tmore \n lines", "naïve café – “quotes”", "it's 42!",
         "word " * 3000, "a\nb", " lead and trail ", "<|endoftext|> inside", "ΟΔΟΣ   x"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(name, end):
    plain = Tokenizer.from_file(tokenizer(name))
    return [np.array(plain.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in TEXTS]


def test_rans_round_trip_from_any_checkpoint():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1025, 600_000):
        ids = np.minimum(rng.zipf(1.3, n) - 1, 49_000)
        table = rans.frequency_table(np.bincount(ids, minlength=49_001))
        block, decoder = rans.encode(ids, table), rans.Decoder(table)
        assert (decoder.decode(block) == ids).all()
    step = rans.LANES * rans.ROWS_PER_CHECKPOINT
    assert (decoder.decode(block, 1, 1) == ids[step:2 * step]).all()


def test_full_word_table_keeps_the_words_still_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 20)
    words = tokens.WordEncoder(tokenizer("byte_bpe_50k.json"))
    asked = []
    monkeypatch.setattr(words, "_plain", lambda word, form, plain=words._plain: asked.append(word) or plain(word, form))
    for k in range(200):
        text = f"so common\nrare{chr(97 + k % 26)}{chr(97 + k // 26)} common"
        assert words.encode(text) == words.whole(text)
        assert len(words) + len(words.older) <= 20
    assert asked.count("common") == 1 and len(asked) == 201


def test_memory_of_finished_batches_is_given_back(monkeypatch):
    given_back = []
    monkeypatch.setattr(texts, "release_buffers", lambda: given_back.append(True))
    assert len(list(texts.slices(pa.array(["one", None, "two"]), most_rows=1))) == 3
    assert len(given_back) == 1


def test_terms_of_many_documents_at_once():
    rng = np.random.default_rng(2)
    for kind, step in (("<u2", 600), ("<u4", 3000)):
        docs = [rng.integers(0, 100, n).astype(kind) * np.dtype(kind).type(step) for n in (1, 40, 700, 3, 90)]
        column = pa.array([d.tobytes() for d in docs], pa.binary()).slice(1, 3)
        terms, often, starts, length = packing._terms(column, kind)
        assert length.tolist() == [40, 700, 3] and len(starts) == 4
        for doc, a, b in zip(docs[1:4], starts[:-1], starts[1:]):
            want = np.unique(doc, return_counts=True)
            assert (terms[a:b] == want[0]).all() and (often[a:b] == want[1]).all()
