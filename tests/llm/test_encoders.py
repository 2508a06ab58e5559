"""Encoders give the ids of whole texts, whatever words they have seen. All texts are made up."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakecdc.llm.tokens import PieceEncoder, TextEncoder

random.seed(2)
PARTS = ["word", "Other,", "it's", "3.14", "é", "日本語", "🚌", "\n", "\t", " ", " ", "  ", "<|endoftext|>", "a<|endoftext|>b", "<s>", "x\ny", "'ll", "​", "."]
TEXTS = [None, "", " "] + ["".join(random.choice(PARTS) + random.choice(["", " ", " ", " "]) for _ in range(random.randint(1, 30))) for _ in range(400)]


def check(encoder, expected):
    for _ in range(2):  # the second time all words are known
        ids, bounds = encoder.encode(pa.array(TEXTS))
        for i, text in enumerate(TEXTS):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == expected(text or ""), text


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder(name, plain_specials):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = plain_specials
    check(TextEncoder(path, 50, plain_specials), lambda text: whole.encode(text, add_special_tokens=False).ids)


def test_piece_encoder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    check(PieceEncoder(path, 50), sentencepiece.SentencePieceProcessor(model_file=path).encode)
