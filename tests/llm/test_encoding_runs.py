"""New words are encoded in runs, with the same ids as the library gives for the whole text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchframe.llm.token_files import library_cache


@pytest.fixture
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_new_words_take_few_calls_of_the_library(path):
    cache, asked = library_cache(path), []
    encode_many = cache.encode_many
    cache.encode_many = lambda chunks: asked.extend(chunks) or encode_many(chunks)
    list(cache.encode([" ".join(f"word{k}x{n}" for n in range(100)) for k in range(10)]))
    assert len(asked) <= 20


def test_ids_equal_those_of_whole_texts(path):
    # Made-up texts with odd spaces, long words, repeats and a control string.
    texts = ["", " ", "a", " a  b ", "a \n b\t c\n\n", "été ça 日本語 🙂 x", "it's 12 34 a1b2 !? ", " x 　 y",
             "z" * 3000 + " end", "w" * 1500 + " w", "one <|endoftext|> two", "a b c", "a b c"] * 20
    tokenizer = Tokenizer.from_file(path)
    wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    cache = library_cache(path)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in cache.encode(texts)] == wanted
