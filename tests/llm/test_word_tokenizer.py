"""Word-by-word encoding against the tokenizer itself, for every letter."""

import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripforge.llm.text import WordTokenizer, read_text, tokenizer_file


def test_every_letter_gets_the_tokenizers_ids():
    path = tokenizer_file("word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), WordTokenizer(read_text(path))
    plain.encode_special_tokens = True
    letters = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isalpha()]
    texts = letters + [f"na{letter}ve" for letter in letters] + ["İstanbul", "ĲSSEL", "ŉ'a", "ΣΑΣ", "straße!", "ङ़"]
    expected = [encoding.ids for encoding in plain.encode_batch(texts, add_special_tokens=False)]
    wrong = [text for text, ids in zip(texts, expected) if np.frombuffer(words.encode(text.encode()), "<u4").tolist() != ids]
    assert wrong == []


def test_texts_together_merge_each_word_once():
    words = WordTokenizer(read_text(tokenizer_file("word_bpe_49k.json")))
    merge, merged = words._merge, []
    words._merge = lambda name: merged.append(name) or merge(name)
    texts = [None, "", " \t", "Station station, STATION\x0bstation", "bike\x1cstation a.b Straße station.", "station ΑΣ"]
    found = list(words.encode_all(pa.array(texts)))
    assert merged.count("station") == 1
    assert found == [words.encode((text or "").encode()) for text in texts]
