"""Ids put together from remembered words equal those of the whole text."""

import random
from struct import pack

import pytest
from tokenizers import Tokenizer

from voteleague.llm.tokens import encoder, tokenizer_json

PARTS = ["a", "Word", " ", " ", "\n", "\t", "'s", ",", ".", "é", "́", "\xa0", "\x1c", "12",
         "<|endoftext|>", "<|startoftext|>", "ß", "ΟΔΟΣ", "İ", "ǅ", "Über", "e\u0301", "\xad", "　", "日"]


@pytest.mark.parametrize("name, keeps_white", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_whole_text(name, keeps_white):
    definition = tokenizer_json(name)
    encode, whole = encoder(definition, keeps_white), Tokenizer.from_str(definition)
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 30)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encode(text) == pack(f"<{len(ids)}I", *ids), text
    assert encode(None) == b""
