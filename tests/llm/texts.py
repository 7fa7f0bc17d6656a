"""Synthetic test texts and a reference word tokenizer for computing expected results."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  the   END\r\n\r\n  isn't it?'ll 'S ",
    "İstanbul ÀÉ straße 東京タワー 🙂🙂\u00a0x\u2003 y\u0085 \x1c \x00z é\u0301, ½ \u0663\u0664 \ufeff",
    "a\n <|endoftext|> b<|endoftext|><|endoftext|>\n\n<|endof",
    "a" * 5_001 + " " * 300 + "=-" * 700,
    "ab " * 30_000,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(1_000_000)}"
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
