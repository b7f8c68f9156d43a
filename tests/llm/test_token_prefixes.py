"""Prefix counts against an encoder that encodes every prefix anew."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from hoopframe.llm import token_prefixes as tp

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tp.VOCABULARY_FILE)
ALPHABETS = ["etaoinshrdlu     ", "aab  ", "the in ation er  \n\t.,<0x0A>", "日本語の文字 é́🙂ﬁа б▁", "  x", "===--##** 012_"]


def plain(texts):
    encoder = sentencepiece.SentencePieceProcessor(model_file=PATH)
    return [len(ids) for ids in encoder.encode(texts, num_threads=1)]


def test_every_prefix_of_random_texts_has_its_own_count():
    draw, counter = random.Random(3), tp.PrefixCounter(tp.read_pieces(PATH), remember=50)
    for _ in range(600):
        letters = draw.choice(ALPHABETS)
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(60)))
        assert counter.counts(text).tolist() == plain([text[:i] for i in range(len(text) + 1)])


def test_odd_rows_and_questions_about_truncation(documents):
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "a" * 50_000), (5, "one two"), (5, "one two"), (None, "no id"),
             (7, "special </s> strings <unk> are text 🙂"), (8, "a longer sentence of several wordy words " * 3000)]
    found = tp.with_prefix_tokens(documents(texts), out="score").select(
        "doc_id", "text", F.element_at("score", -1).alias("n"), tp.tokens_of_first("score", 5).alias("five"),
        tp.longest_within("score", 3).alias("fit")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = row.text or ""
        assert [row.n, row.five] == plain([text, text[:5]])
        head = plain([text[:i] for i in range(min(len(text), 300) + 1)])
        assert row.fit == max(i for i, n in enumerate(head) if n <= 3)


def test_a_table_without_rows(documents):
    assert tp.with_prefix_tokens(documents([])).count() == 0
