"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string"

_COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ka lo mi ren tas vo ul né or sen ber ith".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\x0b\x0c\n ",
    "one",
    "two  words \n\n and   gaps  ",
    "no\u00a0break\u2003spaces\u0085 \u3000 here",
    "<|endoftext|> a <s> b </s>  <|endoftext|><unk> <0x41>",
    "don't, isn't. 'tis 3.14,15 a.b,c",
    "汉字没有空格。😀 e\u0301 İstanbul ǅ\x00\x01",
    "x" * 3000,
]


def generate_prose(seed, num_words, words_per_line=12):
    """Generate random sentences in which about 30% of the words are stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choices(_COMMON_WORDS, range(10, 0, -1))[0]
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        )
        for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts, lang="en", source="web"):
    """Create a DataFrame with one document per text and ids starting at 0."""
    return table(
        spark, [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]
    )


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).checkpoint()
