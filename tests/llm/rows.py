"""Small document tables made up for the tests, with odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, component_id long, kept string, part string"


def documents(spark, texts, langs=None):
    """Documents 1, 2, ... with extra columns whose names the operators use themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(k, text, lang, -1, "x", None) for k, (text, lang) in
                                  enumerate(zip(texts, langs, strict=True), 1)], SCHEMA)


def prose(seed, words, syllables=("ta", "ri", "no", "ke", "lu", "mo", "sa", "vi")):
    """Invented words, so that no real text is needed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


ODD = [None, "", " \n\t", "a", "a", "é 😀 　x", "it's 're  'll\n\n", "<|endoftext|>", "  x<|endoftext|> y",
       "word " * 3000, " \u0085 1²3 ", "x" * 5000, prose(1, 400), prose(1, 400)]
