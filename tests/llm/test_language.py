"""Scores of words in each language against a plain sum over all ways to cut them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyclock.llm import language
from tallyclock.llm.pieces import Pieces, vocabulary_path


def plain_score(word: str, chances: dict[str, float]) -> float:
    """Log of the sum over all cuts, in logarithms throughout."""
    word = "▁" + word
    logs = [0.0]
    for end in range(1, len(word) + 1):
        terms = [logs[end - 1] + math.log(language.OUTSIDE)]
        terms += [logs[a] + math.log(chances[word[a:end]]) for a in range(max(0, end - 16), end) if word[a:end] in chances]
        top = max(terms)
        logs.append(top + math.log(sum(math.exp(t - top) for t in terms)))
    return logs[-1]


def test_words_of_any_length_are_summed_over_all_cuts():
    import sentencepiece

    pieces = Pieces.load(vocabulary_path())
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    drawn = np.random.default_rng(2).random((pieces.size, 2)) + 0.01
    chances = drawn / drawn.sum(axis=0)
    words = ["a", "the", "straße", "漢字", "zzqx", "internationalization" * 10, "漢" * 999, "ab" * 4000]
    got = language.word_scores(pieces, chances, pa.array(words))
    known = [i for i in range(pieces.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    for k in range(2):
        by_piece = {model.id_to_piece(i): chances[i, k] for i in known}
        assert np.allclose(got[:, k], [plain_score(w, by_piece) for w in words], rtol=1e-9)


def test_text_without_letters_is_undetermined(spark):
    """Made-up texts; the last is one long text without spaces."""
    learned = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("the", None), (None, "fr"), ("", "en")]
    pieces = Pieces.load(vocabulary_path())
    langs, chances = language.learn(spark.createDataFrame(learned, "text string, lang string"), pieces)
    assert langs == ["de", "en"]
    texts = [None, "", "12 + 3", "́", "x́", "the dog", "the dog", "undderhund" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = docs.select("id", language.predict(spark, F.col("text"), pieces, langs, chances).alias("f")).orderBy("id").collect()
    assert [r.f.lang == "und" for r in found] == [True] * 4 + [False] * 4
    assert [r.f.lang for r in found[5:]] == ["en", "en", "de"]
    assert all(0 <= r.f.score <= 1 for r in found)
