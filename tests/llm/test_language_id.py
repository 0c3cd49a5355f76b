"""Language identification: held-out accuracy and odd texts."""

import random

from supplyops.llm import language_id
from supplyops.llm.language_id import identify_languages, learn_profiles, ngram_counts

#: Made-up languages: each has its own syllables, so the right answer is known.
SYLLABLES = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ein", "ung", "der"], "cc": ["ção", "os", "nha", "que"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def corpus(seed, count):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rng.randrange(3, 60))), lang, "clash")
            for i, lang in enumerate(rng.choice(sorted(SYLLABLES)) for _ in range(count))]


def test_held_out_accuracy(spark):
    profiles = learn_profiles(spark.createDataFrame(corpus(1, 300), SCHEMA).repartition(3))
    assert sorted(profiles) == sorted(SYLLABLES)
    found = identify_languages(spark.createDataFrame(corpus(2, 300), SCHEMA), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 297
    assert all(0 < r.score <= 1 for r in found)


def test_odd_rows(spark):
    profiles = learn_profiles(spark.createDataFrame(corpus(1, 60) + [(None, None, "aa", ""), (3, "x", None, "")], SCHEMA))
    odd = [(1, None, None, None), (2, "", "aa", ""), (3, "12 -- 3!", "aa", ""), (4, "karimo", None, ""), (4, "KARIMO", None, ""),
           (None, "schein " * 200_000, None, "")]
    found = identify_languages(spark.createDataFrame(odd, SCHEMA), profiles).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa", "aa", "bb"]
    assert found[3].score == found[4].score and found[0].score == 0


def test_no_training_rows_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert learn_profiles(empty) == {}
    assert identify_languages(empty, {}).count() == 0
    assert identify_languages(spark.createDataFrame(corpus(1, 2), SCHEMA), {}).first().lang_pred == "und"


def test_ngrams_stop_at_word_boundaries(monkeypatch):
    grams, counts = ngram_counts("Ab, a")
    text = {"".join(chr(g >> s & 0x1FFFFF) for s in (0, 21, 42) if g >> s): n for g, n in zip(grams.tolist(), counts.tolist())}
    assert text == {"a": 2, "b": 1, " a": 2, "ab": 1, "b ": 1, "a ": 1, " ab": 1, "ab ": 1, " a ": 1}
    monkeypatch.setattr(language_id, "SLICE_CHARS", 4)
    assert ngram_counts("ab, ab, ")[1].sum() == 2 * ngram_counts("ab, ")[1].sum()
