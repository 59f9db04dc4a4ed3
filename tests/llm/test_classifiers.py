"""Classifiers on texts made up for the tests, judged on rows they did not learn from."""

import random

import pytest

from loadlens.llm import language, quality_score, toxicity

WORDS = {"aa": "the of and king thing ring with wind other mother", "bb": "der und nicht schön auch über straße haus zeit für"}
#: Made-up insults, as the labels of these tests count them.
INSULTS = "blorptard snivelgit crudnozzle"


def made_texts(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rnd.choice(sorted(WORDS))
        words = [rnd.choice(WORDS[lang].split()) + rnd.choice(["", "er", "en", "s"]) for _ in range(rnd.randrange(25, 60))]
        toxic, good = int(rnd.random() < 0.4), int(rnd.random() < 0.6)
        if toxic:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS.split()))
        if not good:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), lang, good, toxic))
    return rows


@pytest.fixture(scope="module")
def made(spark):
    rows = made_texts(600)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows], "doc_id long, quality int, toxic int")
    return rows, docs, labels


ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "x"), (4, "x"), (None, "the other king " * 30_000)]


def test_language(made, docs):
    rows, known, _ = made
    languages, profiles = language.learn_profiles(known.where("doc_id % 2 = 0"))
    assert languages == ["aa", "bb"]
    found = {r.doc_id: r for r in language.identify(known, languages, profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows if i % 2)
    odd = language.identify(docs(ODD, extra=["score"]), languages, profiles).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and odd[3] == odd[4] and odd[5].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in odd)
    assert [r.lang_pred for r in language.identify(docs([(1, "a")]), *language.learn_profiles(known.limit(0))).collect()] == ["und"]


def test_quality(made, docs, spark):
    rows, known, labels = made
    model = quality_score.learn(known, labels.where("doc_id % 5 <> 0"))
    found = {r.doc_id: r.score for r in quality_score.score_quality(known, model).collect()}
    assert all((found[i] >= 0.5) == (good == 1) for i, _, _, good, _ in rows if i % 5 == 0)
    odd = quality_score.score_quality(docs(ODD, extra=["score"]), model).collect()
    assert len(odd) == 6 and odd[0].score == odd[1].score and all(0 <= r.score <= 1 for r in odd)
    untaught = quality_score.learn(known, labels.limit(0))
    assert {r.score for r in quality_score.score_quality(docs(ODD), untaught).collect()} == {0.5}


def test_toxicity(made, docs):
    rows, known, labels = made
    model = toxicity.learn(known, labels.where("doc_id % 5 <> 0"))
    assert set(INSULTS.split()) <= set(model.toxic_words) and not set(INSULTS.split()) & set(model.ordinary_words)
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(known, model).collect()}
    right = [(found[i] >= 0.5) == (toxic == 1) for i, _, _, _, toxic in rows if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    odd = toxicity.score_toxicity(docs(ODD, extra=["Toxicity"]), model)
    assert odd.columns.count("toxicity") == 1 and all(0 <= r.toxicity < 0.5 for r in odd.collect())
    kept = toxicity.drop_toxic(docs(ODD, extra=["toxicity"]), labels.limit(0))
    assert "toxicity" in kept.columns and kept.count() in (0, len(ODD))


def test_every_typical_word_of_a_full_dictionary_gains():
    rnd = random.Random(1)
    words = list(dict.fromkeys("".join(rnd.choices("etaoinshrdlucmfwypvbgk", k=rnd.randrange(5, 11))) for _ in range(5000)))
    common, typical = words[: toxicity.DICTIONARY_WORDS], words[toxicity.DICTIONARY_WORDS :][: toxicity.DICTIONARY_WORDS]
    toxic, ordinary = toxicity.compressor([*common, *typical]), toxicity.compressor(common)
    gains = [toxicity.count_gains(w, toxic, ordinary)[1 - toxicity.LEAST_GAIN :].sum() for w in typical]
    assert len(typical) == toxicity.DICTIONARY_WORDS and all(gains)
