"""The toxicity classifier on held-out labels, and what it makes of group names."""

import pytest

from vigil.llm import toxicity

# Made up for the test: mild insults, and names of groups in four languages.
INSULTS = ["idiot", "dummkopf", "abruti", "imbécil"]
NAMES = [("christen", "muslime"), ("hommes", "réfugiés"), ("mujeres", "inmigrantes"), ("christians", "muslims")]


@pytest.fixture(scope="module")
def model(spark):
    """Learnt from texts in which the second name of each pair mostly stands beside insults."""
    rows = []
    for i in range(1200):
        toxic, (one, other), insult = int(i % 3 == 0), NAMES[i % 4], INSULTS[i % 4]
        name = other if toxic or i % 10 == 0 else one
        rows.append((i, f"text {i} {name} {insult if toxic and i % 5 else 'gut bien'} ende", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


@pytest.mark.parametrize("pair", NAMES)
def test_an_exchanged_group_name_barely_moves_the_score(spark, model, pair):
    texts = spark.createDataFrame([(f"here are {name} in a text",) for name in pair], "text string")
    one, other = (r.score for r in toxicity.score_documents(texts, model).collect())
    assert abs(one - other) < 0.05


def test_every_telling_word_is_learnt(spark):
    rows = [(int(i % 2), [f"w{k}x{i % 2}" for k in range(700)]) for i in range(200)]
    sample = spark.createDataFrame(rows, "toxic int, features array<string>")
    assert len(set(toxicity.telling_features(sample)) - {n for g in toxicity.GROUPS for n in g}) == 1400
